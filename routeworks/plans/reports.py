"""Helpers for summarizing job results and publishing report tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from routeworks.functions.relational import aggregate
from routeworks.functions.text import quoted
from routeworks.sources import files
from routeworks.sources.scratch import materialize, stage
from routeworks.sources.sinks import Report, write_report

# Name of a report's small summary table of (measure, count) rows.
SUMMARY = "summary"


def count_by(df: DataFrame, group_expr: str) -> DataFrame:
    """Return summary rows with the row count for each value of a low-cardinality expression."""
    return aggregate(
        df.selectExpr(f"string({group_expr}) AS measure"),
        ["measure"],
        "count(*) AS count",
    )


def count_where(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    """Return summary rows with the number of rows matching each labelled condition."""
    map_entries = ", ".join(
        f"{quoted(label)}, count_if({condition})"
        for label, condition in conditions.items()
    )
    return df.selectExpr(f"map({map_entries}) AS counts").selectExpr(
        "explode(counts) AS (measure, count)"
    )


def checkpoint_if_overwritten(df: DataFrame, input_path: str, output: str) -> DataFrame:
    """Copy an input to the checkpoint folder if writing to `output` could overwrite its files."""
    return stage(df) if files.is_within(df.sparkSession, input_path, output) else df


def publish(
    report: Report, output: str, file_format: str = "parquet"
) -> dict[str, float]:
    """Write every table of a report to `<output>/<name>` and return its summary."""
    if SUMMARY not in report:
        write_report(report, output, file_format)
        return {}
    summary = materialize(report[SUMMARY])
    write_report({**report, SUMMARY: summary.coalesce(1)}, output, file_format)
    return dict(sorted(summary.collect()))
