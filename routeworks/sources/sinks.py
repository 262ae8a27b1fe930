"""Write result tables, one folder per table, and commit the tables of a report atomically.

A report is first written in full to its own staging folder under `_reports`. A numbered marker file then commits
it, and its tables are renamed into place. The tables they replace are archived in the staging folder.
"""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from routeworks.sources import files
from routeworks.sources.scratch import run_concurrently

FORMATS = ("parquet", "csv", "json")

# Spreadsheet-compatible RFC 4180: quotes are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

Report = Mapping[str, DataFrame]


def write_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> None:
    """Overwrite the table at `path`, partitioning by `partition_by` if that column exists."""
    options = {"csv": CSV_DIALECT, "json": {"ignoreNullFields": False}}.get(
        file_format, {}
    )
    writer = rows.write
    if partition_by in rows.columns:
        writer = rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
    writer.format(file_format).options(**options).mode("overwrite").save(path)


def save_bucketed(
    rows: DataFrame, table_name: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Overwrite a catalog table, bucketed by `keys` so that joins and aggregations on them avoid a shuffle.

    Repartitioning by the same keys first produces one sorted file per bucket instead of one per bucket and task.
    """
    writer = (
        rows.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    writer.saveAsTable(table_name, format="parquet", mode="overwrite")


def write_report(
    tables: Report,
    folder: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
) -> None:
    """Write each table to `<folder>/<name>` in one atomic commit, leaving other tables untouched.

    A failure before the commit leaves the previous report intact. After the commit, `get_report_paths` resolves
    every new table and the next write completes any pending renames. Old and new tables are never mixed.
    """
    if not tables:
        return
    spark = next(iter(tables.values())).sparkSession
    staging_dir = f"_reports/{uuid.uuid4().hex}"
    write = partial(write_table, file_format=file_format, partition_by=partition_by)
    run_concurrently(
        spark,
        *(
            partial(write, df, f"{folder}/{staging_dir}/new/{name}")
            for name, df in tables.items()
        ),
    )
    commit_log = _get_commit_log(spark, folder)
    version, previous_commit = commit_log.latest()
    if previous_commit:
        _promote_staged_tables(spark, folder, previous_commit["draft"])
    commit_log.write(version + 1, {"draft": staging_dir, "tables": list(tables)})
    _promote_staged_tables(spark, folder, staging_dir)


def get_report_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return the path of each table in the latest committed report, or an empty dict if there is none."""
    _, commit = _get_commit_log(spark, folder).latest()
    if not commit:
        return {}
    staging_path = f"{folder}/{commit['draft']}/new"
    staged_tables = files.entries(spark, staging_path)
    return {
        name: f"{staging_path if name in staged_tables else folder}/{name}"
        for name in commit["tables"]
    }


def _get_commit_log(spark: SparkSession, folder: str) -> files.CommitLog:
    return files.CommitLog(spark, f"{folder}/_reports")


def _promote_staged_tables(spark: SparkSession, folder: str, staging_dir: str) -> None:
    """Archive all tables being replaced, then move the staged tables into place. Safe to retry after a failure."""
    staged_tables = files.entries(spark, f"{folder}/{staging_dir}/new")
    for name in set(staged_tables).intersection(files.entries(spark, folder)):
        files.move(spark, f"{folder}/{name}", f"{folder}/{staging_dir}/replaced/{name}")
    for name in staged_tables:
        files.move(spark, f"{folder}/{staging_dir}/new/{name}", f"{folder}/{name}")
