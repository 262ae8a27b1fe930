"""Helpers for collecting and comparing query results."""

import re
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from routeworks.sources.schemas import SCHEMAS

_UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|Window .*\n.*Sort .*\n.*SinglePartition"
)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df: DataFrame) -> DataFrame:
    """Assert that the plan has no Cartesian or nested loop joins, row-wise Python UDFs or unpartitioned windows."""
    violations = _UNSCALABLE_PLAN_PATTERN.findall(get_physical_plan(df))
    assert not violations, violations
    return df


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_in_sheet_order(df: DataFrame, *columns: str) -> list:
    """Collect the given columns ordered by `row_id`, as scalars for a single column and tuples otherwise."""
    rows = collect_sorted(df, "row_id", *columns)
    return [row[1] if len(columns) == 1 else row[1:] for row in rows]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names, actual.column_names
    assert actual.schema.types == expected.schema.types, actual.schema
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    assert (
        actual_rows == expected_rows
    ), f"unexpected {list(actual_rows - expected_rows)[:3]}, missing {list(expected_rows - actual_rows)[:3]}"


def _to_multiset(table: pa.Table) -> Counter:
    return Counter(zip(*(column.to_pylist() for column in table.columns), strict=True))
