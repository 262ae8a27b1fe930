"""Skew-safe aggregation and join helpers.

Group-level values are computed by aggregation, which reduces a hot key before the shuffle, and joined back
to the rows with `null_safe_join`, whose skewed partitions adaptive query execution can split. A window over
the same key would process the whole group in one task.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def aggregate(df: DataFrame, group_by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Run `groupBy().agg()` with SQL expression strings, as accepted by `selectExpr`."""
    return df.groupBy(*group_by).agg(*map(expr, agg_exprs))


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], *value_cols: str
) -> DataFrame:
    """Return the first row per group by `order_by`, with nulls sorted first. `value_cols` break remaining ties."""
    min_expr = f"min(struct({', '.join([*order_by, *value_cols])})) AS picked"
    return aggregate(df, group_by, min_expr).select(*group_by, "picked.*")


def last_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], *value_cols: str
) -> DataFrame:
    """Return the last row per group by `order_by`, with nulls sorted first."""
    max_expr = f"max(struct({', '.join([*order_by, *value_cols])})) AS picked"
    return aggregate(df, group_by, max_expr).select(*group_by, "picked.*")


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two DataFrames on the `on` columns using null-safe equality.

    Spark splits a skewed join only if both sides come directly from a shuffle. With a plain `=`, a right
    side that was just aggregated by the join key skips its shuffle, so the hot key stays in one task.
    A null-safe key forces repartitioning, so this join can always be split. Spark still decides whether
    to broadcast `right_df` instead, based on its size.
    """
    aliases = {key: f"{key}__fact" for key in on}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    return left_df.join(
        right_df.withColumnsRenamed(aliases), expr(condition), how
    ).drop(*aliases.values())


def add_exists_flag(
    df: DataFrame, other_df: DataFrame, on: Sequence[str], output_col: str
) -> DataFrame:
    """Add a boolean column indicating whether `other_df` has a row with the same join key."""
    keys_df = other_df.select(*on).distinct().selectExpr("*", f"true AS {output_col}")
    return null_safe_join(df, keys_df, on).withColumn(
        output_col, expr(f"{output_col} IS NOT NULL")
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
