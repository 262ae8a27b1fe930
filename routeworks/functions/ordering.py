"""Row numbers and running totals without sending a whole table or group through one task.

Rows are range-partitioned by the sort order, with the partition id stored in `slice`. Each partition is
processed independently, and per-partition totals provide the offsets across partition boundaries.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from routeworks.functions.relational import aggregate, null_safe_join
from routeworks.sources.scratch import materialize

# `monotonically_increasing_id` stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1

# Computes a DataFrame once and returns the stored result. May drop columns that were only needed for sorting.
Materializer = Callable[[DataFrame], DataFrame]


def range_partition(
    df: DataFrame, order_by: Sequence[str], materializer: Materializer = materialize
) -> DataFrame:
    """Range-partition and sort by `order_by`, adding `slice` (partition id) and `place` (0-based row offset).

    Partition boundaries are sampled, so the result is materialized: all consumers, and all retries after
    executor loss, must see the same boundaries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materializer(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS slice",
            f"monotonically_increasing_id() & {_ROW_OFFSET_MASK} AS place",
        )
    )


def get_boundary_groups(
    partitioned_df: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Return all rows of groups that appear first in a partition. Only these groups can span a boundary."""
    boundary_keys = partitioned_df.filter("place = 0").select(*group_by)
    return null_safe_join(
        partitioned_df, broadcast(boundary_keys), group_by, "left_semi"
    )


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    start: int = 1,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Add consecutive global row numbers. Only identical rows may tie on `order_by`."""
    partitioned_df = range_partition(df, order_by, materializer)
    sizes = dict(partitioned_df.groupBy("slice").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=start
    )
    row_number = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[slice] + place"
    )
    return partitioned_df.withColumn(output_col, expr(row_number)).drop(
        "slice", "place"
    )


def add_group_row_numbers(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add 1-based row numbers within each group. `order_by` must have no ties."""
    return add_running_total(df, group_by, order_by, "1", output_col)


def add_running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value: str,
    output_col: str,
    total: str | None = None,
) -> DataFrame:
    """Add the inclusive running sum of `value` per group and, optionally, the group total in a column named `total`."""
    partitioned_df = range_partition(df, [*group_by, *order_by])
    partition_clause = f"PARTITION BY {', '.join(group_by)}"
    offsets_df = aggregate(
        partitioned_df, [*group_by, "slice"], f"sum({value}) AS here"
    ).selectExpr(
        *group_by,
        "slice",
        f"sum(here) OVER ({partition_clause} ORDER BY slice) - here AS in_earlier_slices",
        f"sum(here) OVER ({partition_clause}) - here AS in_other_slices",
    )
    local_sums_df = partitioned_df.selectExpr(
        "*",
        f"sum({value}) OVER ({partition_clause}, slice ORDER BY place) AS so_far",
        f"sum({value}) OVER ({partition_clause}, slice) AS in_slice",
    )
    sum_exprs = [f"so_far + coalesce(in_earlier_slices, 0) AS {output_col}"]
    if total:
        sum_exprs.append(f"in_slice + coalesce(in_other_slices, 0) AS {total}")
    # Only groups that span a partition boundary need a correction: at most two per partition.
    corrections_df = offsets_df.filter("in_earlier_slices <> 0 OR in_other_slices <> 0")
    return null_safe_join(
        local_sums_df, broadcast(corrections_df), [*group_by, "slice"]
    ).selectExpr(*df.columns, *sum_exprs)
