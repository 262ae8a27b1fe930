"""Cycle time history, rebuilt from the MES change data capture (CDC) records."""

from pyspark.sql import DataFrame

from routeworks.functions.ordering import get_boundary_groups, range_partition
from routeworks.functions.relational import aggregate, null_safe_join
from routeworks.operators.mes.tool_plans import CAPTURE_ORDER
from routeworks.sources.master import MasterData

SERIES_KEY = ["matrix_id", "resource", "tool_plan", "route_name"]

_WITHIN_SLICE_WINDOW = (
    f"OVER (PARTITION BY {', '.join(SERIES_KEY)}, slice ORDER BY place)"
)
_ACROSS_SLICES_WINDOW = f"OVER (PARTITION BY {', '.join(SERIES_KEY)} ORDER BY slice)"


def tool_plan_rate_history(master: MasterData) -> DataFrame:
    """Build an SCD Type 2 history with one row per period of constant cycle time for a machine, tool and route.

    A series may be too large for one task, so runs of equal rates are numbered within range partitions
    (slices) and then offset so that a run spanning a partition boundary has the same number on both sides.
    """
    cdc_records = master.table("tool_plan_matrix").filter(
        "detail_id IS NOT NULL AND hvr_change_time IS NOT NULL"
    )
    partitioned = range_partition(
        cdc_records.select(*SERIES_KEY, *CAPTURE_ORDER, "ideal_cycle_time"),
        [*SERIES_KEY, *CAPTURE_ORDER],
    )
    offsets = _compute_run_offsets(
        _number_runs(get_boundary_groups(partitioned, SERIES_KEY))
    )
    numbered = null_safe_join(
        _number_runs(partitioned), offsets, [*SERIES_KEY, "slice"]
    )
    numbered = numbered.selectExpr("*", "run + coalesce(offset, 0) AS period")
    # A period's first record also closes the previous period, which avoids a self-join.
    stacked = numbered.selectExpr(
        "*", "stack(2, period, true, period - 1, false) AS (period_no, own)"
    )
    return aggregate(
        stacked.filter("own OR (starts AND period_no > 0)"),
        [*SERIES_KEY, "period_no"],
        "max(ideal_cycle_time) FILTER (WHERE own) AS ideal_cycle_time",
        "min(hvr_change_time) FILTER (WHERE own) AS valid_from",
        "min(hvr_change_time) FILTER (WHERE NOT own) AS valid_to",
        "count_if(own) AS captures",
    )


def _number_runs(cdc_records: DataFrame) -> DataFrame:
    """Number the runs of equal rates within each slice, dropping duplicates, which are adjacent in sort order."""
    deduplicated = cdc_records.selectExpr(
        "*",
        f"lag(detail_id) {_WITHIN_SLICE_WINDOW} AS previous_id",
        f"lag(ideal_cycle_time) {_WITHIN_SLICE_WINDOW} AS previous_rate",
    ).filter("NOT previous_id <=> detail_id")
    with_start_flag = deduplicated.selectExpr(
        "*", "previous_id IS NULL OR NOT previous_rate <=> ideal_cycle_time AS starts"
    )
    return with_start_flag.selectExpr(
        "*", f"count_if(starts) {_WITHIN_SLICE_WINDOW} AS run"
    )


def _compute_run_offsets(runs: DataFrame) -> DataFrame:
    """Compute each slice's run number offset for series that continue from an earlier slice."""
    slice_stats = aggregate(
        runs,
        [*SERIES_KEY, "slice"],
        "max(run) AS runs",
        "struct(min_by(ideal_cycle_time, place) AS value) AS first_rate",
        "struct(max_by(ideal_cycle_time, place) AS value) AS last_rate",
    )
    with_continuation = slice_stats.selectExpr(
        "*", f"int(first_rate <=> lag(last_rate) {_ACROSS_SLICES_WINDOW}) AS continues"
    )
    offsets = with_continuation.selectExpr(
        *SERIES_KEY,
        "slice",
        f"sum(runs - continues) {_ACROSS_SLICES_WINDOW} - runs AS offset",
    )
    return offsets.filter("offset <> 0")
