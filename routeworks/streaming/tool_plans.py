"""Streaming ingestion of tool plan change data capture (CDC) records from the MES."""

from pyspark.sql import DataFrame

from routeworks.functions.relational import last_per_group
from routeworks.operators.mes.tool_plans import CAPTURE_ORDER, DETAIL_KEY, IS_DETAIL
from routeworks.sources.stored import KeyedTable
from routeworks.streaming.arrivals import run_stream


def track_current_details(
    changes: DataFrame, output: str, interval: str | None = None
) -> DataFrame:
    """Upsert the latest version of each detail into `<output>/current_details`.

    The streaming state holds each detail's latest CDC record, so an older record that arrives late
    has no effect, and each micro-batch writes only the affected details.
    """
    key_cols = ["matrix_id", *DETAIL_KEY]
    table = KeyedTable(changes.sparkSession, f"{output}/current_details", key_cols)
    details_df = changes.filter(f"matrix_is_deleted = 0 AND {IS_DETAIL}")
    latest_df = last_per_group(
        details_df, key_cols, CAPTURE_ORDER, "matrix_name", "ideal_cycle_time"
    )
    latest_df = latest_df.select(
        *key_cols, "detail_id", "matrix_name", "ideal_cycle_time", "hvr_change_time"
    )
    run_stream(latest_df, table.upsert, f"{output}/progress/current_details", interval)
    return table.read()
