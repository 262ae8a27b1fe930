"""Incrementally update the routing catalog from the replica's header and operation change streams."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from routeworks.functions.erp import IS_ROUTING, counter
from routeworks.functions.relational import null_safe_join, union_all
from routeworks.functions.text import quoted
from routeworks.operators.erp.routings import (
    ROUTING_ID,
    ROUTING_NAME,
    catalog_listing,
    catalog_routings,
)
from routeworks.sources.master import MasterData
from routeworks.sources.scratch import run_concurrently, stage
from routeworks.sources.stored import PARTITIONS, KeyedTable, PartitionedTable
from routeworks.streaming.arrivals import CHANGE_NUMBER, run_stream

# The key columns and value columns that the catalog needs from each source table.
_SOURCE_TABLES = {
    "routing_header": (
        ["matnr", "werks", *ROUTING_ID],
        ["ktext", "statu", "delkz", "loekz", "link_loekz", "dw_soft_delete_flag"],
    ),
    "routing_operation": (
        [*ROUTING_ID, "plnkn"],
        [
            "vornr",
            "steus",
            "arbid",
            "bmsch",
            "umrez",
            "usr04",
            "usr05",
            "loekz",
            "dw_soft_delete_flag",
        ],
    ),
}
_CATALOG_COLUMNS = (
    "description",
    "status",
    "flagged",
    "trial",
    "operation_count",
    "operations",
    "group_size",
)


def get_catalog_table(spark: SparkSession, output: str) -> KeyedTable:
    """Return the table written by `maintain_catalog`. Removed routings are retained and marked `withdrawn`."""
    return KeyedTable(spark, f"{output}/catalog", ROUTING_NAME)


def maintain_catalog(
    headers: DataFrame,
    operations: DataFrame,
    master: MasterData,
    output: str,
    interval: str | None = None,
    num_partitions: int = PARTITIONS,
) -> DataFrame:
    """Apply two streams from `read_change_stream` so that the catalog matches a full rebuild after each batch.

    Each catalog row depends only on its own routing group. The latest version of every header and operation is
    therefore stored partitioned by group, and each batch rebuilds only the affected groups. This also handles
    deletes and operations that arrive before their header. The highest change number takes precedence regardless
    of arrival order, so replaying a batch after a restart is idempotent.
    """
    spark = headers.sparkSession
    catalog = get_catalog_table(spark, output)
    state_tables = {
        name: PartitionedTable(
            spark, f"{output}/latest/{name}", "plnnr", num_partitions
        )
        for name in _SOURCE_TABLES
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = stage(batch_df)
        affected_groups = changes.select("plnnr").distinct()
        run_concurrently(
            spark,
            *(
                partial(_upsert_changes, table, name, changes)
                for name, table in state_tables.items()
            ),
        )
        # Operations need no key filter: after aggregation, the join to headers drops those of unaffected groups.
        tables = {
            "routing_header": stage(
                state_tables["routing_header"].read_keys(affected_groups)
            ),
            "routing_operation": state_tables["routing_operation"].read_partitions(
                affected_groups
            ),
            "work_center": master.table("work_center"),
        }
        catalog.upsert(
            _build_catalog_rows(MasterData(tables.get, master.plant)), batch_id
        )

    streams = {
        "routing_header": headers.filter(f"werks = {quoted(master.plant)}"),
        "routing_operation": operations,
    }
    tagged_streams = (
        streams[name]
        .filter(IS_ROUTING)
        .selectExpr(
            f"'{name}' AS source_table", *key_columns, CHANGE_NUMBER, *value_columns
        )
        for name, (key_columns, value_columns) in _SOURCE_TABLES.items()
    )
    run_stream(
        union_all(*tagged_streams),
        process_batch,
        f"{output}/progress/catalog",
        interval,
    )
    return catalog.read()


def _upsert_changes(table: PartitionedTable, name: str, changes: DataFrame) -> None:
    """Upsert one source table's changes, keeping the latest row per key."""
    key_columns, value_columns = _SOURCE_TABLES[name]
    table_changes = changes.filter(f"source_table = '{name}'").select(
        *key_columns, CHANGE_NUMBER, *value_columns
    )
    table.create_if_absent(table_changes.limit(0))
    table.merge_latest(table_changes, key_columns, [CHANGE_NUMBER])


def _build_catalog_rows(master: MasterData) -> DataFrame:
    headers = master.at_plant("routing_header")
    routing_keys = headers.selectExpr(
        "material", "plnnr AS routing_group", f"{counter('plnal')} AS group_counter"
    ).distinct()
    withdrawn_df = null_safe_join(
        routing_keys,
        catalog_routings(master).select(*ROUTING_NAME),
        ROUTING_NAME,
        "left_anti",
    )
    catalog_df = union_all(catalog_listing(master), withdrawn_df)
    return catalog_df.selectExpr(
        *ROUTING_NAME, "flagged IS NULL AS withdrawn", *_CATALOG_COLUMNS
    )
