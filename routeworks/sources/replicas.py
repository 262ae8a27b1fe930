"""Read the raw, unjoined tables of the ERP and MES replicas from feed files or a catalog."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from routeworks.functions.relational import aggregate, first_per_group
from routeworks.functions.text import is_blank, is_in
from routeworks.sources import files
from routeworks.sources.master import conform_to_schema, table_path
from routeworks.sources.schemas import FEEDS, column_types

# Loads a deduplicated raw table by name.
ReplicaReader = Callable[[str], DataFrame]

FEED_BY_TABLE = {name: feed for feed, tables in FEEDS.items() for name in tables}
RAW_COLUMNS = {
    name: list(column_types(FEEDS[feed][name])) for name, feed in FEED_BY_TABLE.items()
}

# Maps a raw table to its ERP table name and the deduplication key that history rows share with the current row.
# All other tables use their name without the `raw_` prefix.
_ERP_TABLES = {
    "raw_material_routing": ("mapl", ["matnr", "werks", "plnty", "plnnr", "plnal"]),
    "raw_routing_header": ("plko", ["plnty", "plnnr", "plnal"]),
    "raw_routing_sequence": ("plas", ["plnty", "plnnr", "plnal", "plnkn"]),
    "raw_routing_operation": ("plpo", ["plnty", "plnnr", "plnkn"]),
    "raw_operation_tool": ("plfh", None),
    "raw_tool_material": ("crvm_a", None),
    "raw_material_bom": ("mast", ["matnr", "werks", "stlan", "stlnr", "stlal"]),
    "raw_bom_header": ("stko", ["stlnr", "stlal"]),
}

# Fallbacks for columns missing from a catalog table. In the MES, every name column is simply called `name`.
_NAME_COLUMNS = (
    "matrix_name",
    "tool_plan",
    "spec",
    "resource",
    "route_name",
    "workflow_name",
    "route_step",
)
_FALLBACK_EXPRESSIONS = dict.fromkeys(_NAME_COLUMNS, "name") | {
    "item": "int(NULL)",
    "step_id": "bigint(NULL)",
}


def read_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the feeds in a folder and cast them to their declared types. Raise if a feed or column is missing."""
    if missing := [
        feed for feed in FEEDS if not files.exists(spark, table_path(folder, feed))
    ]:
        raise FileNotFoundError(
            f"{folder} is missing required feeds: {', '.join(missing)}"
        )
    return {
        feed: conform_to_schema(spark.read.parquet(table_path(folder, feed)), feed)
        for feed in FEEDS
    }


def select_raw_table(feed_df: DataFrame, name: str) -> DataFrame:
    """Select one raw table's rows and columns from its feed."""
    return feed_df.filter(f"source_table = '{name}'").select(*RAW_COLUMNS[name])


def deduplicate_with_counts(feed_df: DataFrame, feed: str) -> DataFrame:
    """Deduplicate all raw tables of a feed in one shuffle, counting each row's occurrences in `copies`."""
    tables = FEEDS[feed]

    def null_if_undeclared(column: str) -> str:
        is_declared = is_in(
            "source_table", (name for name in tables if column in RAW_COLUMNS[name])
        )
        return f"CASE WHEN {is_declared} THEN {column} END AS {column}"

    known_tables_df = feed_df.filter(is_in("source_table", tables))
    projected_df = known_tables_df.selectExpr(
        "source_table", *map(null_if_undeclared, column_types(*tables.values()))
    )
    return aggregate(projected_df, projected_df.columns, "count(*) AS copies")


def from_catalog(load_table: Callable[[str], DataFrame]) -> ReplicaReader:
    """Build a reader for one client's raw tables, given a function that loads a table by its source system name."""

    @cache
    def read_raw_table(name: str) -> DataFrame:
        source_name, key_columns = _ERP_TABLES.get(
            name, (name.removeprefix("raw_"), None)
        )
        df = load_table(source_name)
        existing_columns = {column.lower() for column in df.columns}
        fallbacks = {
            column: expr
            for column, expr in _FALLBACK_EXPRESSIONS.items()
            if column not in existing_columns
        }
        df = df.selectExpr(
            *(
                f"{fallbacks.get(column, column)} AS {column}"
                for column in RAW_COLUMNS[name]
            )
        )
        return _deduplicate_by_key(df, key_columns) if key_columns else df.distinct()

    return read_raw_table


def _deduplicate_by_key(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Keep one row per key, preferring rows that are not soft-deleted, then rows without the ERP deletion flag."""
    is_deleted = f"NOT {is_blank('loekz')}" if "loekz" in df.columns else "false"
    ranked_df = df.selectExpr(
        "*", f"struct(dw_soft_delete_flag, {is_deleted} AS deleted) AS standing"
    )
    return first_per_group(
        ranked_df, key_columns, ["standing"], *df.drop(*key_columns).columns
    ).select(*df.columns)
