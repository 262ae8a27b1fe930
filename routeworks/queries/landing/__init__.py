"""Queries that join replica feeds into master tables. Array columns are exploded to one row per element."""

from pyspark.sql import DataFrame, SparkSession

from routeworks.operators import landing
from routeworks.plans import intake
from routeworks.session import apply_defaults
from routeworks.sources import replicas
from routeworks.sources.master import read_table
from routeworks.sources.scratch import new_scratch_path


def land_routing_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return material-to-routing assignments joined to their routing headers, including history."""
    return _build_landed_table(spark, data_dir, "routing_header")


def land_routing_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all routing operations with their assigned tools."""
    key_columns = ["plnnr", "plnal", "plnty", "plnkn"]
    tools = _explode_with_position(
        _build_landed_table(spark, data_dir, "routing_operation"),
        key_columns,
        "tools",
        "tool_position",
    )
    return tools.selectExpr(
        "* EXCEPT (entry)", "entry.matnr AS tool_matnr", "entry.loekz AS tool_loekz"
    )


def land_material_boms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's alternative BOM assignments with their components."""
    key_columns = ["matnr", "werks", "stlnr", "stlal", "stlan"]
    components = _explode_with_position(
        _build_landed_table(spark, data_dir, "material_bom"),
        key_columns,
        "components",
        "list_position",
    )
    return components.selectExpr("* EXCEPT (entry)", "entry.*")


def land_tool_plan_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all captured matrix details with IDs resolved to names. An empty matrix yields one row."""
    details = _build_landed_table(spark, data_dir, "tool_plan_matrix")
    return details.selectExpr(
        "matrix_id", "detail_id", "* EXCEPT (matrix_id, detail_id)"
    )


def land_workflow_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored workflow revisions with their steps."""
    steps = _explode_with_position(
        _build_landed_table(spark, data_dir, "workflow_revision"),
        ["workflow_id"],
        "steps",
        "step_position",
    )
    return steps.selectExpr("* EXCEPT (entry)", "entry.*")


def land_master_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the joined master tables and return total, distinct and unused row counts per table."""
    return intake.land_master_data(
        apply_defaults(spark), data_dir, new_scratch_path(spark, "landing")
    )["row_counts"]


def _build_landed_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    def read_raw_table(name: str) -> DataFrame:
        return replicas.select_raw_table(
            read_table(apply_defaults(spark), data_dir, replicas.FEED_BY_TABLE[name]),
            name,
        ).distinct()

    return landing.build_master_table(read_raw_table, table)


def _explode_with_position(
    rows: DataFrame, key: list[str], name: str, position_column: str
) -> DataFrame:
    """Explode array `name` into `entry`, with a 1-based position after the key columns (0 for an empty array)."""
    exploded = rows.selectExpr("*", f"posexplode_outer({name}) AS (index, entry)")
    return exploded.selectExpr(
        *key,
        f"coalesce(index + 1, 0) AS {position_column}",
        *rows.drop(*key, name).columns,
        "entry",
    )
