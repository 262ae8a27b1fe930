"""Views of the tool plan matrix, which lists each material's machine and tool pairs with their rate and priority."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routeworks.functions.relational import aggregate, null_safe_join
from routeworks.functions.text import cleaned, contains_any, trimmed
from routeworks.operators.erp.materials import lookup_by_material
from routeworks.sources.master import MasterData

IS_DETAIL = "detail_id IS NOT NULL AND hvr_is_deleted <=> 0"

# CDC records that share this key are versions of one detail; the latest by CAPTURE_ORDER is current.
DETAIL_KEY = ["spec", "resource", "tool_plan", "route_name", "priority"]
CAPTURE_ORDER = ["hvr_change_time", "detail_id"]

# Detail columns, in upload order.
DETAIL_COLUMNS = [
    "tool_plan",
    "spec",
    "resource",
    "ideal_cycle_time",
    "prod_version",
    "priority",
    "route_name",
]

# Keywords that identify a spec as a sorting or lubrication step.
SORTING_SPEC_WORDS = ("sort", "lubrication")

MATRIX_KEY = ["matrix_id", "matrix_name"]
MATRIX_MATERIAL = f"{cleaned('matrix_name')} AS material"


def filter_by_materials(df: DataFrame, materials: DataFrame) -> DataFrame:
    """Keep the rows whose matrix name matches one of `materials`, leaving them unchanged."""
    with_material = df.selectExpr("*", MATRIX_MATERIAL)
    return lookup_by_material(
        with_material, materials.select("material").distinct(), "left_semi"
    ).drop("material")


def live_matrices(master: MasterData, materials: DataFrame | None = None) -> DataFrame:
    """Return the CDC records of non-deleted matrices, optionally filtered to `materials`."""
    pruned = (
        master if materials is None else master.near(materials, material="material")
    )
    matrices = pruned.table("tool_plan_matrix").filter("matrix_is_deleted = 0")
    return matrices if materials is None else filter_by_materials(matrices, materials)


def with_matrix_texts(
    df: DataFrame, master: MasterData, materials: DataFrame | None = None
) -> DataFrame:
    """Add each matrix's `description` and `notes`. These can be long, so they are joined last.

    If `df` covers only some materials, pass `materials` to filter out the other texts before any shuffle.
    """
    text_exprs = ("max(description) AS description", "max(notes) AS notes")
    return null_safe_join(
        df,
        aggregate(live_matrices(master, materials), MATRIX_KEY, *text_exprs),
        MATRIX_KEY,
    )


def matrix_materials(master: MasterData) -> DataFrame:
    """Return the materials that have a non-deleted matrix, even an empty one."""
    names = live_matrices(master).select("matrix_name").distinct()
    return names.selectExpr(MATRIX_MATERIAL).filter("material <> ''")


def materials_with_details(master: MasterData) -> DataFrame:
    """Return the materials whose matrix has ever had a detail, ignoring delete flags."""
    details = master.table("tool_plan_matrix").filter("detail_id IS NOT NULL")
    return (
        details.selectExpr(f"{trimmed('matrix_name')} AS material")
        .filter("material <> ''")
        .distinct()
    )


def tool_plan_listing(
    master: MasterData, materials: DataFrame | None = None
) -> DataFrame:
    """Return all non-deleted details, including superseded ones. An empty matrix yields one row of nulls."""
    return _details_and_empty_matrices(
        live_matrices(master, materials), ["detail_id", *DETAIL_COLUMNS]
    )


def tool_plan_current(
    master: MasterData, materials: DataFrame | None = None
) -> DataFrame:
    """Return the latest non-deleted version of each detail. An empty matrix yields one row of nulls."""
    version_struct = (
        f"struct({', '.join(CAPTURE_ORDER)}, ideal_cycle_time, prod_version)"
    )
    latest = _details_and_empty_matrices(
        live_matrices(master, materials),
        DETAIL_KEY,
        f"max({version_struct}) FILTER (WHERE is_detail) AS latest",
    )
    return latest.selectExpr("* EXCEPT (latest)", "latest.*")


def requested_tool_plans(master: MasterData, requests: DataFrame) -> DataFrame:
    """Return the current rows for the requested materials, with normalized join keys for matching requests."""
    return tool_plan_current(master, requests).selectExpr(
        "*",
        MATRIX_MATERIAL,
        f"{cleaned('resource')} AS resource_key",
        f"{cleaned('route_name')} AS route_key",
        f"{cleaned('tool_plan')} AS tool",
    )


def captured_specs(master: MasterData) -> DataFrame:
    """Return the specs and priorities of `tool_plan_current` using a plain scan, without deduplication.

    Both columns are part of the detail key, so superseded versions have the same values.
    """
    return live_matrices(master).selectExpr(
        "matrix_name", "priority", f"if({IS_DETAIL}, spec, NULL) AS spec"
    )


def inherit_specs(current: DataFrame, group_col: str = "matrix_name") -> DataFrame:
    """Select the specs that a matrix's new machine rows and new sorting rows inherit, or '' if none is eligible.

    Each is the eligible spec with the lowest priority value. A spec like 'Production Sort' is eligible for neither.
    """
    is_sorting = contains_any("lower(spec)", SORTING_SPEC_WORDS)
    conditions = {
        "normal_spec": f"spec <> '' AND NOT {is_sorting}",
        "sorting_spec": f"{is_sorting} AND NOT contains(lower(spec), 'production')",
    }
    spec_exprs = (
        f"coalesce((min(struct(priority, spec)) FILTER (WHERE {condition})).spec, '') AS {name}"
        for name, condition in conditions.items()
    )
    return aggregate(current, [group_col], *spec_exprs)


def _details_and_empty_matrices(
    df: DataFrame, detail_key: list[str], *agg_exprs: str
) -> DataFrame:
    """Group the details by `detail_key`. A second grouping set finds the empty matrices in the same pass."""
    group_cols = [*MATRIX_KEY, *detail_key]
    grouped = df.selectExpr("*", f"{IS_DETAIL} AS is_detail").groupingSets(
        [group_cols, MATRIX_KEY], *group_cols
    )
    aggregated = grouped.agg(
        *map(
            expr,
            (
                *agg_exprs,
                "bool_or(is_detail) AS has_details",
                "grouping_id() > 0 AS whole",
            ),
        )
    )
    return aggregated.filter("has_details <> whole").drop("has_details", "whole")
