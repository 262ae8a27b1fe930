"""Consistency checks across routings, BOMs, production versions and the MES."""

from pyspark.sql import DataFrame

from routeworks.functions.erp import route_name
from routeworks.functions.relational import (
    aggregate,
    first_per_group,
    add_exists_flag,
    null_safe_join,
    union_all,
)
from routeworks.functions.text import concat_distinct
from routeworks.operators.erp.boms import alt_bom_numbers
from routeworks.operators.erp.materials import lookup_by_material
from routeworks.operators.erp.routings import (
    RELEASED,
    ROUTING_NAME,
    catalog_routings,
    routing_catalog,
)
from routeworks.operators.erp.versions import versions_by_routing
from routeworks.operators.mes.tool_plans import tool_plan_current
from routeworks.operators.mes.workflows import IS_CURRENT
from routeworks.sources.master import MasterData

_ROUTE_NAME_EXPR = f"{route_name('material', 'group_counter')} AS route_name"


def version_coverage(master: MasterData) -> DataFrame:
    """Report the versions that cover each combination of a material's released routings and active BOMs."""
    coverage_keys = [*ROUTING_NAME, "alt_bom"]
    released_routings = (
        routing_catalog(master)
        .filter(f"{RELEASED} AND NOT trial")
        .select(*ROUTING_NAME)
    )
    existing_versions = aggregate(
        versions_by_routing(master),
        coverage_keys,
        f"{concat_distinct('verid')} AS versions",
        "bool_and(locked) AS locked",
    )
    return null_safe_join(
        lookup_by_material(released_routings, alt_bom_numbers(master), "inner"),
        existing_versions,
        coverage_keys,
    ).selectExpr(
        *coverage_keys,
        "coalesce(versions, '') AS versions",
        "CASE WHEN locked IS NULL THEN 'Missing' WHEN locked THEN 'Locked' ELSE 'Exists' END AS coverage",
    )


def find_orphan_versions(master: MasterData) -> DataFrame:
    """Return live versions whose routing is missing or flagged, or whose alternative BOM is not active."""
    version_cols = ["material", "verid", "routing_group", "group_counter", "alt_bom"]
    versions = versions_by_routing(master).select(*version_cols).distinct()
    with_routings = null_safe_join(
        versions,
        catalog_routings(master).select(*ROUTING_NAME, "flagged"),
        ROUTING_NAME,
    )
    checked = add_exists_flag(
        with_routings, alt_bom_numbers(master), ["material", "alt_bom"], "bom_active"
    )
    return checked.selectExpr(
        *version_cols,
        "CASE WHEN flagged IS NULL THEN 'Missing' WHEN flagged THEN 'Flagged' ELSE 'Active' END AS routing_state",
        "bom_active",
    ).filter("routing_state <> 'Active' OR NOT bom_active")


def reconcile_erp_mes(master: MasterData) -> DataFrame:
    """Reconcile ERP routings with MES workflows and tool plans for every route name in either system."""
    workflows = master.table("workflow_revision").filter(IS_CURRENT)
    route_references = union_all(
        catalog_routings(master).selectExpr(
            _ROUTE_NAME_EXPR, "if(flagged, 'flagged', 'active') AS kind"
        ),
        workflows.selectExpr("workflow_name AS route_name", "'workflow' AS kind"),
        tool_plan_current(master)
        .filter("route_name IS NOT NULL")
        .selectExpr("route_name", "'tool plan' AS kind"),
    )
    counts = aggregate(
        route_references,
        ["route_name"],
        "count_if(kind = 'active') AS active_routings",
        "count_if(kind = 'flagged') AS flagged_routings",
        "bool_or(kind = 'workflow') AS has_workflow",
        "count_if(kind = 'tool plan') AS tool_plans",
    )
    return counts.selectExpr(
        "*",
        """CASE
            WHEN active_routings = 0 THEN if(has_workflow OR tool_plans > 0, 'Stale in MES', 'Retired')
            WHEN has_workflow THEN if(tool_plans > 0, 'Aligned', 'No tool plan')
            ELSE if(tool_plans > 0, 'No workflow', 'Not in MES')
        END AS verdict""",
    )


def cycle_time_drift(master: MasterData) -> DataFrame:
    """Check whether each MES rate is between its routing's derated rate and full rate.

    The MES stores integers, so both bounds have a tolerance of 1.
    """
    cavity, efficiency, utilization = (
        f"coalesce(nullif({factor}, 0), 1)"
        for factor in ("cavity", "efficiency", "utilization")
    )
    join_keys = ["matrix_name", "resource", "route_name"]
    rate_ranges = (
        routing_catalog(master)
        .filter("NOT flagged AND production_center IS NOT NULL")
        .selectExpr(
            "material AS matrix_name",
            "production_center AS resource",
            _ROUTE_NAME_EXPR,
            "routing_group",
            "routing_key",
            f"production_qty * {cavity} AS full_rate",
            f"full_rate * {efficiency} * {utilization} AS derated_rate",
        )
    )
    deduplicated_ranges = first_per_group(
        rate_ranges,
        join_keys,
        ["routing_group"],
        "routing_key",
        "full_rate",
        "derated_rate",
    )
    details = tool_plan_current(master).filter("detail_id IS NOT NULL")
    return null_safe_join(details, deduplicated_ranges, join_keys, "inner").selectExpr(
        "matrix_id",
        "detail_id",
        "routing_key",
        "ideal_cycle_time AS mes_rate",
        "full_rate",
        "derated_rate",
        """CASE
            WHEN mes_rate IS NULL OR full_rate IS NULL THEN 'Unknown'
            WHEN mes_rate > full_rate + 1 THEN 'Too high'
            WHEN mes_rate < derated_rate - 1 THEN 'Too low'
            ELSE 'Plausible'
        END AS verdict""",
    )
