"""Filter the MES tables to the materials of one request sheet."""

from pyspark.sql import DataFrame

from routeworks.functions.erp import extract_name_prefix
from routeworks.functions.relational import aggregate, null_safe_join
from routeworks.operators.erp.extracts import sum_counts_by_material
from routeworks.operators.mes.tool_plans import MATRIX_MATERIAL, filter_by_materials
from routeworks.operators.mes.workflows import (
    ROUTE_REF_COLUMNS,
    STACK_ROUTE_REFS_EXPR,
    ROUTE_REF_EXPRS,
    WORKFLOW_MATERIAL,
    prune_routes,
)
from routeworks.sources.master import MasterData
from routeworks.sources.scratch import stage

ROW_COUNT_COLUMNS = ("matrix_rows", "workflow_rows", "route_rows", "order_rows")


def extract_mes_tables(
    master: MasterData, materials: DataFrame
) -> dict[str, DataFrame]:
    """Extract the materials' matrices and workflows, and those workflows' routes and orders, with rows unchanged."""
    pruned = master.near(
        materials, material="material", stem=extract_name_prefix("material")
    )
    revisions = pruned.table("workflow_revision")
    workflows = revisions.selectExpr("*", WORKFLOW_MATERIAL).join(
        materials, "material", "left_semi"
    )
    workflow_keys = stage(workflows.selectExpr("workflow_id", *ROUTE_REF_EXPRS))
    orders = master.near(workflow_keys, workflow_id="workflow_id").table("mfg_order")
    return {
        "tool_plan_matrix": filter_by_materials(
            pruned.table("tool_plan_matrix"), materials
        ),
        "workflow_revision": workflows.select(*revisions.columns),
        "erp_route": _get_referenced_routes(master, workflow_keys),
        "mfg_order": orders.join(workflow_keys, "workflow_id", "left_semi").select(
            *orders.columns
        ),
    }


def _get_referenced_routes(master: MasterData, route_refs: DataFrame) -> DataFrame:
    """Return all revisions of routes referenced by base id, plus directly referenced revisions, each once."""
    routes_by_id, routes_by_base = prune_routes(master, route_refs)
    base_ids = (
        route_refs.filter("by_base")
        .selectExpr("route_id AS erp_route_base_id")
        .distinct()
    )
    revision_ids = (
        route_refs.filter("NOT by_base")
        .selectExpr("route_id AS erp_route_id")
        .distinct()
    )
    direct_only = null_safe_join(
        null_safe_join(routes_by_id, revision_ids, revision_ids.columns, "left_semi"),
        base_ids,
        base_ids.columns,
        "left_anti",
    )
    return null_safe_join(
        routes_by_base, base_ids, base_ids.columns, "left_semi"
    ).unionByName(direct_only)


def count_mes_rows(master: MasterData, materials: DataFrame) -> DataFrame:
    """Count the rows per material in each MES table. A route is counted once per material."""
    workflows = master.table("workflow_revision").selectExpr(
        "workflow_id", WORKFLOW_MATERIAL, *ROUTE_REF_EXPRS
    )
    routes = workflows.join(
        _to_route_refs(master.table("erp_route")), ROUTE_REF_COLUMNS
    ).select("material", "erp_route_id")
    order_counts = aggregate(
        master.table("mfg_order"), ["workflow_id"], "count(*) AS order_rows"
    )
    return sum_counts_by_material(
        materials,
        ROW_COUNT_COLUMNS,
        master.table("tool_plan_matrix").selectExpr(
            MATRIX_MATERIAL, "1L AS matrix_rows"
        ),
        workflows.selectExpr("material", "1L AS workflow_rows"),
        routes.distinct().selectExpr("material", "1L AS route_rows"),
        workflows.join(order_counts, "workflow_id").select("material", "order_rows"),
    )


def _to_route_refs(routes: DataFrame) -> DataFrame:
    return routes.selectExpr("erp_route_id", STACK_ROUTE_REFS_EXPR)
