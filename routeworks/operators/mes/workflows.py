"""Views of the MES workflows: the versioned step lists that mirror the ERP's routings."""

from pyspark.sql import DataFrame

from routeworks.functions.erp import extract_name_prefix
from routeworks.functions.relational import aggregate, last_per_group, null_safe_join
from routeworks.functions.text import trimmed
from routeworks.operators.mes.tool_plans import IS_DETAIL, live_matrices
from routeworks.sources.master import MasterData

IS_CURRENT = "workflow_id = rev_of_rcd_id"
WORKFLOW_MATERIAL = f"{extract_name_prefix('workflow_name')} AS material"

# A revision's steps sorted by sequence, nulls first, with ties broken by array position.
SORTED_STEPS_EXPR = "sort_array(transform(steps, (step, place) -> struct(step.step_sequence, place, step))).step"

# In a workflow, the production step follows the start step and the material issue.
PRODUCTION_SEQUENCE = 3

# An all-zero route id refers to the route's current revision.
_REFERENCES_BASE_ROUTE = f"erp_route_id <=> '{'0' * 16}'"
ROUTE_REF_EXPRS = (
    f"{_REFERENCES_BASE_ROUTE} AS by_base",
    f"if({_REFERENCES_BASE_ROUTE}, erp_route_base_id, erp_route_id) AS route_id",
)
ROUTE_REF_COLUMNS = ["by_base", "route_id"]
# Unpivots a route revision into its two references: its own id and its base id, which matches every revision.
STACK_ROUTE_REFS_EXPR = (
    "stack(2, false, erp_route_id, true, erp_route_base_id) AS (by_base, route_id)"
)


def prune_to_workflows(
    master: MasterData, df: DataFrame, name_col: str = "workflow_name"
) -> MasterData:
    """Prune with `MasterData.near` to the workflows named in `name_col`, or to all workflows of the materials in it."""
    return master.near(df, stem=extract_name_prefix(name_col))


def prune_routes(
    master: MasterData, route_refs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return two views of `erp_route`, pruned to the revision ids and to the base ids in `ROUTE_REF_COLUMNS`."""
    return (
        master.near(route_refs.filter("NOT by_base"), erp_route_id="route_id").table(
            "erp_route"
        ),
        master.near(route_refs.filter("by_base"), erp_route_base_id="route_id").table(
            "erp_route"
        ),
    )


def stored_revisions(master: MasterData, names: DataFrame | None = None) -> DataFrame:
    """Return all workflow revisions, optionally filtered to the workflows in `names.workflow_name`."""
    if names is None:
        return master.table("workflow_revision")
    revisions = prune_to_workflows(master, names).table("workflow_revision")
    return revisions.join(
        names.select("workflow_name").distinct(), "workflow_name", "left_semi"
    )


def current_workflow_names(master: MasterData) -> DataFrame:
    return (
        stored_revisions(master).filter(IS_CURRENT).select("workflow_name").distinct()
    )


def current_workflows(master: MasterData, names: DataFrame | None = None) -> DataFrame:
    """Return each workflow's current revision without its steps, breaking ties by highest id."""
    columns = (
        "workflow_id",
        "revision",
        "description",
        "erp_route_id",
        "erp_route_base_id",
    )
    latest_exprs = (f"max_by({name}, workflow_id) AS {name}" for name in columns)
    return aggregate(
        stored_revisions(master, names).filter(IS_CURRENT),
        ["workflow_name"],
        *latest_exprs,
    )


def with_step_lists(
    workflows: DataFrame, master: MasterData, name_col: str = "workflow_name"
) -> DataFrame:
    """Add the `steps` of each current `workflow_id`; `name_col` is the column holding the workflow name.

    Steps make up most of a revision's size, so they are joined last. If `workflows` is a small staged table,
    Spark filters the steps during the scan.
    """
    revisions = stored_revisions(prune_to_workflows(master, workflows, name_col))
    return workflows.join(
        revisions.filter(IS_CURRENT).select("workflow_id", "steps"), "workflow_id"
    )


def with_routes(workflows: DataFrame, master: MasterData) -> DataFrame:
    """Add the name, revision and status of each workflow's ERP route, or nulls if the route is not found."""
    with_refs = workflows.selectExpr("*", *ROUTE_REF_EXPRS)
    routes_by_id, routes_by_base = (
        routes.withColumnsRenamed(
            {"revision": "route_revision", "status": "route_status"}
        )
        for routes in prune_routes(master, with_refs)
    )
    route_cols = ["route_name", "route_revision", "route_status"]
    current_routes = last_per_group(
        routes_by_base.filter("erp_route_id = rev_of_rcd_id"),
        ["erp_route_base_id"],
        ["erp_route_id"],
        *route_cols,
    )
    route_lookup = routes_by_id.selectExpr(
        "false AS by_base", "erp_route_id AS route_id", *route_cols
    ).unionByName(
        current_routes.selectExpr(
            "true AS by_base", "erp_route_base_id AS route_id", *route_cols
        )
    )
    return null_safe_join(with_refs, route_lookup, ROUTE_REF_COLUMNS).drop(
        *ROUTE_REF_COLUMNS
    )


def explode_ordered_steps(workflows: DataFrame) -> DataFrame:
    """Explode to one row per step with `step_position` and `next_step`. An empty workflow yields one row of nulls.

    A workflow's steps are already in a single array, so sorting them needs no shuffle.
    """
    ordered = workflows.selectExpr("* EXCEPT (steps)", f"{SORTED_STEPS_EXPR} AS steps")
    exploded = ordered.selectExpr(
        "* EXCEPT (steps)",
        "steps.step_name AS names",
        "posexplode_outer(steps) AS (index, step)",
    )
    return exploded.selectExpr(
        "* EXCEPT (names, index, step)",
        "coalesce(index, 0) + 1 AS step_position",
        "step.*",
        "get(names, index + 1) AS next_step",
    )


def workflow_steps(master: MasterData, names: DataFrame | None = None) -> DataFrame:
    """Return the steps of each current workflow with its material and ERP route, optionally filtered to `names`."""
    steps = explode_ordered_steps(
        with_step_lists(with_routes(current_workflows(master, names), master), master)
    )
    return steps.selectExpr(
        "workflow_name",
        "step_position",
        WORKFLOW_MATERIAL,
        "revision",
        "description",
        "step_sequence",
        "step_name",
        "next_step",
        "route_step",
        "x_location",
        "y_location",
        "route_name",
        "route_revision",
        "route_status",
    )


def find_duplicate_sequences(steps: DataFrame) -> DataFrame:
    """Find steps with a duplicate sequence number; `kept` flags the one used in comparisons.

    A window partition holds at most one workflow's steps, which came from a single row.
    """
    sequence_window = "OVER (PARTITION BY workflow_name, step_sequence)"
    return steps.selectExpr(
        "workflow_name",
        "step_position",
        "step_sequence",
        "step_name",
        f"count(*) {sequence_window} AS sharing",
        f"step_position = min(step_position) {sequence_window} AS kept",
    ).filter("sharing > 1")


def orders_by_workflow(master: MasterData, names: DataFrame) -> DataFrame:
    """Return the manufacturing orders on any stored revision of the workflows in `names.workflow_name`."""
    revisions = stored_revisions(master, names).selectExpr(
        "workflow_id",
        "workflow_name",
        "revision",
        "workflow_id <=> rev_of_rcd_id AS is_current",
    )
    orders = (
        master.near(revisions, workflow_id="workflow_id")
        .table("mfg_order")
        .join(revisions, "workflow_id")
    )
    return orders.select("mfg_order_id", "mfg_order_name", *revisions.columns)


def find_spec_mismatches(
    master: MasterData, sequence: int = PRODUCTION_SEQUENCE
) -> DataFrame:
    """Find tool plan details whose spec differs from the production step of a workflow on their route.

    All stored route and workflow revisions are checked, since orders may still run on old ones.
    """
    step_names = f"filter(steps, step -> step.step_sequence = {sequence:d}).step_name"
    steps = master.table("workflow_revision").selectExpr(
        "workflow_id",
        "workflow_name",
        *ROUTE_REF_EXPRS,
        f"explode(array_distinct({step_names})) AS step_name",
    )
    route_names = master.table("erp_route").selectExpr(
        STACK_ROUTE_REFS_EXPR, "route_name"
    )
    route_steps = null_safe_join(
        steps.filter("step_name IS NOT NULL"),
        route_names.distinct(),
        ROUTE_REF_COLUMNS,
        "inner",
    )
    details = live_matrices(master).filter(f"{IS_DETAIL} AND spec IS NOT NULL")
    # Join steps to their route's few distinct specs first, so only mismatches are joined to the details.
    mismatches = (
        route_steps.drop(*ROUTE_REF_COLUMNS)
        .join(details.select("route_name", "spec").distinct(), "route_name")
        .filter(
            f"spec <> step_name AND lower({trimmed('spec')}) <> lower({trimmed('step_name')})"
        )
    )
    detail_cols = [
        "matrix_id",
        "detail_id",
        "matrix_name",
        "resource",
        "tool_plan",
        "spec",
        "priority",
        "route_name",
    ]
    return null_safe_join(
        details.select(*detail_cols), mismatches, ["route_name", "spec"], "inner"
    ).distinct()
