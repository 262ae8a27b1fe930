"""Queries that plan, run and apply the changes in the request sheet.

The individual change sets are written together by the `build_change_sets` and `run_change_requests` jobs.
"""

from pyspark.sql import DataFrame, SparkSession

from routeworks.operators.changes import (
    components,
    donors,
    history,
    layouts,
    review,
    routings,
    targets,
    versions,
)
from routeworks.operators.changes.steps import Selection
from routeworks.operators.requests import validate_requests
from routeworks.plans import changes
from routeworks.plans.changes import ChangePlan
from routeworks.queries.inputs import (
    load_inputs,
    load_run_log,
    load_master_data,
    load_request_sheet,
    write_report_and_read_table,
)
from routeworks.rules import ADD, DELETE
from routeworks.sources.schemas import RESULT_CELLS
from routeworks.sources.scratch import materialize, new_scratch_path
from routeworks.sources.sheets import SHEET_TABLE


def match_routings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each valid request to an existing routing, or report why the match is unresolved."""
    plan = _plan(spark, data_dir)
    return targets.match_routings(plan.valid, plan.catalog).selectExpr(
        "row_id",
        "match_count",
        "active_count",
        "best.routing_key AS best_key",
        "best.flagged AS best_flagged",
        "match_problem AS problem",
    )


def assign_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operation layout, routing description and any missing inputs for each Add request."""
    validated = materialize(validate_requests(load_request_sheet(spark, data_dir)))
    add_requests = layouts.assign_layouts(
        validated.filter(f"error IS NULL AND action = '{ADD}'")
    )
    return add_requests.selectExpr(
        "row_id", "layout", "description", "layout_problem AS problem"
    )


def select_copy_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the source routing to copy for each Add request, or report why none qualifies."""
    plan = _plan(spark, data_dir, ADD)
    requests_with_source = targets.with_copy_source(
        plan.valid, targets.resolve_copy_sources(plan.valid, plan.catalog)
    )
    return requests_with_source.selectExpr(
        "row_id",
        "source.routing_key AS source_key",
        "fits",
        "source_problem AS problem",
    )


def routing_creations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new routing header or skip reason for each Add request."""
    return routings.plan_routing_creations(_plan(spark, data_dir, ADD).components).drop(
        "material"
    )


def plan_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warnings about planned routings and versions for review before the run."""
    return review.build_plan_warnings(_plan(spark, data_dir, ADD).components)


def operation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the operation values to set for each planned routing."""
    plan = _plan(spark, data_dir, ADD)
    return routings.plan_operation_changes(plan.routings, plan.master)


def setup_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the copied operations that need a default setup time."""
    plan = _plan(spark, data_dir, ADD)
    return routings.plan_setup_defaults(plan.routings, plan.master)


def routing_inactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routing header update or skip reason for each Delete request."""
    return routings.plan_routing_inactivations(_plan(spark, data_dir, DELETE).targets)


def component_alt_boms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target routing and alternative BOMs for each request's component allocation."""
    return components.component_alt_boms(_plan(spark, data_dir).components)


def component_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target operation for each unassigned component, per request."""
    plan = _plan(spark, data_dir)
    return components.plan_component_allocations(plan.components, plan.master).drop(
        "reason"
    )


def component_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the components allocated to packing and to production, per request and alternative BOM."""
    plan = _plan(spark, data_dir)
    decisions = materialize(
        plan.components.select("row_id", "material", "target_sorting", "component_boms")
    )
    return components.summarize_allocations(
        decisions, components.plan_component_allocations(decisions, plan.master)
    )


def missing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alternative BOMs that lack a production version for each Add request."""
    return versions.find_missing_versions(_plan(spark, data_dir, ADD).decisions)


def version_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production versions to insert, with their descriptions and version numbers."""
    _, inserts = changes.plan_version_changes(*load_inputs(spark, data_dir))
    return inserts


def version_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production versions to remove for each Delete request."""
    plan = _plan(spark, data_dir, DELETE)
    return versions.plan_version_deletes(plan.targets, plan.master)


def request_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Add requests that conflict with other requests in the same sheet."""
    return review.find_request_conflicts(
        materialize(_plan(spark, data_dir).routings.select(*routings.OUTCOME_COLUMNS))
    )


def plan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dry-run plan: one row per request with its steps, source, target, skips and warnings."""
    plan = _plan(spark, data_dir)
    return review.build_plan_table(plan.decisions, plan.invalid).drop(
        "dept", "resource", "tool", "existing_versions"
    )


def change_capacities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write operations with the requested capacities and return each Add request's outcome for both base quantities."""
    output = new_scratch_path(spark, "capacities")
    return write_report_and_read_table(
        changes.change_capacities(*load_inputs(spark, data_dir), output),
        output,
        "outcomes",
    )


def change_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change sets that reassign materials to other machines and return each reassignment's outcome."""
    report = changes.change_resources(*load_inputs(spark, data_dir))
    return write_report_and_read_table(
        report, new_scratch_path(spark, "resources"), "outcomes"
    )


def suggest_donor_routings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the three most similar routings from other materials for each Add request without a copy source."""
    plan = _plan(spark, data_dir, ADD)
    return donors.suggest_donors(plan.routings, plan.master.whole)


def apply_routing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the planned creations and inactivations into a stored routing catalog and return it."""
    return changes.store_routing_changes(
        *load_inputs(spark, data_dir), new_scratch_path(spark, "routings")
    )


def apply_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the planned deletes and inserts into a stored production version table and return it."""
    return changes.store_version_changes(
        *load_inputs(spark, data_dir), new_scratch_path(spark, "versions")
    )


def _plan(spark: SparkSession, data_dir: str, action: str | None = None) -> ChangePlan:
    return ChangePlan(*load_inputs(spark, data_dir), Selection(action=action))
