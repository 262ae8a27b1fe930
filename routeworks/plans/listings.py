"""Jobs that list or analyse the master data of a whole plant."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from routeworks.operators.erp import routings, work_centers
from routeworks.operators.insights import (
    consistency,
    machines,
    networks,
    quantities,
    rate_history,
)
from routeworks.operators.mes import tool_plans, workflow_requests, workflows
from routeworks.plans.reports import SUMMARY, count_by
from routeworks.rules import PRODUCTION_OPERATION
from routeworks.sources.master import MasterData
from routeworks.sources.scratch import materialize
from routeworks.sources.sinks import Report


def routings_at_operation(
    master: MasterData, operation: str = PRODUCTION_OPERATION
) -> Report:
    """List the work center that each routing uses at the given operation."""
    return {"listing": routings.routings_at_operation(master, operation)}


def plant_operations(master: MasterData) -> Report:
    """List all operations of the routings that are not flagged for deletion."""
    return {"listing": routings.plant_operations(master)}


def routing_delete_flags(master: MasterData) -> Report:
    """List the deletion flags of each routing and its production operation."""
    return {"listing": routings.routing_delete_flags(master)}


def routing_catalog(master: MasterData) -> Report:
    """Build one row per routing with its ordered operations and their roles."""
    return {"catalog": routings.catalog_listing(master)}


def operation_values(master: MasterData) -> Report:
    """List the quantities, standard values and factors of the operations covered by the audit."""
    return {"listing": routings.operation_values(master)}


def efficiency_factors(master: MasterData, factors: DataFrame | None = None) -> Report:
    """Reduce the efficiency sheet to one efficiency and utilization per work center."""
    return {"factors": work_centers.efficiency_factors(master, factors)}


def orders_by_workflow(sheet: DataFrame, master: MasterData) -> Report:
    """List the manufacturing orders that use the workflows a sheet would revise."""
    return {
        "listing": workflows.orders_by_workflow(
            master, workflow_requests.requested_workflows(sheet)
        )
    }


def workflow_steps(master: MasterData) -> Report:
    """List the steps of every current workflow in order and report duplicate sequence numbers."""
    steps = materialize(workflows.workflow_steps(master))
    return {
        "listing": steps.orderBy("workflow_name", "step_position"),
        "duplicate_sequences": workflows.find_duplicate_sequences(steps),
    }


def tool_plan_listing(master: MasterData) -> Report:
    """List all non-deleted tool plan details, including superseded ones."""
    return {
        "listing": _sort_by_name_and_priority(
            tool_plans.with_matrix_texts(tool_plans.tool_plan_listing(master), master)
        )
    }


def tool_plan_current(master: MasterData) -> Report:
    """List the current details of every tool plan matrix."""
    return {
        "listing": _sort_by_name_and_priority(
            tool_plans.with_matrix_texts(tool_plans.tool_plan_current(master), master)
        )
    }


def spec_misalignment(
    master: MasterData, sequence: int = workflows.PRODUCTION_SEQUENCE
) -> Report:
    """Find tool plan details whose spec does not match the production step of their route's workflow."""
    return {
        "findings": _sort_by_name_and_priority(
            workflows.find_spec_mismatches(master, sequence)
        )
    }


def version_coverage(master: MasterData) -> Report:
    """Show which released routings and active alternative BOMs still need a production version."""
    coverage = materialize(consistency.version_coverage(master))
    return {
        "coverage": coverage,
        "to_do": coverage.filter("coverage = 'Missing'").drop("versions", "coverage"),
        SUMMARY: count_by(coverage, "coverage"),
    }


def orphan_versions(master: MasterData) -> Report:
    """Find production versions that reference missing or inactive routings or alternative BOMs."""
    return _build_report_with_counts(
        "findings", consistency.find_orphan_versions(master), "routing_state"
    )


def erp_mes_reconciliation(master: MasterData) -> Report:
    """Reconcile ERP routings with MES workflows and tool plans."""
    return _build_report_with_counts(
        "reconciliation", consistency.reconcile_erp_mes(master), "verdict"
    )


def cycle_time_drift(master: MasterData) -> Report:
    """Compare each MES rate with the range that its ERP routing allows."""
    return _build_report_with_counts(
        "drift", consistency.cycle_time_drift(master), "verdict"
    )


def standard_value_exceptions(master: MasterData) -> Report:
    """Count the production operations that deviate from the standard values, with totals."""
    return {"profile": quantities.count_standard_value_exceptions(master)}


def base_quantity_outliers(
    master: MasterData, factor: float = quantities.OUTLIER_FACTOR
) -> Report:
    """Find base quantity outliers relative to each work center's median, and report its capacity percentiles."""
    return {
        "findings": quantities.find_base_quantity_outliers(master, factor),
        "usual_ranges": quantities.approx_capacity_percentiles(master),
    }


def work_center_dependence(master: MasterData) -> Report:
    """Count the materials that use each work center, and those with no alternative machine."""
    return {
        "dependence": machines.work_center_dependence(master),
        "materials_all_plants": machines.approx_materials_per_work_center(master),
    }


def suggest_resource_names(sheet: DataFrame, master: MasterData) -> Report:
    """Suggest the intended work center for each misspelt resource."""
    return {"suggestions": machines.suggest_resource_names(sheet, master)}


def tool_plan_rate_history(master: MasterData) -> Report:
    """Reconstruct the validity periods of the rates for each machine, tool and route."""
    return {"history": rate_history.tool_plan_rate_history(master)}


def routing_copy_lineage(run_log: DataFrame) -> Report:
    """Trace each copied routing back to its original."""
    return {"lineage": networks.trace_routing_copy_lineage(run_log)}


def discontinued_component_impact(master: MasterData) -> Report:
    """Find the materials that contain a discontinued component at any BOM level."""
    return {"impact": networks.discontinued_component_impact(master)}


def tool_families(master: MasterData) -> Report:
    """Group materials that are connected by shared production tools."""
    return {"families": networks.find_tool_families(master)}


def _sort_by_name_and_priority(details: DataFrame) -> DataFrame:
    """Sort by matrix name and priority. The id tiebreaker also lets Spark split a large matrix across partitions."""
    return details.orderBy("matrix_name", asc_nulls_last("priority"), "detail_id")


def _build_report_with_counts(
    table_name: str, df: DataFrame, status_col: str
) -> Report:
    df = materialize(df)
    return {table_name: df, SUMMARY: count_by(df, status_col)}
