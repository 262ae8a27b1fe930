"""Queries that check the request sheet against the master data."""

from pyspark.sql import DataFrame, SparkSession

from routeworks.operators.checks import materials, operations, routings, summary
from routeworks.queries.inputs import load_inputs

_MATCH = ("match_method", "routing_group", "group_counter")
_CAPACITY_VERDICTS = ("check_0020", "check_sorting", "check_final")
_CAVITY_AUDIT = ("header_qty", "operation_qty", "check_header")
_FACTOR_AUDIT = ("rtg_efficiency", "rtg_utilization", "eff_check", "util_check")


def check_routing_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request's routing as existing, inactive, safe to add, or missing its material at the plant."""
    return routings.check_routing_condition(*load_inputs(spark, data_dir)).drop(
        "material"
    )


def check_alt_bom_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active alternative BOMs for each request's material."""
    return materials.check_alt_bom_count(*load_inputs(spark, data_dir))


def preflight_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the routing condition and alternative BOM count checks together."""
    return routings.run_preflight_checks(*load_inputs(spark, data_dir))


def check_delete_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routings matching each request's material and resource, with their deletion flags."""
    return routings.check_delete_status(*load_inputs(spark, data_dir))


def find_work_centers_by_tool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machines and cavity counts for each request's material and tool, as lists."""
    return routings.list_machines(routings.find_machines(*load_inputs(spark, data_dir)))


def work_centers_expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machines and cavity counts for each request's material and tool, one per row."""
    return routings.expand_machines(
        routings.find_machines(*load_inputs(spark, data_dir))
    )


def check_tool_plan_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether tool plan details exist in the MES for each request's material."""
    return materials.check_tool_plan_exists(*load_inputs(spark, data_dir))


def check_version_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the production versions for each request's material."""
    return materials.check_version_count(*load_inputs(spark, data_dir))


def check_operation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all check results from the operation audit."""
    return _audit(
        spark,
        data_dir,
        *_MATCH,
        *_CAPACITY_VERDICTS,
        "std_value_check",
        *_CAVITY_AUDIT,
        *_FACTOR_AUDIT
    )


def audit_routing_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routing that the audit matches to each request."""
    return _audit(spark, data_dir, *_MATCH, "description")


def audit_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare requested capacities with the base quantities of the production, sorting and final operations."""
    return _audit(
        spark, data_dir, "qty_0020", "qty_sorting", "qty_final", *_CAPACITY_VERDICTS
    )


def audit_standard_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the production operation's setup, machine and labor times are each one hour."""
    return _audit(spark, data_dir, "setup", "machine", "labor", "std_value_check")


def audit_header_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the requested cavity count with the production operation's unit conversion."""
    return _audit(spark, data_dir, *_CAVITY_AUDIT)


def audit_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the requested efficiency and utilization with the production operation's values."""
    return _audit(spark, data_dir, *_FACTOR_AUDIT)


def check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by check and result."""
    return summary.check_summary(*load_inputs(spark, data_dir))


def _audit(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return operations.audit_operations(*load_inputs(spark, data_dir)).select(
        "row_id", *columns
    )
