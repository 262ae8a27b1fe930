"""Queries that analyse plant-wide master data."""

from pyspark.sql import DataFrame, SparkSession

from routeworks.operators.insights import (
    consistency,
    machines,
    networks,
    quantities,
    rate_history,
)
from routeworks.queries.inputs import load_inputs, load_run_log, load_master_data


def version_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each released routing has a production version for every active alternative BOM."""
    return consistency.version_coverage(load_master_data(spark, data_dir))


def orphan_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find production versions that reference missing or inactive routings, or inactive alternative BOMs."""
    return consistency.find_orphan_versions(load_master_data(spark, data_dir))


def erp_mes_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ERP and MES records by route name."""
    return consistency.reconcile_erp_mes(load_master_data(spark, data_dir))


def cycle_time_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each MES rate with the range allowed by its ERP routing."""
    return consistency.cycle_time_drift(load_master_data(spark, data_dir))


def standard_value_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the production operations that deviate from the standard values, including totals."""
    return quantities.count_standard_value_exceptions(load_master_data(spark, data_dir))


def base_quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find base quantity outliers, using a threshold of 100 times above or below the work center's median."""
    return quantities.find_base_quantity_outliers(load_master_data(spark, data_dir))


def approx_capacity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate base quantity percentiles per work center."""
    return quantities.approx_capacity_percentiles(load_master_data(spark, data_dir))


def work_center_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the materials each machine produces and those with no alternative machine."""
    return machines.work_center_dependence(load_master_data(spark, data_dir))


def approx_materials_per_work_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct material count per work center, with plant and grand totals."""
    return machines.approx_materials_per_work_center(load_master_data(spark, data_dir))


def suggest_resource_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest matching work center for each misspelled resource name."""
    return machines.suggest_resource_names(*load_inputs(spark, data_dir))


def tool_plan_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each rate per machine, tool and route."""
    return rate_history.tool_plan_rate_history(load_master_data(spark, data_dir))


def routing_copy_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each copied routing back to its original source routing."""
    return networks.trace_routing_copy_lineage(load_run_log(spark, data_dir))


def discontinued_component_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find materials that contain a discontinued component at any BOM level."""
    return networks.discontinued_component_impact(load_master_data(spark, data_dir))


def tool_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group materials into families (connected components) linked by shared production tools."""
    return networks.find_tool_families(load_master_data(spark, data_dir))
