"""Queries over the ERP's routings, BOMs and versions."""

from pyspark.sql import DataFrame, SparkSession

from routeworks.functions.text import join_array
from routeworks.operators.erp import boms, materials, routings, versions, work_centers
from routeworks.operators.erp.routings import ROUTING_NAME
from routeworks.queries.inputs import load_master_data
from routeworks.sources.master import MasterData


def materials_at_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materials linked to a routing at the plant."""
    return materials.materials_at_plant(load_master_data(spark, data_dir))


def material_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's plant status and deletion flag."""
    return materials.material_status(load_master_data(spark, data_dir)).distinct()


def routing_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the work centers used by each task list, including lists flagged for deletion."""
    resources = routings.routing_resources(load_master_data(spark, data_dir))
    return resources.select(
        *ROUTING_NAME, "plnty", "description", "flagged", "work_center"
    )


def production_work_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each production operation's machine and unit conversion, excluding routings flagged for deletion."""
    production_operations = routings.production_work_centers(
        load_master_data(spark, data_dir)
    )
    return production_operations.select(
        *ROUTING_NAME, "plnkn", "description", "work_center", "umrez", "umren"
    )


def group_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable material's numeric routing group counters, which are used in its workflow names."""
    return routings.group_counters(load_master_data(spark, data_dir))


def routings_at_operation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the work center of each routing's production operation."""
    return routings.routings_at_operation(load_master_data(spark, data_dir))


def plant_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all operations of routings that are not flagged for deletion."""
    return routings.plant_operations(load_master_data(spark, data_dir))


def routing_delete_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deletion flags of each routing and its production operation, with the material status."""
    return routings.routing_delete_flags(load_master_data(spark, data_dir))


def routing_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per routing with its ordered operations."""
    return routings.catalog_listing(load_master_data(spark, data_dir)).select(
        *ROUTING_NAME,
        "description",
        "status",
        "flagged",
        "trial",
        "operation_count",
        "operations",
        "group_size",
    )


def routing_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog with one row per operation, preserving one row for each routing without operations."""
    return routings.routing_operations(load_master_data(spark, data_dir)).select(
        *ROUTING_NAME,
        "description",
        "status",
        "flagged",
        "plnkn",
        "number",
        "steus",
        "work_center",
        "bmsch",
    )


def routing_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production, sorting and final operations of each routing."""
    return routings.routing_catalog(load_master_data(spark, data_dir)).select(
        *ROUTING_NAME,
        "production_center",
        "production_qty",
        "sorting_operation",
        "sorting_center",
        "final_operation",
        "final_qty",
    )


def operation_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantities, standard values and factors of the audited operations."""
    return routings.operation_values(load_master_data(spark, data_dir))


def efficiency_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return efficiency and utilization per work center. The sheet is maintained manually, so it is validated."""
    return work_centers.efficiency_factors(MasterData.from_folder(spark, data_dir))


def active_alt_boms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each material's active alternative BOM numbers, which may not be consecutive."""
    return boms.alt_bom_lists(load_master_data(spark, data_dir)).selectExpr(
        "material",
        f"{join_array('active_boms')} AS alt_boms",
        "bigint(size(active_boms)) AS bom_count",
        "active_boms[0] AS first_bom",
    )


def versions_by_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active production versions with the routing and alternative BOM they reference."""
    return versions.versions_by_routing(load_master_data(spark, data_dir)).drop(
        "routing_key"
    )


def version_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the machines and tools used by each production version."""
    return versions.version_attributes(load_master_data(spark, data_dir)).selectExpr(
        "material",
        "verid",
        "version_text",
        "plnty",
        "plnnr AS routing_group",
        "group_counter",
        f"{join_array('sort_array(resources)')} AS resources",
        f"{join_array('sort_array(tools)')} AS tools",
    )
