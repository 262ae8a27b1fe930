"""Input table schemas and validation of required columns."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# User-entered request columns. They remain strings until a job parses them.
REQUEST_CELLS = (
    "action",
    "dept",
    "material",
    "resource",
    "tool",
    "work_center_text",
    "sorting",
    "sorting_capacity",
    "lubricant",
    "capacity",
    "capacity_pcs",
    "ideal_cycle_time",
    "tool_cavity",
    "efficiency",
    "utilization",
    "priority",
    "alt_bom",
    "assign_components",
    "routing_group",
    "group_counter",
    "copy_from_group",
    "copy_from_gc",
    "remark",
)

# Columns that hold the result of each phase of a run.
RESULT_CELLS = ("result_routing", "result_components", "result_version")

SCHEMAS = {
    "change_requests": "row_id bigint, submitted_at timestamp, "
    + ", ".join(f"{column} string" for column in REQUEST_CELLS),
    "run_log": """
        log_id bigint, logged_at timestamp, row_id bigint, material string, step string,
        status string, message string, routing_group string, group_counter string""",
    "material_plant": "matnr string, werks string, mmsta string, lvorm string, dw_soft_delete_flag int",
    "routing_header": """
        matnr string, werks string, plnty string, plnnr string, plnal string, ktext string,
        statu string, delkz string, loekz string, link_loekz string, dw_soft_delete_flag int""",
    "routing_operation": """
        plnnr string, plnal string, plnty string, plnkn bigint, vornr string, ltxa1 string,
        steus string, arbid bigint, bmsch double, meinh string, umrez double, umren double,
        vgw01 double, vge01 string, lar01 string, vgw02 double, vge02 string, lar02 string,
        vgw03 double, vge03 string, lar03 string, usr04 double, usr05 double,
        tools array<struct<matnr: string, loekz: string>>, loekz string, dw_soft_delete_flag int""",
    "work_center": """
        objid bigint, objty string, arbpl string, description string, dw_soft_delete_flag int,
        factor_row int, efficiency string, utilization string""",
    "material_bom": """
        matnr string, werks string, stlnr string, stlal string, stlan string, stlst string,
        dw_soft_delete_flag int,
        components array<struct<item: int, idnrk: string, description: string, vornr: string>>""",
    "production_version": """
        matnr string, werks string, verid string, text1 string, plnty string, plnnr string,
        alnal string, stlal string, mksp string, dw_soft_delete_flag int""",
    "tool_plan_matrix": """
        matrix_id string, detail_id string, matrix_name string, description string, notes string,
        matrix_is_deleted int, tool_plan string, spec string, resource string,
        ideal_cycle_time double, prod_version string, priority bigint, route_name string,
        hvr_change_time timestamp, hvr_is_deleted int""",
    "workflow_revision": """
        workflow_id string, workflow_name string, rev_of_rcd_id string, revision string,
        description string, erp_route_id string, erp_route_base_id string,
        steps array<struct<step_sequence: int, step_name: string, route_step: string,
                           x_location: int, y_location: int, is_last_step: int>>""",
    "erp_route": """
        erp_route_id string, erp_route_base_id string, route_name string, rev_of_rcd_id string,
        revision string, status int""",
    "mfg_order": "mfg_order_id string, mfg_order_name string, workflow_id string",
}
MASTER_TABLES = tuple(
    name for name in SCHEMAS if name not in ("change_requests", "run_log")
)

# Replica feeds and the raw tables in each. A feed's `source_table` column identifies each row's table.
FEEDS = {
    "feed_erp": {
        "raw_material_routing": """
            matnr string, werks string, plnty string, plnnr string, plnal string, loekz string,
            dw_soft_delete_flag int""",
        "raw_routing_header": """
            plnnr string, plnal string, plnty string, ktext string, statu string, delkz string, loekz string,
            dw_soft_delete_flag int""",
        "raw_routing_sequence": """
            plnnr string, plnal string, plnty string, plnkn bigint, loekz string, dw_soft_delete_flag int""",
        "raw_routing_operation": """
            plnnr string, plnty string, plnkn bigint, vornr string, ltxa1 string, steus string, arbid bigint,
            bmsch double, meinh string, umrez double, umren double, vgw01 double, vge01 string, lar01 string,
            vgw02 double, vge02 string, lar02 string, vgw03 double, vge03 string, lar03 string,
            usr04 double, usr05 double, dw_soft_delete_flag int""",
        "raw_operation_tool": "plnnr string, plnkn bigint, item int, objty string, objid bigint, loekz string",
        "raw_material_bom": """
            matnr string, werks string, stlnr string, stlal string, stlan string, dw_soft_delete_flag int""",
        "raw_bom_header": "stlnr string, stlal string, stlst string, dw_soft_delete_flag int",
        "raw_bom_component": "stlnr string, stlal string, item int, idnrk string, description string, vornr string",
    },
    "feed_names": {
        "raw_tool_material": "objid bigint, objty string, matnr string",
        "raw_tool_plan": "tool_plan_id bigint, tool_plan string, hvr_is_deleted int",
        "raw_spec": "spec_id bigint, spec string, hvr_is_deleted int",
        "raw_resource": "resource_id bigint, resource string, hvr_is_deleted int",
        "raw_erp_route_base": "erp_route_base_id string, route_name string, rev_of_rcd_id string, hvr_is_deleted int",
        "raw_workflow_base": "workflow_base_id bigint, workflow_name string, rev_of_rcd_id string",
        "raw_route_step": "route_step_id bigint, route_step string",
    },
    "feed_mes_headers": {
        "raw_tpm_header": "matrix_id string, matrix_name string, description string, notes string, hvr_is_deleted int",
        "raw_workflow": """
            workflow_id string, workflow_base_id bigint, revision string, description string,
            erp_route_id string, erp_route_base_id string""",
    },
    "feed_mes_details": {
        "raw_tpm_detail": """
            detail_id string, matrix_id string, tool_plan_id bigint, spec_id bigint, resource_id bigint,
            erp_route_base_id string, ideal_cycle_time double, prod_version string, priority bigint,
            hvr_change_time timestamp, hvr_is_deleted int""",
        "raw_erp_route": "erp_route_id string, erp_route_base_id string, revision string, status int",
        "raw_workflow_step": """
            step_id bigint, workflow_id string, step_sequence int, step_name string, route_step_id bigint,
            x_location int, y_location int, is_last_step int""",
    },
}


def column_types(*schemas: str) -> dict[str, str]:
    """Map each column in the given flat DDL schemas to its type."""
    return dict(column.split() for schema in schemas for column in schema.split(","))


SCHEMAS |= {
    feed: ", ".join(
        map(" ".join, column_types("source_table string", *tables.values()).items())
    )
    for feed, tables in FEEDS.items()
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: Iterable[str]):
        self.missing = sorted(missing)
        super().__init__(
            f"{source} is missing required columns: {', '.join(self.missing)}"
        )


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    """Raise `MissingColumnsError` listing all missing columns. As in Spark, column names in `df` are case-insensitive."""
    missing = set(required) - {name.lower() for name in df.columns}
    if missing:
        raise MissingColumnsError(source, missing)
