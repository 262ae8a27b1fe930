"""Denormalize the raw ERP and MES replica tables into the master tables that the jobs read.

Lookup tables that only add flags or names are joined once here instead of in every job.
Soft-deleted rows are kept with their flags because the jobs filter them differently. Join keys are
compared without normalization, and null keys never match.

Every raw table grows with the replica, so none is broadcast; see `_with_merge_hint`.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, expr

from routeworks.functions.relational import (
    aggregate,
    last_per_group,
    null_safe_join,
    union_all,
)
from routeworks.functions.text import cleaned
from routeworks.operators.erp.routings import ROUTING_ID
from routeworks.sources.master import conform_to_schema
from routeworks.sources.replicas import RAW_COLUMNS, ReplicaReader

_NODE_KEY = ["plnnr", "plnkn"]
_OPERATION_KEY = ["plnty", *_NODE_KEY]
_TOOL_KEY = ["objty", "objid"]
_BOM_KEY = ["stlnr", "stlal"]

# Lookup tables that resolve a tool plan detail's ids to names: table -> (join key, name column).
_DETAIL_NAME_LOOKUPS = {
    "raw_tool_plan": ("tool_plan_id", "tool_plan"),
    "raw_spec": ("spec_id", "spec"),
    "raw_resource": ("resource_id", "resource"),
    "raw_erp_route_base": ("erp_route_base_id", "route_name"),
}


def routing_header(raw: ReplicaReader) -> DataFrame:
    """Join each material-to-routing link to its routing header."""
    links = raw("raw_material_routing").withColumnRenamed("loekz", "link_loekz")
    return _join_with_delete_flag(links, raw("raw_routing_header"), ROUTING_ID)


def routing_operation(raw: ReplicaReader) -> DataFrame:
    """Join each sequence entry to its operation and add an array of its known tools, sorted by item."""
    operations = _join_with_delete_flag(
        raw("raw_routing_sequence"), raw("raw_routing_operation"), _OPERATION_KEY
    )
    return _with_sorted_array(
        operations, "tools", _known_tools(raw), _NODE_KEY, "item", "matnr, loekz"
    )


def material_bom(raw: ReplicaReader) -> DataFrame:
    """Join each material-to-BOM link to its BOM header and add an array of components, sorted by item."""
    boms = _join_with_delete_flag(
        raw("raw_material_bom"), raw("raw_bom_header"), _BOM_KEY
    )
    return _with_sorted_array(
        boms,
        "components",
        raw("raw_bom_component"),
        _BOM_KEY,
        "item",
        "item, idnrk, description, vornr",
    )


def tool_plan_matrix(raw: ReplicaReader) -> DataFrame:
    """Join each matrix to its CDC detail records, resolving ids to names from non-deleted lookup rows."""
    details = raw("raw_tpm_detail")
    for table, (join_key, name_col) in _DETAIL_NAME_LOOKUPS.items():
        details = details.join(
            _with_merge_hint(
                raw(table).filter("hvr_is_deleted = 0").select(join_key, name_col)
            ),
            join_key,
            "left",
        )
    headers = raw("raw_tpm_header").withColumnRenamed(
        "hvr_is_deleted", "matrix_is_deleted"
    )
    # Spark can split a large matrix's skewed partition in an inner join, but not on the nullable side of an outer join.
    empty_matrices = _not_among(headers, raw("raw_tpm_detail").select("matrix_id"))
    return union_all(
        details.join(_with_merge_hint(headers), "matrix_id"), empty_matrices
    )


def workflow_revision(raw: ReplicaReader) -> DataFrame:
    """Return each revision of a known workflow with its name and an array of steps, sorted by sequence."""
    revisions = raw("raw_workflow").join(
        _with_merge_hint(raw("raw_workflow_base")), "workflow_base_id"
    )
    steps = raw("raw_workflow_step").join(
        _with_merge_hint(raw("raw_route_step")), "route_step_id", "left"
    )
    fields = (
        "step_sequence, step_name, route_step, x_location, y_location, is_last_step"
    )
    return _with_sorted_array(
        revisions, "steps", steps, ["workflow_id"], "step_sequence, step_id", fields
    )


def erp_route(raw: ReplicaReader) -> DataFrame:
    """Return each revision of a known route with its name, including deleted routes."""
    return raw("raw_erp_route").join(
        _with_merge_hint(raw("raw_erp_route_base")), "erp_route_base_id"
    )


BUILDERS = {
    builder.__name__: builder
    for builder in (
        routing_header,
        routing_operation,
        material_bom,
        tool_plan_matrix,
        workflow_revision,
        erp_route,
    )
}


def build_master_table(raw: ReplicaReader, name: str) -> DataFrame:
    """Build the named master table and conform it to its declared schema."""
    return conform_to_schema(BUILDERS[name](raw), name)


def work_center(centers: DataFrame, factors: DataFrame) -> DataFrame:
    """Join each ERP work center to its last row in the efficiency sheet."""
    keyed_factors = factors.selectExpr("*", f"{cleaned('work_center')} AS name")
    latest_factors = last_per_group(
        keyed_factors, ["name"], ["factor_row"], "efficiency", "utilization"
    )
    return null_safe_join(
        centers.selectExpr("*", f"{cleaned('arbpl')} AS name"), latest_factors, ["name"]
    )


def find_unused_rows(
    raw: ReplicaReader, read_master: Callable[[str], DataFrame]
) -> dict[str, DataFrame]:
    """Return, per raw table, the rows that contributed to no row or array of the stored master tables.

    These are orphans, their child rows, and lookup rows that are deleted or unreferenced.
    """
    routings = read_master("routing_header").select(*ROUTING_ID)
    operations = read_master("routing_operation").select(*_OPERATION_KEY)
    boms = read_master("material_bom").select(*_BOM_KEY)
    routes = read_master("erp_route").select("erp_route_base_id")
    matrices = raw("raw_tpm_header").select("matrix_id")
    workflows = read_master("workflow_revision").select("workflow_id")
    tools = _semi_join(_known_tools(raw), operations.select(*_NODE_KEY))
    details = _semi_join(raw("raw_tpm_detail"), matrices)
    lookup_keys = {
        table: details.selectExpr(key, "0 AS hvr_is_deleted")
        for table, (key, _) in _DETAIL_NAME_LOOKUPS.items()
    }
    used_keys = {
        "raw_material_routing": [routings],
        "raw_routing_header": [routings],
        "raw_routing_sequence": [operations],
        "raw_routing_operation": [operations],
        "raw_operation_tool": [tools.select(*_NODE_KEY, *_TOOL_KEY)],
        "raw_tool_material": [tools.select(*_TOOL_KEY)],
        "raw_material_bom": [boms],
        "raw_bom_header": [boms],
        "raw_bom_component": [boms],
        "raw_tpm_detail": [matrices],
        "raw_tool_plan": [lookup_keys["raw_tool_plan"]],
        "raw_spec": [lookup_keys["raw_spec"]],
        "raw_resource": [lookup_keys["raw_resource"]],
        "raw_erp_route_base": [lookup_keys["raw_erp_route_base"], routes],
        "raw_erp_route": [routes],
        "raw_workflow_base": [raw("raw_workflow").select("workflow_base_id")],
        "raw_workflow": [raw("raw_workflow_base").select("workflow_base_id")],
        "raw_workflow_step": [workflows],
        "raw_route_step": [
            _semi_join(raw("raw_workflow_step"), workflows).select("route_step_id")
        ],
    }
    unused_by_table = {
        name: reduce(_not_among, keys, raw(name)) for name, keys in used_keys.items()
    }
    # Matrix headers are always loaded, even without details.
    return unused_by_table | {"raw_tpm_header": raw("raw_tpm_header").limit(0)}


def reconcile_row_counts(
    raw_counts: DataFrame,
    stored_tables: dict[str, DataFrame],
    unused_by_table: dict[str, DataFrame],
) -> DataFrame:
    """Count the total, distinct and unused distinct rows of each raw and stored table, including empty tables.

    `raw_counts` holds the distinct raw rows with their `source_table` and occurrence count (`copies`).
    """
    partial_counts = union_all(
        raw_counts.sparkSession.sql(
            f"SELECT explode(array{(*RAW_COLUMNS, *stored_tables)}) AS table_name"
        ),
        raw_counts.selectExpr("source_table AS table_name", "copies"),
        *(
            rows.selectExpr(f"'{name}' AS table_name", "1L AS copies")
            for name, rows in stored_tables.items()
        ),
        *(
            rows.selectExpr(f"'{name}' AS table_name", "true AS unused")
            for name, rows in unused_by_table.items()
        ),
    )
    count_exprs = (
        "coalesce(sum(copies), 0) AS row_count",
        "count(copies) AS distinct_rows",
        "count(unused) AS unused_rows",
    )
    return aggregate(partial_counts, ["table_name"], *count_exprs)


def _with_merge_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, regardless of Spark's size estimate for either side.

    Ids and names take many times more space in a hash table than in Parquet, and a landing runs dozens of joins
    concurrently. Broadcasting every table that looks small would hold them all in driver memory.
    """
    return df.hint("merge")


def _known_tools(raw: ReplicaReader) -> DataFrame:
    return raw("raw_operation_tool").join(
        _with_merge_hint(raw("raw_tool_material")), _TOOL_KEY
    )


def _join_with_delete_flag(
    rows: DataFrame, details: DataFrame, on: list[str]
) -> DataFrame:
    """Inner join, flagging each result row as soft-deleted unless both sides are live."""
    joined = rows.join(
        _with_merge_hint(
            details.withColumnRenamed("dw_soft_delete_flag", "detail_flag")
        ),
        on,
    )
    return joined.withColumn(
        "dw_soft_delete_flag",
        expr("if(dw_soft_delete_flag = 0 AND detail_flag = 0, 0, 1)"),
    )


def _with_sorted_array(
    rows: DataFrame,
    output_col: str,
    children: DataFrame,
    on: list[str],
    order_by: str,
    fields: str,
) -> DataFrame:
    """Add an array of the `fields` of each row's children, sorted by `order_by` with nulls first; empty if none."""
    array_expr = f"sort_array(collect_list(struct(struct({order_by}) AS rank, struct({fields}) AS entry))).entry AS {output_col}"
    arrays = aggregate(children.dropna(subset=on), on, array_expr)
    return null_safe_join(rows, _with_merge_hint(arrays), on).withColumn(
        output_col, coalesce(output_col, array())
    )


def _semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return null_safe_join(
        rows, _with_merge_hint(keys.dropna().distinct()), keys.columns, "left_semi"
    )


def _not_among(rows: DataFrame, keys: DataFrame) -> DataFrame:
    return null_safe_join(
        rows, _with_merge_hint(keys.dropna().distinct()), keys.columns, "left_anti"
    )
