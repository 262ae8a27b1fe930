"""Routings and their operations.

The views filter on different deletion flags, so each lists its conditions explicitly.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from routeworks.functions.erp import (
    IS_PRODUCTION_OPERATION,
    HAS_DELETION_FLAG,
    IS_ROUTING,
    LINK_NOT_DELETED,
    NOT_SOFT_DELETED,
    NOT_DELETED,
    NO_DELETION_FLAG,
    counter,
    contains_trial_marker,
    routing_key,
)
from routeworks.functions.relational import aggregate, null_safe_join
from routeworks.functions.text import (
    all_of,
    parse_digits,
    is_blank,
    join_array,
    trimmed,
    strip_leading_zeros,
)
from routeworks.operators.erp.materials import (
    lookup_by_material,
    filter_usable_materials,
)
from routeworks.operators.erp.work_centers import work_centers
from routeworks.rules import (
    FINAL_CONTROL_KEY,
    PRODUCTION_OPERATION,
    RELEASED_STATUS,
    SORTING_MARKER,
    TRIAL_CONTROL_KEY,
)
from routeworks.sources.master import MasterData
from routeworks.sources.scratch import stage

# The join key between operations and headers, and the business key of a material's routing.
ROUTING_ID = ["plnty", "plnnr", "plnal"]
ROUTING_NAME = ["material", "routing_group", "group_counter"]

# Sort key that orders a material's routings from newest to oldest.
NEWEST_FIRST = f"struct(-coalesce({parse_digits('group_counter')}, 0) AS age, routing_group, plnal, plnty)"

# Filter for catalog rows that can be used in production.
RELEASED = f"status = '{RELEASED_STATUS}' AND NOT flagged"

# A catalog operation as a struct that sorts by operation number.
_STEP_STRUCT = "struct(number, plnkn, work_center)"

_PRODUCES = f"number = '{PRODUCTION_OPERATION}'"
_FINISHES = f"steus = '{FINAL_CONTROL_KEY}'"


def get_routing_headers(master: MasterData, *conditions: str) -> DataFrame:
    """Return the plant's headers that meet `conditions` and are not soft-deleted, with readable columns added."""
    headers = master.at_plant("routing_header").filter(
        all_of(NOT_SOFT_DELETED, *conditions)
    )
    return headers.drop("loekz", "dw_soft_delete_flag").selectExpr(
        "*",
        "plnnr AS routing_group",
        f"{counter('plnal')} AS group_counter",
        f"{trimmed('ktext')} AS description",
        f"{trimmed('statu')} AS status",
        f"{HAS_DELETION_FLAG} AS flagged",
    )


def routings(master: MasterData, *conditions: str) -> DataFrame:
    """Return one row per material and routing, deduplicating headers to prevent join fan-out."""
    headers = get_routing_headers(master, *conditions)
    return headers.select(
        *ROUTING_NAME, *ROUTING_ID, "description", "status", "flagged"
    ).distinct()


def get_operations_with_work_center(
    master: MasterData, *conditions: str, centers: DataFrame | None = None
) -> DataFrame:
    """Left join operations to work centers. An unknown work center has the name '' and null attributes.

    Pass `work_centers` enriched with extra columns as `centers` to avoid a separate join for those columns.
    """
    operations = master.table("routing_operation").filter(all_of(*conditions))
    joined = operations.join(
        work_centers(master) if centers is None else centers, "arbid", "left"
    )
    return joined.withColumns(
        {
            "center_known": expr("work_center IS NOT NULL"),
            "work_center": expr("coalesce(work_center, '')"),
        }
    )


def tool_name(entry: str) -> str:
    """Build a SQL expression for the normalized tool or lubricant name of a `tools` entry; '' if deleted."""
    name_expr = f"upper({strip_leading_zeros(trimmed(f'{entry}.matnr'))})"
    return f"if({is_blank(f'{entry}.loekz')}, {name_expr}, '')"


def routing_resources(master: MasterData, only: DataFrame | None = None) -> DataFrame:
    """Return the named work centers of each linked task list, including flagged lists and all list types.

    Most operations are preparation or packing steps. Pass the relevant `work_center` names as `only`
    to filter those steps out during the scan.
    """
    centers = work_centers(master, only).filter("work_center <> ''")
    operations = (
        master.table("routing_operation").filter(NOT_DELETED).join(centers, "arbid")
    )
    return routings(master, NOT_DELETED, LINK_NOT_DELETED).join(
        operations.select(*ROUTING_ID, "work_center").distinct(), ROUTING_ID
    )


def routing_delete_flags(master: MasterData) -> DataFrame:
    """Return the deletion flags of each routing and its production operation, for each material status."""
    production_ops = get_operations_with_work_center(
        master, NOT_SOFT_DELETED, IS_PRODUCTION_OPERATION
    ).filter("center_known")
    production_ops = production_ops.selectExpr(
        *ROUTING_ID, "work_center", f"NOT {NOT_DELETED} AS operation_deleted"
    )
    statuses = master.at_plant("material_plant").selectExpr(
        "material", f"{trimmed('mmsta')} AS material_status"
    )
    routing_flags = routings(master, LINK_NOT_DELETED, IS_ROUTING).join(
        production_ops, ROUTING_ID
    )
    return (
        lookup_by_material(routing_flags, statuses.distinct(), "inner")
        .selectExpr(
            *ROUTING_NAME,
            "work_center",
            "flagged AS routing_flagged",
            "operation_deleted",
            "material_status",
        )
        .distinct()
    )


def production_work_centers(master: MasterData) -> DataFrame:
    """Return the work center and unit conversion of each production operation in unflagged routings."""
    production_ops = get_operations_with_work_center(
        master, NOT_SOFT_DELETED, NOT_DELETED, IS_PRODUCTION_OPERATION
    ).filter("work_center <> ''")
    production_ops = production_ops.select(
        *ROUTING_ID, "plnkn", "work_center", "umrez", "umren"
    ).distinct()
    return routings(master, NOT_DELETED, NO_DELETION_FLAG, IS_ROUTING).join(
        production_ops, ROUTING_ID
    )


def group_counters(master: MasterData, materials: DataFrame | None = None) -> DataFrame:
    """Return distinct numeric counters per usable material across all groups, optionally limited to `materials`."""
    headers = filter_usable_materials(
        get_routing_headers(master, NOT_DELETED, LINK_NOT_DELETED, IS_ROUTING), master
    )
    if materials is not None:
        headers = headers.join(materials, "material", "left_semi")
    counters = headers.selectExpr(
        "material", f"try_cast({parse_digits('group_counter')} AS int) AS counter"
    )
    return counters.distinct().filter("counter IS NOT NULL")


def routings_at_operation(
    master: MasterData, operation: str = PRODUCTION_OPERATION
) -> DataFrame:
    """Return the work center that each task list uses at the given operation, without deduplicating."""
    operations = (
        get_operations_with_work_center(master, NOT_DELETED)
        .filter(col("vornr") == operation)
        .filter("center_known")
    )
    joined = get_routing_headers(master, NOT_DELETED).join(operations, ROUTING_ID)
    return joined.selectExpr(
        *ROUTING_NAME, "ktext AS description", "vornr", "work_center"
    )


def plant_operations(master: MasterData) -> DataFrame:
    """Return the operations of all unflagged task lists, without deduplicating."""
    joined = get_routing_headers(master, NOT_DELETED, NO_DELETION_FLAG).join(
        get_operations_with_work_center(master, NOT_DELETED), ROUTING_ID
    )
    return joined.select(
        *ROUTING_NAME,
        "plnty",
        "ktext",
        "statu",
        "vornr",
        "ltxa1",
        "work_center",
        "bmsch",
        "meinh",
    )


def auditable_routings(master: MasterData) -> DataFrame:
    """Return the unflagged routings of materials that are still in use."""
    return filter_usable_materials(
        routings(master, NOT_DELETED, NO_DELETION_FLAG, IS_ROUTING), master
    )


def audited_operations(master: MasterData) -> DataFrame:
    """Return production, sorting, final and trial operations.

    `resource` is '' unless the work center is a machine that is not soft-deleted.
    """
    operations = get_operations_with_work_center(
        master, NOT_SOFT_DELETED, NOT_DELETED, IS_ROUTING
    )
    return operations.selectExpr(
        "*", "if(is_machine AND center_live, work_center, '') AS resource"
    ).filter(
        f"""{IS_PRODUCTION_OPERATION}
            OR steus IN ('{FINAL_CONTROL_KEY}', '{TRIAL_CONTROL_KEY}')
            OR startswith(resource, '{SORTING_MARKER}')"""
    )


def operation_values(master: MasterData) -> DataFrame:
    """Return quantities, standard values and factors for the audited operations of all auditable routings."""
    quantity_cols = ["vornr", "steus", "bmsch", "meinh", "umrez", "umren"]
    standard_value_cols = ["vgw01", "vge01", "vgw02", "vge02", "vgw03", "vge03"]
    value_cols = ["resource", *quantity_cols, *standard_value_cols, "usr04", "usr05"]
    operations = (
        audited_operations(master).select(*ROUTING_ID, "plnkn", *value_cols).distinct()
    )
    joined = auditable_routings(master).join(operations, ROUTING_ID)
    return joined.select(*ROUTING_NAME, "plnkn", "description", *value_cols)


def catalog_routings(master: MasterData) -> DataFrame:
    """Return the routings used for change planning, including flagged routings."""
    headers = routings(master, NOT_DELETED, LINK_NOT_DELETED, IS_ROUTING)
    return headers.selectExpr(
        "*", f"{routing_key('routing_group', 'group_counter')} AS routing_key"
    )


def catalog_operations(
    master: MasterData, centers: DataFrame | None = None
) -> DataFrame:
    """Return the numbered operations for the routing catalog, without deduplicating."""
    operations = get_operations_with_work_center(
        master,
        NOT_SOFT_DELETED,
        NOT_DELETED,
        IS_ROUTING,
        f"NOT {is_blank('vornr')}",
        centers=centers,
    )
    return operations.selectExpr("*", f"{trimmed('vornr')} AS number")


def routing_operations(master: MasterData) -> DataFrame:
    """Return one row per catalog routing and operation.

    A routing without operations has a single row with null operation columns.
    """
    operations = catalog_operations(master).select(
        *ROUTING_ID, "plnkn", "number", "steus", "work_center", "bmsch"
    )
    return catalog_routings(master).join(operations.distinct(), ROUTING_ID, "left")


def routing_catalog(master: MasterData, searched: DataFrame | None = None) -> DataFrame:
    """Return one row per material and routing, with its production, sorting and final operations.

    Production is the first operation 0020. Sorting is the first subsequent operation on a sorting work
    center, and the final operation is the last subsequent one with the final control key. If there is
    no production operation, all operations are considered.

    The `work_centers` array lists the names in `searched` that the routing uses. `searched` should
    contain distinct work center names.
    """
    if searched is None:
        centers = work_centers(master).selectExpr("*", "false AS searched")
    else:
        # Stage this small join: Spark estimates its size as the product of its inputs and would shuffle all operations.
        searched_centers = searched.selectExpr("*", "true AS searched")
        centers = stage(
            work_centers(master).join(searched_centers, "work_center", "left")
        )
    operations = catalog_operations(master, centers).filter(
        f"searched OR runs_trials OR sorts OR {_PRODUCES} OR {_FINISHES}"
    )
    return _build_catalog(catalog_routings(master), _aggregate_roles(operations))


def _build_catalog(
    headers: DataFrame, roles: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Join catalog routings to the output of `_aggregate_roles`, keeping `passthrough_cols` from either side."""
    return headers.join(roles, ROUTING_ID, "left").selectExpr(
        *ROUTING_NAME,
        "routing_key",
        "plnal",
        f"{NEWEST_FIRST} AS seniority",
        "description",
        "status",
        "flagged",
        f"{contains_trial_marker('description')} OR coalesce(on_trial_center, false) AS trial",
        "coalesce(centers, array()) AS work_centers",
        "production.plnkn AS production_node",
        "production.work_center AS production_center",
        "production.bmsch AS production_qty",
        "production.umrez AS cavity",
        "production.usr04 AS efficiency",
        "production.usr05 AS utilization",
        "sorting.number AS sorting_operation",
        "sorting.work_center AS sorting_center",
        "final.plnkn AS final_node",
        "final.number AS final_operation",
        "final.bmsch AS final_qty",
        *passthrough_cols,
    )


def catalog_listing(master: MasterData) -> DataFrame:
    """Return the catalog with each routing's group size and its ordered operations formatted as a string."""
    steps_expr = f"sort_array(collect_set({_STEP_STRUCT}))"
    formatted_steps_expr = join_array(
        f"transform({steps_expr}, step -> concat(step.number, ':', step.work_center))"
    )
    roles = _aggregate_roles(
        catalog_operations(master).selectExpr("*", "false AS searched"),
        f"bigint(size({steps_expr})) AS operation_count",
        f"{formatted_steps_expr} AS operations",
    )
    headers = catalog_routings(master)
    group_keys = ["material", "routing_group"]
    with_group_size = null_safe_join(
        headers, aggregate(headers, group_keys, "count(*) AS group_size"), group_keys
    )
    catalog = _build_catalog(
        with_group_size, roles, "operation_count", "operations", "group_size"
    )
    return catalog.fillna({"operation_count": 0, "operations": ""}).drop(
        "plnal", "seniority", "work_centers"
    )


def _aggregate_roles(operations: DataFrame, *extra_aggs: str) -> DataFrame:
    """Aggregate operations by routing to identify the production, sorting and final operations.

    Spark prunes any aggregates, including `extra_aggs`, that the caller does not select.
    """
    aggregated = aggregate(
        operations,
        ROUTING_ID,
        *extra_aggs,
        "collect_set(work_center) FILTER (WHERE searched) AS centers",
        "bool_or(runs_trials) AS on_trial_center",
        f"min(struct(plnkn, work_center, bmsch, umrez, usr04, usr05)) FILTER (WHERE {_PRODUCES}) AS production",
        f"min({_STEP_STRUCT}) FILTER (WHERE sorts) AS first_sorting",
        f"min({_STEP_STRUCT}) FILTER (WHERE sorts AND number > '{PRODUCTION_OPERATION}') AS later_sorting",
        f"max(struct(number, plnkn, bmsch)) FILTER (WHERE {_FINISHES}) AS last_final",
    )
    return aggregated.selectExpr(
        "*",
        "if(production IS NULL, first_sorting, later_sorting) AS sorting",
        f"if(production IS NULL OR last_final.number > '{PRODUCTION_OPERATION}', last_final, NULL) AS final",
    )
