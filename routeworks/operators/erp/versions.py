"""Production versions, each of which links a material to one routing and one alternative BOM."""

from pyspark.sql import DataFrame

from routeworks.functions.erp import (
    IS_ROUTING,
    NOT_SOFT_DELETED,
    NOT_DELETED,
    alt_bom_number,
    counter,
    routing_key,
)
from routeworks.functions.relational import aggregate
from routeworks.functions.text import is_blank, trimmed
from routeworks.operators.erp.routings import get_operations_with_work_center, tool_name
from routeworks.sources.master import MasterData


def live_versions(master: MasterData) -> DataFrame:
    """Return the plant's versions for all task list types, excluding soft-deleted rows but keeping duplicates."""
    versions = master.at_plant("production_version").filter(NOT_SOFT_DELETED)
    return versions.selectExpr(
        "*",
        f"{counter('alnal')} AS group_counter",
        f"{trimmed('text1')} AS version_text",
    )


def version_counts(master: MasterData) -> DataFrame:
    return aggregate(
        live_versions(master), ["material"], "count(DISTINCT verid) AS version_count"
    )


def versions_by_routing(master: MasterData) -> DataFrame:
    """Return the distinct versions that reference a routing and a numeric alternative BOM, with a display label."""
    versions = (
        live_versions(master)
        .filter(IS_ROUTING)
        .selectExpr(
            "material",
            f"{trimmed('verid')} AS verid",
            f"{trimmed('plnnr')} AS routing_group",
            "if(group_counter = '', '0', group_counter) AS group_counter",
            f"{alt_bom_number('stlal')} AS alt_bom",
            "version_text",
            f"NOT {is_blank('mksp')} AS locked",
        )
        .filter("alt_bom IS NOT NULL")
    )
    return versions.distinct().selectExpr(
        "*",
        "concat(verid, ' (B', alt_bom, if(locked, ', locked)', ')')) AS label",
        f"{routing_key('routing_group', 'group_counter')} AS routing_key",
    )


def version_attributes(master: MasterData) -> DataFrame:
    """Return each version with the distinct, uppercased `resources` and `tools` of its task list."""
    task_list_keys = ["plnty", "plnnr", "group_counter"]
    operation_tools = (
        get_operations_with_work_center(master, NOT_SOFT_DELETED, NOT_DELETED)
        .filter("is_machine")
        .selectExpr(
            "plnty",
            "plnnr",
            f"{counter('plnal')} AS group_counter",
            "work_center",
            "explode_outer(tools) AS entry",
        )
    )
    attributes = aggregate(
        operation_tools,
        task_list_keys,
        "array_remove(collect_set(upper(work_center)), '') AS resources",
        f"array_remove(collect_set({tool_name('entry')}), '') AS tools",
    )
    versions = (
        live_versions(master)
        .select("material", "verid", "version_text", *task_list_keys)
        .distinct()
    )
    return versions.join(attributes, task_list_keys)
