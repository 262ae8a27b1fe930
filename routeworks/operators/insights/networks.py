"""Graph analyses of the master data: routing copy lineage, multi-level BOMs and shared tools."""

from pyspark.sql import DataFrame

from routeworks.functions.erp import (
    IS_PRODUCTION_OPERATION,
    IS_ROUTING,
    NOT_SOFT_DELETED,
    NOT_DELETED,
)
from routeworks.functions.graphs import (
    connected_components,
    find_nearest_targets,
    find_roots,
)
from routeworks.functions.relational import aggregate, add_exists_flag, null_safe_join
from routeworks.functions.text import all_of, is_blank, strip_leading_zeros
from routeworks.operators.changes.history import parse_log_outcomes
from routeworks.operators.changes.steps import CREATE_ROUTING, DONE
from routeworks.operators.erp.boms import active_boms
from routeworks.operators.erp.materials import discontinued_materials
from routeworks.operators.erp.routings import ROUTING_ID, catalog_routings, tool_name
from routeworks.sources.master import MasterData
from routeworks.sources.scratch import materialize

_COPY_MESSAGE_PATTERN = (
    "^([A-Za-z0-9]+/[A-Za-z0-9]+) copied from ([A-Za-z0-9]+/[A-Za-z0-9]+)"
)


def trace_routing_copy_lineage(run_log: DataFrame) -> DataFrame:
    """Trace each copied routing back to the original, whose errors it may have inherited."""
    copy_events = parse_log_outcomes(run_log).filter(
        f"step = '{CREATE_ROUTING}' AND status = '{DONE}' AND message RLIKE '{_COPY_MESSAGE_PATTERN}'"
    )
    edges = copy_events.selectExpr(
        "log_id",
        f"struct(material, regexp_extract(message, '{_COPY_MESSAGE_PATTERN}', 1) AS key) AS node",
        f"struct(material, regexp_extract(message, '{_COPY_MESSAGE_PATTERN}', 2) AS key) AS parent",
    )
    lineage = find_roots(aggregate(edges, ["node"], "min_by(parent, log_id) AS parent"))
    return lineage.selectExpr(
        "node.material",
        "node.key AS routing_key",
        "parent.key AS source_key",
        "root.key AS root_key",
        "int(depth) AS depth",
    )


def discontinued_component_impact(master: MasterData) -> DataFrame:
    """Return each material with a discontinued component at any BOM level, along with the nearest such component."""
    bom_items = active_boms(master).selectExpr(
        "material AS node", "explode(components.idnrk) AS idnrk"
    )
    edges = bom_items.selectExpr(
        "node", f"{strip_leading_zeros('idnrk')} AS child"
    ).distinct()
    edges = edges.filter(f"NOT {is_blank('node')} AND NOT {is_blank('child')}")
    discontinued = (
        discontinued_materials(master).filter(f"NOT {is_blank('material')}").distinct()
    )
    affected = find_nearest_targets(edges, discontinued.toDF("node")).toDF(
        "material", "depth", "blocking_material"
    )
    return add_exists_flag(affected, discontinued, ["material"], "self_discontinued")


def find_tool_families(master: MasterData) -> DataFrame:
    """Group materials into connected components by shared production tools, each labeled by its lowest material."""
    production_ops = master.table("routing_operation").filter(
        all_of(NOT_SOFT_DELETED, NOT_DELETED, IS_ROUTING, IS_PRODUCTION_OPERATION)
    )
    tools = production_ops.selectExpr(*ROUTING_ID, "explode(tools) AS entry")
    tools = tools.selectExpr(*ROUTING_ID, f"{tool_name('entry')} AS tool").filter(
        "tool <> ''"
    )
    active_routings = catalog_routings(master).filter("NOT flagged")
    material_tools = materialize(
        active_routings.join(tools, ROUTING_ID).select("material", "tool").distinct()
    )

    # Link each material to its tool's lowest material, which connects them all with one edge per material-tool pair.
    tool_owners = aggregate(material_tools, ["tool"], "min(material) AS owner")
    edges = materialize(null_safe_join(material_tools, tool_owners, ["tool"]))
    labels = connected_components(edges.selectExpr("material AS a", "owner AS b"))
    materials = aggregate(
        edges, ["material"], "count_if(material = owner) AS owned_tools"
    )
    members = materials.join(
        labels.withColumnRenamed("node", "material"), "material", "left"
    ).selectExpr(
        "material", "owned_tools", "coalesce(component, material) AS component"
    )
    members = materialize(members)
    families = aggregate(
        members,
        ["component"],
        "min(material) AS family",
        "count(*) AS family_size",
        "sum(owned_tools) AS family_tools",
    )
    return null_safe_join(members, families, ["component"]).drop(
        "component", "owned_tools"
    )
