"""Checks that match change requests to existing routings."""

from pyspark.sql import DataFrame

from routeworks.functions.relational import (
    aggregate,
    first_per_group,
    add_exists_flag,
    null_safe_join,
)
from routeworks.functions.text import join_array
from routeworks.operators.checks.materials import with_material_counts
from routeworks.operators.erp.boms import alt_bom_counts
from routeworks.operators.erp.extracts import Extract
from routeworks.operators.erp.materials import materials_at_plant
from routeworks.operators.erp.routings import (
    NEWEST_FIRST,
    production_work_centers,
    routing_delete_flags,
    routing_resources,
)
from routeworks.operators.erp.search import join_on_description
from routeworks.operators.requests import (
    distinct_lookup_keys,
    parse_request_columns,
    requested_resources,
)
from routeworks.sources.master import MasterData
from routeworks.sources.scratch import stage

# Skip reasons, indexed by skip code (0 to 3).
SKIP_REASONS = (
    "Safe to add",
    "Routing already exists",
    "Material not at plant",
    "Inactive",
)

NO_ROUTING = "No routing found"

_DESCRIPTION_MATCH_COLUMNS = ["tool", "work_center_text", "sorting"]


def check_routing_condition(sheet: DataFrame, master: MasterData) -> DataFrame:
    """Classify each requested routing as existing, inactive, safe to add, or for a material not at the plant."""
    requests = stage(prepare_condition_requests(sheet))
    extract = Extract.for_requests(master, requests)
    resources = routing_resources(extract, only=requested_resources(requests))
    return routing_condition(requests, resources, materials_at_plant(extract))


def prepare_condition_requests(sheet: DataFrame) -> DataFrame:
    """Parse and clean the request columns used by the routing condition check."""
    return parse_request_columns(
        sheet, required=["resource"], text=["resource", *_DESCRIPTION_MATCH_COLUMNS]
    )


def routing_condition(
    requests: DataFrame, resources: DataFrame, materials: DataFrame
) -> DataFrame:
    """Check the output of `prepare_condition_requests` against `routing_resources` and `materials_at_plant`.

    A routing matches if it uses the resource and its description contains the tool, the work center
    text and the sorting work center. Multiple matches are ranked unflagged first, then newest first.
    """
    lookup_cols = ["material", "resource", *_DESCRIPTION_MATCH_COLUMNS]
    candidates = resources.selectExpr(
        "*", "work_center AS resource", f"{NEWEST_FIRST} AS seniority"
    )
    matches = join_on_description(
        distinct_lookup_keys(requests, lookup_cols),
        candidates,
        ["material", "resource"],
        _DESCRIPTION_MATCH_COLUMNS,
    )
    routing_cols = ["routing_group", "group_counter", "description"]
    best_matches = first_per_group(
        matches, lookup_cols, ["flagged", "seniority"], *routing_cols
    )
    checked = add_exists_flag(
        null_safe_join(requests, best_matches, lookup_cols),
        materials,
        ["material"],
        "at_plant",
    ).selectExpr(
        "*",
        "CASE WHEN NOT at_plant THEN 2 WHEN flagged THEN 3 WHEN NOT flagged THEN 1 ELSE 0 END AS skip",
    )
    return checked.selectExpr(
        "row_id",
        "material",
        "skip",
        f"array{SKIP_REASONS}[skip] AS skip_reason",
        *(f"if(skip IN (1, 3), {name}, '') AS {name}" for name in routing_cols),
    )


def run_preflight_checks(sheet: DataFrame, master: MasterData) -> DataFrame:
    """Return each request's routing condition and alternative BOM count, for review before any change."""
    conditions = check_routing_condition(sheet, master)
    return with_material_counts(
        conditions,
        alt_bom_counts(Extract.for_requests(master, parse_request_columns(sheet))),
    )


def check_delete_status(sheet: DataFrame, master: MasterData) -> DataFrame:
    """Return one row per request, routing that produces its material on its resource, and material status."""
    requests = parse_request_columns(sheet, required=["resource"], text=["resource"])
    production_routings = (
        routing_delete_flags(Extract.for_requests(master, requests))
        .filter("work_center <> ''")
        .withColumnRenamed("work_center", "resource")
        .drop("operation_deleted")
        .distinct()
    )
    return null_safe_join(
        requests, production_routings, ["material", "resource"]
    ).selectExpr(
        "row_id",
        "routing_group",
        "group_counter",
        "coalesce(routing_flagged, false) AS is_deleted",
        "coalesce(material_status, '') AS material_status",
    )


def find_machines(sheet: DataFrame, master: MasterData) -> DataFrame:
    """Return a `machines` array of the work centers and cavities for each request's material and tool.

    Tools are also work centers, so the requested tool is excluded from the result. A blank tool matches
    every machine of the material. The array has one entry per work center, so its size is bounded by
    the work center table.
    """
    lookup_cols = ["material", "tool"]
    requests = stage(parse_request_columns(sheet, required=["tool"], text=["tool"]))
    production_centers = production_work_centers(Extract.for_requests(master, requests))
    matches = join_on_description(
        distinct_lookup_keys(requests, lookup_cols),
        production_centers,
        ["material"],
        ["tool"],
    )
    matches = matches.filter("work_center <> tool")
    first_matches = first_per_group(
        matches, [*lookup_cols, "work_center"], ["plnnr", "plnal", "plnkn"], "umrez"
    )
    machine_expr = (
        "struct(work_center, coalesce(string(try_cast(umrez AS bigint)), '') AS cavity)"
    )
    machines = aggregate(
        first_matches,
        lookup_cols,
        f"sort_array(collect_list({machine_expr})) AS machines",
    )
    return null_safe_join(requests, machines, lookup_cols).select("row_id", "machines")


def list_machines(machine_matches: DataFrame) -> DataFrame:
    """Format the output of `find_machines` as one row per request."""
    return machine_matches.selectExpr(
        "row_id",
        f"{join_array('machines.work_center')} AS work_centers",
        f"{join_array('machines.cavity')} AS cavities",
        f"""CASE
            WHEN machines IS NULL THEN '{NO_ROUTING}'
            WHEN size(machines) = 1 THEN 'Found'
            ELSE concat('Multiple (', size(machines), ')')
        END AS match_status""",
    )


def expand_machines(machine_matches: DataFrame) -> DataFrame:
    """Explode the output of `find_machines` to one row per request and machine, keeping unmatched requests."""
    return machine_matches.selectExpr("row_id", "inline_outer(machines)").selectExpr(
        "row_id",
        "coalesce(work_center, '') AS resource",
        "coalesce(cavity, '') AS tool_cavity",
        f"if(work_center IS NULL, '{NO_ROUTING}', 'Found') AS match_status",
    )
