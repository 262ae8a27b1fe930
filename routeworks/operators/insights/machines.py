"""Work center dependency analysis and fuzzy matching of misspelled resource names."""

from pyspark.sql import DataFrame

from routeworks.functions.erp import (
    IS_ROUTING,
    LINK_NOT_DELETED,
    NOT_SOFT_DELETED,
    NOT_DELETED,
    NO_DELETION_FLAG,
)
from routeworks.functions.relational import aggregate, first_per_group, null_safe_join
from routeworks.functions.text import all_of, strip_leading_zeros
from routeworks.operators.erp.routings import (
    RELEASED,
    ROUTING_ID,
    get_operations_with_work_center,
    routing_catalog,
)
from routeworks.operators.erp.work_centers import work_centers
from routeworks.operators.requests import parse_request_columns
from routeworks.sources.master import MasterData

MAX_EDIT_DISTANCE = 2

# 2^14 HyperLogLog registers give a standard error of about 0.8% and use at most 16 KB per group.
SKETCH_PRECISION = 14


def work_center_dependence(master: MasterData) -> DataFrame:
    """Count each machine's usable routings, their materials, and the materials with no alternative machine."""
    usable_routings = routing_catalog(master).filter(
        f"{RELEASED} AND NOT trial AND production_center <> ''"
    )
    routing_counts = aggregate(
        usable_routings, ["material", "production_center"], "count(*) AS routings"
    )
    # After the aggregation, each material's window partition has at most one row per work center.
    routing_counts = routing_counts.selectExpr(
        "production_center AS work_center",
        "routings",
        "count(*) OVER (PARTITION BY material) AS machines",
    )
    return aggregate(
        routing_counts,
        ["work_center"],
        "sum(routings) AS routings",
        "count(*) AS materials",
        "count_if(machines = 1) AS sole_materials",
    )


def approx_materials_per_work_center(master: MasterData) -> DataFrame:
    """Estimate distinct materials per plant and work center, plus cross-plant totals where `werks` is null.

    The totals merge the per-plant sketches, so the operations are read only once.
    """
    active_headers = master.table("routing_header").filter(
        all_of(
            NOT_SOFT_DELETED,
            NOT_DELETED,
            LINK_NOT_DELETED,
            NO_DELETION_FLAG,
            IS_ROUTING,
        )
    )
    links = active_headers.selectExpr(
        *ROUTING_ID, "werks", f"xxhash64({strip_leading_zeros('matnr')}) AS material"
    )
    material_operations = (
        get_operations_with_work_center(master, NOT_SOFT_DELETED, NOT_DELETED)
        .filter("work_center <> ''")
        .join(links.distinct(), ROUTING_ID)
    )
    sketches = aggregate(
        material_operations,
        ["werks", "work_center"],
        f"hll_sketch_agg(material, {SKETCH_PRECISION}) AS seen",
    )
    rollup_sketches = sketches.selectExpr(
        "explode(array(werks, NULL)) AS werks", "work_center", "seen"
    )
    return aggregate(
        rollup_sketches,
        ["werks", "work_center"],
        "hll_sketch_estimate(hll_union_agg(seen)) AS materials",
    )


def suggest_resource_names(sheet: DataFrame, master: MasterData) -> DataFrame:
    """For each request with an unknown resource, suggest the closest name within `MAX_EDIT_DISTANCE`, if any."""
    machines = work_centers(master).filter(
        "is_machine AND center_live AND work_center <> ''"
    )
    known_names = machines.selectExpr("work_center AS resource").distinct()
    requests = parse_request_columns(
        sheet, required=["resource"], text=["resource"]
    ).drop("material")
    unmatched_requests = null_safe_join(
        requests.filter("resource <> ''"), known_names, ["resource"], "left_anti"
    )
    candidates = _fuzzy_match_names(
        unmatched_requests.select("resource").distinct(), known_names.toDF("suggestion")
    )
    by_distance = aggregate(
        candidates,
        ["resource", "distance"],
        "min(suggestion) AS suggestion",
        "count(*) AS equally_near",
    )
    best_matches = first_per_group(
        by_distance, ["resource"], ["distance"], "suggestion", "equally_near"
    )
    return null_safe_join(unmatched_requests, best_matches, ["resource"]).selectExpr(
        "row_id",
        "resource",
        "suggestion",
        "distance",
        "coalesce(equally_near, 0) AS equally_near",
    )


def _fuzzy_match_names(input_names: DataFrame, known_names: DataFrame) -> DataFrame:
    """Return all (resource, suggestion, distance) matches within `MAX_EDIT_DISTANCE`, without a cross join.

    Each known name is split into `MAX_EDIT_DISTANCE + 1` segments. In any match, at least one segment is
    unchanged and shifted by no more than the number of edits, so an equi-join on segments finds every match
    (Pass-Join; Li, Deng, Wang and Feng, 2011).
    """
    num_segments = MAX_EDIT_DISTANCE + 1
    segment_index_expr = f"explode(sequence(0, {MAX_EDIT_DISTANCE})) AS piece"
    start_expr = f"int(size * piece DIV {num_segments})"
    length_expr = f"int(size * (piece + 1) DIV {num_segments}) - {start_expr}"
    known_segments = known_names.selectExpr(
        "suggestion", "length(upper(suggestion)) AS size", segment_index_expr
    ).selectExpr(
        "*", f"substr(upper(suggestion), {start_expr} + 1, {length_expr}) AS text"
    )
    probe_segments = (
        input_names.selectExpr("resource", "length(upper(resource)) AS typed_size")
        .selectExpr(
            "resource",
            f"explode(sequence(greatest(typed_size - {MAX_EDIT_DISTANCE}, 1), typed_size + {MAX_EDIT_DISTANCE})) AS size",
            segment_index_expr,
            f"explode(sequence(-{MAX_EDIT_DISTANCE}, {MAX_EDIT_DISTANCE})) AS shift",
        )
        .filter(f"{start_expr} + shift >= 0")
        .selectExpr(
            "* EXCEPT (shift)",
            f"substr(upper(resource), {start_expr} + shift + 1, {length_expr}) AS text",
        )
    )
    distance_expr = f"levenshtein(upper(resource), upper(suggestion), {MAX_EDIT_DISTANCE}) AS distance"
    candidate_pairs = probe_segments.join(
        known_segments, ["size", "piece", "text"]
    ).selectExpr("resource", "suggestion", distance_expr)
    return candidate_pairs.filter("distance >= 0").distinct()
