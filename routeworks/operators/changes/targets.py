"""Match requests to existing routings and resolve the copy source for new routings."""

from pyspark.sql import DataFrame

from routeworks.functions.erp import contains_trial_marker
from routeworks.functions.relational import aggregate, first_per_group, null_safe_join
from routeworks.functions.text import join_array, format_message
from routeworks.operators.erp.routings import RELEASED
from routeworks.operators.erp.search import find_routings
from routeworks.operators.requests import distinct_lookup_keys
from routeworks.rules import ADD

# The catalog columns that planning reads.
PLANNING_COLUMNS = (
    "material",
    "routing_key",
    "routing_group",
    "plnal",
    "seniority",
    "description",
    "status",
    "flagged",
    "trial",
    "work_centers",
    "production_center",
    "sorting_center",
    "final_operation",
)

_MATCH_LOOKUP_KEY = ["material", "request_key", "resource", "tool", "sorting"]
_SOURCE_LOOKUP_KEY = ["material", "copy_key", "resource", "sorting", "dept"]

# Message templates for an Add with no valid copy source.
_NO_SOURCE = "no {kind} of this material to copy from {shape} (status 4, not flagged)"
_SOURCE_NOT_FOUND = "COPY_FROM {copy_key} not found"
_WRONG_KIND = "COPY_FROM {copy_key} must be a {kind}, status 4, not flagged"
_WRONG_SHAPE = "COPY_FROM {copy_key} must be a routing {shape}"

# Only moulding has a layout with a sorting slot.
LAYOUT_SUPPORTS_SORTING = "(sorting = '' OR dept = 'MD')"
_SOURCE_STRUCT = f"""struct(
    routing_key, routing_group, plnal, description, trial,
    {RELEASED} AS released,
    production_center IS NOT NULL AS produces,
    sorting_center IS NOT NULL AS sorts,
    final_operation IS NOT NULL AS finishes
)"""


def match_routings(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the `best` matching routing, the match counts and any `match_problem` to valid requests.

    A request without a key matches by resource, tool and sorting, and trial resources match only
    trial routings. Multiple active matches are reported as ambiguous to avoid changing the wrong one.
    """
    matches = find_routings(
        distinct_lookup_keys(requests, _MATCH_LOOKUP_KEY), catalog, ["tool", "sorting"]
    )
    match_summary = aggregate(
        matches.filter(
            f"request_key IS NOT NULL OR trial = {contains_trial_marker('resource')}"
        ),
        _MATCH_LOOKUP_KEY,
        "count(*) AS matches",
        "min(struct(flagged, seniority, routing_key, description, trial, sorting_center)) AS best",
        "sort_array(collect_list(struct(seniority, routing_key)) FILTER (WHERE NOT flagged)) AS active",
    )
    ambiguous_message = format_message(
        "{count} routings match ({keys}), fill group / group counter",
        count="size(active)",
        keys=join_array("active.routing_key"),
    )
    match_summary = match_summary.selectExpr(
        "* EXCEPT (active)",
        "size(active) AS actives",
        f"CASE WHEN size(active) > 1 THEN {ambiguous_message} END AS doubt",
    )
    return null_safe_join(requests, match_summary, _MATCH_LOOKUP_KEY).selectExpr(
        "* EXCEPT (matches, actives, doubt)",
        "coalesce(matches, 0L) AS match_count",
        "coalesce(actives, 0L) AS active_count",
        "if(best IS NULL, 'routing not found', doubt) AS match_problem",
    )


def resolve_copy_sources(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the `source` routing per distinct Add lookup key: its `copy_key` if set, otherwise the top ranked."""
    lookup_keys = distinct_lookup_keys(
        requests.filter(f"action = '{ADD}'"), _SOURCE_LOOKUP_KEY
    )
    explicit_sources = lookup_keys.filter("copy_key IS NOT NULL").selectExpr(
        "*", "copy_key AS routing_key"
    )
    best_sources = _select_best_sources(
        lookup_keys.filter("copy_key IS NULL"), catalog.filter(RELEASED)
    )
    join_keys = ["material", "routing_key"]
    sources = catalog.selectExpr(*join_keys, f"{_SOURCE_STRUCT} AS source")
    return null_safe_join(
        explicit_sources.unionByName(best_sources), sources, join_keys, "inner"
    ).drop("routing_key")


def with_copy_source(requests: DataFrame, sources: DataFrame) -> DataFrame:
    """Add `source` and `fits` (whether the source fits the layout) to each Add, or else a `source_problem`."""
    message_args = {
        "kind": f"if({contains_trial_marker('resource')}, 'trial routing', 'normal (not TRIAL) routing')",
        "shape": "if(sorting <> '', 'with a YMHI sorting step', 'without a YMHI sorting step')",
    }
    return null_safe_join(
        requests, sources.withColumnRenamed("source", "offer"), _SOURCE_LOOKUP_KEY
    ).selectExpr(
        "* EXCEPT (offer)",
        f"""CASE
            WHEN offer IS NULL AND copy_key IS NULL THEN {format_message(_NO_SOURCE, **message_args)}
            WHEN offer IS NULL THEN {format_message(_SOURCE_NOT_FOUND)}
            WHEN NOT offer.released OR offer.trial <> {contains_trial_marker("resource")} THEN {format_message(_WRONG_KIND, **message_args)}
            WHEN offer.sorts <> (sorting <> '') THEN {format_message(_WRONG_SHAPE, **message_args)}
        END AS source_problem""",
        "CASE WHEN source_problem IS NULL THEN offer END AS source",
        f"""CASE WHEN source_problem IS NULL
            THEN offer.produces AND offer.finishes AND {LAYOUT_SUPPORTS_SORTING} END AS fits""",
    )


def _select_best_sources(
    lookup_keys: DataFrame, eligible_routings: DataFrame
) -> DataFrame:
    """Select a source per lookup key, ranked by layout fit, same resource, same sorting work center, then recency.

    Joining each lookup key to every routing of its material would grow quadratically. Instead, the
    routings are pre-aggregated to the best one per resource and sorting work center, with null as a
    wildcard, so each lookup key joins to at most four candidates.
    """
    join_keys = ["material", "trial", "sorts", "has_room", "on_resource", "on_sorting"]
    exploded_routings = eligible_routings.selectExpr(
        "*",
        "sorting_center IS NOT NULL AS sorts",
        "explode(array_distinct(array(true, sorting_center IS NULL))) AS has_room",
        "explode(array_append(work_centers, string(NULL))) AS on_resource",
        "explode(array_distinct(array(sorting_center, NULL))) AS on_sorting",
    ).selectExpr(
        "*",
        "production_center IS NULL OR final_operation IS NULL OR NOT has_room AS misfit",
    )
    exploded_lookups = lookup_keys.selectExpr(
        "*",
        f"{contains_trial_marker('resource')} AS trial",
        "sorting <> '' AS sorts",
        f"{LAYOUT_SUPPORTS_SORTING} AS has_room",
        "explode(array(resource, NULL)) AS on_resource",
        "explode(array_distinct(array(nullif(sorting, ''), NULL))) AS on_sorting",
    )
    best_routings = first_per_group(
        exploded_routings, join_keys, ["misfit", "seniority"], "routing_key"
    )
    candidates = null_safe_join(
        exploded_lookups, best_routings, join_keys, "inner"
    ).selectExpr(
        "*", "on_resource IS NULL AS any_resource", "on_sorting IS NULL AS any_sorting"
    )
    order_by = ["misfit", "any_resource", "any_sorting", "seniority"]
    return first_per_group(
        candidates, _SOURCE_LOOKUP_KEY, order_by, "routing_key"
    ).drop(*order_by)
