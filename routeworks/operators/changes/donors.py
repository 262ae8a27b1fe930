"""Suggest donor routings to copy from other materials, for Adds whose own material has no eligible routing.

The data is skewed: a common machine appears in a large share of all routings, so joining each request to every
routing with a matching attribute would scale quadratically. Instead, an inverted index stores each routing under
every combination of its attributes (the blocking keys) and keeps only the top N per key. The result is still
exact: any routing in a request's top N is also in the top N for the key made of exactly the attributes they
share, because every routing ranked above it under that key also outranks it overall.
"""

from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from routeworks.functions.erp import contains_trial_marker
from routeworks.functions.relational import aggregate, null_safe_join
from routeworks.functions.text import trimmed, strip_leading_zeros
from routeworks.operators.changes.targets import LAYOUT_SUPPORTS_SORTING
from routeworks.operators.erp.routings import (
    RELEASED,
    catalog_operations,
    routing_catalog,
    tool_name,
)
from routeworks.sources.master import MasterData
from routeworks.sources.scratch import stage

_MATCH_ATTRIBUTES = ["tool", "machine", "sorter"]
# Eligibility and layout compatibility flags, followed by the match attributes (null where a key ignores them).
_BLOCKING_KEY = ["trial", "sorts", "has_room", *_MATCH_ATTRIBUTES]
_DONOR_COLUMNS = ["source_material", "source_key", "fits", "seniority"]
_TIE_BREAK = "fits DESC, seniority, source_material"


@dataclass(frozen=True)
class Likeness:
    """Score weights for a matching tool, machine and sorting work center. `least` is the minimum score to suggest."""

    tool: int = 4
    machine: int = 2
    sorter: int = 1
    least: int = 2

    def __post_init__(self):
        if min(self.weights) < 0 or self.least > sum(self.weights):
            raise ValueError(
                "Weights must not be negative, and together must reach the least score"
            )

    @property
    def weights(self) -> tuple[int, int, int]:
        return self.tool, self.machine, self.sorter


def suggest_donors(
    adds: DataFrame,
    master: MasterData,
    similarity: Likeness = Likeness(),
    top_n: int = 3,
) -> DataFrame:
    """Return the `top_n` donors for each Add that is missing only a copy source.

    `rank` starts at 1; an Add with no donors gets a single row with rank 0. Score ties are broken by layout
    compatibility, then by newest routing. Requires the columns from `decide_creations`.
    """
    is_missing_source = "routing_skip = source_problem AND copy_key IS NULL"
    criteria_expr = f"""struct(
        {contains_trial_marker("resource")} AS trial, sorting <> '' AS sorts, {LAYOUT_SUPPORTS_SORTING} AS has_room,
        upper({strip_leading_zeros(trimmed("tool"))}) AS tool, resource AS machine, sorting AS sorter
    ) AS wish"""
    requests = stage(adds.filter(is_missing_source).selectExpr("row_id", criteria_expr))
    criteria = (
        requests.select("wish")
        .distinct()
        .selectExpr("*", "wish.*", "array(wish.tool) AS tools")
        .drop("tool")
    )
    lookup_keys = _explode_blocking_keys(criteria, similarity)

    # A request's own material has no eligible routing, so it never appears under the request's blocking keys.
    index_entries = null_safe_join(
        _explode_blocking_keys(_get_donor_candidates(master), similarity).drop("score"),
        lookup_keys.select(*_BLOCKING_KEY).distinct(),
        _BLOCKING_KEY,
        "left_semi",
    )
    top_per_key = _top_n_per_group(
        index_entries, _BLOCKING_KEY, _TIE_BREAK, top_n
    ).drop("rank")
    scored = aggregate(
        null_safe_join(lookup_keys, top_per_key, _BLOCKING_KEY, "inner"),
        ["wish", *_DONOR_COLUMNS],
        "max(score) AS score",
    )
    top_donors = _top_n_per_group(scored, ["wish"], f"score DESC, {_TIE_BREAK}", top_n)
    return null_safe_join(requests, top_donors, ["wish"]).selectExpr(
        "row_id",
        "coalesce(rank, 0) AS rank",
        "source_material",
        "source_key",
        "score",
        "fits",
    )


def _get_donor_candidates(master: MasterData) -> DataFrame:
    """Return the plant's released routings with their match attributes.

    A routing with a sorting operation appears twice, for layouts with and without sorting support.
    """
    operation_tools = catalog_operations(master).selectExpr(
        "plnnr AS routing_group", "plnal", "explode(tools) AS entry"
    )
    tools = aggregate(
        operation_tools,
        ["routing_group", "plnal"],
        f"collect_set({tool_name('entry')}) AS tools",
    )
    routings = (
        routing_catalog(master)
        .filter(RELEASED)
        .join(tools, ["routing_group", "plnal"], "left")
    )
    layout_variants_expr = (
        "explode(array_distinct(array(true, sorting_center IS NULL))) AS has_room"
    )
    return routings.selectExpr("*", layout_variants_expr).selectExpr(
        "material AS source_material",
        "routing_key AS source_key",
        "production_center IS NOT NULL AND final_operation IS NOT NULL AND has_room AS fits",
        "seniority",
        "trial",
        "sorting_center IS NOT NULL AS sorts",
        "has_room",
        "tools",
        "production_center AS machine",
        "sorting_center AS sorter",
    )


def _explode_blocking_keys(df: DataFrame, similarity: Likeness) -> DataFrame:
    """Return one row, with its `score`, per combination of non-blank attributes that meets the minimum score."""
    scores = {
        match_mask: sum(
            weight
            for weight, is_match in zip(similarity.weights, match_mask, strict=True)
            if is_match
        )
        for match_mask in product((True, False), repeat=len(_MATCH_ATTRIBUTES))
    }
    combinations = [
        ", ".join(map(str, (*match_mask, score)))
        for match_mask, score in scores.items()
        if score >= similarity.least
    ]
    stack_expr = f"stack({len(combinations)}, {', '.join(combinations)}) AS (by_tool, by_machine, by_sorter, score)"
    exploded = df.selectExpr("*", stack_expr).filter(
        "(machine <> '' OR NOT by_machine) AND (sorter <> '' OR NOT by_sorter)"
    )
    return exploded.selectExpr(
        "* EXCEPT (tools, machine, sorter, by_tool, by_machine, by_sorter)",
        "explode(if(by_tool, array_remove(tools, ''), array(NULL))) AS tool",
        "CASE WHEN by_machine THEN machine END AS machine",
        "CASE WHEN by_sorter THEN sorter END AS sorter",
    )


def _top_n_per_group(
    df: DataFrame, partition_by: list[str], order_by: str, top_n: int
) -> DataFrame:
    """Return the first `top_n` rows of each group with their `rank`.

    Spark also applies this limit before the shuffle, so each task sends only its top rows for a large group.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {order_by}) AS rank"
    return df.selectExpr("*", rank_expr).filter(f"rank <= {top_n:d}")
