"""Tests for edit scripts against a brute-force reference, and for workflow deactivation."""

from itertools import product

from routeworks.functions.alignment import edit_script_sql
from routeworks.queries import sql, workflows
from tests.results import collect_sorted

STATUSES = {
    "1": "Matched",
    "2": "Renamed",
    "3": "Only in source",
    "4": "Only in target",
}


def enumerate_edit_scripts(source, target) -> list[str]:
    match_or_rename = (
        [
            "21"[source[0] == target[0]] + suffix
            for suffix in enumerate_edit_scripts(source[1:], target[1:])
        ]
        if source and target
        else []
    )
    deletions = (
        ["3" + suffix for suffix in enumerate_edit_scripts(source[1:], target)]
        if source
        else []
    )
    insertions = (
        ["4" + suffix for suffix in enumerate_edit_scripts(source, target[1:])]
        if target
        else []
    )
    return match_or_rename + deletions + insertions or [""]


def find_shortest_edit_script(source, target) -> tuple[int, str]:
    return min(
        (len(script.replace("1", "")), script)
        for script in enumerate_edit_scripts(source, target)
    )


def test_edit_script_matches_brute_force_minimum_for_short_lists(spark):
    sequences = [
        list(names)
        for length in range(4)
        for names in product(["a", "b", None], repeat=length)
    ]
    sequences += [list("ababa"), list("babab"), list("aabbc")]
    pairs_df = spark.createDataFrame(
        product(sequences, sequences), "old array<string>, new array<string>"
    )
    results = pairs_df.selectExpr("*", edit_script_sql("old", "new")).collect()
    assert len(results) == len(sequences) ** 2 and all(
        script == find_shortest_edit_script(source, target)
        for source, target, script in results
    )


def test_aligns_long_lists_without_truncation(spark):
    pair_df = spark.sql(
        "SELECT sequence(1, 400) AS old, array_remove(sequence(0, 400), 300) AS new"
    )
    assert pair_df.selectExpr(edit_script_sql("old", "new")).first()[0] == (
        2,
        "4" + "1" * 299 + "3" + "1" * 100,
    )
