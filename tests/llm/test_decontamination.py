"""Tests for benchmark decontamination against a reference Levenshtein implementation."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routeworks.llm import edit_distance, queries
from routeworks.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_benchmark_items,
    normalize,
)
from tests.llm.corpus import (
    TextGenerator,
    assert_colliding_columns_preserved,
    levenshtein,
    make_edge_case_rows,
    table,
    with_colliding_columns,
)
from tests.results import collect_sorted

BENCHMARK_SCHEMA = "item_id long, text string"


@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=90))
@settings(deadline=None)
def test_bit_parallel_distances_match_reference(pattern, text):
    assert (
        edit_distance.distance(pattern, text)
        == edit_distance.distance(text, pattern)
        == levenshtein(pattern, text)
    )
    distance, start, end = edit_distance.find_best_match(pattern, text)
    assert (
        distance
        == levenshtein(pattern, text, anywhere=True)
        == levenshtein(pattern, text[start:end])
    )


def test_vectorized_distances_match_reference():
    rng = np.random.default_rng(1)
    patterns = [rng.integers(3, size=length) for length in range(1, 64)]
    texts = rng.integers(3, size=(63, 80))
    bitmasks = [
        [
            sum(1 << int(i) for i in np.flatnonzero(pattern == symbol))
            for symbol in range(3)
        ]
        for pattern in patterns
    ]
    matches = [
        [masks[symbol] for masks, symbol in zip(bitmasks, column)] for column in texts.T
    ]
    distances = edit_distance.iter_last_row_distances(
        np.array(matches, np.uint64), np.arange(1, 64, dtype=np.uint64), anchored=False
    )
    assert np.min(list(distances), axis=0).tolist() == [
        levenshtein(*pair, anywhere=True) for pair in zip(patterns, texts)
    ]


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(0.25, filter_bits=6), MatchConfig(0.0)]
)
def test_finds_exactly_the_matches_within_edit_budget(spark, matching):
    generator = TextGenerator(6)
    items = [normalize(generator.prose(length)) for length in (2, 5, 9, 14, 22, 40)]
    texts = []
    for item in items * 12:
        num_edits = generator.choice(
            [
                0,
                matching.budget(item),
                matching.budget(item) + 2,
                2 * matching.budget(item),
            ]
        )
        prefix, suffix = (generator.prose(generator.choice([0, 4])) for _ in range(2))
        texts.append(
            normalize(
                prefix
                + "".join(generator.edited(item, num_edits, list("xyzé日")))
                + suffix
            )
        )
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (distance := levenshtein(item, text, anywhere=True)) <= matching.budget(item)
    ]
    benchmark_df = spark.createDataFrame(enumerate(items), BENCHMARK_SCHEMA)
    matches = sorted(
        find_benchmark_items(
            table(spark, enumerate(texts)), benchmark_df, matching
        ).collect()
    )
    assert [(row.doc_id, row.item_id, row.distance) for row in matches] == expected
    assert 20 < len({doc_id for doc_id, _, _ in expected}) < len(texts)
    for row in matches:
        assert (
            row.passage in texts[row.doc_id]
            and levenshtein(items[row.item_id], row.passage) == row.distance
        )


def test_query_flags_documents_containing_benchmark_items(
    spark, sample_dir, sample_texts
):
    items = [
        normalize(row.text)
        for row in queries.read_corpus_table(spark, sample_dir, "benchmark").collect()
    ]
    exact_match_ids = {
        doc_id
        for doc_id, text in sample_texts.items()
        if any(item in normalize(text) for item in items)
    }
    rows = queries.flag_benchmark_leaks(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(sample_texts)
    assert (
        {row.doc_id for row in rows if row.closest_distance == 0}
        == exact_match_ids
        != set()
    )
    assert sum(row.contaminated for row in rows) <= 1.2 * len(exact_match_ids)


def test_finds_short_benchmark_items(spark):
    items = ["Who wrote Hamlet?", "日本の首都はどこですか", "2+2=4", "ß"]
    texts = [
        "so, who wrote hamlet ?",
        "問題:日本の首都はどこですか。",
        "2+2=4",
        "2+2=5 and who wrote Macbeth?",
        "GROSS",
    ]
    matches_df = find_benchmark_items(
        table(spark, enumerate(texts)),
        spark.createDataFrame(enumerate(items), BENCHMARK_SCHEMA),
    )
    assert collect_sorted(matches_df, "doc_id", "item_id", "distance") == [
        (0, 0, 1),
        (1, 1, 0),
        (2, 2, 0),
        (4, 3, 0),
    ]


def test_broadcast_size_is_independent_of_benchmark_size(spark, monkeypatch):
    broadcast_sizes = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_sizes.append(value[0].nbytes)
        or original_broadcast(value),
    )
    generator = TextGenerator(5)
    items = [(item_id, generator.prose(30)) for item_id in range(3000)]
    for count in (3, 3000):
        matches_df = find_benchmark_items(
            table(spark, items[::1000]),
            spark.createDataFrame(items[:count], BENCHMARK_SCHEMA),
        )
        assert collect_sorted(matches_df, "doc_id", "item_id") == [
            (item_id, item_id) for item_id in range(0, count, 1000)
        ]
    assert broadcast_sizes == [2 ** MatchConfig().filter_bits // 8] * 2


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = "Which of the seven gears turns fastest, and why?"
    contaminated_rows = [
        (
            60,
            TextGenerator(7).prose(90_000)
            + " WHICH of the\n\nseven gear turns  fastest and why",
        ),
        (None, item),
    ] * 2
    split_item_rows = [(61, item[:25]), (62, item[25:])]
    docs_df = with_colliding_columns(
        table(spark, make_edge_case_rows() + split_item_rows + contaminated_rows),
        "item_id",
        "distance",
    )
    benchmark_df = spark.createDataFrame(
        [(None, item), (None, item), (1, None), (2, " ")], BENCHMARK_SCHEMA
    )
    assert collect_sorted(
        find_benchmark_items(docs_df, benchmark_df), "doc_id", "item_id", "distance"
    ) == [
        (None, None, 0),
        (60, None, 3),
    ]
    clean_rows = drop_contaminated(docs_df, benchmark_df).collect()
    assert Counter((row.doc_id, row.text) for row in clean_rows) == Counter(
        make_edge_case_rows() + split_item_rows
    )
    assert_colliding_columns_preserved(clean_rows)
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == docs_df.count()
    assert drop_contaminated(table(spark, []), benchmark_df).isEmpty()
