"""Tests for text metrics and the label model that weights quality rule votes."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routeworks.llm import queries, signals
from routeworks.llm.quality_rules import RULES, apply_quality_rules, estimate_accuracies
from tests.llm.corpus import (
    TextGenerator,
    assert_colliding_columns_preserved,
    make_edge_case_rows,
    table,
    with_colliding_columns,
)

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FRAGMENTS = ["a ", "a ", "b\n", "\n", "é#\t", "\xa0", "\r", "😀|"]


def brute_force_metrics(text: str | None) -> tuple[int, ...]:
    words = [word.decode() for word in (text or "").encode().split()]
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
@settings(deadline=None)
def test_counts_match_brute_force(texts):
    counts = signals.all_counts(pa.array(texts))
    assert list(zip(*(counts[name] for name in BASE_METRICS))) == [
        brute_force_metrics(text) for text in texts
    ]


def test_accuracies_are_recovered_without_labels():
    rng = np.random.default_rng(1)
    accuracy_on_good = np.array([0.95, 0.9, 0.7, 0.55, 0.99])
    accuracy_on_bad = np.array([0.9, 0.6, 0.8, 0.5, 0.4])
    is_good = rng.random((200_000, 1)) < 0.75
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (
        rng.random(is_correct.shape) < 0.7
    )
    model = estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert model.prior == pytest.approx(0.75, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.02)


def test_rejects_low_quality_text_but_tolerates_one_failed_rule(spark):
    generator = TextGenerator(2)
    prose = [generator.prose() for _ in range(150)]
    without_full_stops = [generator.prose().replace(".", "") for _ in range(15)]
    low_quality = [generator.junk(kind) for kind in range(40)]
    too_short = [generator.prose(49)]
    texts = [*prose, generator.prose(50), *without_full_stops, *low_quality, *too_short]
    rows = (
        apply_quality_rules(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.kept for row in rows] == [True] * 166 + [False] * 41
    assert all(-1 in row.votes for row in rows[151:166])
    assert rows[-1].base_failed and rows[-1].quality_probability > 0.5


def test_posteriors_match_reference_expectation_maximisation(spark):
    generator = TextGenerator(5)
    texts = [
        f"{generator.prose()} {generator.junk(kind, generator.choice([0, 0, 20, 90]))}"
        for kind in range(80)
    ]
    texts += [generator.junk(kind) for kind in range(40)]
    rows = apply_quality_rules(table(spark, enumerate(texts))).collect()

    def compute_joint_likelihoods(weights: list[float], label: int) -> list[float]:
        prior = (sum(weights) + 1) / (len(rows) + 2)
        accuracies = [
            (sum(weight for weight, vote in zip(weights, votes) if vote == label) + 8)
            / (sum(weight for weight, vote in zip(weights, votes) if vote) + 10)
            for votes in zip(*(row.votes for row in rows))
        ]
        return [
            prior
            * math.prod(
                accuracy if vote == label else 1 - accuracy
                for vote, accuracy in zip(row.votes, accuracies)
                if vote
            )
            for row in rows
        ]

    posteriors = [0.5 ** row.votes.count(-1) for row in rows]
    for _ in range(500):
        good_likelihoods, bad_likelihoods = compute_joint_likelihoods(
            posteriors, 1
        ), compute_joint_likelihoods([1 - posterior for posterior in posteriors], -1)
        posteriors = [
            p_good / (p_good + p_bad)
            for p_good, p_bad in zip(good_likelihoods, bad_likelihoods)
        ]
    assert [row.quality_probability for row in rows] == pytest.approx(
        posteriors, abs=1e-6
    )
    assert min(posteriors) < 0.1 and max(posteriors) > 0.9


def test_query_computes_exact_metrics_and_agrees_with_unseen_labels(
    spark, sample_dir, sample_texts, sample_quality
):
    rows = queries.weigh_quality_rules(spark, sample_dir).collect()
    assert {row.doc_id: tuple(row[name] for name in BASE_METRICS) for row in rows} == {
        doc_id: brute_force_metrics(text) for doc_id, text in sample_texts.items()
    }
    assert all(
        row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        for row in rows
    )
    assert not any(row.kept for row in rows if row.base_failed)
    eval_rows = [
        row for row in rows if row.doc_id in sample_quality and not row.base_failed
    ]
    assert np.mean([row.kept == sample_quality[row.doc_id] for row in eval_rows]) > 0.98


def test_handles_edge_case_rows(spark):
    rows = apply_quality_rules(
        with_colliding_columns(
            table(spark, make_edge_case_rows()), "word_chars", "votes", "KEPT"
        )
    ).collect()
    assert [tuple(row[name] for name in BASE_METRICS) for row in rows] == [
        brute_force_metrics(text) for _, text in make_edge_case_rows()
    ]
    assert all(
        row.votes == [0] * len(RULES) and not row.kept for row in rows if not row.text
    )
    assert_colliding_columns_preserved(rows)
    assert apply_quality_rules(table(spark, [])).isEmpty()
