"""Tests for co-training the quality classifier on content and metadata views."""

import numpy as np
import pyarrow as pa
import pytest

from routeworks.llm import learning, quality_classifier, queries
from routeworks.llm.quality_classifier import (
    CoTrainingConfig,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpus import (
    TextGenerator,
    assert_colliding_columns_preserved,
    make_edge_case_rows,
    table,
    with_colliding_columns,
)
from tests.results import collect_sorted

LABELS_SCHEMA = "doc_id long, quality int"


def test_co_training_with_few_labels_achieves_high_held_out_accuracy(
    spark, sample_dir, sample_quality
):
    docs = queries.read_corpus_table(spark, sample_dir)
    labels = queries.read_corpus_table(spark, sample_dir, "labels")
    config = CoTrainingConfig(max_labelled=150, exchanges=2, pseudo_labels=40)
    model = fit_quality_model(docs, labels.filter("doc_id % 2 = 0"), config)
    assert all(60 < count <= 2 * 4 * 40 for count in model.pseudo_labels_taken.values())

    held_out = [
        row
        for row in score_quality(docs, model).collect()
        if row.doc_id % 2 and row.doc_id in sample_quality
    ]
    true_labels = np.array([sample_quality[row.doc_id] for row in held_out])
    for score_column, min_accuracy in {
        "content_score": 0.93,
        "metadata_score": 0.93,
        "quality_score": 0.97,
    }.items():
        assert (
            np.mean(
                np.array([row[score_column] >= 0.5 for row in held_out]) == true_labels
            )
            >= min_accuracy
        ), score_column
    assert (
        np.mean((np.array([row.quality_score for row in held_out]) - true_labels) ** 2)
        < 0.03
    )


def test_view_scores_match_reference_co_training(spark):
    generator = TextGenerator(8)
    texts = [
        (
            generator.prose(60 + index)
            if index % 2
            else generator.junk(index // 2, 60 + index)
        )
        for index in range(200)
    ]
    docs = table(spark, enumerate(texts))
    # With one label per class, none is held out for calibration.
    labels, confidence = {0: False, 1: True}, 0.7
    packed_features = quality_classifier._extract_features(pa.array(texts))
    features = {
        view: learning.unpack_features(packed, len(packed[0].as_py()))
        for view, packed in packed_features.items()
    }

    def fit_and_score(view: str, train_labels: dict[int, bool]) -> np.ndarray:
        model = learning.fit_logistic(
            features[view][list(train_labels)],
            np.array(list(train_labels.values())),
            penalty=0.02,
        )
        return learning.sigmoid(model(features[view]))

    labels_by_view = {view: dict(labels) for view in features}
    probabilities = initial_probabilities = {
        view: fit_and_score(view, labels) for view in features
    }
    for _ in range(2):
        for view, other_view in zip(features, reversed(features)):
            confident_ids = np.flatnonzero(
                np.maximum(probabilities[other_view], 1 - probabilities[other_view])
                >= confidence
            )
            labels_by_view[view] |= {
                doc_id: probabilities[other_view][doc_id] > 0.5
                for doc_id in confident_ids.tolist()
                if doc_id not in labels
            }
        probabilities = {
            view: fit_and_score(view, labels_by_view[view]) for view in features
        }

    labels_df = spark.createDataFrame(
        [(doc_id, int(label)) for doc_id, label in labels.items()], LABELS_SCHEMA
    )
    model = fit_quality_model(
        docs,
        labels_df,
        CoTrainingConfig(exchanges=2, confidence=confidence),
        metadata_columns=(),
    )
    scored = score_quality(docs, model).collect()
    for view in features:
        assert model.pseudo_labels_taken[view] == len(labels_by_view[view]) - len(
            labels
        )
        assert [row[f"{view}_score"] for row in scored] == pytest.approx(
            probabilities[view], abs=1e-3
        )
        assert np.abs(probabilities[view] - initial_probabilities[view]).max() > 0.1


def test_query_scores_every_document(spark, sample_dir, sample_texts, sample_quality):
    predictions = dict(
        collect_sorted(queries.classify_quality(spark, sample_dir), "doc_id", "kept")
    )
    assert predictions.keys() == sample_texts.keys()
    assert (
        np.mean(
            [predictions[doc_id] == label for doc_id, label in sample_quality.items()]
        )
        > 0.98
    )


def test_calibration_converts_margins_to_log_odds():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 1))
    labels = rng.random(len(features)) < learning.sigmoid(2 * features[:, 0] - 1)
    calibrated = learning.calibrate(
        learning.LinearModel(np.array([30.0]), 4.0), features, labels
    )
    assert (calibrated.weights[0], calibrated.bias) == pytest.approx((2, -1), abs=0.1)


def test_handles_edge_case_rows_and_invalid_labels(spark):
    generator = TextGenerator(3)
    train_rows = [
        (100 + index, generator.prose() if index % 2 else generator.junk(index // 2))
        for index in range(80)
    ]
    docs = with_colliding_columns(
        table(spark, make_edge_case_rows() + train_rows),
        "content",
        "good",
        "quality_score",
        "Kept",
    )
    invalid_labels = [
        (101, 0),
        (101, 1),
        (6, 0),
        (6, 1),
        (7, None),
        (None, 0),
        (999, 1),
    ]
    labels = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id, _ in train_rows] + invalid_labels,
        LABELS_SCHEMA,
    )
    rows = score_quality(
        docs, fit_quality_model(docs, labels, CoTrainingConfig(exchanges=1))
    ).collect()
    assert [
        (row.doc_id, row.text) for row in rows
    ] == make_edge_case_rows() + train_rows
    assert [row.kept for row in rows[-80:]] == [False, True] * 40
    assert all(row.kept for row in rows if row.doc_id in (6, 7))
    assert all(0 <= row.quality_score <= 1 for row in rows)
    assert len({row.quality_score for row in rows if not row.text}) == 1
    assert_colliding_columns_preserved(rows)


@pytest.mark.parametrize(
    ("rows", "labels"), [(make_edge_case_rows()[:9], [(6, 0)]), ([], [])]
)
def test_missing_class_gives_neutral_scores_and_keeps_all_documents(
    spark, rows, labels
):
    docs = table(spark, rows)
    scored = score_quality(
        docs, fit_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    assert collect_sorted(scored, "quality_score", "kept") == [(0.5, True)] * len(rows)
