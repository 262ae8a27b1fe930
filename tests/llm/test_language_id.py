"""Tests for hierarchical language identification: first by family, then by language."""

import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from routeworks.llm import language_id, learning, queries
from routeworks.llm.language_id import (
    Tournament,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import (
    SYLLABLES,
    TextGenerator,
    assert_colliding_columns_preserved,
    make_edge_case_rows,
    table,
    with_colliding_columns,
)
from tests.results import collect_sorted

EXAMPLES_SCHEMA = "lang string, text string"


def test_svm_finds_maximum_margin_hyperplane():
    features = np.array([[1.0, 0], [3, 5], [2, -4], [-1, 0], [-3, 4], [-2, -6]])
    svm = learning.fit_support_vector_machine(
        features, features[:, 0] > 0, cost=1000, epochs=500
    )
    assert np.allclose([*svm.weights, svm.bias], [1, 0, 0], atol=0.1)


def test_tournament_fits_one_svm_per_class_pair():
    rng = np.random.default_rng(1)
    class_ids = np.arange(400) % 4
    features = np.eye(4)[class_ids] + rng.normal(0, 0.1, (400, 4))
    labels = np.array(list("abcd"))[class_ids]
    tournament = Tournament.fit(features[:200], labels[:200])
    predictions, probabilities = tournament.play(features[200:])
    assert len(tournament.machines) == 6
    assert (
        (predictions == labels[200:]).all()
        and (0.5 < probabilities).all()
        and (probabilities <= 1).all()
    )


def test_held_out_accuracy_does_not_depend_on_held_out_labels_or_metadata(
    spark, sample_dir, tmp_path
):
    docs = queries.read_corpus_table(spark, sample_dir)
    corrupted_lang_expr = "IF(crc32(string(doc_id)) % 4 = 2, 'xx', lang) AS lang"
    docs.selectExpr("doc_id", "text", corrupted_lang_expr).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(queries.identify_languages(spark, sample_dir).collect())
    assert sorted(queries.identify_languages(spark, str(tmp_path)).collect()) == rows
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    true_labels = dict(collect_sorted(docs, "doc_id", "lang"))
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )


def test_predicts_family_and_language_and_handles_edge_cases(spark):
    generator = TextGenerator(4)
    examples = [
        (lang, generator.prose(generator.randrange(5, 90), lang))
        for lang in SYLLABLES
        for _ in range(60)
    ]
    examples += [
        ("ja", "".join(generator.choices("日本語の文字列 ", k=40))) for _ in range(20)
    ]
    examples += [
        (None, generator.prose()),
        ("xx", None),
        ("xx", "123"),
        *examples[:1] * 500,
    ]
    model = fit_language_model(
        spark.createDataFrame(examples, EXAMPLES_SCHEMA), max_examples=200
    )
    assert {
        family: list(classifier.classes)
        for family, classifier in model.languages.items()
    } == {
        "germanic": ["de", "en"],
        "romance": ["es", "fr"],
        "ja": ["ja"],
    }

    french_with_german_prefix = (
        generator.prose(300, "de") + " " + generator.prose(9000, "fr")
    )
    test_rows = [
        (20, generator.prose(15, "es").upper()),
        (21, french_with_german_prefix),
        (22, "文字の日本語"),
    ]
    docs = with_colliding_columns(
        table(spark, make_edge_case_rows() + test_rows), "lang_pred", "SCORE"
    )
    rows = identify_languages(docs, model).collect()
    predicted = [(row.family_pred, row.lang_pred) for row in rows[-3:]]
    assert predicted == [("romance", "es"), ("romance", "fr"), ("ja", "ja")]
    assert {
        (row.lang_pred, row.score) for row in rows if row.doc_id in (1, 2, 3, 4)
    } == {("und", 0)}
    assert [row.lang_pred for row in rows if row.doc_id in (6, 7, 8)] == ["en"] * 5
    assert all(0 <= row.score <= 1 for row in rows)
    assert_colliding_columns_preserved(rows)
    assert identify_languages(table(spark, []), model).isEmpty()


def test_handles_empty_and_single_language_training_sets(spark):
    docs = table(spark, [(1, "any text")])
    for examples, expected in (([], ("und", 0)), ([("fi", "jotain")], ("fi", 1))):
        model = fit_language_model(spark.createDataFrame(examples, EXAMPLES_SCHEMA))
        assert collect_sorted(
            identify_languages(docs, model), "lang_pred", "score"
        ) == [expected]


def predict_with_reference_svm(
    features: np.ndarray, labels: np.ndarray, test_features: np.ndarray
) -> list[str]:
    """Predict classes by one-vs-one voting, solving each SVM exactly on its support vectors."""
    votes = [Counter() for _ in test_features]
    for positive_class, negative_class in combinations(sorted(set(labels)), 2):
        pair_mask = np.isin(labels, [positive_class, negative_class])
        signs = np.where(labels[pair_mask] == positive_class, 1.0, -1.0)
        signed_features = (
            np.column_stack([features[pair_mask], np.ones(pair_mask.sum())])
            * signs[:, None]
        )
        support = signed_features
        for _ in range(20):
            weights = (
                np.linalg.solve(
                    support @ support.T + np.eye(len(support)) / 4,
                    np.ones(len(support)),
                )
                @ support
            )
            support = signed_features[signed_features @ weights < 1]
        for vote_counts, margin in zip(
            votes, test_features @ weights[:-1] + weights[-1]
        ):
            vote_counts[positive_class if margin >= 0 else negative_class] += 1
    return [vote_counts.most_common(1)[0][0] for vote_counts in votes]


def test_hierarchical_predictions_match_reference_svm(spark):
    generator = TextGenerator(9)
    examples = [
        (lang, generator.prose(40, lang)) for lang in SYLLABLES for _ in range(30)
    ]
    mixed_texts = [
        f"{generator.prose(40, primary)} {generator.prose(10, secondary)}"
        for primary in SYLLABLES
        for secondary in SYLLABLES
    ]
    features, test_features = (
        language_id._build_ngram_profiles(pa.array(texts))
        for texts in ([text for _, text in examples], mixed_texts)
    )
    languages = np.array([lang for lang, _ in examples])
    families = np.where(np.isin(languages, ["de", "en"]), "germanic", "romance")
    predictions_by_family = {
        family: predict_with_reference_svm(
            features[families == family], languages[families == family], test_features
        )
        for family in set(families)
    }
    expected = [
        (doc_id, family, predictions_by_family[family][doc_id])
        for doc_id, family in enumerate(
            predict_with_reference_svm(features, families, test_features)
        )
    ]
    model = fit_language_model(spark.createDataFrame(examples, EXAMPLES_SCHEMA))
    result = identify_languages(table(spark, enumerate(mixed_texts)), model)
    assert collect_sorted(result, "doc_id", "family_pred", "lang_pred") == expected


def test_cyclic_vote_tie_resolves_to_most_probable_class():
    for margins, expected_class in [
        ((1, 1, -3), "c"),
        ((3, 1, -1), "a"),
        ((1, 3, -1), "b"),
    ]:
        pair_margins = zip([(0, 1), (1, 2), (0, 2)], margins)
        tournament = Tournament(
            np.array(list("abc")),
            {
                pair: learning.LinearModel(np.zeros(1), bias)
                for pair, bias in pair_margins
            },
        )
        assert tournament.play(np.zeros((1, 1)))[0] == [expected_class]


def test_fits_hundreds_of_languages_and_retains_rare_language_examples(
    spark, monkeypatch
):
    generator = TextGenerator(3)
    samples = []
    original_lowest_draws = learning.lowest_draws
    monkeypatch.setattr(
        learning,
        "lowest_draws",
        lambda *args: samples.append(original_lowest_draws(*args)) or samples[0],
    )
    vocabularies = {
        f"x{index}": [
            "".join(generator.choices("abcdefghiklmnoprstu", k=5)) for _ in range(9)
        ]
        for index in range(210)
    }

    def generate_text(lang: str) -> str:
        return " ".join(generator.choices(vocabularies[lang], k=25))

    examples = [
        (lang, generate_text(lang))
        for lang in vocabularies
        for _ in range({"x0": 4, "x1": 2000}.get(lang, 30))
    ]
    model = fit_language_model(
        spark.createDataFrame(examples, EXAMPLES_SCHEMA), max_examples=1260
    )
    sample_counts = Counter(row.lang for row in samples[0])
    assert (
        sample_counts.total() == 1260
        and len(sample_counts) == 210
        and sample_counts["x0"] == 4
        and sample_counts["x1"] < 15
    )
    assert len(model.languages) == language_id.MAX_LEARNT_FAMILIES
    predictions = collect_sorted(
        identify_languages(
            table(spark, enumerate(map(generate_text, vocabularies))), model
        ),
        "doc_id",
        "lang_pred",
    )
    assert np.mean([lang == f"x{doc_id}" for doc_id, lang in predictions]) > 0.95
