"""Document quality classification by co-training (Blum and Mitchell, 1998).

Two logistic regressions are trained on different views of a document:

- content: hashed word and suffix counts, and repetition signals;
- metadata: the page's origin, size, layout and character class ratios. No lexical features.

In each round, each view pseudo-labels the unlabelled documents that it scores with high confidence, and the other
view trains on them. Finally, both are calibrated on held-out labelled documents and their log odds are averaged.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from routeworks.functions.relational import aggregate, null_safe_join
from routeworks.llm import learning, signals
from routeworks.llm.documents import add_arrow_columns
from routeworks.llm.learning import LinearModel
from routeworks.llm.words import Words, mix64, to_byte_buffer
from routeworks.sources.scratch import stage_with_counts

METADATA_COLUMNS = ("source", "lang")

_WORD_BUCKETS = 128
_ENDING_BUCKETS = 256
_ORIGIN_BUCKETS = 64
_WORD_RATIO_SIGNALS = (
    "n_repeat_words",
    "n_echo_words",
    "n_short_words",
    "n_bare_words",
)
_CHARACTER_RATIO_SIGNALS = (
    "word_chars",
    "n_symbols",
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_full_stops",
    "n_exclamations",
)
_NUM_LAYOUT_FEATURES = 5
_FEATURE_DIMS = {
    "content": _WORD_BUCKETS + _ENDING_BUCKETS + len(_WORD_RATIO_SIGNALS),
    "metadata": _ORIGIN_BUCKETS + len(_CHARACTER_RATIO_SIGNALS) + _NUM_LAYOUT_FEATURES,
}
_L2_PENALTY = 0.02
_CALIBRATION_STRIDE = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. At most `max_labelled + 4 * exchanges * pseudo_labels` rows are collected to the driver.

    In each of `exchanges` rounds, both views score all unlabelled documents. Among those where a view's class
    probability reaches `confidence`, about `pseudo_labels` per class are added to the other view's training set.
    """

    max_labelled: int = 8000
    exchanges: int = 3
    pseudo_labels: int = 250
    confidence: float = 0.95


@dataclass(frozen=True)
class QualityModel:
    """The calibrated classifier for each view, and the number of pseudo-labels it received from the other."""

    views: dict[str, LinearModel]
    metadata_columns: tuple[str, ...]
    pseudo_labels_taken: dict[str, int]

    def score(self, texts: pa.Array, *origins: pa.Array) -> dict[str, np.ndarray]:
        log_odds = _predict_log_odds(self.views, _extract_features(texts, *origins))
        log_odds["quality"] = (log_odds["content"] + log_odds["metadata"]) / 2
        return {
            f"{name}_score": learning.sigmoid(values)
            for name, values in log_odds.items()
        }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
    metadata_columns: Sequence[str] = METADATA_COLUMNS,
) -> QualityModel:
    """Co-train a model on `docs`, using `labels` that give a `quality` of 0 or 1 for some `doc_id` values.

    Duplicate labels are resolved by majority vote. A tie, a null label or a null id leaves a document
    unlabelled. Without examples of both classes, the model scores every document 0.5.
    """
    features = add_arrow_columns(
        docs,
        _extract_features,
        "content binary, metadata binary",
        *_metadata_bucket_exprs(metadata_columns),
    )
    features = features.selectExpr(
        "doc_id", *_FEATURE_DIMS, f"{learning.draw('doc_id', *_FEATURE_DIMS)} AS draw"
    )
    majority_sql = "CASE sign(avg(int(quality)) - 0.5) WHEN 1 THEN true WHEN -1 THEN false END AS good"
    majority_labels = aggregate(
        labels.filter("doc_id IS NOT NULL"), ["doc_id"], majority_sql
    )
    corpus, (n_labelled,) = stage_with_counts(
        null_safe_join(features, majority_labels, ["doc_id"]).drop("doc_id"),
        "good IS NOT NULL",
    )

    candidates = corpus.filter(
        f"good IS NOT NULL AND draw * {n_labelled} < {config.max_labelled}"
    )
    sample = learning.lowest_draws(candidates, config.max_labelled)
    if len({row.good for row in sample}) < 2:
        neutral_models = {
            view: LinearModel(np.zeros(dim), 0.0) for view, dim in _FEATURE_DIMS.items()
        }
        return QualityModel(
            neutral_models, tuple(metadata_columns), dict.fromkeys(_FEATURE_DIMS, 0)
        )

    # Stratify the holdout set. Excluding the first and last rows keeps both classes in the training set.
    sample.sort(key=lambda row: row.good)
    held_out = sample[1:-1:_CALIBRATION_STRIDE]
    del sample[1:-1:_CALIBRATION_STRIDE]
    pseudo_labels: dict[str, dict[float, Row]] = {view: {} for view in _FEATURE_DIMS}
    models = {
        view: learning.fit_logistic(*_to_training_arrays(sample, view), _L2_PENALTY)
        for view in _FEATURE_DIMS
    }
    for iteration in range(config.exchanges):
        new_labels = _sample_pseudo_labels(
            corpus.filter("good IS NULL"), models, config, iteration
        )
        for view, view_labels in pseudo_labels.items():
            view_labels.update(
                {row.document: row for row in new_labels if row.teacher != view}
            )
            models[view] = learning.fit_logistic(
                *_to_training_arrays([*sample, *view_labels.values()], view),
                _L2_PENALTY,
            )
    calibrated = {
        view: learning.calibrate(model, *_to_training_arrays(held_out, view))
        for view, model in models.items()
    }
    return QualityModel(
        calibrated,
        tuple(metadata_columns),
        {view: len(rows) for view, rows in pseudo_labels.items()},
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `quality_score`, a score for each view, and a `kept` flag for `quality_score >= threshold`.

    Null text is scored as empty text, and null metadata is treated as its own category. There is no
    shuffle, so duplicate rows and irregular ids pass through; see `documents`.
    """
    schema = "quality_score double, content_score double, metadata_score double"
    scored = add_arrow_columns(
        docs, model.score, schema, *_metadata_bucket_exprs(model.metadata_columns)
    )
    return scored.withColumn("kept", col("quality_score") >= threshold)


def _sample_pseudo_labels(
    unlabelled: DataFrame,
    models: dict[str, LinearModel],
    config: CoTrainingConfig,
    iteration: int,
) -> list[Row]:
    """Score all unlabelled rows and sample confident predictions evenly by view (`teacher`) and class (`good`)."""
    min_log_odds = np.log(config.confidence / (1 - config.confidence))

    def predict_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for view, log_odds in _predict_log_odds(models, batch).items():
                labelled = batch.append_column("teacher", pa.repeat(view, len(batch)))
                yield labelled.append_column("good", pa.array(log_odds > 0)).filter(
                    np.abs(log_odds) >= min_log_odds
                )

    schema = (
        "document double, content binary, metadata binary, teacher string, good boolean"
    )
    candidates = unlabelled.selectExpr("draw AS document", *_FEATURE_DIMS).mapInArrow(
        predict_labels, schema
    )
    sample_filters = (
        f"(teacher = '{teacher}' AND good = {good} AND draw * {count} < {config.pseudo_labels})"
        for teacher, good, count in candidates.groupBy("teacher", "good")
        .count()
        .collect()
    )
    keyed = candidates.withColumn(
        "draw", expr(learning.draw("document", "teacher", str(iteration)))
    )
    return learning.lowest_draws(
        keyed.filter(" OR ".join(sample_filters) or "false"), 4 * config.pseudo_labels
    )


def _to_training_arrays(rows: list[Row], view: str) -> tuple[np.ndarray, np.ndarray]:
    return learning.unpack_features(
        [row[view] for row in rows], _FEATURE_DIMS[view]
    ), np.array([row.good for row in rows], bool)


def _predict_log_odds(
    models: dict[str, LinearModel], packed: pa.RecordBatch | dict[str, pa.Array]
) -> dict[str, np.ndarray]:
    return {
        view: model(learning.unpack_features(packed[view], _FEATURE_DIMS[view]))
        for view, model in models.items()
    }


def _metadata_bucket_exprs(columns: Sequence[str]) -> list[str]:
    return [
        f"pmod(xxhash64({index}, `{name}`), {_ORIGIN_BUCKETS})"
        for index, name in enumerate(columns)
    ]


def _extract_features(texts: pa.Array, *origins: pa.Array) -> dict[str, pa.Array]:
    return {
        "content": learning.pack_features(_extract_content_features(texts)),
        "metadata": learning.pack_features(_extract_metadata_features(texts, origins)),
    }


def _extract_content_features(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts)
    hashes = words.hashes()
    doc_indices = words.owners()
    suffix_hashes = mix64(
        words.data[words.ends - 2].astype(np.uint64) << np.uint64(8)
        | words.data[words.ends - 1]
    )

    def vectorize(values: np.ndarray, n_buckets: int) -> np.ndarray:
        flat_indices = doc_indices * n_buckets + (values.view(np.int64) & n_buckets - 1)
        return learning.sqrt_normalize(
            np.bincount(flat_indices, minlength=len(texts) * n_buckets).reshape(
                -1, n_buckets
            )
        )

    counts = signals.count_words(words, hashes)
    ratios = [
        counts[name] / np.maximum(words.counts, 1) for name in _WORD_RATIO_SIGNALS
    ]
    return np.column_stack(
        [
            vectorize(hashes, _WORD_BUCKETS),
            vectorize(suffix_hashes, _ENDING_BUCKETS),
            *ratios,
        ]
    )


def _extract_metadata_features(
    texts: pa.Array, origins: Sequence[pa.Array]
) -> np.ndarray:
    # Use a small feature value so that the L2 penalty prevents overfitting to rare sources.
    origin_features = np.zeros((len(texts), _ORIGIN_BUCKETS))
    for buckets in origins:
        origin_features[np.arange(len(texts)), buckets.to_numpy()] = 0.1

    data, offsets = to_byte_buffer(texts)
    n_bytes = np.maximum(np.diff(offsets), 1)
    counts = signals.count_characters(texts) | signals.count_lines(texts)
    n_lines = np.maximum(counts["n_lines"], 1)
    codec = pa.Codec("lz4_raw")
    compressed_sizes = np.array(
        [codec.compress(text).size for text in np.split(data, offsets[1:-1])]
    )
    log_sizes = [np.log2(size) / 24 for size in (n_bytes, n_lines, n_bytes / n_lines)]
    char_features = [
        np.sqrt(counts[name] / n_bytes) for name in _CHARACTER_RATIO_SIGNALS
    ]
    return np.column_stack(
        [
            origin_features,
            *char_features,
            *log_sizes,
            counts["n_dup_lines"] / n_lines,
            compressed_sizes / n_bytes,
        ]
    )
