"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed byte n-grams.
A classifier trained on only two related languages can focus on the features that distinguish them.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from routeworks.functions.relational import aggregate, null_safe_join
from routeworks.llm import learning
from routeworks.llm.documents import add_arrow_columns, interim_steps
from routeworks.llm.learning import LinearModel
from routeworks.llm.words import to_byte_buffer

UNDETERMINED = "und"

# ISO 639-1 codes by family. Families for other labels are learnt from the training data.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ne", "pa", "ur"),
    "austronesian": ("id", "jv", "ms", "tl"),
}

# Each pair of families needs a classifier, so unlisted labels are clustered into at most this many families.
MAX_LEARNT_FAMILIES = 16

_HASH_BITS = 12
_NUM_FEATURES = 1 << _HASH_BITS
_SVM_COST = 2.0
_SPACE = 0x20
_LETTER_OR_SPACE = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint32,
)


def _build_ngram_profiles(texts: pa.Array) -> np.ndarray:
    """Build hashed byte bigram and trigram features from each lowercased text, with digits and punctuation as spaces."""
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(
            "", pc.utf8_lower(texts).cast(pa.string()), " ", " "
        )
    )
    letters = _LETTER_OR_SPACE.take(data)
    bigrams = letters[:-2] << 8 | letters[1:-1]
    ngrams = np.stack([bigrams, bigrams << 8 | letters[2:]])
    buckets = ngrams * np.uint32(0x9E3779B1) >> 32 - _HASH_BITS
    # Runs of spaces carry no language signal, so count them in an extra bucket that is discarded.
    buckets[:, bigrams == (_SPACE << 8 | _SPACE)] = _NUM_FEATURES
    counts = [
        np.bincount(buckets[:, start : end - 2].ravel(), minlength=_NUM_FEATURES + 1)[
            :_NUM_FEATURES
        ]
        for start, end in zip(offsets[:-1], offsets[1:])
    ]
    return learning.sqrt_normalize(np.array(counts))


@dataclass(frozen=True)
class Tournament:
    """One-vs-one classifier with one SVM per pair of classes, whose margin is the log odds of the first class."""

    classes: np.ndarray
    machines: dict[tuple[int, int], LinearModel]

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "Tournament":
        classes, class_indices = np.unique(labels, return_inverse=True)
        classifiers = {}
        for pair in combinations(range(len(classes)), 2):
            pair_mask = np.isin(class_indices, pair)
            examples = features[pair_mask], class_indices[pair_mask] == pair[0]
            classifiers[pair] = learning.calibrate(
                learning.fit_support_vector_machine(*examples, _SVM_COST), *examples
            )
        return cls(classes, classifiers)

    def play(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the class with the most pairwise votes and its probability, breaking ties by probability.

        Probabilities are estimated by pairwise coupling (Price et al., 1994).
        """
        votes, odds_against = np.zeros((2, len(features), len(self.classes)))
        for (first, second), classifier in self.machines.items():
            margins = np.clip(classifier(features), -30, 30)
            votes[:, first] += margins >= 0
            votes[:, second] += margins < 0
            odds_against[:, first] += np.exp(-margins)
            odds_against[:, second] += np.exp(margins)
        probabilities = 1 / (1 + odds_against)
        best_indices = np.argmax(votes + probabilities / 2, axis=1)
        return self.classes[best_indices], probabilities[
            np.arange(len(features)), best_indices
        ] / probabilities.sum(axis=1)


@dataclass(frozen=True)
class LanguageModel:
    families: Tournament
    languages: dict[str, Tournament]

    def predict(self, texts: pa.Array) -> dict[str, np.ndarray]:
        family, language = np.full((2, len(texts)), UNDETERMINED, object)
        score = np.zeros(len(texts))
        valid_indices = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
        )
        if self.languages and len(valid_indices):
            features = _build_ngram_profiles(texts.take(valid_indices))
            family[valid_indices], score[valid_indices] = self.families.play(features)
            for family_name, classifier in self.languages.items():
                family_mask = family[valid_indices] == family_name
                language[valid_indices[family_mask]], conditional_probability = (
                    classifier.play(features[family_mask])
                )
                score[valid_indices[family_mask]] *= conditional_probability
        return {"lang_pred": language, "score": score, "family_pred": family}


def fit_language_model(
    examples: DataFrame,
    max_examples: int = 6000,
    families: Mapping[str, tuple[str, ...]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train on the `text` and `lang` of at most `max_examples` distinct texts, sampled evenly across languages.

    Rows without a language or without a letter are ignored. Texts are sampled by hash, so the model
    depends neither on ids nor on row order, and duplicate texts count once. A language with fewer texts
    than its quota keeps them all. Any number of languages is supported; one text is sampled from each
    before a second is sampled from any.
    """
    valid_examples = examples.filter(
        r"lang IS NOT NULL AND text RLIKE '\\p{L}'"
    ).selectExpr("lang", "text", f"{learning.draw('text', 'lang')} AS draw")
    with interim_steps(examples.sparkSession) as save:
        sampling_keys = save(valid_examples.select("lang", "draw").distinct())
        language_stats = aggregate(
            sampling_keys, ["lang"], "count(*) AS texts", "min(draw) AS lowest"
        )
        # `draw` is uniformly distributed, so this approximates a text's rank within its language.
        selected_keys = (
            null_safe_join(sampling_keys, language_stats, ["lang"])
            .orderBy(expr("(draw - lowest) * texts"), "draw")
            .limit(max_examples)
        )
        sampled_examples = valid_examples.join(
            broadcast(selected_keys), ["lang", "draw"], "left_semi"
        )
        with_profiles = add_arrow_columns(
            sampled_examples,
            lambda texts: {
                "profile": learning.pack_features(_build_ngram_profiles(texts))
            },
            "profile binary",
        )
        sample = learning.lowest_draws(with_profiles.drop("text"), max_examples)

    features = learning.unpack_features([row.profile for row in sample], _NUM_FEATURES)
    lang_labels = np.array([row.lang for row in sample], object)
    family_by_lang = {
        member: family for family, members in families.items() for member in members
    }
    unlisted_profiles = {
        name: features[lang_labels == name].mean(axis=0)
        for name in sorted(set(lang_labels) - family_by_lang.keys())
    }
    family_by_lang |= {
        member: min(members)
        for members in _cluster_languages(unlisted_profiles, MAX_LEARNT_FAMILIES)
        for member in members
    }
    family_labels = np.array([family_by_lang[name] for name in lang_labels], object)
    lang_classifiers = {
        name: Tournament.fit(
            features[family_labels == name], lang_labels[family_labels == name]
        )
        for name in set(family_labels)
    }
    return LanguageModel(Tournament.fit(features, family_labels), lang_classifiers)


def _cluster_languages(
    profiles: dict[str, np.ndarray], max_clusters: int
) -> list[list[str]]:
    """Form at most `max_clusters` clusters by recursively bisecting the profiles along their first principal component."""
    if min(len(profiles), max_clusters) <= 1:
        return [list(profiles)] if profiles else []
    centred = np.array(list(profiles.values())) - np.mean(
        list(profiles.values()), axis=0
    )
    names = [
        name
        for _, name in sorted(
            zip(np.linalg.eigh(centred @ centred.T).eigenvectors[:, -1], profiles)
        )
    ]
    halves = names[: len(names) // 2], names[len(names) // 2 :]
    return [
        cluster
        for half in halves
        for cluster in _cluster_languages(
            {name: profiles[name] for name in half}, max_clusters // 2
        )
    ]


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its probability `score`, and `family_pred` to every row, based only on its full text.

    A text that is null or has no letter is `und` with score 0, as is every text if the model had no training
    examples. There is no shuffle, so duplicate rows and irregular ids pass through; see `documents`.
    """
    return add_arrow_columns(
        docs, model.predict, "lang_pred string, score double, family_pred string"
    )
