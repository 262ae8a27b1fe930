"""Quality rules combined by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule votes a document good or bad, or abstains. Rule accuracies are estimated without labels from how
the rules agree across the corpus, so failing a single noisy rule does not automatically reject a document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from routeworks.llm import signals
from routeworks.llm.documents import add_arrow_columns

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Counts per vote pattern are collected to the driver, and there can be up to 3 ** len(rules) patterns.
MAX_RULES = 12

# Smoothing prior: each rule starts with pseudo-counts of 8 correct votes out of 10 for each class.
_PRIOR_RIGHT, _PRIOR_VOTES = 8.0, 10.0
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class Rule:
    """A rule on the ratio of two of `signals.SIGNAL_NAMES`. `good` and `bad` are SQL conditions, such as `< 0.1`."""

    name: str
    part: str
    whole: str
    good: str
    bad: str

    @property
    def vote(self) -> str:
        """SQL for the vote: 1 (good), -1 (bad), or 0 if neither condition holds or the ratio is undefined."""
        ratio = f"try_divide({self.part}, {self.whole})"
        return f"CASE WHEN {ratio} {self.bad} THEN -1 WHEN {ratio} {self.good} THEN 1 ELSE 0 END"


RULES = (
    Rule("symbols", "n_symbols", "n_words", good="< 0.02", bad="> 0.1"),
    Rule("letters", "n_letters", "word_chars", good="> 0.92", bad="< 0.8"),
    Rule("capitals", "n_capitals", "n_letters", good="< 0.1", bad="> 0.4"),
    Rule("exclamations", "n_exclamations", "n_words", good="< 0.02", bad="> 0.2"),
    Rule(
        "word_length",
        "word_chars",
        "n_words",
        good="BETWEEN 3.5 AND 7",
        bad="NOT BETWEEN 3 AND 10",
    ),
    Rule(
        "function_words",
        "n_short_words",
        "n_words",
        good="BETWEEN 0.2 AND 0.6",
        bad="< 0.1",
    ),
    Rule("bare_words", "n_bare_words", "n_words", good="< 0.05", bad="> 0.2"),
    Rule(
        "sentences",
        "n_full_stops",
        "n_words",
        good="BETWEEN 0.02 AND 0.2",
        bad="NOT BETWEEN 0.005 AND 0.4",
    ),
    Rule("echoes", "n_echo_words", "n_words", good="< 0.04", bad="> 0.15"),
    Rule("repeated_phrases", "n_repeat_words", "n_words", good="< 0.15", bad="> 0.35"),
    Rule("repeated_lines", "n_dup_lines", "n_lines", good="< 0.1", bad="> 0.3"),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each rule's accuracy on good and on bad documents."""

    prior: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of a good document, and the weights of each rule's good and bad votes."""
        good = self.accuracy_on_good
        bad = self.accuracy_on_bad
        return (
            np.log(self.prior / (1 - self.prior)),
            np.log(good / (1 - bad)),
            np.log((1 - good) / bad),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        prior, good_weights, bad_weights = self.log_odds()
        return 1 / (
            1
            + np.exp(-(prior + (votes > 0) @ good_weights + (votes < 0) @ bad_weights))
        )

    def posterior_sql(self, votes_column: str) -> str:
        prior, good_weights, bad_weights = self.log_odds()
        terms = (
            f"array({bad:.17e}, 0D, {good:.17e})[{votes_column}[{index}] + 1]"
            for index, (good, bad) in enumerate(zip(good_weights, bad_weights))
        )
        return f"1 / (1 + exp(-({prior:.17e} + {' + '.join(terms)})))"


def estimate_accuracies(votes: np.ndarray, doc_counts: np.ndarray) -> LabelModel:
    """Estimate rule accuracies by expectation-maximisation over patterns of `votes`, weighted by `doc_counts`.

    Initially, each bad vote halves a document's probability of being good, which breaks the class symmetry.
    """
    posterior = 0.5 ** (votes < 0).sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        good_counts = doc_counts * posterior
        bad_counts = doc_counts * (1 - posterior)
        model = LabelModel(
            prior=(good_counts.sum() + 1) / (doc_counts.sum() + 2),
            accuracy_on_good=(good_counts @ (votes > 0) + _PRIOR_RIGHT)
            / (good_counts @ (votes != 0) + _PRIOR_VOTES),
            accuracy_on_bad=(bad_counts @ (votes < 0) + _PRIOR_RIGHT)
            / (bad_counts @ (votes != 0) + _PRIOR_VOTES),
        )
        posterior, prev_posterior = model.posterior(votes), posterior
        if np.allclose(posterior, prev_posterior, rtol=0, atol=_TOLERANCE):
            break
    return model


def add_rule_votes(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add the `signals.SIGNAL_NAMES` counts, the `base_failed` flag, and a `votes` array in the order of `rules`."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"Give between 1 and {MAX_RULES} rules")
    with_signals = add_arrow_columns(
        docs,
        signals.all_counts,
        ", ".join(f"{name} long" for name in signals.SIGNAL_NAMES),
    )
    return with_signals.withColumns(
        {
            "base_failed": expr(
                f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
            ),
            "votes": expr(f"array({', '.join(rule.vote for rule in rules)})"),
        }
    )


def fit_label_model(docs: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit the label model on all rows. Vote patterns are aggregated once and reused in every EM iteration."""
    patterns = sorted(
        add_rule_votes(docs.select("text"), rules).groupBy("votes").count().collect()
    )
    votes = np.array([votes for votes, _ in patterns], int).reshape(-1, len(rules))
    return estimate_accuracies(votes, np.array([count for _, count in patterns], float))


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Add signal counts, rule votes, `quality_probability` and a `kept` flag to every row.

    A document is kept if its probability reaches `threshold`, unless it fails the basic length or repetition
    check (`base_failed`). Null or empty text has no words: all rules abstain, its probability is the prior,
    and it is not kept. Ids are ignored, and duplicate rows are counted separately.
    """
    probability_sql = fit_label_model(docs, rules).posterior_sql("votes")
    scored = add_rule_votes(docs, rules).withColumn(
        "quality_probability", expr(probability_sql)
    )
    return scored.withColumn(
        "kept", expr(f"NOT base_failed AND quality_probability >= {threshold}")
    )
