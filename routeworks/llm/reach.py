"""Prune seed positions that cannot extend into a passage, without running the alignment.

A word n-gram is matched if it occurs in some candidate source. An alignment needs an edit within every
unmatched n-gram that it spans. Placing each such edit as late as possible gives an upper bound on the length
of any alignment. A position is pruned only if that bound is too short, so there are no false negatives.
"""

import math

import numpy as np

from routeworks.llm.chaining import PassageConfig


def get_ngram_size(passages: PassageConfig) -> int:
    """Return the largest n, up to the seed length, for which sharing no n-gram exceeds the allowed edit rate."""
    return min(passages.words_per_edit - 1, passages.seed_words)


def get_pruning_margin(passages: PassageConfig) -> int:
    """Return the words of context needed to prove that an alignment stops, even after matching almost a passage."""
    edit_cost = passages.words_per_edit
    ngram_size = get_ngram_size(passages)
    dropoff_words = ngram_size * (
        math.ceil(
            (edit_cost * passages.max_burst + ngram_size) / (edit_cost - ngram_size)
        )
        + 1
    )
    return (
        math.ceil(
            (passages.min_words + dropoff_words + 2) * (edit_cost + 1) / edit_cost
        )
        + passages.max_burst
        + 1
    )


def may_reach_passage_length(
    match_mask: np.ndarray,
    ngram_size: int,
    cores: np.ndarray,
    excerpts: np.ndarray,
    margin: int,
    passages: PassageConfig,
) -> np.ndarray:
    """Return, for each core span, whether an alignment seeded in it may reach the minimum passage length.

    `match_mask` indicates, for each word of the concatenated excerpts, whether the n-gram starting there is matched.
    `cores` and their `excerpts` each hold a row of starts and a row of ends. Both texts are available for `margin`
    words around the seed; an alignment still active where the source context may end is assumed to be a passage.
    """
    edit_cost = passages.words_per_edit
    n_words = len(match_mask)
    lookahead = (
        passages.seed_words
        + (margin - passages.max_burst - 1) * edit_cost // (edit_cost + 1)
        - 1
    )
    end = _max_alignment_ends(
        match_mask, ngram_size, cores[1], excerpts[1], cores[0] + lookahead, passages
    )
    reversed_mask = np.roll(match_mask, ngram_size - 1)[::-1]
    start = n_words - _max_alignment_ends(
        reversed_mask,
        ngram_size,
        n_words - cores[0],
        n_words - excerpts[0],
        n_words - cores[1] + lookahead,
        passages,
    )
    return end - start >= passages.min_words


def _max_alignment_ends(
    match_mask: np.ndarray,
    ngram_size: int,
    origins: np.ndarray,
    limits: np.ndarray,
    context_ends: np.ndarray,
    passages: PassageConfig,
) -> np.ndarray:
    """Return the furthest end of an alignment through each origin, or a full passage ahead if the context runs out."""
    edit_cost = passages.words_per_edit
    positions = np.arange(len(match_mask) + 1, dtype=np.int32)
    run_end = np.minimum.accumulate(
        np.where(np.append(match_mask, False), positions[-1], positions)[::-1]
    )[::-1] + (ngram_size - 1)
    best_ends = origins.copy()
    out_of_context = np.zeros(len(origins), bool)
    active = np.arange(len(origins))
    position = origins
    best_score = origins
    peak_score = origins
    penalty = 0
    while len(active):
        current_ends = np.minimum(run_end[position], limits[active])
        score = current_ends - penalty
        peak_score = np.maximum(peak_score, position - penalty)
        # An actual edit may occur `ngram_size - 1` words earlier, lowering the score a later end must beat by as much.
        may_improve = score > np.maximum(best_score - (ngram_size - 1), origins[active])
        best_ends[active[may_improve]] = current_ends[may_improve]
        out_of_context[active] = current_ends >= context_ends[active]
        can_extend = (
            (score >= peak_score - edit_cost * passages.max_burst)
            & (current_ends < limits[active])
            & ~out_of_context[active]
        )
        active = active[can_extend]
        position = current_ends[can_extend] + 1
        best_score = np.maximum(best_score, score)[can_extend]
        peak_score = peak_score[can_extend]
        penalty += edit_cost

    # An alignment ends with its seed, or with enough matching words to offset the cost of the preceding edit.
    min_final_run = min(passages.seed_words, edit_cost)
    valid_ends = np.append(
        0, np.flatnonzero(run_end - positions >= min_final_run) + min_final_run
    )
    max_ends = np.maximum(
        origins, valid_ends[valid_ends.searchsorted(best_ends, "right") - 1]
    )
    return np.where(out_of_context, origins + passages.min_words, max_ends)
