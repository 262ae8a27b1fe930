"""Seed-chain-extend alignment of passages shared by two texts, each represented as an array of word hashes."""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np

from routeworks.llm import edit_distance
from routeworks.llm.words import shingle_hashes

# A seed match, as its start offsets in the text and in the source.
Anchor = tuple[int, int]

# The longest common subsequence (LCS) prefilter is quadratic, so longer spans skip it and go straight to alignment.
_COUNTED_WORDS = 1024


@dataclass(frozen=True)
class Excerpt:
    """A slice of a text's `words` starting at offset `skipped`. `goes_on` is true if the text continues past it."""

    words: np.ndarray
    skipped: int = 0
    goes_on: bool = False

    @cached_property
    def forwards(self) -> list[int]:
        return self.words.tolist()

    @cached_property
    def backwards(self) -> list[int]:
        return self.forwards[::-1]


class Alignment(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    edits: int


class MaxFenwickTree:
    """Fenwick tree for prefix maxima, with O(log n) updates and queries."""

    def __init__(self, size: int, initial: tuple):
        self._tree = [initial] * (size + 1)

    def offer(self, position: int, value: tuple) -> None:
        node = position + 1
        while node < len(self._tree) and self._tree[node] < value:
            self._tree[node] = value
            node += node & -node

    def below(self, position: int) -> tuple:
        best = self._tree[0]
        while position:
            best = max(best, self._tree[position])
            position &= position - 1
        return best


def find_collinear_chains(
    anchors: Sequence[Anchor], reward: int
) -> Iterator[list[Anchor]]:
    """Partition anchors into chains whose offsets increase in both texts, yielding the best chain first.

    A chain scores `reward` per anchor, minus one per word it advances in either text. This gap cost separates
    into one term per adjacent anchor, so a single prefix-maximum query finds the best predecessor.
    """
    anchors = sorted(anchors, key=lambda anchor: (anchor[0], -anchor[1]))
    source_positions = sorted({source_pos for _, source_pos in anchors})
    tree = MaxFenwickTree(len(source_positions), (-1, -1))
    scores, predecessors = [], []
    for index, (pos, source_pos) in enumerate(anchors):
        source_rank = bisect_left(source_positions, source_pos)
        prefix_max, predecessor = tree.below(source_rank)
        prefix_score = prefix_max - pos - source_pos
        scores.append(reward + max(prefix_score, 0))
        predecessors.append(predecessor if prefix_score > 0 else None)
        tree.offer(source_rank, (scores[index] + pos + source_pos, index))

    unassigned = set(range(len(anchors)))
    for index in sorted(unassigned, key=lambda i: -scores[i]):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


@dataclass(frozen=True)
class PassageConfig:
    """Thresholds and search parameters for detecting duplicate passages.

    A passage has at least `min_words` words and at most one edit per `words_per_edit` words. Extension stops
    once it falls `max_burst` edits behind that rate, and ends that do not improve on the rate are trimmed.
    Every n-gram of `seed_words` words is a seed, and chaining rewards seeds up to `max_gap` words apart.

    A span of `n` words holds `n // seed_words` non-overlapping seeds and each edit breaks at most one, so fewer
    edits than that always leave a seed intact. The settings must guarantee this at one edit per
    `words_per_seeded_edit` words. A passage with more edits is found only if a seed happens to remain intact.
    """

    min_words: int = 50
    words_per_edit: int = 5
    max_burst: int = 6
    seed_words: int = 8
    words_per_seeded_edit: int = 10
    max_gap: int = 100

    def __post_init__(self) -> None:
        if (
            min(
                self.min_words,
                self.seed_words,
                self.words_per_edit - 1,
                self.words_per_seeded_edit - 1,
            )
            < 1
        ):
            raise ValueError("Seeds need a length, and a passage more words than edits")
        # Any longer passage splits into parts of these lengths, one of which has at most the overall edit rate.
        lengths = range(self.min_words, 2 * self.min_words)
        if any(
            length // self.seed_words <= length // self.words_per_seeded_edit
            for length in lengths
        ):
            raise ValueError(
                "An edited passage of min_words could lie between two seeds"
            )

    def dying_words(self, ngram_size: int) -> int:
        """Return the number of words within which extension stops if the texts share no n-gram of this size."""
        return (
            ngram_size
            * (
                self.words_per_edit
                * self.max_burst
                // (self.words_per_edit - ngram_size)
                + 1
            )
            + 1
        )

    def seeds(self, words: np.ndarray) -> np.ndarray:
        """Return the hash of each n-gram of `seed_words` words."""
        return shingle_hashes(words.astype(np.uint64), self.seed_words)[
            : max(len(words) - self.seed_words + 1, 0)
        ]


def find_diagonal_runs(
    positions: np.ndarray, source_positions: np.ndarray
) -> list[tuple[Anchor, Anchor]]:
    """Return the first and last anchor of each run of anchors with consecutive offsets in both texts."""
    order = np.lexsort((positions, source_positions - positions))
    text_pos = positions[order]
    source_pos = source_positions[order]
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = (text_pos[1:] - text_pos[:-1] != 1) | (
        source_pos[1:] - source_pos[:-1] != 1
    )
    firsts, lasts = (
        zip(text_pos[mask].tolist(), source_pos[mask].tolist())
        for mask in (is_boundary[:-1], is_boundary[1:])
    )
    return list(zip(firsts, lasts))


def _extend_exact_match(
    text: list[int], source: list[int], pos: int, source_pos: int
) -> Anchor:
    """Advance both offsets to the first mismatch or the end of either text."""
    diagonal = source_pos - pos
    limit = min(len(text), len(source) - diagonal)
    while pos < limit and text[pos] == source[pos + diagonal]:
        pos += 1
    return pos, pos + diagonal


def _find_shared_bounds(
    text: list[int], source: list[int], ngram_size: int
) -> list[int]:
    """Return the start of the first shared n-gram and the end of the last, in the text and then in the source."""
    ngrams = [
        list(zip(*(words[offset:] for offset in range(ngram_size))))
        for words in (text, source)
    ]
    if not (shared := set(ngrams[0]).intersection(ngrams[1])):
        return [0, 0, 0, 0]
    masks = [bytes(map(shared.__contains__, grams)) for grams in ngrams]
    return [pos for mask in masks for pos in (mask.find(1), mask.rfind(1) + ngram_size)]


def _lcs_length(text: list[int], source: list[int]) -> int:
    """Return the LCS length using a bit-parallel algorithm with one bit per source word (Hyyrö, 2004)."""
    match_masks: dict[int, int] = {}
    for pos, word in enumerate(source):
        match_masks[word] = match_masks.get(word, 0) | 1 << pos
    unmatched = full_mask = (1 << len(source)) - 1
    for match_mask in filter(None, map(match_masks.get, text)):
        matched = unmatched & match_mask
        unmatched = (unmatched + matched) | (unmatched - matched)
    return len(source) - (unmatched & full_mask).bit_count()


class Aligner:
    """Aligns two excerpts. `cut_short` is set if an extension is still active at a truncated excerpt boundary.

    `may_align` sets `confines` to the (start, end, source_start, source_end) bounds of all alignments seeded in
    two spans, provided those alignments end within the excerpts.
    """

    def __init__(self, text: Excerpt, source: Excerpt, passages: PassageConfig):
        self.rule, self.cut_short = passages, False
        self.confines: tuple[int, int, int, int] | None = None
        self._ends: tuple[int, int, int, int] | None = None
        self._excerpts = text, source
        self._text = text.forwards
        self._source = source.forwards
        self._forwards = text.forwards, source.forwards, text.goes_on, source.goes_on
        self._backwards = (
            text.backwards,
            source.backwards,
            text.skipped > 0,
            source.skipped > 0,
        )

    def may_align(
        self, start: int, end: int, source_start: int, source_end: int
    ) -> bool:
        """Return False if the texts diverge too close to these spans for any seed in them to extend to a passage."""
        config = self.rule
        size = len(self._text)
        source_size = len(self._source)
        lengths = end - start, source_end - source_start
        forward = self._in_touch(self._forwards, start, source_start, *lengths)
        backward = forward and self._in_touch(
            self._backwards, size - end, source_size - source_end, *lengths
        )
        self.confines = backward and (
            size - backward[0],
            forward[0],
            source_size - backward[1],
            forward[1],
        )
        self._ends = self.confines
        if not self.confines:
            return True
        low, high, source_low, source_high = self.confines
        min_matches = config.min_words - config.min_words // config.words_per_edit
        if high - low < config.min_words or source_high - source_low < min_matches:
            return False

        # Each end of an alignment is either its seed or a run of matches long enough to offset the preceding edit.
        text_span = self._text[low:high]
        source_span = self._source[source_low:source_high]
        min_end_matches = min(config.seed_words, config.words_per_edit)
        first, last, source_first, source_last = _find_shared_bounds(
            text_span, source_span, min_end_matches
        )
        self._ends = (
            low + first,
            low + last,
            source_low + source_first,
            source_low + source_last,
        )
        text_span = text_span[first:last]
        source_span = source_span[source_first:source_last]
        if len(text_span) < config.min_words or len(source_span) < min_matches:
            return False
        return (
            len(source_span) > _COUNTED_WORDS
            or _lcs_length(text_span, source_span) >= min_matches
        )

    def passages(
        self, span_bounds: Sequence[int], hints: Sequence[Anchor] = ()
    ) -> list[Alignment]:
        """Find passages from the seeds shared by two spans. Each passage covers words that earlier ones do not.

        Chains are aligned first. Each diagonal run they leave uncovered is then aligned individually, as is each hint.
        """
        config = self.rule
        covered = bytearray(len(self._text))
        alignments = []
        attempted = set()

        def has_uncovered_words(first: Anchor, last: Anchor) -> bool:
            return covered.find(0, first[0], last[0] + config.seed_words) >= 0

        def try_add_passage(first: Anchor, last: Anchor, edits: int = 0) -> None:
            passage = (
                None
                if (first, last, edits) in attempted
                else self.passage(first, last, edits)
            )
            attempted.add((first, last, edits))
            if passage and covered.find(0, passage.start, passage.end) >= 0:
                covered[passage.start : passage.end] = b"\1" * (
                    passage.end - passage.start
                )
                alignments.append(passage)

        runs = self._shared_runs(*span_bounds) if self.may_align(*span_bounds) else []
        if len(runs) <= 1 and not hints:
            return [passage for run in runs if (passage := self.passage(*run))]
        sampled_anchors = {
            (pos + offset, source_pos + offset)
            for (pos, source_pos), (last_pos, _) in runs
            for offset in (*range(0, last_pos - pos, config.seed_words), last_pos - pos)
        }
        for chain in find_collinear_chains(
            [*sampled_anchors.union(hints)], 2 * config.max_gap
        ):
            for segment in (
                self._close_stretches(chain)
                if has_uncovered_words(chain[0], chain[-1])
                else ()
            ):
                try_add_passage(*segment)
        for run in runs:
            if has_uncovered_words(*run):
                try_add_passage(*run)
        for hint in hints:
            try_add_passage(hint, hint)
        return alignments

    def passage(self, first: Anchor, last: Anchor, edits: int = 0) -> Alignment | None:
        """Extend an anchored span containing `edits` edits in both directions. Return None if it is not a passage."""
        size = len(self._text)
        source_size = len(self._source)
        rev_end, source_rev_end = _extend_exact_match(
            *self._backwards[:2], size - first[0], source_size - first[1]
        )
        end, source_end = _extend_exact_match(self._text, self._source, *last)
        max_left = max_right = math.inf
        if self._ends:
            low, high, source_low, source_high = self._ends
            if (
                low <= first[0]
                and last[0] < high
                and source_low <= first[1]
                and last[1] < source_high
            ):
                max_left = self._most_gained(
                    size - rev_end - low, source_size - source_rev_end - source_low
                )
                max_right = self._most_gained(high - end, source_high - source_end)
        if end + rev_end - size + max_left + max_right < self.rule.min_words:
            return None
        if max_left:
            rev_end, source_rev_end, left_edits = self._extend(
                self._backwards, rev_end, source_rev_end, max_left
            )
            edits += left_edits
        if end + rev_end - size + max_right < self.rule.min_words:
            return None
        if max_right:
            end, source_end, right_edits = self._extend(
                self._forwards, end, source_end, max_right
            )
            edits += right_edits
        if end + rev_end - size < max(
            self.rule.min_words, self.rule.words_per_edit * edits
        ):
            return None
        return Alignment(
            size - rev_end, end, source_size - source_rev_end, source_end, edits
        )

    def _most_gained(self, remaining: int, source_remaining: int) -> int:
        """Return the maximum extension past a mismatch, given the words remaining in each text to offset edits."""
        cost = self.rule.words_per_edit
        return (
            0
            if remaining <= cost or source_remaining < cost
            else min(remaining, source_remaining + (source_remaining - 1) // (cost - 1))
        )

    def _shared_runs(
        self, start: int, end: int, source_start: int, source_end: int
    ) -> list[tuple[Anchor, Anchor]]:
        """Find diagonal runs, anchoring each seed in the text span to its first and last match in the source span."""
        text, source = self._excerpts
        text_seeds = self.rule.seeds(text.words[start:end])
        source_seeds = self.rule.seeds(source.words[source_start:source_end])
        order = np.argsort(source_seeds, kind="stable")
        lows, highs = (
            source_seeds.searchsorted(text_seeds, side, order)
            for side in ("left", "right")
        )
        matched = np.flatnonzero(highs > lows)
        repeated = np.flatnonzero(highs > lows + 1)
        return find_diagonal_runs(
            start + np.append(matched, repeated),
            source_start + order[np.append(lows[matched], highs[repeated] - 1)],
        )

    def _close_stretches(
        self, chain: list[Anchor]
    ) -> Iterator[tuple[Anchor, Anchor, int]]:
        """Split a chain at gaps with too many edits, yielding (first anchor, last anchor, edits) per segment."""
        first, edits = chain[0], 0
        for left, right in pairwise(chain):
            gap_edits = edit_distance.distance(
                self._text[left[0] : right[0]], self._source[left[1] : right[1]]
            )
            if (
                gap_edits
                > (right[0] - left[0]) / self.rule.words_per_edit + self.rule.max_burst
            ):
                yield first, left, edits
                first, edits = right, 0
            else:
                edits += gap_edits
        yield first, chain[-1], edits

    def _in_touch(
        self,
        direction: tuple,
        start: int,
        source_start: int,
        length: int,
        source_length: int,
    ) -> Anchor | None:
        """Return the furthest offsets an alignment from two spans can reach, or None if beyond the excerpts.

        Every alignment stops after `window` consecutive words not yet seen in the other text. The edit budget also
        limits how far it can advance in one text relative to the other, even across long repetitive regions.
        """
        text, source, text_truncated, source_truncated = direction
        window = self.rule.dying_words(1)
        end = start + length
        source_end = source_start + source_length
        text_vocab = set(text[start : end + window])
        source_vocab = set(source[source_start : source_end + window])
        cost = self.rule.words_per_edit
        x_drop = self.rule.words_per_edit * self.rule.max_burst
        while True:
            if (end - start - length) * (cost - 1) <= (
                source_end + window - source_start
            ) * cost + x_drop and (
                not source_vocab.isdisjoint(text[end : end + window])
            ):
                end += window
                text_vocab.update(text[end : end + window])
            elif (source_end - source_start - source_length) * cost <= (
                end + window - start
            ) * (cost + 1) + x_drop and (
                not text_vocab.isdisjoint(source[source_end : source_end + window])
            ):
                source_end += window
                source_vocab.update(source[source_end : source_end + window])
            else:
                break
        if (text_truncated and end + window > len(text)) or (
            source_truncated and source_end + window > len(source)
        ):
            return None
        end = min(end, len(text))
        source_end = min(source_end, len(source))
        while end > start and text[end - 1] not in source_vocab:
            end -= 1
        while source_end > source_start and source[source_end - 1] not in text_vocab:
            source_end -= 1
        return end, source_end

    def _extend(
        self, direction: tuple, start: int, source_start: int, max_extension: float
    ) -> tuple[int, int, int]:
        """Run greedy X-drop extension (Zhang et al., 2000) and return the best (end, source_end, edits).

        For each edit count, only the furthest offset reached on each diagonal is kept. No alignment extends more
        than `max_extension` words, so the search stops once even that length could not offset another edit.
        """
        text, source, text_truncated, source_truncated = direction
        size, source_size = len(text), len(source)
        edit_cost = self.rule.words_per_edit
        x_drop = self.rule.words_per_edit * self.rule.max_burst
        best_score, best = start, (start, source_start, 0)
        frontier = {source_start - start: start}
        for edits in count():
            next_frontier: dict[int, int] = {}
            for diagonal, pos in frontier.items():
                limit = (
                    size if size + diagonal < source_size else source_size - diagonal
                )
                while pos < limit and text[pos] == source[pos + diagonal]:
                    pos += 1
                score = pos - edit_cost * edits
                if pos > limit or score < best_score - x_drop:
                    continue
                if pos == limit:
                    self.cut_short |= (text_truncated and pos == size) or (
                        source_truncated and pos + diagonal == source_size
                    )
                if score > best_score:
                    best_score = score
                    best = (pos, pos + diagonal, edits)
                if next_frontier.get(diagonal, -1) <= pos:
                    next_frontier[diagonal] = pos + 1
                if next_frontier.get(diagonal - 1, -1) <= pos:
                    next_frontier[diagonal - 1] = pos + 1
                if next_frontier.get(diagonal + 1, -1) < pos:
                    next_frontier[diagonal + 1] = pos
            if start + max_extension - edit_cost * (edits + 1) <= best_score:
                break
            if not (frontier := next_frontier) or (
                not edits and self._parts(text, source, *best[:2])
            ):
                break
        return best

    def _parts(
        self, text: list[int], source: list[int], pos: int, source_pos: int
    ) -> bool:
        """Return True if the texts share no bigram for so long after these offsets that no edit can raise the score."""
        if self.rule.words_per_edit <= 2:
            return False
        lookahead = self.rule.dying_words(2)
        text_span = text[pos : pos + lookahead]
        source_span = source[source_pos : source_pos + lookahead]
        return len(text_span) == len(source_span) == lookahead and set(
            pairwise(text_span)
        ).isdisjoint(pairwise(source_span))
