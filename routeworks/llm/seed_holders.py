"""Search all earlier occurrences of a passage's seeds for its source when the first occurrences do not match.

Spans whose seeds first occur in the same part of a document form a group (the `crowd` column), so all later
occurrences of a seed share one group. A member with uncovered words is a query span (see `seekers`).
The search has three stages, each handling the queries that the previous stage left unresolved:

1. Look up the n-grams around each member among those of earlier group members. If together they share too few
   for a passage (see `reach`), none can be a source. This prunes frequently repeated lines in linear time.
2. Align each query with the first occurrences of its n-grams. This resolves frequently repeated passages.
3. Compare each remaining query with every earlier member, one pair of blocks at a time.
"""

import math
from collections.abc import Iterator
from functools import cache
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routeworks.functions.ordering import Materializer
from routeworks.functions.relational import (
    aggregate,
    first_per_group,
    null_safe_join,
    union_all,
)
from routeworks.llm import reach
from routeworks.llm.chaining import (
    Aligner,
    Anchor,
    Excerpt,
    PassageConfig,
    find_diagonal_runs,
)
from routeworks.llm.documents import interim_steps
from routeworks.llm.excerpts import Excerpts, align_spans, with_excerpts
from routeworks.llm.first_holders import Entries, earliest, route_first_occurrences
from routeworks.llm.words import (
    offsets_from_counts,
    concat_ranges,
    run_starts,
    shingle_hashes,
)

# Source word positions per seed group, and target number of members per block.
PART_WORDS = 64
BLOCK_ROWS = 1024

_MEMBER_COLUMNS = ["crowd", "doc", "start", "end"]
_SLOTS = 1 << 13


def find_additional_passages(
    spans: DataFrame,
    matches: DataFrame,
    corpus: DataFrame,
    passages: PassageConfig,
    block_rows: int,
    save: Materializer,
) -> DataFrame:
    """Return `matches` plus passages that cover more words of `spans`, which link seeds to their first occurrences."""
    members = save(_select_group_members(spans, matches, save))
    candidates = _find_candidate_sources(members, corpus, passages, block_rows, save)
    padding = passages.seed_words
    shifted = candidates.selectExpr(
        "*",
        f"start + shift - {padding} AS source_start",
        f"end + shift + {padding} AS source_end",
    )
    matches = union_all(matches, align_spans(shifted, corpus, passages, save))

    seekers = save(
        _add_uncovered_range(
            candidates.select(*_MEMBER_COLUMNS).distinct(), matches
        ).filter("open_start < open_end")
    )
    seed_spans = _compare_all(
        seekers, members, corpus, passages, block_rows, save
    ).selectExpr(
        "*",
        f"start + {passages.seed_words} AS end",
        f"source_start + {passages.seed_words} AS source_end",
        "array(array(start, source_start)) AS hints",
    )
    return union_all(matches, align_spans(seed_spans, corpus, passages, save))


def _add_uncovered_range(spans: DataFrame, matches: DataFrame) -> DataFrame:
    """Add `open_start` and `open_end`, the bounds of each span after trimming the passages that cover its ends."""
    covered = aggregate(
        matches,
        ["doc"],
        "sort_array(collect_set(struct(start, end))) AS rising",
        "sort_array(collect_set(struct(end, start)), false) AS falling",
    )
    start_sql = "aggregate(rising, start, (place, span) -> if(span.start <= place, greatest(place, span.end), place))"
    end_sql = "aggregate(falling, end, (place, span) -> if(span.end >= place, least(place, span.start), place))"
    return spans.join(covered, "doc", "left").selectExpr(
        *spans.columns,
        f"coalesce({start_sql}, start) AS open_start",
        f"coalesce({end_sql}, end) AS open_end",
    )


def _select_group_members(
    spans: DataFrame, matches: DataFrame, save: Materializer
) -> DataFrame:
    """Select query spans and the spans that precede a query in their group.

    A span repeated from within its own document can only be a source, never a query.
    """
    grouped = spans.selectExpr(
        "*", f"xxhash64(source, source_start div {PART_WORDS}) AS crowd"
    )
    members = _add_uncovered_range(grouped, matches).selectExpr(
        *_MEMBER_COLUMNS, "open_start", "if(source < doc, open_end, 0) AS open_end"
    )
    members = save(members)
    last_query_sql = "max(doc) FILTER (WHERE open_start < open_end) AS last_seeker"
    groups = aggregate(
        members, ["crowd"], "min(doc) AS first_member", last_query_sql
    ).filter("first_member < last_seeker")
    return (
        null_safe_join(members, groups, ["crowd"], "inner")
        .filter("doc <= last_seeker")
        .select(*members.columns)
    )


def _find_candidate_sources(
    members: DataFrame,
    corpus: DataFrame,
    passages: PassageConfig,
    block_rows: int,
    save: Materializer,
) -> DataFrame:
    """Return the queries that may have a source, with the `source` and `shift` of their n-grams' first occurrences.

    Small groups share a block. Large groups are salted across several blocks, which exchange first occurrences.
    """
    margin = reach.get_pruning_margin(passages)
    n_blocks = math.ceil(2 * (members.count() + 1) / block_rows)
    salt_counts = aggregate(
        members, ["crowd"], f"ceil(count(*) / {block_rows}) AS pieces"
    )
    block_sql = f"pmod(xxhash64(crowd, pmod(xxhash64(doc, start), pieces)), {n_blocks}) AS block"
    bucketed = save(
        null_safe_join(members, salt_counts, ["crowd"]).selectExpr("*", block_sql)
    )
    with interim_steps(members.sparkSession) as save_temp:
        salted = with_excerpts(bucketed.filter("pieces > 1"), corpus, margin)
        salted = save_temp(salted.repartition("block").sortWithinPartitions("block"))
        first_occurrences = route_first_occurrences(
            salted,
            lambda rows: _extract_ngrams(rows, passages)[2],
            2 * margin * salted.count(),
            save_temp,
        )
        blocks = (
            with_excerpts(bucketed, corpus, margin)
            .groupBy("block")
            .cogroup(first_occurrences.groupBy("block"))
        )
        schema = ", ".join(
            f"{name} long" for name in (*_MEMBER_COLUMNS, "source", "shift")
        )
        return save(
            blocks.applyInArrow(
                lambda rows, occurrences: _build_candidate_table(
                    rows, occurrences, passages
                ),
                schema,
            )
        )


def _extract_ngrams(
    members: pa.Table | pa.RecordBatch, passages: PassageConfig
) -> tuple[Excerpts, np.ndarray, Entries]:
    excerpts = Excerpts.of(members["excerpt"])
    return excerpts, *excerpts.entries(
        reach.get_ngram_size(passages),
        members["doc"].to_numpy(),
        members["crowd"].to_numpy(),
    )


def _find_uncovered_seeds(
    members: pa.Table, passages: PassageConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position of each member's first seed with an uncovered word, and the number of such seeds."""
    start, end, open_start, open_end = (
        members[name].to_numpy() for name in ("start", "end", "open_start", "open_end")
    )
    first = np.maximum(start, open_start - passages.seed_words + 1)
    return first, np.where(
        open_start < open_end,
        np.minimum(end - passages.seed_words + 1, open_end) - first,
        0,
    )


def _build_candidate_table(
    members: pa.Table, first_occurrences: pa.Table, passages: PassageConfig
) -> pa.Table:
    excerpts, starts, entries = _extract_ngrams(members, passages)
    _, first_docs, first_positions = earliest(entries, first_occurrences)
    match_mask = np.zeros(len(excerpts.words), bool)
    match_mask[starts] = first_docs < entries[1]

    ngram_size, (first_seeds, counts) = reach.get_ngram_size(
        passages
    ), _find_uncovered_seeds(members, passages)
    rows, seeds = np.repeat(np.arange(len(members)), counts), concat_ranges(
        first_seeds + excerpts.offsets, counts
    )
    is_matched = np.all(
        [
            match_mask[seeds + offset]
            for offset in range(passages.seed_words - ngram_size + 1)
        ],
        axis=0,
    )
    rows, cores = rows[is_matched], seeds[is_matched] + [[0], [passages.seed_words]]
    margin = reach.get_pruning_margin(passages)
    candidate_rows = np.unique(
        rows[
            reach.may_reach_passage_length(
                match_mask,
                ngram_size,
                cores,
                excerpts.extents[:, rows],
                margin,
                passages,
            )
        ]
    )

    windows = (
        np.stack(
            [
                first_seeds - passages.min_words,
                first_seeds + counts + passages.min_words,
            ]
        )
        + excerpts.offsets
    )
    low, high = starts.searchsorted(windows.clip(*excerpts.extents)[:, candidate_rows])
    rows, ngrams = np.repeat(candidate_rows, high - low), concat_ranges(low, high - low)
    candidates = np.stack(
        [rows, first_docs[ngrams], first_positions[ngrams] - entries[2][ngrams]]
    )[:, match_mask[starts[ngrams]]]
    _, unique_indices = np.unique(
        candidates // [[1], [1], [passages.seed_words]], axis=1, return_index=True
    )
    rows, sources, shifts = candidates[:, unique_indices]
    return pa.table(
        {name: members[name].take(rows) for name in _MEMBER_COLUMNS}
        | {"source": sources, "shift": shifts}
    )


def _compare_all(
    seekers: DataFrame,
    members: DataFrame,
    corpus: DataFrame,
    passages: PassageConfig,
    block_rows: int,
    save: Materializer,
) -> DataFrame:
    """Return the seeds from which the query spans in `seekers` align with earlier members.

    Members with identical context are deduplicated, keeping the earliest. The duplicates receive a seed only if
    its alignment is inconclusive within that context, since their text may differ beyond it.
    """
    margin = reach.get_pruning_margin(passages)
    candidates = null_safe_join(
        members.select(*_MEMBER_COLUMNS),
        seekers.select("crowd").distinct(),
        ["crowd"],
        "left_semi",
    )
    candidates = save(candidates.join(seekers, _MEMBER_COLUMNS, "left"))
    bounds_sql = (
        "excerpt.skipped > 0, excerpt.goes_on, start - excerpt.skipped, end - start"
    )
    context_hash_sql = f"xxhash64(crowd, excerpt.words, {bounds_sql})"
    candidates = save(
        with_excerpts(candidates, corpus, margin).selectExpr(
            "*", f"{context_hash_sql} AS surroundings"
        )
    )
    deduplicated = save(
        first_per_group(
            candidates, ["crowd", "surroundings"], ["doc", "start"], "end", "excerpt"
        )
    )
    n_blocks_sql = f"ceil(count(*) / {block_rows})"
    heights = aggregate(seekers, ["crowd"], f"{n_blocks_sql} AS height")
    grids = null_safe_join(
        heights,
        aggregate(deduplicated, ["crowd"], f"{n_blocks_sql} AS width"),
        ["crowd"],
    )
    seekers = candidates.filter("open_start IS NOT NULL").drop("surroundings")
    seekers, representatives = (
        null_safe_join(side, grids, ["crowd"]) for side in (seekers, deduplicated)
    )
    salt_sql = "xxhash64(doc, start)"
    tile_keys = ["crowd", "down", "across"]
    seekers = seekers.selectExpr(
        "*",
        f"pmod({salt_sql}, height) AS down",
        "explode(sequence(0, width - 1)) AS across",
    )
    representatives = representatives.selectExpr(
        "*",
        f"pmod({salt_sql}, width) AS across",
        "explode(sequence(0, height - 1)) AS down",
    )
    hint_columns = ("doc", "start", "surroundings", "offset", "is_passage")

    def compare_blocks(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        hints = np.array(
            list(_CandidateIndex(candidate_block, passages).hints(query_block)),
            np.int64,
        ).reshape(-1, len(hint_columns))
        return pa.table(dict(zip(hint_columns, hints.T)))

    tiles = (
        seekers.drop("height", "width")
        .groupBy(*tile_keys)
        .cogroup(representatives.drop("height", "width").groupBy(*tile_keys))
    )
    hints = tiles.applyInArrow(
        compare_blocks, ", ".join(f"{name} long" for name in hint_columns)
    )
    sources = union_all(
        deduplicated.selectExpr("*", "1L AS is_passage"),
        candidates.selectExpr("*", "0L AS is_passage"),
    )
    sources = sources.selectExpr(
        "surroundings", "is_passage", "doc AS source", "start AS held_from"
    )
    joined = null_safe_join(
        hints, sources, ["surroundings", "is_passage"], "inner"
    ).filter("source < doc")
    return joined.selectExpr(
        "doc", "source", "start", "held_from + offset AS source_start"
    )


class _CandidateIndex:
    """An index over a block of members, used to select candidates for alignment."""

    def __init__(self, members: pa.Table, passages: PassageConfig):
        members = members.sort_by([("doc", "ascending"), ("start", "ascending")])
        self.rule = passages
        self.width = reach.get_ngram_size(passages)
        self.excerpts = Excerpts.of(members["excerpt"])
        self.docs = members["doc"].to_numpy()
        self.stretches = (
            np.stack([members["start"], members["end"]]) - self.excerpts.skipped
        ).T.tolist()
        self.surroundings = members["surroundings"].to_numpy()
        member_indices = np.arange(len(members))
        ngrams = self.excerpts.entries(self.width, member_indices)[1]
        ngrams = ngrams[:, run_starts(*ngrams[:2])]
        self.grams, self.gram_holders, _ = ngrams[:, np.argsort(ngrams[0])]
        self.bigrams = np.zeros((_SLOTS, len(members)), bool)
        self.bigrams[
            self._bigram_slots(self.excerpts.words),
            self.excerpts.per_word(member_indices),
        ] = True
        self.source, self.seeds = cache(self.excerpts.__getitem__), passages.seeds(
            self.excerpts.words
        )
        flank_size, (starts, ends) = (
            passages.dying_words(1),
            np.transpose(self.stretches) + self.excerpts.bounds[:-1],
        )
        self.before, self.within, self.after = map(
            self._words_of,
            pairwise([starts - flank_size, starts, ends, ends + flank_size]),
        )

    def hints(self, seekers: pa.Table) -> Iterator[tuple[int, ...]]:
        """Yield hints by aligning each query with earlier members, oldest first, until all its words are covered."""
        excerpts, (first_seeds, counts) = Excerpts.of(
            seekers["excerpt"]
        ), _find_uncovered_seeds(seekers, self.rule)
        all_seeds = self.rule.seeds(excerpts.words)
        ngrams = shingle_hashes(excerpts.words.astype(np.uint64), self.width).view(
            np.int64
        )
        for row, query in enumerate(
            seekers.select(["doc", "open_start", "open_end"]).to_pylist()
        ):
            text = excerpts[row]
            start = int(first_seeds[row]) - text.skipped
            end = start + int(counts[row]) + self.rule.seed_words - 1
            seeds = all_seeds[excerpts.bounds[row] + start :][: counts[row]]
            uncovered = set(
                range(
                    query["open_start"] - text.skipped, query["open_end"] - text.skipped
                )
            )
            query_ngrams = ngrams[
                excerpts.bounds[row] : excerpts.bounds[row + 1] - self.width + 1
            ]
            candidates = self._sharing_an_end(query_ngrams, query["doc"])
            for member_index, aligner in (
                self._candidates(text, start, end, candidates)
                if len(candidates)
                else ()
            ):
                for (query_pos, source_pos), is_passage in self._fruitful_seeds(
                    aligner, start, seeds, member_index, uncovered
                ):
                    offset = source_pos - self.stretches[member_index][0]
                    yield query["doc"], query_pos + text.skipped, self.surroundings[
                        member_index
                    ], offset, is_passage
                if not uncovered:
                    break

    def _fruitful_seeds(
        self,
        aligner: Aligner,
        start: int,
        seeds: np.ndarray,
        member_index: int,
        uncovered: set[int],
    ) -> Iterator[tuple[Anchor, bool]]:
        """Yield seeds whose passage covers new words, and seeds that need wider excerpts to evaluate.

        Newly covered positions are removed from `uncovered` in place.
        """
        source_start, source_end = self.stretches[member_index]
        source_seeds = self.seeds[self.excerpts.bounds[member_index] :][
            source_start : source_end - self.rule.seed_words + 1
        ]
        query_offsets, source_offsets = np.nonzero(seeds[:, None] == source_seeds)
        runs_by_length = sorted(
            find_diagonal_runs(query_offsets + start, source_offsets + source_start),
            key=lambda run: run[0][0] - run[1][0],
        )
        for first, last in runs_by_length:
            if uncovered.isdisjoint(range(first[0], last[0] + self.rule.seed_words)):
                continue
            aligner.cut_short = False
            if passage := aligner.passage(first, last):
                uncovered.difference_update(range(passage.start, passage.end))
            if passage or aligner.cut_short:
                yield first, passage is not None

    def _candidates(
        self, text: Excerpt, start: int, end: int, candidates: np.ndarray
    ) -> Iterator[tuple[int, Aligner]]:
        """Yield the candidates that pass every filter, testing them in growing batches since one often suffices.

        Candidates with identical words over the whole alignable range are deduplicated: only the first adds coverage.
        """
        candidates = self._leaving_the_stretch(
            text.words, start, end, candidates
        ).tolist()
        seen_keys = set()
        for batch in (candidates[:16], candidates[16:128], candidates[128:]):
            aligners = {}
            for member_index in batch:
                source, (source_start, source_end) = (
                    self.source(member_index),
                    self.stretches[member_index],
                )
                aligner = Aligner(text, source, self.rule)
                if not aligner.may_align(start, end, source_start, source_end):
                    continue
                if aligner.confines:
                    *query_bounds, low, high = aligner.confines
                    dedup_key = (
                        *query_bounds,
                        source_start - low,
                        source_end - low,
                        source.words[low:high].tobytes(),
                    )
                    if dedup_key in seen_keys:
                        continue
                    seen_keys.add(dedup_key)
                aligners[member_index] = aligner
            if unbounded := [
                member_index
                for member_index, aligner in aligners.items()
                if not aligner.confines
            ]:
                for member_index in compress(
                    unbounded, ~self._may_reach(text.words, start, end, unbounded)
                ):
                    del aligners[member_index]
            yield from aligners.items()

    def _may_reach(
        self, words: np.ndarray, start: int, end: int, candidates: list[int]
    ) -> np.ndarray:
        ngram_size = min(2, self.width)
        margin = reach.get_pruning_margin(self.rule)
        match_mask = self.bigrams[
            self._bigram_slots(words), np.array(candidates)[:, None]
        ]
        match_mask[:, len(words) - ngram_size + 1 :] = False
        row_offsets = np.arange(len(candidates)) * len(words)
        cores = row_offsets + [[start], [end]]
        extents = row_offsets + [[0], [len(words)]]
        return reach.may_reach_passage_length(
            match_mask.ravel(), ngram_size, cores, extents, margin, self.rule
        )

    def _sharing_an_end(self, ngrams: np.ndarray, doc: int) -> np.ndarray:
        """Return the indices of members before `doc` that share an n-gram with the query.

        A passage has shared n-grams far apart, so the lookup can skip the most frequent window shorter than that.
        """
        posting_starts = self.grams.searchsorted(ngrams)
        counts = self.grams.searchsorted(ngrams, "right") - posting_starts
        prefix_sums = offsets_from_counts(counts)
        window_size = self.rule.min_words - self.width
        skip_start = (
            prefix_sums[window_size:] - prefix_sums[: len(prefix_sums) - window_size]
        ).argmax()
        counts[skip_start : skip_start + window_size] = 0
        distinct = run_starts(posting_starts, counts)
        postings = self.gram_holders[
            concat_ranges(posting_starts[distinct], counts[distinct])
        ]
        return np.flatnonzero(np.bincount(postings)[: self.docs.searchsorted(doc)])

    def _leaving_the_stretch(
        self, words: np.ndarray, start: int, end: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Apply the first check of `Aligner.may_align` in bulk: a short span needs a shared word in either flank."""
        flank_size = self.rule.dying_words(1)
        slots = words % _SLOTS
        before, within, after = (
            slots[max(low, 0) : high]
            for low, high in pairwise(
                [start - flank_size, start, end, end + flank_size]
            )
        )
        overlaps = [
            self.before[[*{*before, *within}]],
            self.within[[*{*before, *after}]],
            self.after[[*{*within, *after}]],
        ]
        return (
            candidates
            if end - start >= self.rule.min_words
            else candidates[np.vstack(overlaps).any(axis=0)[candidates]]
        )

    def _words_of(self, spans: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Return a slot-by-member boolean matrix marking the hash slots of the words in each member's span."""
        low, high = np.clip(spans, *self.excerpts.extents)
        present = np.zeros((_SLOTS, len(low)), bool)
        present[
            self.excerpts.words[concat_ranges(low, high - low)] % _SLOTS,
            np.repeat(np.arange(len(low)), high - low),
        ] = True
        return present

    def _bigram_slots(self, words: np.ndarray) -> np.ndarray:
        return shingle_hashes(words.astype(np.uint64), min(2, self.width)) % _SLOTS
