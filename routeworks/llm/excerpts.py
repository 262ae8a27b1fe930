"""Encode the corpus as word hashes and align excerpts of it.

A span is the word range [`start`, `end`) of a `doc` whose seeds occur in [`source_start`, `source_end`) of a
`source`. Only those words plus a margin are shuffled for alignment, regardless of the length of the two texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from routeworks.functions.ordering import Materializer
from routeworks.functions.relational import aggregate, union_all
from routeworks.llm import reach
from routeworks.llm.chaining import Aligner, Excerpt, PassageConfig
from routeworks.llm.documents import (
    DOC_KEY_COLUMNS,
    select_keyed_text,
    prefilter_by_key,
    release_memory,
    iter_batch_slices,
)
from routeworks.llm.first_holders import Entries
from routeworks.llm.words import (
    Words,
    to_binary_array,
    mix64,
    to_byte_buffer,
    shingle_hashes,
)

SPAN_COLUMNS = ("doc", "source", "start", "end", "source_start", "source_end")
SPAN_SCHEMA = ", ".join(f"{name} long" for name in SPAN_COLUMNS)

BLOCK_BYTES = 1 << 21
_WORD_BYTES = 4
# An alignment truncated at an excerpt boundary is retried with the margin multiplied by this factor.
_MARGIN_GROWTH_FACTOR = 64


def build_hashed_corpus(docs: DataFrame, min_words: int) -> DataFrame:
    """Return distinct documents of at least `min_words` words, with `DOC_KEY_COLUMNS`, `block` and 32-bit hashed `words`.

    `doc` is an id that increases in document order. Materialize the result to keep these ids stable.
    """

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"], BLOCK_BYTES)
        ):
            words = Words.of(block["text"])
            word_columns = {
                "n_words": words.counts,
                "words": to_binary_array(
                    words.hashes().astype(np.uint32), words.bounds
                ),
            }
            id_columns = {name: block[name] for name in (*DOC_KEY_COLUMNS, "doc")} | {
                "block": pa.repeat(block["doc"][0], len(block))
            }
            yield pa.record_batch(id_columns | word_columns).filter(
                words.counts >= min_words
            )
        release_memory()

    sorted_docs = (
        select_keyed_text(docs)
        .distinct()
        .repartitionByRange(*DOC_KEY_COLUMNS)
        .sortWithinPartitions(*DOC_KEY_COLUMNS)
    )
    schema = (
        "doc_id long, text_hash int, doc long, block long, n_words long, words binary"
    )
    return sorted_docs.selectExpr(
        "*", "monotonically_increasing_id() AS doc"
    ).mapInArrow(hash_words, schema)


def with_excerpts(rows: DataFrame, corpus: DataFrame, margin: int) -> DataFrame:
    """Add an `excerpt` of each row's `doc` covering `start` to `end`, plus `margin` words on each side."""
    start_expr = f"greatest(start - {margin}, 0)"
    end_expr = f"least(end + {margin}, n_words)"
    words_expr = f"substring(words, {_WORD_BYTES} * {start_expr} + 1, {_WORD_BYTES} * ({end_expr} - {start_expr}))"
    excerpt_expr = f"struct({words_expr} AS words, {start_expr} AS skipped, {end_expr} < n_words AS goes_on) AS excerpt"
    texts = prefilter_by_key(corpus.select("doc", "n_words", "words"), rows, "doc")
    return rows.join(texts, "doc").selectExpr(*rows.columns, excerpt_expr)


@dataclass(frozen=True)
class Excerpts:
    """A batch of excerpts stored contiguously. Excerpt `i` is `words[bounds[i] : bounds[i + 1]]`."""

    words: np.ndarray
    bounds: np.ndarray
    skipped: np.ndarray
    goes_on: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Excerpts":
        """Build from a `with_excerpts` column or from the `words` column of whole documents."""
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        truncation_fields = np.zeros(len(column), np.int64), np.zeros(len(column), bool)
        if pa.types.is_struct(column.type):
            column, *truncation_fields = map(
                column.field, ("words", "skipped", "goes_on")
            )
        data, bounds = to_byte_buffer(column)
        return cls(
            data.view(np.uint32),
            bounds // _WORD_BYTES,
            *map(np.asarray, truncation_fields),
        )

    def __getitem__(self, row: int) -> Excerpt:
        words = self.words[self.bounds[row] : self.bounds[row + 1]]
        return Excerpt(words, int(self.skipped[row]), bool(self.goes_on[row]))

    @property
    def extents(self) -> np.ndarray:
        return np.stack([self.bounds[:-1], self.bounds[1:]])

    @property
    def offsets(self) -> np.ndarray:
        """Per-excerpt offsets that convert a document position to an index into `words`."""
        return self.bounds[:-1] - self.skipped

    def per_word(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, np.diff(self.bounds))

    def entries(
        self, width: int, docs: np.ndarray, salts: np.ndarray | None = None
    ) -> tuple[np.ndarray, Entries]:
        """Return the start indices and entries of all `width`-word n-grams. N-grams with different salts never match."""
        starts = np.flatnonzero(
            np.arange(width, len(self.words) + width) <= self.per_word(self.bounds[1:])
        )
        hashes = shingle_hashes(self.words.astype(np.uint64), width)
        if salts is not None:
            hashes += self.per_word(mix64(salts.astype(np.uint64)))
        counts = np.maximum(np.diff(self.bounds) - width + 1, 0)
        positions = starts - np.repeat(self.offsets, counts)
        return starts, np.stack(
            [hashes.view(np.int64)[starts], np.repeat(docs, counts), positions]
        )


def align_spans(
    spans: DataFrame,
    corpus: DataFrame,
    passages: PassageConfig,
    materialize: Materializer,
) -> DataFrame:
    """Align candidate spans and return the matching passages as spans with an `edits` count.

    A span may include `hints`, seeds that are always aligned. The margin does not limit passage length: alignments
    that reach an excerpt boundary are retried on progressively wider excerpts, up to the full texts.
    """
    if "hints" not in spans.columns:
        spans = spans.selectExpr("*", "CAST(array() AS array<array<long>>) AS hints")
    aligned_dfs = []
    margin = max(2 * passages.min_words, passages.max_gap)
    while True:
        pairs = _with_both_excerpts(
            materialize(_merge_nearby_spans(spans, margin)), corpus, margin
        )
        align = partial(_align_batches, passages=passages, margin=margin)
        results = materialize(
            pairs.mapInArrow(
                align, f"{SPAN_SCHEMA}, edits long, hints array<array<long>>"
            )
        )
        aligned_dfs.append(results.filter("edits IS NOT NULL").drop("hints"))
        spans = results.filter("edits IS NULL")
        margin = margin * _MARGIN_GROWTH_FACTOR
        if spans.isEmpty():
            return union_all(*aligned_dfs)


def _merge_nearby_spans(spans: DataFrame, max_gap: int) -> DataFrame:
    """Merge a (doc, source) pair's spans that are close in both texts. A window partition holds only one document's spans."""
    pair_window = (
        "OVER (PARTITION BY doc, source ORDER BY start, source_start, end, source_end)"
    )
    exceeds_gap = f"""start > lag(end) {pair_window} + {max_gap} OR source_start > lag(source_end) {pair_window} + {max_gap}
        OR source_end < lag(source_start) {pair_window} - {max_gap}"""
    numbered = spans.selectExpr("*", f"{exceeds_gap} AS apart").selectExpr(
        "*", f"count_if(apart) {pair_window} AS number"
    )
    bound_exprs = (
        f"{'max' if name.endswith('end') else 'min'}({name}) AS {name}"
        for name in SPAN_COLUMNS[2:]
    )
    return aggregate(
        numbered,
        ["doc", "source", "number"],
        *bound_exprs,
        "flatten(collect_set(hints)) AS hints",
    )


def _with_both_excerpts(
    regions: DataFrame, corpus: DataFrame, margin: int
) -> DataFrame:
    """Fetch both excerpts in one join, then repartition by pair to avoid skew from frequently quoted sources."""
    sides = regions.selectExpr(
        "struct(doc, source, number) AS pair",
        f"""stack(2, doc, start, end, struct({", ".join(SPAN_COLUMNS)}, hints), source, source_start, source_end, NULL)
            AS (side, side_start, side_end, region)""",
    ).toDF("pair", "doc", "start", "end", "region")
    return aggregate(
        with_excerpts(sides, corpus, margin).repartition("pair"),
        ["pair"],
        "any_value(region, true) AS region",
        "any_value(excerpt) FILTER (WHERE region IS NOT NULL) AS ours",
        "any_value(excerpt) FILTER (WHERE region IS NULL) AS theirs",
    ).select("region.*", "ours", "theirs")


def _align_batches(
    batches: Iterator[pa.RecordBatch], passages: PassageConfig, margin: int
) -> Iterator[pa.RecordBatch]:
    """Yield each region's aligned passages, or the region itself with null `edits` if its excerpts were too short."""
    for batch in batches:
        doc_excerpts = Excerpts.of(batch["ours"])
        source_excerpts = Excerpts.of(batch["theirs"])
        regions = batch.select([*SPAN_COLUMNS, "hints"])
        candidate_indices = np.flatnonzero(
            _prefilter_regions(regions, doc_excerpts, source_excerpts, margin, passages)
        )
        results = []
        for row, region in zip(
            candidate_indices.tolist(), regions.take(candidate_indices).to_pylist()
        ):
            doc, source = doc_excerpts[row], source_excerpts[row]
            aligner = Aligner(doc, source, passages)
            offsets = doc.skipped, doc.skipped, source.skipped, source.skipped, 0
            sizes = [len(side.words) for side in (doc, doc, source, source)]
            local_bounds = [
                min(max(region[name] - offset, 0), size)
                for name, offset, size in zip(SPAN_COLUMNS[2:], offsets, sizes)
            ]
            hints = sorted(
                (doc_pos - doc.skipped, source_pos - source.skipped)
                for doc_pos, source_pos in region["hints"]
            )
            aligned_rows = [
                region
                | {"hints": None}
                | dict(zip(passage._fields, map(sum, zip(passage, offsets))))
                for passage in aligner.passages(local_bounds, hints)
            ]
            results += [region] if aligner.cut_short else aligned_rows
        yield pa.RecordBatch.from_pylist(
            results,
            regions.schema.insert(len(SPAN_COLUMNS), pa.field("edits", pa.int64())),
        )
    release_memory()


def _prefilter_regions(
    regions: pa.RecordBatch,
    doc_excerpts: Excerpts,
    source_excerpts: Excerpts,
    margin: int,
    passages: PassageConfig,
) -> np.ndarray:
    """Flag regions with enough n-gram overlap to contain a passage. Most share only a common line in unrelated text."""
    width = min(2, reach.get_ngram_size(passages))
    row_indices = np.arange(len(regions))
    (starts, doc_entries), (_, source_entries) = (
        side.entries(width, row_indices, row_indices)
        for side in (doc_excerpts, source_excerpts)
    )
    is_shared = np.zeros(len(doc_excerpts.words), bool)
    is_shared[starts] = pc.is_in(doc_entries[0], pa.array(source_entries[0]))
    span_bounds = np.stack([regions["start"], regions["end"]]) + doc_excerpts.offsets
    return reach.may_reach_passage_length(
        is_shared, width, span_bounds, doc_excerpts.extents, margin, passages
    )
