"""Remove long passages that are exact or near duplicates of text in an earlier document.

Each n-gram of `seed_words` words is a seed and is joined to its first occurrence (see `first_holders`), so the
number of pairs is linear, not quadratic, in the number of documents sharing a passage. The seeds of each pair are
chained and aligned (see `chaining` and `excerpts`). The first document with a seed may contain only part of the
passage, so uncovered spans are then matched against the other documents with that seed (see `seed_holders`).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routeworks.functions.ordering import Materializer
from routeworks.functions.relational import aggregate
from routeworks.llm.chaining import PassageConfig
from routeworks.llm.documents import (
    DOC_KEY_COLUMNS,
    Columns,
    enrich_documents,
    flat_map_arrow,
    interim_steps,
    join_on_doc_key,
    prefilter_by_key,
    save_step,
)
from routeworks.llm.excerpts import (
    SPAN_COLUMNS,
    SPAN_SCHEMA,
    Excerpts,
    align_spans,
    build_hashed_corpus,
)
from routeworks.llm.first_holders import (
    Entries,
    earliest,
    is_repeat_occurrence,
    route_first_occurrences,
)
from routeworks.llm.seed_holders import BLOCK_ROWS, PART_WORDS, find_additional_passages
from routeworks.llm.words import Words, offsets_from_counts

_PASSAGE_COLUMNS = ("start", "end", "source_start", "source_end", "n_words", "edits")


def find_repeated_passages(
    docs: DataFrame,
    passages: PassageConfig = PassageConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row per passage that a document shares with an earlier source document.

    Each row has the `DOC_KEY_COLUMNS`, the `source_id`, start and end offsets in both documents (in code points),
    `n_words` and word-level `edits`. Words are split on ASCII whitespace and compared by a 32-bit hash.

    Passages may overlap. They cover every seed whose alignment with any earlier document extends to a passage,
    which includes every exact match of `min_words` words. See `PassageConfig` for which edits leave a seed intact.
    A long text with many sources is never replicated in full for each source. `block_rows` limits the number of
    spans compared at once.
    """
    with interim_steps(docs.sparkSession) as materialize:
        corpus = materialize(build_hashed_corpus(docs, passages.min_words))
        spans = _find_repeated_spans(corpus, passages, materialize)
        matches = align_spans(
            spans.filter("source < doc"), corpus, passages, materialize
        )
        matches = materialize(
            find_additional_passages(
                spans, matches, corpus, passages, block_rows, materialize
            ).distinct()
        )
        return save_step(_resolve_char_offsets(matches, corpus, docs, materialize))


def remove_repeated_passages(
    docs: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove the matches of `find_repeated_passages` from each `text`, adding `passages` and `n_removed_chars`.

    A passage is kept in its earliest document, and repetition within a text is not removed. Texts without a
    match, including null, empty and short ones, are unchanged. Duplicate rows count as one document and do not
    match each other. See `documents` for how null ids and extra columns are handled.
    """
    span_expr = f"struct({', '.join(_PASSAGE_COLUMNS[:2])}, source_id, {', '.join(_PASSAGE_COLUMNS[2:])})"
    spans_by_doc = aggregate(
        find_repeated_passages(docs, passages),
        DOC_KEY_COLUMNS,
        f"sort_array(collect_list({span_expr})) AS spans",
    )
    # Collect the gaps between passages. Passages may overlap, so the accumulator also tracks the maximum end offset.
    gaps_expr = """aggregate(
        spans,
        named_struct('reached', 0, 'gaps', CAST(array() AS array<array<int>>)),
        (state, span) -> named_struct(
            'reached', greatest(state.reached, span.end),
            'gaps', array_append(state.gaps, array(state.reached, greatest(span.start - state.reached, 0)))))"""
    gap_text_expr = "array_join(transform(fact.cut.gaps, gap -> substr(document.text, gap[0] + 1, gap[1])), '')"
    return enrich_documents(
        docs,
        spans_by_doc.selectExpr("*", f"{gaps_expr} AS cut"),
        text=f"IF(fact.cut IS NULL, document.text, {gap_text_expr} || substr(document.text, fact.cut.reached + 1))",
        n_removed_chars="coalesce(aggregate(fact.cut.gaps, fact.cut.reached, (left, gap) -> left - gap[1]), 0)",
        passages="coalesce(fact.spans, array())",
    )


def _find_repeated_spans(
    corpus: DataFrame, passages: PassageConfig, materialize: Materializer
) -> DataFrame:
    """Group repeated seeds into spans, each mapped to one chunk of the document where the seeds first occur."""

    def extract_seeds(block: pa.Table | pa.RecordBatch) -> Entries:
        return Excerpts.of(block["words"]).entries(
            passages.seed_words, block["doc"].to_numpy()
        )[1]

    def build_spans(block: pa.Table, first_occurrences: pa.Table) -> pa.Table:
        first_entries = earliest(entries := extract_seeds(block), first_occurrences)
        repeat_indices = np.flatnonzero(is_repeat_occurrence(entries, first_entries))
        (_, doc, doc_pos), (_, source, source_pos) = (
            entries[:, repeat_indices],
            first_entries[:, repeat_indices],
        )
        group_keys = {
            "doc": doc,
            "source": source,
            "part": source_pos // PART_WORDS,
            "lane": (doc_pos - source_pos % PART_WORDS) // PART_WORDS,
        }
        offsets = dict(
            zip(
                SPAN_COLUMNS[2:],
                (
                    doc_pos,
                    doc_pos + passages.seed_words,
                    source_pos,
                    source_pos + passages.seed_words,
                ),
            )
        )
        aggregations = list(zip(offsets, ("min", "max", "min", "max")))
        grouped = (
            pa.table(group_keys | offsets)
            .group_by(list(group_keys), use_threads=False)
            .aggregate(aggregations)
        )
        return grouped.select(
            ["doc", "source", *map("_".join, aggregations)]
        ).rename_columns(SPAN_COLUMNS)

    with interim_steps(corpus.sparkSession) as materialize_temp:
        blocks = corpus.select("block", "doc", "words")
        first_occurrences = route_first_occurrences(
            blocks,
            extract_seeds,
            corpus.selectExpr("ifnull(sum(n_words), 0)").first()[0],
            materialize_temp,
        )
        return materialize(
            blocks.groupBy("block")
            .cogroup(first_occurrences.groupBy("block"))
            .applyInArrow(build_spans, SPAN_SCHEMA)
        )


def _resolve_char_offsets(
    matches: DataFrame, corpus: DataFrame, docs: DataFrame, materialize: Materializer
) -> DataFrame:
    """Add document keys to the passages and convert word indices to character offsets, reading each text once."""
    boundaries = matches.selectExpr(
        "struct(*) AS passage",
        """stack(4, 'start', doc, start, 'end', doc, end - 1,
            'source_start', source, source_start, 'source_end', source, source_end - 1) AS (edge, holder, word)""",
    )
    boundary_words = aggregate(boundaries, ["holder"], "collect_set(word) AS wanted")
    boundary_words = materialize(
        boundary_words.join(
            corpus.selectExpr("doc AS holder", *DOC_KEY_COLUMNS), "holder"
        )
    )
    texts = prefilter_by_key(
        docs.select("doc_id", "text"), boundary_words, "bigint(doc_id)"
    )
    with_text = join_on_doc_key(texts, boundary_words, "inner").select("fact.*", "text")
    word_offsets = materialize(
        flat_map_arrow(
            with_text, _get_word_offsets, "word long, opens int, closes int", "wanted"
        ).distinct()
    )

    def build_pivot_expr(boundary: str, column: str, alias: str) -> str:
        return f"max({column}) FILTER (WHERE edge = '{boundary}') AS {alias}"

    return aggregate(
        boundaries.join(word_offsets, ["holder", "word"]),
        ["passage"],
        *(build_pivot_expr("start", name, name) for name in DOC_KEY_COLUMNS),
        build_pivot_expr("source_start", "doc_id", "source_id"),
        *(
            build_pivot_expr(
                boundary, "closes" if boundary.endswith("end") else "opens", boundary
            )
            for boundary in SPAN_COLUMNS[2:]
        ),
    ).selectExpr(
        "* EXCEPT (passage)",
        "int(passage.end - passage.start) AS n_words",
        "int(passage.edits) AS edits",
    )


def _get_word_offsets(texts: pa.Array, wanted: pa.Array) -> tuple[np.ndarray, Columns]:
    words = Words.of(texts)
    row_indices = np.repeat(np.arange(len(texts)), wanted.value_lengths().to_numpy())
    word_indices = wanted.flatten().to_numpy()
    char_offsets = offsets_from_counts(words.data & 0xC0 != 0x80).astype(np.int32)
    text_offsets = char_offsets[words.text_starts[row_indices]]
    flat_indices = words.bounds[row_indices] + word_indices
    starts, ends = (
        char_offsets[byte_offsets[flat_indices]] - text_offsets
        for byte_offsets in (words.starts, words.ends)
    )
    return row_indices, {"word": word_indices, "opens": starts, "closes": ends}
