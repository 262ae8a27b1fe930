"""Measure how each source's term distribution diverges from those of other sources in the same language.

The divergence of two sources depends only on their contingency table: the number of terms with each pair of counts.
Given an indicator matrix with a column per source and distinct count, its Gram matrix contains all these tables.
Terms are hashed into blocks and sources into panels, and each task computes one tile: one block for two panels.
Zero counts are only materialized within a task, and all arithmetic is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from routeworks.functions.relational import aggregate, null_safe_join, union_all
from routeworks.llm.documents import release_memory, save_step
from routeworks.llm.words import Words, run_starts

# Relative frequencies are fixed-point integers in billionths, so a squared difference fits in 64 bits.
SCALE = 1_000_000_000

_GROUP_KEYS = ["lang", "source"]
_TILE_KEYS = ["lang", "block", "down", "across"]
_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])

# Maximum terms and indicator columns per matrix product. Sums stay far below 2^24, so they are exact in float32.
_STRIP_TERMS = 256
_STRIP_COLUMNS = 1024


@dataclass(frozen=True)
class BlockingConfig:
    """Tile size for each task: about `terms` terms and two panels of about `sources` sources each."""

    terms: int = 8192
    sources: int = 32


def audit_sources(
    docs: DataFrame,
    min_documents: int = 3,
    top_terms: int = 200,
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Return ranked divergences for every source and language as `lang`, `source`, `part`, `item`, `value`, `rank`.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary contains
    the terms found in at least `min_documents` of its rows. A source's frequency p for a term is its add-one
    smoothed relative frequency in billionths, plus one. Its chi-squared divergence from a frequency q is
    (p - q)^2 / q. Both are rounded down.

    Part `pair` holds the divergence from each other source, summed over the vocabulary. Part `term` holds the
    source's `top_terms` observed terms that are most overrepresented relative to the language. Rows are ranked by
    descending value, with ties broken by the item's UTF-8 bytes.

    A null text, language or source is treated as an empty string. A source without terms still gets `pair` rows.
    Rows are neither deduplicated nor truncated. Other columns are ignored, and empty input yields no rows.
    """
    rows = docs.selectExpr(
        *(f"coalesce(string({name}), '') AS {name}" for name in (*_GROUP_KEYS, "text"))
    )
    counts = save_step(_count_frequent_terms(rows, min_documents))
    source_stats = save_step(_compute_source_stats(rows, counts, blocking))
    freqs = null_safe_join(counts, source_stats, _GROUP_KEYS, "inner").selectExpr(
        "*", f"{_smoothed_frequency_sql('count', 'total')} AS share"
    )

    overrepresented = freqs.selectExpr(
        "*", f"{_smoothed_frequency_sql('lang_count', 'lang_total')} AS usual"
    ).filter("share > usual")
    terms = overrepresented.selectExpr(
        *_GROUP_KEYS, "term AS item", f"{_divergence_sql('share', 'usual')} AS value"
    )
    return union_all(
        _rank_items(_compute_pairwise_divergence(freqs, source_stats), "pair"),
        _rank_items(terms, "term").filter(f"rank <= {top_terms:d}"),
    )


def _smoothed_frequency_sql(count: str, total: str) -> str:
    return f"1 + (cast({count} + 1 AS decimal(19)) * {SCALE}) div greatest({total} + n_terms, 1)"


def _divergence_sql(share: str, other: str) -> str:
    return f"(({share} - {other}) * ({share} - {other}) div {other})"


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank_sql = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
    return items.selectExpr(
        *_GROUP_KEYS, f"'{part}' AS part", "item", "value", rank_sql
    )


def _count_frequent_terms(rows: DataFrame, min_documents: int) -> DataFrame:
    """Compute each vocabulary term's `count` per source that contains it, and its `lang_count`, in one shuffle."""
    partial_counts = rows.mapInArrow(
        _count_terms,
        "lang string, source string, term string, count long, documents long",
    )
    counts = aggregate(
        partial_counts.repartition("lang", "term"),
        [*_GROUP_KEYS, "term"],
        "sum(count) AS count",
        "sum(documents) AS documents",
    )
    term_window = "OVER (PARTITION BY term, lang)"
    totals = counts.selectExpr(
        "*",
        f"sum(count) {term_window} AS lang_count",
        f"sum(documents) {term_window} AS lang_documents",
    )
    return totals.filter(f"lang_documents >= {min_documents:d}").drop(
        "documents", "lang_documents"
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's term counts and document frequencies, grouped by language, source and term."""
    for batch in filter(len, batches):
        batch = batch.sort_by([(name, "ascending") for name in _GROUP_KEYS])
        group_starts = run_starts(
            *(
                batch[name].dictionary_encode().indices.to_numpy()
                for name in _GROUP_KEYS
            )
        )
        group_by_row = np.repeat(group_starts, np.diff(group_starts, append=len(batch)))
        words = Words.of(pc.ascii_lower(batch["text"]), _IS_LETTER)
        terms = words.spellings().dictionary_encode()
        occurrences = np.sort(
            terms.indices.to_numpy().astype(np.int64) << 32 | words.owners()
        )
        term_ids, group_ids = occurrences >> 32, group_by_row[occurrences & 0xFFFFFFFF]
        starts = run_starts(term_ids, group_ids)
        bounds = np.append(starts, len(occurrences))
        yield pa.record_batch(
            {name: batch[name].take(group_ids[starts]) for name in _GROUP_KEYS}
            | {
                "term": terms.dictionary.take(term_ids[starts]).view(pa.string()),
                "count": np.diff(bounds),
                "documents": np.diff(run_starts(occurrences).searchsorted(bounds)),
            }
        )
    release_memory()


def _compute_source_stats(
    rows: DataFrame, counts: DataFrame, blocking: BlockingConfig
) -> DataFrame:
    """Compute each source's `total` term count, smoothed frequency for `absent` terms, and language-level counts."""
    totals = aggregate(
        union_all(rows.select(*_GROUP_KEYS), counts),
        _GROUP_KEYS,
        "coalesce(sum(count), 0) AS total",
    )
    lang_stats = aggregate(
        totals,
        ["lang"],
        "sum(total) AS lang_total",
        f"ceil(count(*) / {blocking.sources}) AS n_panels",
    )
    vocab_sizes = aggregate(counts, ["lang"], "count(DISTINCT term) AS n_terms")
    return null_safe_join(
        totals, null_safe_join(lang_stats, vocab_sizes, ["lang"]).fillna(0), ["lang"]
    ).selectExpr(
        "*",
        f"{_smoothed_frequency_sql('0', 'total')} AS absent",
        "pmod(xxhash64(source), n_panels) AS panel",
        f"greatest(ceil(n_terms / {blocking.terms}), 1) AS n_blocks",
    )


def _compute_pairwise_divergence(
    freqs: DataFrame, source_stats: DataFrame
) -> DataFrame:
    """Compute the divergence (`value`) of each source from every other source (`item`).

    Terms that appear in none of a pair's tiles are absent from both sources.
    """

    def replicate_to_tiles(rows: DataFrame, *columns: str) -> DataFrame:
        exploded = rows.selectExpr("*", "explode(sequence(0, n_panels - 1)) AS met")
        return exploded.selectExpr(
            "lang",
            "block",
            "least(panel, met) AS down",
            "greatest(panel, met) AS across",
            *columns,
        )

    tile_freqs = replicate_to_tiles(
        freqs.selectExpr("*", "pmod(xxhash64(term), n_blocks) AS block"),
        "source",
        "term",
        "share",
    )
    tile_sources = replicate_to_tiles(
        source_stats.selectExpr("*", "explode(sequence(0, n_blocks - 1)) AS block"),
        "source",
        "panel",
        "absent",
    )
    tiles = tile_freqs.groupBy(*_TILE_KEYS).cogroup(tile_sources.groupBy(*_TILE_KEYS))
    tiles = tiles.applyInArrow(
        _compute_tile_divergence,
        "lang string, source string, item string, seen long, price long",
    )
    pair_totals = aggregate(
        tiles, [*_GROUP_KEYS, "item"], "sum(seen) AS seen", "sum(price) AS price"
    ).filter("source <> item")
    other_stats = source_stats.selectExpr(
        "lang", "source AS item", "absent AS absent_there"
    )
    joined = null_safe_join(
        null_safe_join(pair_totals, source_stats, _GROUP_KEYS),
        other_stats,
        ["lang", "item"],
    )
    return joined.selectExpr(
        *_GROUP_KEYS,
        "item",
        f"price + (n_terms - seen) * {_divergence_sql('absent', 'absent_there')} AS value",
    )


def _compute_tile_divergence(
    tile: tuple[pa.Scalar, ...], levels: pa.Table, roster: pa.Table
) -> pa.Table:
    """Compute the tile's term count (`seen`) and partial divergence (`price`) for each source pair.

    Every source in one panel is paired with every source in the other, in both directions.
    """
    lang, _, left_panel, right_panel = (key.as_py() for key in tile)
    terms = levels["term"].combine_chunks().dictionary_encode()
    freqs = np.tile(roster["absent"].to_numpy(), (len(terms.dictionary), 1))
    freqs[
        terms.indices.to_numpy(),
        pc.index_in(levels["source"], roster["source"]).to_numpy(),
    ] = levels["share"]
    left_sources, right_sources = (
        np.flatnonzero(roster["panel"].to_numpy() == panel)
        for panel in (left_panel, right_panel)
    )

    # Rare terms have few distinct frequencies, so chunking terms by frequency keeps the indicator matrices narrow.
    freqs = freqs[np.argsort(freqs.sum(axis=1))]
    divergences = np.zeros((len(roster), len(roster)), np.int64)
    for start in range(0, len(freqs), _STRIP_TERMS):
        for source, freq, other, other_freq, n_terms in _iter_contingency_tables(
            freqs[start : start + _STRIP_TERMS], left_sources, right_sources
        ):
            squared_diffs = (freq - other_freq) ** 2
            np.add.at(
                divergences, (source, other), n_terms * (squared_diffs // other_freq)
            )
            if left_panel != right_panel:
                np.add.at(
                    divergences, (other, source), n_terms * (squared_diffs // freq)
                )

    pair_mask = np.zeros(divergences.shape, bool)
    pair_mask[np.ix_(left_sources, right_sources)] = True
    source, other = np.nonzero(pair_mask | pair_mask.T)
    key_columns = {
        "lang": pa.repeat(lang, len(source)),
        "source": roster["source"].take(source),
    }
    metric_columns = {
        "seen": np.full(len(source), len(freqs)),
        "price": divergences[source, other],
    }
    return pa.table(
        key_columns | {"item": roster["source"].take(other)} | metric_columns
    )


def _iter_contingency_tables(
    freqs: np.ndarray, left_sources: np.ndarray, right_sources: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the nonzero contingency table cells as (source, frequency, other source, other frequency, term count)."""
    sides = (
        _iter_indicator_blocks(freqs, sources)
        for sources in (left_sources, right_sources)
    )
    for (source, freq, left), (other, other_freq, right) in product(*sides):
        joint_counts = left.T @ right
        row, column = np.nonzero(joint_counts)
        yield source[row], freq[row], other[column], other_freq[column], joint_counts[
            row, column
        ].astype(np.int64)


def _iter_indicator_blocks(
    freqs: np.ndarray, sources: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of indicator columns, one per distinct (source, frequency), marking the terms that have it."""
    columns = np.unique(sources << 32 | freqs[:, sources])
    for start in range(0, len(columns), _STRIP_COLUMNS):
        source, freq = np.divmod(columns[start : start + _STRIP_COLUMNS], 1 << 32)
        yield source, freq, (freqs[:, source] == freq).astype(np.float32)
