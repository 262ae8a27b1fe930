"""Detect benchmark contamination in documents with approximate string matching.

An item that allows k edits is split into k + 1 pieces, so every match contains at least one piece exactly. The
pieces stay distributed in a DataFrame. One corpus scan finds the positions that pass a fixed-size bitmap filter,
and these hits are joined to the pieces. Most hits are false positives. A vectorized check discards them using only
the piece's group of adjacent pieces, which fits in a machine word: some group of g pieces has fewer than g errors
(Navarro and Baeza-Yates, 1999). Finally, the full item is verified against a candidate span of the text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from routeworks.functions.relational import aggregate, first_per_group, null_safe_join
from routeworks.llm import edit_distance
from routeworks.llm.documents import (
    DOC_KEY_COLUMNS,
    Columns,
    flat_map_arrow,
    select_keyed_text,
    interim_steps,
    join_on_doc_key,
    save_step,
)
from routeworks.llm.words import (
    GOLDEN_RATIO,
    to_binary_array,
    offsets_from_counts,
    mix64,
    concat_ranges,
    to_byte_buffer,
)

_PIECE_FIELDS = {
    "head": "long",
    "key": "long",
    "key_chars": "int",
    "place_in_item": "int",
    "group": "binary",
    "place_in_group": "int",
    "group_budget": "int",
}

# Maximum lengths of a piece's join key and of its head, a prefix that fits in a machine word and is checked first.
_KEY_CHARS, _HEAD_CHARS = 12, 8
_GROUP_CHARS = 63
# Keys and groups use only the low bits of each character, which can cause false positives but no false negatives.
_ALPHABET_SIZE = 128


@dataclass(frozen=True)
class MatchConfig:
    """Approximate matching settings. Case and whitespace are always normalized.

    An item matches with up to `error_rate` edits per character, so short items must match exactly. The broadcast
    filter has `2 ** filter_bits` bits regardless of benchmark size. Below about a thousand bits per piece it
    produces many false positives, which slows the job but does not affect the results.
    """

    error_rate: float = 0.1
    filter_bits: int = 25

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1 or not 6 <= self.filter_bits <= 32:
            raise ValueError(
                "The error rate must be from 0 to below 1, and filter_bits from 6 to 32"
            )

    def budget(self, item: str) -> int:
        return min(int(round(self.error_rate * len(item), 9)), len(item) - 1)


def normalize(text: str) -> str:
    return " ".join(text.casefold().split())


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row for each document and each `benchmark` item (item_id, text) found in it.

    The output has `DOC_KEY_COLUMNS`, `item_id`, the item length `item_chars`, the minimum edit `distance`,
    and the first normalized `passage` at that distance. Items have no minimum length, but null and blank
    texts on either side never match. Both inputs are deduplicated. The corpus is scanned twice,
    regardless of benchmark size.
    """
    with interim_steps(docs.sparkSession) as materialize:
        items = flat_map_arrow(
            benchmark.selectExpr(
                "bigint(item_id) AS item_id", "ifnull(text, '') AS text"
            ),
            _normalize_texts,
            "normal string",
        )
        items = items.filter("normal <> ''").distinct()
        items = materialize(
            items.selectExpr(
                "monotonically_increasing_id() AS item", "item_id", "normal AS wording"
            )
        )
        fields = ", ".join(map(" ".join, _PIECE_FIELDS.items()))
        pieces = materialize(
            flat_map_arrow(
                items.selectExpr("item", "wording AS text"),
                partial(_split_into_pieces, matching=matching),
                fields,
            )
        )

        scanner_broadcast = docs.sparkSession.sparkContext.broadcast(
            _build_scanner_fields(pieces, matching.filter_bits)
        )
        fields = "key long, place long, around binary"
        hits = flat_map_arrow(
            select_keyed_text(docs),
            lambda texts: _Scanner(*scanner_broadcast.value).hits(texts),
            fields,
        )
        filtered_hits = hits.join(pieces.drop("head", "key_chars"), "key").mapInArrow(
            _filter_hits_by_group,
            "doc_id long, text_hash int, item long, beginning long",
        )
        candidates = materialize(filtered_hits.distinct())
        scanner_broadcast.unpersist()

        texts = select_keyed_text(
            join_on_doc_key(
                docs.select("doc_id", "text"),
                materialize(candidates.select(*DOC_KEY_COLUMNS).distinct()),
                "left_semi",
            )
        )
        spans = _extract_candidate_spans(
            candidates.join(items, "item"),
            flat_map_arrow(texts.distinct(), _normalize_texts, "normal string"),
        )
        fields = "item_chars int, distance int, end long, passage string"
        matches = flat_map_arrow(
            spans,
            partial(_verify_matches, matching=matching),
            fields,
            "wording",
            "opening",
        )
        best_matches = first_per_group(
            matches,
            [*DOC_KEY_COLUMNS, "item"],
            ["distance", "end"],
            "item_id",
            "item_chars",
            "passage",
        )
        return save_step(
            best_matches.select(
                *DOC_KEY_COLUMNS, "item_id", "item_chars", "distance", "passage"
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of `docs` that contain no benchmark item, unchanged."""
    contaminated = save_step(
        find_benchmark_items(docs, benchmark, matching).select(*DOC_KEY_COLUMNS)
    )
    return join_on_doc_key(docs, contaminated, "left_anti")


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, Columns]:
    return np.arange(len(texts)), {"normal": list(map(normalize, texts.to_pylist()))}


def _encode_symbols(text: str, padding: int = 0) -> np.ndarray:
    """Encode one byte per character, with `padding` on both sides and extra at the end to read a key at any position."""
    return np.pad(
        np.frombuffer(text.encode("utf-32-le"), np.uint8)[::4] & _ALPHABET_SIZE - 1,
        (padding, padding + 16),
    )


def _hash_keys(
    symbols: np.ndarray, positions: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the `length` symbols starting at each position. The high bits are the best distributed."""
    keys = np.uint64(length)
    for offset in range(0, length, 8):
        uint64_view = np.ndarray(len(symbols) - 15, "<u8", symbols, offset, strides=1)
        keys = (
            uint64_view[positions] & np.uint64(256 ** min(length - offset, 8) - 1)
        ) + mix64(np.atleast_1d(keys))
        keys *= GOLDEN_RATIO
    return keys


def _split_into_pieces(
    items: pa.Array, matching: MatchConfig
) -> tuple[list[int], Columns]:
    """Split items into pieces and return each piece's input row index and `_PIECE_FIELDS`."""
    row_indices, pieces = [], []
    for row, text in enumerate(items.to_pylist()):
        num_pieces, symbols = matching.budget(text) + 1, _encode_symbols(text)
        bounds = [len(text) * index // num_pieces for index in range(num_pieces + 1)]
        for piece_indices in batched(
            range(num_pieces), max(_GROUP_CHARS // (len(text) // num_pieces + 1), 1)
        ):
            group_start = bounds[piece_indices[0]]
            group = symbols[group_start : bounds[piece_indices[-1] + 1]][
                :_GROUP_CHARS
            ].tobytes()
            for start, end in (
                (bounds[piece], bounds[piece + 1]) for piece in piece_indices
            ):
                lengths = min(end - start, _HEAD_CHARS), min(end - start, _KEY_CHARS)
                head, key = (
                    _hash_keys(symbols, slice(start, start + 1), length).view(np.int64)[
                        0
                    ]
                    for length in lengths
                )
                row_indices.append(row)
                pieces.append(
                    (
                        head,
                        key,
                        lengths[1],
                        start,
                        group,
                        start - group_start,
                        len(piece_indices) - 1,
                    )
                )
    return row_indices, dict(zip(_PIECE_FIELDS, map(list, zip(*pieces))))


def _build_scanner_fields(
    pieces: DataFrame, filter_bits: int
) -> tuple[np.ndarray, list[int], int]:
    """Build the `_Scanner` fields as plain values, because a broadcast cannot ship a class to the executors."""
    slots = pieces.selectExpr("explode(array(head, key)) AS hash")
    slots = slots.selectExpr(
        f"shiftrightunsigned(hash, {64 - filter_bits}) AS slot", "slot div 64 AS word"
    )
    nonzero_words = aggregate(
        slots, ["word"], "bit_or(shiftleft(1L, int(slot % 64))) AS bits"
    ).toArrow()
    bitmap = np.zeros(1 << filter_bits - 6, "<i8")
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"]
    key_lengths, max_edits = pieces.selectExpr(
        "collect_set(key_chars)", "ifnull(max(group_budget), 0)"
    ).first()
    return bitmap.view(np.uint8), key_lengths, _GROUP_CHARS + max_edits


@dataclass(frozen=True)
class _Scanner:
    """Bitmap filter over piece heads and keys, with the key `lengths` and the context radius (`reach`) a group needs."""

    bits: np.ndarray
    lengths: list[int]
    reach: int

    def hits(self, raw_texts: pa.Array) -> tuple[np.ndarray, Columns]:
        """Return the `key`, position (`place`) and surrounding symbols (`around`) of each filter hit."""
        texts = list(map(normalize, raw_texts.to_pylist()))
        bounds = offsets_from_counts([len(text) + 1 for text in texts])
        padded = _encode_symbols("\n".join(texts), self.reach)
        symbols = padded[self.reach :]
        all_positions = slice(bounds[-1] - 1)
        head_lengths = {min(length, _HEAD_CHARS) for length in self.lengths}
        head_hits = {
            head_length: self._passing(_hash_keys(symbols, all_positions, head_length))
            for head_length in head_lengths
        }
        key_hits = [np.zeros((2, 0), np.int64)]
        for length in self.lengths:
            positions = head_hits[min(length, _HEAD_CHARS)]
            keys = _hash_keys(symbols, positions, length)
            key_hits.append(
                np.stack([keys.view(np.int64), positions])[:, self._passing(keys)]
            )
        keys, positions = np.hstack(key_hits)
        row_indices = bounds.searchsorted(positions, "right") - 1
        context = sliding_window_view(padded, 2 * self.reach)[positions]
        context = to_binary_array(
            context.ravel(), np.arange(len(positions) + 1) * 2 * self.reach
        )
        return row_indices, {
            "key": keys,
            "place": positions - bounds[row_indices],
            "around": context,
        }

    def _passing(self, keys: np.ndarray) -> np.ndarray:
        shift = 65 - len(self.bits).bit_length()
        filter_bytes = self.bits.take((keys >> shift).view(np.int64))
        candidates = np.flatnonzero(filter_bytes > 0)
        return candidates[
            filter_bytes[candidates] >> (keys[candidates] >> shift - 3 & 7) & 1 > 0
        ]


def _filter_hits_by_group(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep hits whose group matches within its edit budget, and add the estimated start position of the item."""
    for batch in filter(len, batches):
        groups = batch["group"].dictionary_encode()
        symbols, bounds = to_byte_buffer(groups.dictionary)
        lengths, group_ids = np.diff(bounds), groups.indices.to_numpy()
        symbol_masks = np.zeros(len(lengths) * _ALPHABET_SIZE, np.uint64)
        mask_indices = (
            np.repeat(np.arange(len(lengths)) * _ALPHABET_SIZE, lengths) + symbols
        )
        np.add.at(
            symbol_masks, mask_indices, 1 << concat_ranges(0, lengths).astype(np.uint64)
        )

        context, context_bounds = to_byte_buffer(batch["around"])
        length, max_edits = lengths[group_ids], batch["group_budget"].to_numpy()
        start = (
            (context_bounds[:-1] + context_bounds[1:]) // 2
            - batch["place_in_group"].to_numpy()
            - max_edits
        )
        match_masks = (
            symbol_masks.take(
                group_ids * _ALPHABET_SIZE + context.take(start + step, mode="clip")
            )
            for step in range(np.max(length + 2 * max_edits))
        )
        within_budget = (
            np.min(
                list(
                    edit_distance.iter_last_row_distances(
                        match_masks, length.astype(np.uint64), False
                    )
                ),
                axis=0,
            )
            <= max_edits
        )
        item_start = batch["place"].to_numpy() - batch["place_in_item"].to_numpy()
        yield batch.select([*DOC_KEY_COLUMNS, "item"]).append_column(
            "beginning", pa.array(item_start)
        ).filter(within_budget)


def _extract_candidate_spans(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Extract `text` spans, starting at `opening`, that cover every candidate match. Nearby candidates share a span."""
    bucketed = candidates.selectExpr(
        "*", "floor(beginning / length(wording)) AS section"
    )
    spans = aggregate(
        bucketed,
        [*DOC_KEY_COLUMNS, "item", "item_id", "wording", "section"],
        "greatest(min(beginning) - length(wording), 0) AS opening",
        "max(beginning) + 2 * length(wording) AS closing",
    )
    return null_safe_join(spans, texts, DOC_KEY_COLUMNS, "inner").selectExpr(
        *DOC_KEY_COLUMNS,
        "item",
        "item_id",
        "wording",
        "opening",
        "substr(normal, opening + 1, closing - opening) AS text",
    )


def _verify_matches(
    texts: pa.Array, items: pa.Array, openings: pa.Array, matching: MatchConfig
) -> tuple[list[int], Columns]:
    row_indices, matches = [], []
    for row, (text, item, span_start) in enumerate(
        zip(texts.to_pylist(), items.to_pylist(), openings.to_pylist())
    ):
        distance, start, end = edit_distance.find_best_match(item, text)
        if distance <= matching.budget(item):
            row_indices.append(row)
            matches.append((len(item), distance, span_start + end, text[start:end]))
    names = ("item_chars", "distance", "end", "passage")
    return row_indices, {
        name: [match[index] for match in matches] for index, name in enumerate(names)
    }
