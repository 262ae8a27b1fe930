"""Byte-level byte-pair encoding (BPE), with merges applied by Spark higher-order functions.

Encoding runs in one stage without a shuffle. Each task pre-tokenizes its texts into words and deduplicates them,
applies the ranked merges to each word's bytes with `aggregate`, and reassembles the documents from the results.
Decoding looks up the tokens in a literal array and concatenates their bytes.
"""

import base64
import json
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    expr,
    from_json,
    get,
    lit,
    raise_error,
    transform,
)
from pyspark.sql.types import StructField, StructType

from routeworks.llm.documents import (
    TEXT_OR_EMPTY,
    let_sql,
    release_memory,
    iter_batch_slices,
)
from routeworks.llm.lexicon import Codebook, Lexicon, coalesce_small_partitions
from routeworks.llm.words import to_binary_array, to_byte_buffer

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SPLIT_REGEX = regex.compile(SPLIT_PATTERN)

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

# Pre-tokenizing a block uses many times its size in memory, and each task runs two Python workers.
BLOCK_BYTES = 9 << 19

# Each piece is bit-packed into one integer, high bits first: merge rank with the next piece, position, token id.
# The minimum is therefore the next merge. Bit shifts are much faster in Spark than slicing and concatenating arrays.
_FIELD_BITS = 20
_ID_MASK = (1 << _FIELD_BITS) - 1
_PLACE_AND_ID_MASK = (1 << 2 * _FIELD_BITS) - 1
_NO_MERGE = 1 << _FIELD_BITS

# Spark copies the pieces even in a no-op merge step, so steps are grouped into batches that can be skipped entirely.
_MERGE_STEPS_PER_BATCH = 256


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to rank. A rank is both the token id and its merge priority (lowest first)."""

    ranks: dict[bytes, int]

    def __post_init__(self) -> None:
        if not all(bytes([byte]) in self.ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        if max(self.ranks.values()) > _ID_MASK:
            raise ValueError(f"Ranks must not exceed {_ID_MASK}")

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a `.tiktoken` file with one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and token `ids` for each row, matching tiktoken without special tokens.

    Null or empty text yields no ids. Duplicate rows and null document ids are preserved; other columns are dropped.
    """
    doc_id_type = docs.select("doc_id").schema[0].dataType
    block_schema = StructType.fromDDL(
        f"doc_ids array<{doc_id_type.simpleString()}>, numbers array<binary>, first_new int, new_words array<array<int>>"
    )
    texts_df = coalesce_small_partitions(docs).selectExpr(
        "doc_id", f"{TEXT_OR_EMPTY} AS text"
    )
    blocks_df = texts_df.mapInArrow(
        lambda batches: _pretokenize_batches(batches, vocabulary), block_schema
    )
    merge_sql = f"transform(new_words, word -> {_apply_merges_sql('word')})"
    merged_df = blocks_df.withColumn(
        "new_words", expr(let_sql("rank_maps", _rank_maps_sql(vocabulary), merge_sql))
    )
    return merged_df.mapInArrow(
        _assemble_documents,
        StructType(
            [StructField("doc_id", doc_id_type), *StructType.fromDDL("ids array<int>")]
        ),
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes. Null input returns null; an out-of-vocabulary id raises an error."""
    by_rank = {
        rank: base64.b64encode(token).decode()
        for token, rank in vocabulary.ranks.items()
    }
    tokens_json = json.dumps([by_rank.get(rank) for rank in range(max(by_rank) + 1)])
    # `array_join` accepts strings but not binaries; the casts preserve the raw bytes.
    tokens = from_json(lit(tokens_json), "array<binary>").cast("array<string>")
    error = raise_error("Unknown token id")
    return array_join(
        transform(ids, lambda token_id: coalesce(get(tokens, token_id), error)), ""
    ).cast("binary")


def _rank_maps_sql(vocabulary: Vocabulary) -> str:
    """Build SQL for a lookup from token pair to merge rank, which Catalyst constant-folds into one literal.

    Spark map lookups are linear scans, so pairs are bucketed into small maps by the XOR of their ids and keyed
    by the left id.
    """
    ranks = vocabulary.ranks
    maps: list[dict[int, int]] = [
        {} for _ in range(1 << max(ranks.values()).bit_length())
    ]
    for token, rank in ranks.items():
        for left, right in (
            (ranks.get(token[:split]), ranks.get(token[split:]))
            for split in range(1, len(token))
        ):
            if left is not None and right is not None:
                maps[left ^ right][left] = rank
    maps_json = json.dumps(maps, separators=(",", ":"))
    return f"CAST(from_json('{maps_json}', 'array<map<string, long>>') AS array<map<int, long>>)"


def _merge_rank_sql(left: str, right: str) -> str:
    """Build SQL for a piece's merge rank field. `right` is null for the last piece of a word."""
    return f"shiftleft(coalesce(rank_maps[{left} ^ {right}][{left}], {_NO_MERGE}L), {2 * _FIELD_BITS})"


def _token_id_sql(piece: str) -> str:
    return f"int({piece} & {_ID_MASK}L)"


def _piece_rank_sql(piece: str) -> str:
    return f"int(shiftright({piece}, {2 * _FIELD_BITS}))"


def _pieces_sql(ids: str) -> str:
    """Build SQL to pack token ids into pieces. Positions wrap on overflow; `_merge_all_pairs_sql` ignores them."""
    position_and_id = f"shiftleft(bigint(place & {_ID_MASK}), {_FIELD_BITS}) | id"
    return f"transform({ids}, (id, place) -> {_merge_rank_sql('id', f'get({ids}, place + 1)')} | {position_and_id})"


def _apply_merges_sql(word: str) -> str:
    """Build SQL to encode a word's byte ids by merging the lowest-ranked, leftmost pair until no merges remain.

    Each step merges all occurrences of that pair, so a long word needs about one step per distinct rank and at most
    one per byte. Finished pieces are bitwise inverted, which makes the remaining steps no-ops.
    """
    is_repeated = (
        f"token = {_piece_rank_sql('array_min(array_remove(pieces, lowest))')}"
    )
    merge = f"""CASE
        WHEN token = {_NO_MERGE} THEN transform(pieces, piece -> ~piece)
        WHEN {is_repeated} OR size(pieces) > {_ID_MASK} THEN {_merge_all_pairs_sql()}
        ELSE {_merge_single_pair_sql()}
    END"""
    merge_step = let_sql(
        "lowest",
        "array_min(pieces)",
        let_sql("token", _piece_rank_sql("lowest"), merge),
    )
    steps = f"array_repeat(0, least(size(so_far), {_MERGE_STEPS_PER_BATCH}))"
    merge_batch = f"aggregate({steps}, so_far, (pieces, turn) -> IF(pieces[0] < 0, pieces, {merge_step}))"
    return f"""aggregate(
        sequence(0, size({word}), {_MERGE_STEPS_PER_BATCH}),
        {_pieces_sql(word)},
        (so_far, taken) -> IF(so_far[0] < 0, so_far, {merge_batch}),
        pieces -> transform(pieces, piece -> {_token_id_sql("~piece")}))"""


def _merge_single_pair_sql() -> str:
    """Build SQL to merge the pair of `pieces` at the position of `lowest` into `token`. Only two ranks change."""
    position_and_id = f"shiftleft(bigint(place), {_FIELD_BITS}) | token"
    merged_piece = f"{_merge_rank_sql('token', _token_id_sql('get(pieces, place + 2)'))} | {position_and_id}"
    prev_piece = f"{_merge_rank_sql(_token_id_sql('pieces[place]'), 'token')} | (pieces[place] & {_PLACE_AND_ID_MASK}L)"
    merge_position = f"int(shiftright(lowest & {_PLACE_AND_ID_MASK}L, {_FIELD_BITS}))"
    return f"""transform(array_repeat({merge_position}, size(pieces) - 1), (best, place) ->
        IF(place > best, pieces[place + 1] - {1 << _FIELD_BITS}L,
        IF(place = best, {merged_piece},
        IF(place + 1 = best, {prev_piece},
        pieces[place]))))"""


def _merge_all_pairs_sql() -> str:
    """Build SQL to merge the non-overlapping pairs of `pieces` that form `token`, from left to right.

    A merge may create a lower-ranked pair that takes priority, so the step stops after the first merge that could.
    """
    match_mask = f"array_join(transform(pieces, piece -> IF({_piece_rank_sql('piece')} = token, '1', '0')), '')"
    adjacent_pairs = (
        (_token_id_sql("get(pieces, place - 1)"), "token"),
        ("token", "token"),
        ("token", _token_id_sql("get(pieces, place + 2)")),
    )
    has_lower_rank = f"{_piece_rank_sql(f'least({", ".join(_merge_rank_sql(*pair) for pair in adjacent_pairs)})')} < token"
    last_merge = f"array_min(transform(picks, (pick, place) -> IF(pick = '1' AND {has_lower_rank}, place, size(picks))))"
    ids = f"""array_compact(transform(pieces, (piece, place) -> CASE
        WHEN place <= last_merge AND picks[place] = '1' THEN token
        WHEN place <= last_merge + 1 AND get(picks, place - 1) = '1' THEN NULL
        ELSE {_token_id_sql("piece")}
    END))"""
    return let_sql(
        "picks",
        f"split(replace({match_mask}, '11', '10'), '')",
        let_sql("last_merge", last_merge, let_sql("ids", ids, _pieces_sql("ids"))),
    )


def _get_initial_ids(
    words: pa.Array, tokens: pa.Array, ranks: dict[bytes, int]
) -> pa.Array:
    """Return each word's byte-level token ids. As in tiktoken, a word found in `tokens` maps directly to its id."""
    data, offsets = to_byte_buffer(words)
    byte_to_id = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    byte_ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), byte_to_id[data])
    in_vocabulary = pc.is_in(words, tokens).to_numpy(zero_copy_only=False)
    whole_word_ids = [[ranks[word]] for word in words.filter(in_vocabulary).to_pylist()]
    indices = np.where(
        in_vocabulary, len(words) + np.cumsum(in_vocabulary) - 1, np.arange(len(words))
    )
    return pa.concat_arrays([byte_ids, pa.array(whole_word_ids, byte_ids.type)]).take(
        indices
    )


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks and return them with each text's chunk offsets.

    Splits fall before the last space preceding a word, which is always a `SPLIT_PATTERN` boundary.
    """
    data, text_offsets = to_byte_buffer(texts)
    is_boundary = np.append(
        (data[:-1] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE[data[1:]], [False, False]
    )
    is_boundary[text_offsets - 1] = False
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, chunk_offsets), chunk_offsets.searchsorted(
        text_offsets
    )


def _split_into_words(chunks: pa.Array) -> tuple[pa.Array, list[int]]:
    """Return all `SPLIT_PATTERN` matches and the match count per chunk."""
    words, counts = [], []
    for chunk in chunks.view(pa.string()).to_numpy(zero_copy_only=False):
        words += (matches := _SPLIT_REGEX.findall(chunk))
        counts.append(len(matches))
    return pa.array(words, pa.binary()), counts


def _pretokenize_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of texts, with its dictionary-encoded words and the words new to this task."""
    lexicon = Lexicon()
    tokens = pa.array(list(vocabulary.ranks))
    for block in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"], BLOCK_BYTES)
    ):
        row = _pretokenize_block(block, lexicon, tokens, vocabulary.ranks)
        release_memory()
        yield row
    del lexicon
    release_memory()


def _pretokenize_block(
    block: pa.RecordBatch, lexicon: Lexicon, tokens: pa.Array, ranks: dict[bytes, int]
) -> pa.RecordBatch:
    chunks, text_offsets = _split_into_chunks(block["text"])
    encoded_chunks = chunks.dictionary_encode()
    words, counts = _split_into_words(encoded_chunks.dictionary)
    word_ids, new_words, first_new_id = lexicon.number(words)
    chunk_codebook = Codebook()
    chunk_codebook.learn(0, word_ids, counts)
    word_ids, text_offsets = chunk_codebook.spell(
        encoded_chunks.indices.to_numpy(), text_offsets
    )
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(block)], block["doc_id"]),
            "numbers": pa.ListArray.from_arrays(
                [0, len(block)], to_binary_array(word_ids, text_offsets)
            ),
            "first_new": pa.array([first_new_id], pa.int32()),
            "new_words": pa.ListArray.from_arrays(
                [0, len(new_words)], _get_initial_ids(new_words, tokens, ranks)
            ),
        }
    )


def _assemble_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reassemble each document's token ids. Blocks arrive in order because no shuffle follows pre-tokenization."""
    codebook = Codebook()
    for block in (block for batch in batches for block in batch.to_struct_array()):
        new_words = block["new_words"].values
        codebook.learn(
            block["first_new"].as_py(),
            new_words.flatten().to_numpy(),
            new_words.value_lengths().to_numpy(),
        )
        for row_slice in iter_batch_slices(encoded_texts := block["numbers"].values):
            word_id_bytes, byte_offsets = to_byte_buffer(encoded_texts[row_slice])
            ids, offsets = codebook.spell(
                word_id_bytes.view(np.int32), byte_offsets // np.int32().itemsize
            )
            token_ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)
            yield pa.record_batch(
                {"doc_id": block["doc_ids"].values[row_slice], "ids": token_ids}
            )
        release_memory()
    del codebook
    release_memory()
