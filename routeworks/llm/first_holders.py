"""Find the global first occurrence of each word n-gram and route it to the text blocks that repeat it.

An entry is an array column of three integers: n-gram hash, document and position. There is one per word,
so entries are shuffled as packed arrays. Each block emits only its local first entry per hash, which avoids
bucket skew from frequent n-grams, and receives results only for hashes that occur earlier in another block.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from routeworks.functions.ordering import Materializer
from routeworks.functions.relational import union_all
from routeworks.llm.documents import release_memory
from routeworks.llm.words import to_binary_array, to_byte_buffer, run_starts

BUCKET_ENTRIES = 1 << 20
# Entries are several times larger than their texts, so they are shuffled one shard at a time.
_SHARES = 3
_ENTRY_BYTES = 3 * 8

Entries = np.ndarray


def route_first_occurrences(
    rows: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Entries],
    size: int,
    materialize: Materializer,
) -> DataFrame:
    """For each `block`, return the first-occurrence `entries` of its n-grams that appear earlier in another block.

    `rows` must be materialized. `size` is the approximate total number of input entries.
    """
    num_buckets = _SHARES * max(math.ceil(size / BUCKET_ENTRIES / _SHARES), 1)

    def emit_local_first_entries(
        batches: Iterator[pa.RecordBatch], shard: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(
                [*run_starts(batch["block"].to_numpy()), len(batch)]
            ):
                entries = extract_entries(batch[start:end])
                entries = entries.compress(entries[0] % _SHARES == shard, axis=1)
                entries = entries.compress(
                    ~is_repeat_occurrence(entries, earliest(entries)), axis=1
                )
                packed = _pack_entries(entries, entries[0] % num_buckets, "bucket")
                yield packed.append_column(
                    "block", pa.repeat(batch["block"][start], len(packed))
                )
        release_memory()

    def resolve_bucket(bucket: pa.Table) -> pa.Table:
        entries, counts = _unpack_entries(bucket)
        first_entries = earliest(entries)
        is_repeat = is_repeat_occurrence(entries, first_entries)
        return pa.table(
            _pack_entries(
                first_entries[:, is_repeat],
                np.repeat(bucket["block"].to_numpy(), counts)[is_repeat],
                "block",
            )
        )

    shard_dfs = (
        rows.mapInArrow(
            partial(emit_local_first_entries, shard=n),
            "bucket long, entries binary, block long",
        )
        for n in range(_SHARES)
    )
    return union_all(
        *(
            materialize(
                shard_df.groupBy("bucket").applyInArrow(
                    resolve_bucket, "block long, entries binary"
                )
            )
            for shard_df in shard_dfs
        )
    )


def earliest(entries: Entries, routed_rows: pa.Table | None = None) -> Entries:
    """Return the first occurrence of each entry's hash, considering any `route_first_occurrences` rows for the block."""
    hashes, docs, positions = (
        entries
        if routed_rows is None
        else np.hstack([entries, _unpack_entries(routed_rows)[0]])
    )
    encoded = pa.array(hashes).dictionary_encode()
    codes = encoded.indices.to_numpy()
    first_doc, first_position = np.full(
        (2, len(encoded.dictionary)), np.iinfo(np.int64).max
    )
    np.minimum.at(first_doc, codes, docs)
    in_first_doc = docs == first_doc[codes]
    np.minimum.at(first_position, codes[in_first_doc], positions[in_first_doc])
    local_codes = codes[: entries.shape[1]]
    return np.stack([entries[0], first_doc[local_codes], first_position[local_codes]])


def is_repeat_occurrence(entries: Entries, first_entries: Entries) -> np.ndarray:
    return (entries[1] != first_entries[1]) | (entries[2] != first_entries[2])


def _pack_entries(
    entries: Entries, group_keys: np.ndarray, name: str
) -> pa.RecordBatch:
    order = np.argsort(group_keys, kind="stable")
    starts = run_starts(group_keys[order])
    packed = to_binary_array(
        entries.T[order].ravel(), 3 * np.append(starts, len(order))
    )
    return pa.record_batch({name: group_keys[order[starts]], "entries": packed})


def _unpack_entries(rows: pa.Table) -> tuple[Entries, np.ndarray]:
    data, bounds = to_byte_buffer(rows["entries"].combine_chunks())
    return data.view(np.int64).reshape(-1, 3).T.copy(), np.diff(bounds) // _ENTRY_BYTES
