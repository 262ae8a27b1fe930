"""Read and write a tokenized corpus as compact files sorted by document id.

Token ids are replaced by their frequency rank, so the 256 most frequent take one byte in `varbyte`
encoding. A corpus is a folder of three Parquet tables and can use any storage that Spark can commit to:

- `vocabulary`: the `token_id` of each `rank`.
- `tokens`: one file per `shard`, one row per document: `doc_id`, its token `offset` within the shard,
  `n_tokens`, and the `control` and `data` bytes of its ranks, padded with rank 0 to a multiple of the group size.
- `shards`: each shard's offset in the corpus (`first_token`). It is written last and acts as the completion marker.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, monotonically_increasing_id
from pyspark.sql.types import StructType

from routeworks.llm import varbyte
from routeworks.llm.documents import add_arrow_columns, save_step, iter_batch_slices
from routeworks.llm.lexicon import BLOCK_BYTES, coalesce_small_partitions
from routeworks.llm.tokenizing import BatchTokenizer
from routeworks.llm.words import (
    to_binary_array,
    offsets_from_counts,
    concat_ranges,
    to_byte_buffer,
)


def write_token_files(
    docs: DataFrame, tokenizer_path: str | Path, folder: str, end_id: int
) -> None:
    """Tokenize every text without special tokens, append `end_id`, and write the corpus to a new `folder`.

    A null or empty text produces only `end_id`. All rows are written, including duplicates. Rows with the
    same id are ordered by text hash, and null ids sort last. Other columns are dropped. An empty input
    produces an empty corpus.
    """
    tokenizer = BatchTokenizer(Path(tokenizer_path).read_text(encoding="utf-8"), end_id)
    id_dtype = tokenizer.id_type
    vocab_size = tokenizer.id_count
    texts = coalesce_small_partitions(docs).selectExpr(
        "doc_id", "hash(text) AS text_hash", "text"
    )
    tokenized = add_arrow_columns(
        texts, tokenizer, "ids binary", slice_bytes=BLOCK_BYTES
    ).drop("text")
    # A unique tiebreaker lets the range partitioner split heavily duplicated rows across partitions.
    tokenized = save_step(tokenized.withColumn("serial", monotonically_increasing_id()))

    ids_by_frequency = _sort_ids_by_frequency(tokenized, id_dtype, vocab_size)
    id_to_rank = np.argsort(ids_by_frequency).astype(np.uint32)
    sort_keys = asc_nulls_last("doc_id"), col("text_hash"), col("serial")
    ordered = (
        _encode_token_ranks(tokenized, id_dtype, id_to_rank)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sharded = ordered.selectExpr(
        "doc_id", "n_tokens", "control", "data", "spark_partition_id() AS shard"
    )
    with_offsets = sharded.mapInArrow(
        _add_offsets, _extend_schema(sharded, "offset long")
    )
    with_offsets.write.option("parquet.enable.dictionary", "false").parquet(
        f"{folder}/tokens", compression="none"
    )

    spark = docs.sparkSession
    written = spark.read.schema(with_offsets.schema).parquet(f"{folder}/tokens")
    shards, shard_sizes = (
        np.array(sorted(written.groupBy("shard").sum("n_tokens").collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    _write_single_parquet(
        spark,
        f"{folder}/vocabulary",
        rank=np.arange(vocab_size),
        token_id=ids_by_frequency,
    )
    _write_single_parquet(
        spark,
        f"{folder}/shards",
        shard=shards,
        first_token=offsets_from_counts(shard_sizes)[:-1],
        n_tokens=shard_sizes,
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with `doc_id`, `start` (token offset in the corpus), `n_tokens` and `ids`.

    `ids` is a binary value of little-endian unsigned 32-bit integers, readable with `numpy.frombuffer`.
    """
    shard_offsets = dict(
        spark.read.parquet(f"{folder}/shards").select("shard", "first_token").collect()
    )
    vocabulary = spark.read.parquet(f"{folder}/vocabulary").toArrow().sort_by("rank")
    rank_to_id = vocabulary["token_id"].to_numpy().astype("<u4")

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["data"])
        ):
            counts = block["n_tokens"].to_numpy()
            control, group_offsets = to_byte_buffer(block["control"])
            ranks = varbyte.decode(control, to_byte_buffer(block["data"])[0])
            ranks = np.delete(
                ranks,
                concat_ranges(
                    varbyte.GROUP_SIZE * group_offsets[:-1] + counts,
                    -counts % varbyte.GROUP_SIZE,
                ),
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "start": block["offset"].to_numpy()
                    + [shard_offsets[shard] for shard in block["shard"].to_pylist()],
                    "n_tokens": counts,
                    "ids": to_binary_array(
                        rank_to_id.take(ranks), offsets_from_counts(counts)
                    ),
                }
            )

    tokens = spark.read.parquet(f"{folder}/tokens")
    return tokens.mapInArrow(
        decode_batches,
        _extend_schema(
            tokens.select("doc_id"), "start long, n_tokens long, ids binary"
        ),
    )


def _sort_ids_by_frequency(
    tokenized: DataFrame, id_dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    """Return all vocabulary ids by descending frequency, breaking ties by ascending id."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                to_byte_buffer(batch["ids"])[0].view(id_dtype), minlength=vocab_size
            )
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "occurrences": counts[counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_tokens, "token_id long, occurrences long"
    )
    token_ids, occurrences = (
        partial_counts.groupBy("token_id").sum("occurrences").toArrow().columns
    )
    frequency = np.zeros(vocab_size, np.int64)
    frequency[token_ids.to_numpy()] = occurrences.to_numpy()
    return np.argsort(-frequency, kind="stable")


def _encode_token_ranks(
    tokenized: DataFrame, id_dtype: np.dtype, id_to_rank: np.ndarray
) -> DataFrame:
    """Replace `ids` with varbyte-encoded ranks to reduce the amount of data to sort."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["ids"])
        ):
            id_bytes, byte_offsets = to_byte_buffer(block["ids"])
            counts = np.diff(byte_offsets) // id_dtype.itemsize
            padding = -counts % varbyte.GROUP_SIZE
            ranks = np.insert(
                id_to_rank.take(id_bytes.view(id_dtype)),
                np.repeat(np.cumsum(counts), padding),
                0,
            )
            control, data = varbyte.encode(ranks)
            group_offsets = offsets_from_counts(
                (counts + padding) // varbyte.GROUP_SIZE
            )
            yield (
                block.drop_columns("ids")
                .append_column("n_tokens", pa.array(counts))
                .append_column("control", to_binary_array(control, group_offsets))
                .append_column(
                    "data",
                    to_binary_array(
                        data,
                        offsets_from_counts(varbyte.data_lengths(control))[
                            group_offsets
                        ],
                    ),
                )
            )

    return tokenized.mapInArrow(
        encode_batches,
        _extend_schema(
            tokenized.drop("ids"), "n_tokens long, control binary, data binary"
        ),
    )


def _add_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    base_offset = 0
    for batch in batches:
        offsets = base_offset + offsets_from_counts(batch["n_tokens"].to_numpy())
        base_offset = offsets[-1]
        yield batch.append_column("offset", pa.array(offsets[:-1]))


def _extend_schema(rows: DataFrame, fields_ddl: str) -> StructType:
    return StructType([*rows.schema, *StructType.fromDDL(fields_ddl)])


def _write_single_parquet(
    spark: SparkSession, path: str, **columns: np.ndarray
) -> None:
    spark.createDataFrame(pa.table(columns)).coalesce(1).write.parquet(path)
