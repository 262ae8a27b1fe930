"""Round-trip tests for token files, using the tokenizers library as the reference."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from routeworks.llm import lexicon, queries, token_files, varbyte
from tests.llm.corpus import (
    TextGenerator,
    make_edge_case_rows,
    table,
    with_colliding_columns,
)


def encode_with_reference_tokenizer(name: str, texts, end_id: int) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(lexicon.resolve_tokenizer_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for text in texts
    ]


def read_token_ids(spark, corpus_dir) -> list[tuple[int | None, list[int]]]:
    rows = (
        token_files.read_token_files(spark, str(corpus_dir)).orderBy("start").collect()
    )
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows), initial=0)
    )[:-1]
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


def test_control_bytes_encode_value_lengths():
    control, data = varbyte.encode(np.array([255, 256, 65_536, 2**32 - 1, 0, 1, 2, 3]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tobytes().hex(" ") == "ff 00 01 00 00 01 ff ff ff ff 00 01 02 03"
    assert varbyte.data_lengths(control).tolist() == [10, 4]


@given(st.lists(st.tuples(*[st.integers(0, 2**32 - 1)] * varbyte.GROUP_SIZE)))
def test_varbyte_round_trip_preserves_values(groups):
    values = np.array(groups, np.uint32).ravel()
    assert varbyte.decode(*varbyte.encode(values)).tolist() == values.tolist()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_shards_are_sorted_by_doc_id_and_tokens_ranked_by_frequency(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lexicon, "MAX_WORDS", 400)
    monkeypatch.setattr(token_files, "BLOCK_BYTES", 3000)
    generator = TextGenerator(10)
    rows = [
        (doc_id, generator.prose(generator.randrange(90), "de"))
        for doc_id in generator.sample(range(-99, 10**12), 200)
    ]
    rows += [(5, "one row, very often")] * 200
    token_files.write_token_files(
        table(spark, rows),
        lexicon.resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE),
        str(tmp_path),
        2,
    )

    doc_ids, texts = zip(*sorted(rows))
    expected = encode_with_reference_tokenizer(queries.WORD_TOKENIZER_FILE, texts, 2)
    assert read_token_ids(spark, tmp_path) == list(zip(doc_ids, expected))
    shards = [
        pq.read_table(path)["doc_id"].to_pylist()
        for path in sorted(tmp_path.glob("tokens/*.parquet"))
    ]
    assert tuple(sum(shards, [])) == doc_ids and max(map(len, shards)) < 150
    counts = Counter(token for ids in expected for token in ids)
    ranked_tokens = (
        pq.read_table(tmp_path / "vocabulary").sort_by("rank")["token_id"].to_pylist()
    )
    assert ranked_tokens[: len(counts)] == sorted(
        counts, key=lambda token: (-counts[token], token)
    )


@pytest.mark.parametrize(
    ("name", "end_id"),
    [(queries.WORD_TOKENIZER_FILE, 2), ("byte_bpe_50k.json", 70_000)],
)
def test_edge_case_rows_round_trip_with_word_and_byte_bpe_tokenizers(
    spark, tmp_path, name, end_id
):
    rows = [
        *make_edge_case_rows(),
        (9, "ΟΔΟΣ ΟΔΟΣ. it 's IT'S \u0301a \xa0 a<|endoftext|>b"),
    ]
    rows.append(
        (
            10,
            " ".join(
                f"{character} a{character}, {character}B"
                for character in map(chr, range(0x400))
            ),
        )
    )
    docs_df = with_colliding_columns(table(spark, rows), "ids", "shard", "start")
    token_files.write_token_files(
        docs_df, lexicon.resolve_tokenizer_path(name), str(tmp_path), end_id
    )
    doc_ids, texts = zip(*rows)
    stored = read_token_ids(spark, tmp_path)
    assert [doc_id for doc_id, _ in stored] == [*sorted(doc_ids[2:]), None, None]
    assert Counter(map(repr, stored)) == Counter(
        map(repr, zip(doc_ids, encode_with_reference_tokenizer(name, texts, end_id)))
    )


def test_empty_input_writes_empty_corpus_and_overwrite_fails(spark, tmp_path):
    args = (
        table(spark, []),
        lexicon.resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE),
        str(tmp_path),
        2,
    )
    token_files.write_token_files(*args)
    assert read_token_ids(spark, tmp_path) == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        token_files.write_token_files(*args)


def test_query_reports_offsets_token_counts_and_checksums(
    spark, sample_dir, sample_texts
):
    expected = encode_with_reference_tokenizer(
        queries.WORD_TOKENIZER_FILE, sample_texts.values(), 2
    )
    offsets = accumulate(map(len, expected), initial=0)
    assert sorted(queries.round_trip_token_files(spark, sample_dir).collect()) == [
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for doc_id, offset, ids in zip(sample_texts, offsets, expected)
    ]
