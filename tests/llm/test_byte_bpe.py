"""Tests for byte-pair encoding, using tiktoken as the reference implementation."""

import hashlib
from random import Random

import pytest
import tiktoken

from routeworks.llm import byte_bpe, lexicon, queries
from tests.llm.corpus import (
    TextGenerator,
    make_edge_case_rows,
    table,
    with_colliding_columns,
)
from tests.results import get_physical_plan, collect_sorted

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.load(
        lexicon.resolve_tokenizer_path(queries.BYTE_RANKS_FILE)
    )


def build_tiktoken_encoder(vocabulary):
    config = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": vocabulary.ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **config).encode_ordinary


def assert_round_trip(docs_df, rows, vocabulary):
    encoded_df = byte_bpe.encode(docs_df, vocabulary).withColumn(
        "decoded", byte_bpe.decode("ids", vocabulary)
    )
    tiktoken_encode = build_tiktoken_encoder(vocabulary)
    assert encoded_df.collect() == [
        (doc_id, tiktoken_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]


def test_round_trips_edge_case_rows_and_all_character_classes(spark, vocabulary):
    rng = Random(1)
    fragments = [*" \n\t\r\x0b\x1c\x85\xa0\u2003\u200b\ufeff", "  ", "'s", "'LL"]
    fragments += ["the", "Ünï", "²٣4", "日本", "👩\u200d👧", "\u0301", "?!"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    texts += [
        "".join(rng.choices("etaoinsh", k=length))
        for length in (255, 256, 257, 3256, 9000)
    ]
    texts += [
        "<|endoftext|>",
        "=" * 255,
        " " * 700 + "x",
        "".join(map(chr, range(0x530))),
    ]
    rows = make_edge_case_rows() + list(enumerate(texts))
    assert_round_trip(
        with_colliding_columns(table(spark, rows), "ids", "new_words"), rows, vocabulary
    )


def test_encodes_long_word_empty_texts_and_empty_table(spark):
    vocab = byte_bpe.Vocabulary(SINGLE_BYTES | {b"xx": 256, b"xxxx": 257})
    assert collect_sorted(
        byte_bpe.encode(table(spark, [(1, "x" * 200_003)]), vocab)
    ) == [(1, [257] * 50_000 + [256, 120])]
    assert collect_sorted(
        byte_bpe.encode(table(spark, [(1, None), (2, "")]), vocab)
    ) == [(1, []), (2, [])]
    assert byte_bpe.encode(table(spark, []), vocab).isEmpty()


def test_round_trips_with_shuffled_ranks_and_tokens_unreachable_by_merges(spark):
    rng = Random(2)
    tokens = sorted(
        {bytes(rng.choices(b"ab", k=rng.randrange(2, 7))) for _ in range(60)}
    )
    shuffled_vocab = byte_bpe.Vocabulary(
        SINGLE_BYTES | dict(zip([*tokens, b"xyz"], rng.sample(range(256, 999), 99)))
    )
    words = [
        "".join(rng.choices("ab", k=length))
        for length in [*range(1, 30), 300]
        for _ in range(20)
    ]
    rows = list(enumerate([*words, "xyz", "xyzx"]))
    assert_round_trip(table(spark, rows), rows, shuffled_vocab)


def test_word_cache_eviction_does_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr(lexicon, "MAX_WORDS", 400)
    monkeypatch.setattr(byte_bpe, "BLOCK_BYTES", 2000)
    generator = TextGenerator(9)
    rows = [(doc_id, generator.prose(generator.randrange(200))) for doc_id in range(80)]
    small_vocab = byte_bpe.Vocabulary(
        SINGLE_BYTES | {b"th": 256, b"er": 257, b" th": 258, b"ther": 259}
    )
    assert_round_trip(table(spark, rows), rows, small_vocab)


def test_decode_returns_partial_utf8_bytes_and_rejects_unknown_ids(spark):
    decoded_col = byte_bpe.decode("ids", byte_bpe.Vocabulary(SINGLE_BYTES))
    assert spark.sql("VALUES (array(195)), (NULL)").toDF("ids").select(
        decoded_col
    ).collect() == [(b"\xc3",), (None,)]
    with pytest.raises(Exception, match="Unknown token id"):
        spark.sql("SELECT array(256) AS ids").select(decoded_col).collect()


def test_query_hashes_match_tiktoken_ids_and_source_texts(
    spark, sample_dir, sample_texts, vocabulary
):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected_ids = map(build_tiktoken_encoder(vocabulary), sample_texts.values())
    result_df = queries.round_trip_byte_bpe(spark, sample_dir)
    assert sorted(result_df.collect()) == [
        (
            doc_id,
            len(token_ids),
            sha256_hex(",".join(map(str, token_ids))),
            sha256_hex(text),
        )
        for (doc_id, text), token_ids in zip(
            sample_texts.items(), expected_ids, strict=True
        )
    ]
    spark.conf.unset("spark.sql.maxPlanStringLength")
    assert "FileScan" in get_physical_plan(
        result_df
    ) and "Exchange hashpartitioning" not in get_physical_plan(result_df)
