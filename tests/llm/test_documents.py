"""Tests for vectorized word splitting and text batch slicing."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from routeworks.llm import (
    byte_bpe,
    decontamination,
    documents,
    excerpts,
    jaccard_join,
    language_id,
    nearest_neighbours,
    quality_classifier,
    role_lattice,
    secret_scan,
    seed_holders,
    signals,
    source_divergence,
    substring_dedup,
    tokenizing,
)
from routeworks.llm.documents import iter_batch_slices
from routeworks.llm.words import Words, shingle_hashes

TEXTS = st.lists(st.text("ab \n\t\x00\xa0é😀", max_size=40), min_size=1, max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_words_and_hashes_are_consistent_with_bytes_split(texts):
    words = Words.of(pa.array(["before", *texts])[1:])
    expected = [text.encode().split() for text in texts]
    actual_words = words.spellings().to_pylist()
    assert actual_words == sum(expected, [])
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(actual_words, hashes, strict=True)))
        == len(set(actual_words))
        == len(set(hashes))
    )


def test_word_hash_uses_every_byte_and_shingle_hash_is_order_sensitive():
    variants = ["a" * pos + "b" + "a" * (99 - pos) for pos in range(100)] + [
        "a" * 100,
        "a" * 100 + "\0",
    ]
    hashes = Words.of(pa.array(variants)).hashes()
    assert len(set(hashes)) == len(variants)
    bigram_hashes = shingle_hashes(hashes[np.array([0, 1, 0, 1])], 2)
    assert bigram_hashes[0] == bigram_hashes[2] != bigram_hashes[1]


def test_word_offsets_are_in_code_points():
    _, offsets = substring_dedup._get_word_offsets(
        pa.array(["x", "é 😀😀  b c"]), pa.array([[], [1, 2]])
    )
    assert (offsets["opens"][0], offsets["closes"][1]) == (2, 7)


def test_batch_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["x" * size for size in (600, 600, 5000, 0, 0, 0, 600)])
    assert list(iter_batch_slices(texts, 1600)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 6),
        slice(6, 7),
    ]


def test_executor_code_unpickles_without_package_installed(tmp_path):
    executor_code = [
        byte_bpe._pretokenize_batches,
        decontamination._Scanner,
        jaccard_join._verify_blocks,
        language_id.LanguageModel,
        quality_classifier.QualityModel,
        secret_scan._scan,
        signals.all_counts,
        excerpts._align_batches,
        seed_holders._CandidateIndex,
        nearest_neighbours.nearest,
        role_lattice.Lattice,
        source_divergence._compute_tile_divergence,
        tokenizing.BatchTokenizer,
    ]
    script = "import pickle, sys; sys.modules['routeworks'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(executor_code),
        cwd=tmp_path,
        check=True,
    )


def test_driver_memory_is_released_after_each_step(spark, monkeypatch):
    results = []
    original_release = documents.release_driver_memory
    monkeypatch.setattr(
        documents,
        "release_driver_memory",
        lambda session: results.append(original_release(session)),
    )
    with documents.interim_steps(spark) as save:
        assert documents.save_step(save(spark.range(3))).count() == 3
    assert results == [True, True]
