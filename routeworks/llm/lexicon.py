"""Tokenize each distinct word once per task, and encode texts from the cached token ids."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from routeworks.llm.words import offsets_from_counts, concat_ranges

# A task's word cache is cleared once it exceeds either of these limits.
MAX_WORDS = 1 << 21
MAX_WORD_BYTES = 1 << 25

# Assigning word ids scans all cached words, so blocks of texts must be large to amortize the cost.
BLOCK_BYTES = 1 << 24

# Target size of the stored input per task. Four times the text has only about twice the distinct words.
TASK_BYTES = 1 << 27
_MAX_TASKS = 2**31 - 1


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(directory, name)


def coalesce_small_partitions(docs: DataFrame) -> DataFrame:
    """Coalesce small partitions up to `TASK_BYTES` by Spark's size estimate, without shuffling or leaving cores idle."""
    estimated_bytes = int(
        docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    n_partitions = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        estimated_bytes // TASK_BYTES + 1,
    )
    return docs.coalesce(min(n_partitions, _MAX_TASKS))


class Lexicon:
    """Assigns sequential ids to distinct words in order of first appearance."""

    def __init__(self) -> None:
        self._known: list[pa.Array] = []

    def number(self, words: pa.Array) -> tuple[np.ndarray, pa.Array, int]:
        """Return the id of each word, the newly added words, and the id of the first new word.

        Cached words are looked up in the input, since the input makes the smaller hash table.
        """
        if (
            sum(map(len, self._known)) > MAX_WORDS
            or sum(chunk.nbytes for chunk in self._known) > MAX_WORD_BYTES
        ):
            self._known.clear()
        encoded = words.dictionary_encode()
        positions = (
            pc.index_in(pa.chunked_array(self._known, pa.binary()), encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        word_ids = np.full(len(encoded.dictionary), -1, np.int32)
        word_ids[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_indices = np.flatnonzero(word_ids < 0)
        word_ids[new_indices] = len(positions) + np.arange(len(new_indices))
        self._known.append(encoded.dictionary.take(new_indices))
        return word_ids[encoded.indices.to_numpy()], self._known[-1], len(positions)


class Codebook:
    """Maps the word ids of a `Lexicon` to their token ids."""

    def __init__(self) -> None:
        self._ids = np.zeros(0, np.int32)
        self._bounds = np.zeros(1, np.int64)

    def learn(self, first_new: int, ids: np.ndarray, counts: ArrayLike) -> None:
        """Add the token ids of new words, with `counts` tokens per word. The words must be in lexicon order."""
        start_offset = self._bounds[first_new]
        self._ids = np.concatenate([self._ids[:start_offset], ids], dtype=np.int32)
        self._bounds = np.concatenate(
            [self._bounds[:first_new], start_offset + offsets_from_counts(counts)]
        )

    def spell(
        self, numbers: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids for the word ids in `numbers`, and the token offsets of the texts."""
        starts = self._bounds[numbers]
        counts = self._bounds[numbers + 1] - starts
        return (
            self._ids[concat_ranges(starts, counts)],
            offsets_from_counts(counts)[text_offsets],
        )
