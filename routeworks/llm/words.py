"""Vectorized word splitting and hashing for batches of texts. Words are delimited by ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finalizer."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def offsets_from_counts(counts: ArrayLike) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = offsets_from_counts(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of consecutive equal values."""
    return concat_ranges(0, np.diff(run_starts(values), append=len(values)))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `values` at `offsets` into an Arrow binary array with one element per segment."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def count_per_segment(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the flags that are set between each pair of consecutive offsets."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as offsets into a shared byte buffer.

    Word `i` is `data[starts[i]:ends[i]]`.
    Text `t` begins at `data[text_starts[t]]` and contains words `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_byte_mask: np.ndarray | None = None) -> "Words":
        """Split texts into words. For custom delimiters, `word_byte_mask` marks the byte values that belong to words."""
        data, text_offsets = to_byte_buffer(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        )
        in_word = (
            (data != 0x20) & (data - np.uint8(0x09) > 4)
            if word_byte_mask is None
            else word_byte_mask.take(data)
        )
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, starts, ends, text_offsets[:-1], np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word as an Arrow binary array."""
        words_and_gaps = to_binary_array(
            self.data,
            np.append(np.stack([self.starts, self.ends], axis=1), len(self.data)),
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        lengths = self.ends - self.starts
        first_chunks = (
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes = mix64(first_chunks + lengths.astype(np.uint64) * GOLDEN_RATIO)

        long_word_indices = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, n_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_extra_chunks)
        chunks = (
            uint64_view[self.starts[word_indices] + chunk_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(chunks - chunk_offsets.astype(np.uint64) * GOLDEN_RATIO),
        )
        return hashes

    def opens_window(self, window_size: int) -> np.ndarray:
        """Return whether the window of `window_size` words starting at each word fits within its text."""
        return np.arange(window_size, len(self.starts) + window_size) <= np.repeat(
            self.bounds[1:], self.counts
        )


def shingle_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the shingle of `window_size` words starting at each word. Trailing shingles are truncated."""
    shingles = hashes.copy()
    for offset in range(1, window_size):
        shingles[:-offset] *= GOLDEN_RATIO
        shingles[:-offset] += hashes[offset:]
    return mix64(shingles)
