"""Build shingle sets and partition them into segments for the Jaccard join (Deng, Li, Wen and Feng, 2015).

The symmetric difference of two similar sets has a known maximum size, called the budget. If shingles are hashed
into more segments than the budget, some segments of the two sets must be equal or differ by one shingle.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from routeworks.llm.documents import Columns
from routeworks.llm.words import Words, mix64, shingle_hashes

SET_SCHEMA = "n_shingles long, digest binary, budgets map<int, int>"
POSTING_SCHEMA = "band int, budget int, segment int, signature long"

# Maximum set size in each band. Wider bands need more segments; narrower ones put more sets in two bands.
_BAND_UPPER_BOUNDS = sorted({math.ceil(1.5**power) for power in range(56)})


@dataclass(frozen=True)
class Segmentation:
    """Partitioning scheme for matching sets of `width`-word shingles at a Jaccard similarity of at least `threshold`.

    Each pair is matched in the size band of its smaller set, and all sets in a band are partitioned the same way.
    """

    width: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles have at least one word, and the threshold lies above 0 and up to 1"
            )

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set after lowercasing A-Z and splitting on ASCII whitespace.

        A non-blank text with fewer than `width` words becomes a single shingle.
        """
        words = text.encode().lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.width, len(words)))))
        )

    def budgets(self, size: int) -> dict[int, int]:
        """Map each band in which a set of this size can match to the maximum size of the symmetric difference."""
        if not size:
            return {}
        min_band, own_band = (
            bisect_left(_BAND_UPPER_BOUNDS, bound)
            for bound in (math.ceil(size * self.threshold), size)
        )
        lower_band_budgets = {
            band: self._budget(size, _BAND_UPPER_BOUNDS[band])
            for band in range(min_band, own_band)
        }
        return lower_band_budgets | {
            own_band: self._budget(size, size // self.threshold)
        }

    def _budget(self, size: int, other_size: int) -> int:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    def segment_count(self, band: int) -> int:
        """Return a segment count above every budget in the band. The surplus lets a set skip its most frequent ones."""
        max_size = _BAND_UPPER_BOUNDS[band]
        return self._budget(max_size, max_size // self.threshold) * 11 // 10 + 3

    def describe(self, texts: pa.Array) -> Columns:
        """Compute the `SET_SCHEMA` columns for each text. Equal sets share a digest, which is null for empty sets."""
        sets = list(self._hashed_sets(texts))
        return {
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ],
            "budgets": [self.budgets(len(shingles)) for shingles in sets],
        }

    def elements(self, texts: pa.Array) -> tuple[np.ndarray, Columns]:
        """Explode each text into one row per distinct `shingle` hash."""
        sets = list(self._hashed_sets(texts))
        return np.repeat(np.arange(len(sets)), list(map(len, sets))), {
            "shingle": np.concatenate(sets).view(np.int64)
        }

    def postings(
        self, texts: pa.Array, less_one: bool = False
    ) -> tuple[np.ndarray, Columns]:
        """Build `POSTING_SCHEMA` rows for every segment of each set or, if `less_one`, for its one-deletion neighbours.

        A signature is the sum of the segment's shingle hashes and a hash of its band and index, so deleting a
        shingle is a subtraction. Hash collisions can cause false positives but never false negatives.
        """
        headers = []
        segments = [np.zeros(0, np.int32)]
        signatures = [np.zeros(0, np.uint64)]
        for row, shingles in enumerate(self._hashed_sets(texts)):
            for band, budget in self.budgets(len(shingles)).items():
                n_segments = self.segment_count(band)
                segment_ids = (
                    (shingles >> np.uint64(32)) * np.uint64(n_segments) >> np.uint64(32)
                ).astype(np.int32)
                sums = mix64(
                    np.arange(n_segments, dtype=np.uint64) + np.uint64(band + 1 << 32)
                )
                np.add.at(sums, segment_ids, shingles)
                segments.append(
                    segment_ids if less_one else np.arange(n_segments, dtype=np.int32)
                )
                signatures.append(sums[segment_ids] - shingles if less_one else sums)
                headers.append((row, band, budget))
        lengths = [len(band_segments) for band_segments in segments[1:]]
        rows, bands, budgets = np.repeat(
            np.array(headers, np.int32).reshape(-1, 3).T, lengths, axis=1
        )
        segment_columns = {
            "segment": np.concatenate(segments),
            "signature": np.concatenate(signatures).view(np.int64),
        }
        return rows, {"band": bands, "budget": budgets} | segment_columns

    def _hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = Words.of(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        window_hashes = shingle_hashes(word_hashes, self.width)
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
            if end - start < self.width:
                yield shingle_hashes(word_hashes[start:end], self.width)[:1]
            else:
                sorted_hashes = np.sort(window_hashes[start : end - self.width + 1])
                yield sorted_hashes[
                    np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                ]
