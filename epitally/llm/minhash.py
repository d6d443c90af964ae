"""Shingle sets and their MinHash signatures (Broder, 1997)."""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from epitally.llm.arrays import (
    WHITESPACE,
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    tokenize,
)

SIGNATURE_DTYPE = np.dtype("<u2")
# Target amount of text for a task to shingle per batch.
BATCH_BYTES = 2 << 20

# Maximum probability that signature screening rejects a pair exactly at the threshold.
_SCREENING_FALSE_NEGATIVE_RATE = 1e-6
# Sized so that a chunk's products with all hash functions fit in the CPU cache.
_SHINGLES_PER_STEP = 256


@dataclass(frozen=True)
class MinHash:
    """Near-duplicate criteria and the LSH banding parameters used to find candidate pairs.

    Two texts with Jaccard similarity J share a band with probability 1 - (1 - J^rows)^bands. With
    the defaults, the false negative rate for a pair at the threshold is about 6e-6.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    rows: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError("sizes must be positive and the threshold within (0, 1]")

    @property
    def hashes(self) -> int:
        return self.bands * self.rows

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching signature values required to compare the full sets."""
        cdf, n, p = 0.0, self.hashes, self.threshold
        for k in range(n):
            cdf += math.comb(n, k) * p**k * (1 - p) ** (n - k)
            if cdf > _SCREENING_FALSE_NEGATIVE_RATE:
                return k
        return n

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct 64-bit shingle hashes. A short text is one shingle."""
        words = tokenize(texts, WHITESPACE)
        hashes = words.vocabulary_hashes()[words.ids]
        lengths = words.lengths
        counts = np.maximum(lengths - self.shingle_words + 1, lengths > 0)
        starts = concat_ranges(words.bounds[:-1], counts)
        ends = np.repeat(words.bounds[1:], counts)
        shingles = hashes[starts]
        for step in range(1, self.shingle_words):
            next_hashes = hashes.take(starts + step, mode="clip") * (
                starts + step < ends
            )
            shingles = combine_hashes(shingles, next_hashes)
        offsets = lengths_to_offsets(counts).tolist()
        for start, end in zip(offsets, offsets[1:]):
            ordered = np.sort(shingles[start:end])
            yield np.concatenate(
                (ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])
            )

    def signature(self, shingles: np.ndarray) -> bytes:
        """Return 16 bits of the minimum hash under each function of a multiply-add-shift family."""
        multipliers, addends = self._family
        keys = shingles & np.uint64(0xFFFFFFFF)
        min_hashes = np.full(self.hashes, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(keys), _SHINGLES_PER_STEP):
            values = keys[start : start + _SHINGLES_PER_STEP, None] * multipliers
            values += addends
            np.minimum(min_hashes, values.min(axis=0), out=min_hashes)
        return (min_hashes >> np.uint64(32)).astype(SIGNATURE_DTYPE).tobytes()

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two non-empty sets meet the Jaccard threshold, using exact arithmetic."""
        candidates = right.take(np.searchsorted(right, left), mode="clip")
        intersection = int(np.count_nonzero(candidates == left))
        union = len(left) + len(right) - intersection
        return intersection * self._ratio.denominator >= union * self._ratio.numerator

    @cached_property
    def _ratio(self) -> Fraction:
        return Fraction(str(self.threshold))

    @cached_property
    def _family(self) -> np.ndarray:
        random_bytes = hashlib.shake_256(f"minhash {self.seed}".encode()).digest(
            16 * self.hashes
        )
        return np.frombuffer(random_bytes, "<u8").reshape(2, self.hashes)
