"""Shingling, MinHash signatures, LSH band keys and odd sketches.

LSH banding finds candidate pairs. An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit
per MinHash sample. Samples shared by two sets cancel in the XOR of their sketches, so the Hamming
distance estimates the number of differing samples, most accurately when that number is small.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.typing import ArrayLike

from freightmart.llm.batches import Words, lengths_to_offsets, mix64, window_hashes

# Number of shingles permuted per block, small enough to fit in the CPU cache.
_BLOCK_SHINGLES = 2**16
# A pair at the threshold is dropped only if its sketch distance exceeds the mean by more than this
# many standard deviations.
_DEVIATIONS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for comparing texts by the Jaccard similarity of their word shingle sets.

    Uses the most rows per band for which a pair at `threshold` shares no band with probability at
    most `miss_rate`.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 384
    sketch_bits: int = 512
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold < 1
            or self.shingle_words < 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "Give a threshold between 0 and 1, and sketch bits in units of 64."
            )
        if self._bands_needed(1) > self.samples:
            raise ValueError(f"{self.samples} samples are too few for this threshold.")

    @cached_property
    def band_rows(self) -> int:
        rows = 1
        while (rows + 1) * self._bands_needed(rows + 1) <= self.samples:
            rows += 1
        return rows

    @cached_property
    def bands(self) -> int:
        return self._bands_needed(self.band_rows)

    @cached_property
    def exact_threshold(self) -> Fraction:
        return Fraction(str(self.threshold))

    @cached_property
    def max_differing_bits(self) -> int:
        """Upper confidence bound on the sketch Hamming distance of a pair at the threshold."""
        num_bits = self.sketch_bits
        expected_flips = 2 * self.samples * (1 - self.threshold)
        correlation = math.exp(-2 * expected_flips / num_bits)
        collision_variance = (
            num_bits / 4 * (1 - correlation**2) - expected_flips * correlation**2
        )
        sampling_variance = 2 * expected_flips * self.threshold * correlation**2
        stddev = math.sqrt(collision_variance + sampling_variance)
        return math.ceil(num_bits / 2 * (1 - correlation) + _DEVIATIONS * stddev)

    def look_alike(self, sketch: ArrayLike, others: ArrayLike) -> np.ndarray:
        """Return a mask of the sketches close enough that their sets could meet the threshold."""
        return hamming_distances(sketch, others) <= self.max_differing_bits

    def estimated_similarity(self, sketch: ArrayLike, others: ArrayLike) -> np.ndarray:
        """Estimate Jaccard similarities from sketches, clamping negative estimates to 0."""
        correlation = np.maximum(
            1 - 2 * hamming_distances(sketch, others) / self.sketch_bits, 1e-300
        )
        return np.maximum(
            1 + np.log(correlation) * self.sketch_bits / (4 * self.samples), 0
        )

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two sorted sets meets the threshold."""
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        overlap = int(np.count_nonzero(merged[1:] == merged[:-1]))
        threshold = self.exact_threshold
        return (
            overlap * threshold.denominator
            >= (len(merged) - overlap) * threshold.numerator
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingle hashes of each ASCII-lowercased text.

        A text shorter than `shingle_words` forms a single shingle. A text without words has none.
        """
        words = Words.of(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        width = self.shingle_words
        shingles = window_hashes(word_hashes, width)

        def build_shingle_set(start: int, end: int) -> np.ndarray:
            if start == end:
                return word_hashes[:0]
            if end - start < width:
                return window_hashes(word_hashes[start:end], end - start)
            sorted_hashes = np.sort(shingles[start : end - width + 1])
            return sorted_hashes[
                np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
            ]

        return [
            build_shingle_set(start, end)
            for start, end in zip(words.bounds, words.bounds[1:])
        ]

    def sample(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the MinHash signature of each set. An empty set has an all-zero signature."""
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(
            2**32, size=self.samples, dtype=np.uint32
        ) | np.uint32(1)
        signatures = np.zeros((len(shingle_sets), self.samples), np.uint32)
        sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
        block_ids = np.where(
            sizes > 0, lengths_to_offsets(sizes)[:-1] // _BLOCK_SHINGLES, -1
        )
        for block_id in np.unique(block_ids[sizes > 0]):
            set_indices = np.flatnonzero(block_ids == block_id)
            # Multiplying by an odd number modulo 2^32 permutes the odd numbers.
            values = (
                np.concatenate([shingle_sets[i] for i in set_indices]).astype(np.uint32)
                | 1
            )
            offsets = lengths_to_offsets(sizes[set_indices])[:-1]
            minima = [
                np.minimum.reduceat(values * multiplier, offsets)
                for multiplier in multipliers
            ]
            signatures[set_indices] = np.transpose(minima)
        return signatures

    def fold(self, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute the LSH band keys and the odd sketch of each signature, as int64 arrays."""
        salts = np.arange(self.samples, dtype=np.uint64) << np.uint64(32)
        hashed = mix64(signatures.astype(np.uint64) | salts)
        num_rows = len(signatures)
        num_bits = self.sketch_bits
        banded = hashed[:, : self.bands * self.band_rows].reshape(
            num_rows, self.bands, self.band_rows
        )
        bit_indices = (hashed % np.uint64(num_bits)).astype(np.int64) + np.arange(
            num_rows
        )[:, None] * num_bits
        parity = (
            np.bincount(bit_indices.ravel(), minlength=num_rows * num_bits) % 2 == 1
        )
        sketches = np.packbits(parity).view("<i8").reshape(num_rows, num_bits // 64)
        return banded.sum(axis=2).view(np.int64), sketches

    def _bands_needed(self, rows_per_band: int) -> int:
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**rows_per_band))
        )


def hamming_distances(sketch: ArrayLike, others: ArrayLike) -> np.ndarray:
    """Return the number of bits that differ between `sketch` and each of `others`."""
    return np.bitwise_count(np.bitwise_xor(sketch, others).view(np.uint64)).sum(axis=-1)


def set_digest(shingles: np.ndarray) -> bytes:
    """Return a 128-bit hash of a sorted shingle set, used to detect identical sets."""
    return xxhash.xxh3_128_digest(shingles.tobytes())
