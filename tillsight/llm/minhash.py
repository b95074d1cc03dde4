"""Shingle sets and their b-bit MinHash sketches (Li and König, "b-Bit Minwise Hashing", 2010)."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillsight.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    hash_strings,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    splitmix64,
    segment_sums,
    split_words,
)
from tillsight.operators.matrices import to_arrow

PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_SHINGLES_PER_BATCH = 4096


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and similarity tests for near-duplicate detection.

    Each text is represented as a set of `shingle_words`-word shingles after ASCII lowercasing; a shorter text is a
    single shingle. Two texts are near-duplicates if their Jaccard similarity is at least `threshold`. They become a
    candidate pair if all `rows` MinHash values match in any of the `bands`. The pair is discarded if its similarity,
    estimated from `bits` bits of each rehashed value, is more than `margin` standard errors below the threshold.
    With the defaults, the false negative rate is about 6 per million pairs at the threshold, and far lower above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows: int = 5
    bits: int = 2
    margin: float = 5.0
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.rows) < 1 or not (
            0 < self.threshold <= 1 <= self.bits <= 16
        ):
            raise ValueError(
                "MinHash needs positive sizes, a threshold in (0, 1] and 1 to 16 bits."
            )

    @property
    def minima(self) -> int:
        return self.bands * self.rows

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a ragged array of (values, offsets)."""
        words = split_words(pc.ascii_lower(texts))
        pad_width = self.shingle_words - 1
        lengths = np.diff(words.bounds)
        # Zero-pad each text so that a short text still yields one full shingle.
        padded = np.insert(
            hash_strings(words.distinct)[words.codes],
            np.repeat(words.bounds[1:], pad_width),
            0,
        )
        window_hashes = padded[: len(padded) - pad_width].copy()
        for step in range(1, self.shingle_words):
            window_hashes ^= window_hashes >> 29
            window_hashes *= 0x9E3779B97F4A7C15
            window_hashes += padded[step : step + len(window_hashes)]
        counts = np.maximum(lengths - pad_width, lengths > 0)
        shingles = splitmix64(
            window_hashes[
                concat_ranges(sizes_to_offsets(lengths + pad_width)[:-1], counts)
            ]
        )
        offsets = sizes_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        run_starts = find_run_offsets(shingles, offsets_to_segment_ids(offsets))[:-1]
        return shingles[run_starts], np.searchsorted(run_starts, offsets)

    def sketch(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Compute each text's `n_shingles`, 128-bit shingle set `fingerprint`, packed `signature` and LSH `buckets`."""
        shingles, offsets = self.shingle_sets(texts)
        min_hashes = self._minima(shingles, offsets)
        buckets = np.tile(
            splitmix64(np.arange(self.bands, dtype=np.uint64)), (len(texts), 1)
        )
        for row in range(self.rows):
            buckets = splitmix64(buckets + min_hashes[:, row :: self.rows])
        # Odd multipliers keep equal low bits equal, so without a rehash they would match in all permutations or none.
        rehashed = splitmix64(
            min_hashes + (np.arange(self.minima, dtype=np.uint64) << 32)
        ).astype(np.uint16)
        # Use one bit plane of 64-bit words per retained bit. Two MinHash values differ if any of their planes differ.
        bit_planes = np.zeros(
            (len(texts), self.bits, 64 * math.ceil(self.minima / 64)), dtype=np.uint8
        )
        for bit in range(self.bits):
            bit_planes[:, bit, : self.minima] = (rehashed >> bit) & 1
        fingerprints = np.column_stack(
            [
                segment_sums(hashes, offsets)
                for hashes in (shingles, splitmix64(shingles))
            ]
        )
        return {
            "n_shingles": pa.array(np.diff(offsets)),
            "fingerprint": _rows_to_binary(fingerprints),
            "signature": _rows_to_binary(
                np.packbits(bit_planes.reshape(len(texts), -1), axis=1)
            ),
            "buckets": to_arrow(buckets.view(np.int64)),
        }

    def estimator(self, signatures: pa.Array) -> PairPredicate:
        """Return a function that estimates Jaccard similarity from signatures, corrected for chance bit collisions."""
        packed = b"".join(signatures.to_numpy(zero_copy_only=False))
        bit_planes = np.frombuffer(packed, np.uint64).reshape(
            len(signatures), self.bits, -1
        )
        collision_prob = 0.5**self.bits

        def estimate_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mismatches = np.bitwise_or.reduce(
                bit_planes[left, None] ^ bit_planes[right], axis=2
            )
            return 1 - np.bitwise_count(mismatches).sum(axis=2) / (
                self.minima * (1 - collision_prob)
            )

        return estimate_similarity

    def may_match(self, signatures: pa.Array) -> PairPredicate:
        """Return a predicate that uses signatures to test whether texts could be near-duplicates."""
        estimate_similarity = self.estimator(signatures)
        collision_prob = 0.5**self.bits
        mismatch_prob = (1 - self.threshold) * (1 - collision_prob)
        min_similarity = self.threshold - self.margin * math.sqrt(
            mismatch_prob * (1 - mismatch_prob) / self.minima
        ) / (1 - collision_prob)
        return lambda left, right: estimate_similarity(left, right) >= min_similarity

    def matches(self, texts: pa.Array) -> PairPredicate:
        """Return an exact near-duplicate predicate that compares full shingle sets using integer arithmetic."""
        shingles, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        threshold = Fraction(self.threshold).limit_denominator(10**6)

        def gather_shingles(indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return shingles[
                concat_ranges(offsets[indices], sizes[indices])
            ], sizes_to_offsets(sizes[indices])

        def is_near_duplicate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            overlap = _intersection_sizes(
                *gather_shingles(left), *gather_shingles(right)
            )
            return (
                overlap * threshold.denominator
                >= (sizes[left, None] + sizes[right] - overlap) * threshold.numerator
            )

        return is_near_duplicate

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's minimum hash per permutation. Hashes are uniform, so odd multipliers permute them well."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.minima, dtype=np.uint32
            )
            | 1
        )
        values = shingles.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((len(offsets) - 1, self.minima), dtype=np.uint32)
        permuted = np.empty_like(values)
        for column, multiplier in enumerate(multipliers):
            min_hashes[non_empty, column] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), offsets[non_empty]
            )
        return min_hashes


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _intersection_sizes(
    left: np.ndarray,
    left_offsets: np.ndarray,
    right: np.ndarray,
    right_offsets: np.ndarray,
) -> np.ndarray:
    """Compute the intersection size of each left set with each right set by multiplying incidence matrices."""
    distinct, columns = np.unique(np.concatenate([left, right]), return_inverse=True)
    offsets = np.concatenate([left_offsets[:-1], len(left) + right_offsets])
    rows = offsets_to_segment_ids(offsets)
    n_left = len(left_offsets) - 1
    overlap = np.zeros((n_left, len(right_offsets) - 1), dtype=np.int64)
    batch_size = _SHINGLES_PER_BATCH * max(1024 // len(offsets), 1)
    for start in range(0, len(distinct), batch_size):
        in_batch = (columns >= start) & (columns < start + batch_size)
        incidence = np.zeros(
            (len(offsets) - 1, min(batch_size, len(distinct) - start)), dtype=np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlap += (incidence[:n_left] @ incidence[n_left:].T).astype(np.int64)
    return overlap
