"""Shingle sets, min-max hash signatures and exact Jaccard comparison for a batch of texts.

See Ji et al., "Min-Max Hash for Jaccard Similarity" (2013).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from orderlens.llm.batches import (
    TokenizedTexts,
    lengths_to_offsets,
    offsets_to_segment_ids,
    splitmix64,
)

# Each permutation yields a min and a max, so an LSH band holds six values.
PERMUTATIONS_PER_BAND = 3

_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_MATRIX_CELLS = 1 << 22


def compute_num_bands(threshold: float, miss_rate: float) -> int:
    """Return the number of bands that keeps false negatives at the threshold below ``miss_rate``."""
    band_match_prob = threshold ** (2 * PERMUTATIONS_PER_BAND)
    return (
        math.ceil(math.log(miss_rate) / math.log1p(-band_match_prob))
        if band_match_prob < 1
        else 1
    )


@dataclass(frozen=True)
class ShingleSets:
    """Sets of sorted 64-bit shingle hashes. Set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Build each text's set of word n-grams, after ASCII lowercasing.

        A text with at least one but fewer than ``shingle_size`` words yields a single shingle.
        """
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        word_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        # Zero padding stops shingles from spanning texts and completes a short text's only shingle.
        padded = np.insert(
            word_hashes[words.codes], np.repeat(words.offsets[1:], shingle_size), 0
        )
        shingle_hashes = np.zeros(len(padded) - shingle_size, np.uint64)
        for shift in range(shingle_size):
            shingle_hashes ^= shingle_hashes >> 29
            shingle_hashes *= _WORD_HASH_MULTIPLIER
            shingle_hashes += padded[shift : shift + len(shingle_hashes)]
        n_words = np.diff(words.offsets)
        starts = words.offsets[:-1] + shingle_size * np.arange(len(texts))
        stops = starts + np.maximum(n_words - shingle_size + 1, n_words > 0)
        sets = [
            _sorted_unique(shingle_hashes[start:stop])
            for start, stop in zip(starts, stops)
        ]
        return cls(
            np.concatenate(sets),
            lengths_to_offsets(np.array([len(shingles) for shingles in sets])),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per set. Identical sets have identical digests."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:stop])
            for start, stop in pairwise(self.offsets)
        ]

    def signatures(self, num_permutations: int) -> np.ndarray:
        """Return the min and max of each set under each permutation, or zeros for an empty set."""
        values = (splitmix64(self.hashes) >> 32).astype(np.uint32)
        non_empty = np.flatnonzero(self.sizes)
        starts = self.offsets[non_empty]
        permuted = np.empty_like(values)
        min_max = np.zeros((len(self.sizes), num_permutations, 2), np.uint32)
        # Multiplying by an odd number permutes the 32-bit values.
        multipliers = (
            splitmix64(np.arange(1, num_permutations + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        for index, multiplier in enumerate(multipliers):
            np.multiply(values, multiplier, out=permuted)
            min_max[non_empty, index, 0] = np.minimum.reduceat(permuted, starts)
            min_max[non_empty, index, 1] = np.maximum.reduceat(permuted, starts)
        return min_max

    def buckets(self, num_bands: int) -> np.ndarray:
        """Return the LSH bucket hash for each band of each set's signature."""
        min_max_pairs = self.signatures(num_bands * PERMUTATIONS_PER_BAND).view(
            np.uint64
        )
        buckets = np.arange(num_bands, dtype=np.uint64)
        for band_values in np.moveaxis(
            min_max_pairs.reshape(-1, num_bands, PERMUTATIONS_PER_BAND), 2, 0
        ):
            buckets = splitmix64(buckets) + band_values
        return buckets.view(np.int64)

    def first_reachable(self, threshold: Fraction) -> np.ndarray:
        """Return the lowest index in each set's connected component.

        Two sets are adjacent if their exact Jaccard similarity is at least ``threshold``.
        """
        intersection = self._intersections()
        union = self.sizes[:, None] + self.sizes - intersection
        adjacency = intersection * threshold.denominator >= union * threshold.numerator
        roots = np.full(len(adjacency), -1)
        for node in range(len(adjacency)):
            frontier = [node] if roots[node] < 0 else []
            while len(frontier):
                roots[frontier] = node
                frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
        return roots

    def _intersections(self) -> np.ndarray:
        """Compute pairwise intersection sizes from an incidence matrix of the shared shingles.

        Only the off-diagonal entries are meaningful.
        """
        _, shingle_ids, doc_freq = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        is_shared = doc_freq[shingle_ids] > 1
        rows = offsets_to_segment_ids(self.offsets)[is_shared]
        columns = (np.cumsum(doc_freq > 1) - 1)[shingle_ids[is_shared]]
        n_sets = len(self.sizes)
        n_columns = columns.max(initial=-1) + 1
        intersection = np.zeros((n_sets, n_sets), np.int64)
        chunk_size = max(_MAX_MATRIX_CELLS // n_sets, 1)
        for start in range(0, n_columns, chunk_size):
            in_chunk = (start <= columns) & (columns < start + chunk_size)
            matrix = np.zeros((n_sets, min(chunk_size, n_columns - start)), np.float32)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
            intersection += (matrix @ matrix.T).astype(np.int64)
        return intersection


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
