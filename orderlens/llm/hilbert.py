"""Hilbert curve keys for points and documents."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from orderlens.llm.batches import splitmix64

DIMENSIONS = 6
BITS_PER_DIMENSION = 10


def compute_document_keys(
    token_ids: np.ndarray, offsets: np.ndarray, n_ids: int
) -> np.ndarray:
    """Compute a Hilbert key per document, so that similar token counts map to nearby keys.

    The square roots of a document's relative token frequencies form a unit vector. A random
    projection, with signs hashed from the token ids, reduces it to a few approximately normal
    coordinates. Documents must not be empty.
    """
    signs = _random_projection_signs(n_ids)
    points = np.empty((DIMENSIONS, len(offsets) - 1))
    for index, doc_tokens in enumerate(np.split(token_ids, offsets[1:-1])):
        unique_ids, counts = np.unique(doc_tokens, return_counts=True)
        points[:, index] = np.sqrt(counts / len(doc_tokens)) @ signs.take(
            unique_ids, axis=0
        )
    # This logistic function approximates the normal CDF, so points fill the grid uniformly.
    quantiles = 0.5 + 0.5 * np.tanh(0.85 * points)
    return compute_hilbert_keys(
        np.minimum(
            quantiles * (1 << BITS_PER_DIMENSION), (1 << BITS_PER_DIMENSION) - 1
        ).astype(np.int64),
        BITS_PER_DIMENSION,
    )


def compute_hilbert_keys(points: np.ndarray, n_bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of ``points``, with ``n_bits`` bits per coordinate.

    See Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = points.copy()
    for bit in range(n_bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit) & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axis ^= swap_mask
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
    keys = np.zeros(points.shape[1], np.int64)
    for bit in range(n_bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code; decode it with a running XOR.
            keys = keys << 1 | (keys ^ axis >> bit) & 1
    return keys


@lru_cache(maxsize=1)
def _random_projection_signs(n_ids: int) -> np.ndarray:
    hashes = splitmix64(np.arange(1, n_ids + 1, dtype=np.uint64))
    return np.column_stack(
        [(hashes >> axis & 1) * 2.0 - 1 for axis in range(DIMENSIONS)]
    )
