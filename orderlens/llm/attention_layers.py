"""Forward and backward passes of the attention model for one batch of windows.

The layers are narrow, so they are memory-bound rather than compute-bound. Activations are therefore
stored as stacks of *tiles*, with one row per feature and one column per token. This gives numpy
long contiguous arrays to work on, and each tile is small enough to be multiplied without copying.
Buffers are aligned to cache lines and reused across batches.
"""

from __future__ import annotations

import math

import numpy as np

WIDTH, HIDDEN, CLASSES = 8, 16, 48
# A window reads WINDOW token ids and scores the last STRIDE; the rest overlap the previous window.
WINDOW, STRIDE = 24, 16
WINDOWS_PER_BATCH = 256

_LAYER_SHAPES = ((WIDTH, WIDTH), (2 * WIDTH, HIDDEN), (HIDDEN, CLASSES))
_LAYER_END_ROWS = np.cumsum(
    [rows * columns // WIDTH for rows, columns in _LAYER_SHAPES]
)
LAYER_ROWS = int(_LAYER_END_ROWS[-1])

_NUM_TILES = 4
# Pad by one window, since a power-of-two row stride causes cache conflict misses.
_WINDOWS_PER_TILE = WINDOWS_PER_BATCH // _NUM_TILES + 1
_COLUMNS_PER_TILE = _WINDOWS_PER_TILE * STRIDE
_CACHE_LINE_BYTES = 64

_DISTANCES = np.tile(
    np.arange(WINDOW - STRIDE, WINDOW) - np.arange(WINDOW)[:, None], _WINDOWS_PER_TILE
)
# Mask the current token, which has a skip connection. Otherwise the single head attends only to it.
_CAUSAL_MASK = np.where(_DISTANCES > 0, np.exp(-0.5 * _DISTANCES), 0).astype(np.float32)
_ONES = np.ones((1, WINDOW), np.float32)
_IDENTITY = np.eye(WIDTH, dtype=np.float32)
_FIRST_CLASS_INDICES = (
    np.arange(_NUM_TILES)[:, None] * CLASSES * _COLUMNS_PER_TILE
    + np.arange(_COLUMNS_PER_TILE)
).ravel()
# exp2 is faster than exp, so exponents are pre-scaled by this factor.
_LOG2_E = math.log2(math.e)


def split_layers(weights: np.ndarray) -> list[np.ndarray]:
    """Return views of the query, hidden and class layers in the first :data:`LAYER_ROWS` rows."""
    parts = np.split(weights, _LAYER_END_ROWS)
    return [rows.reshape(shape) for rows, shape in zip(parts, _LAYER_SHAPES)]


class AttentionNetwork:
    """Holds views of the weights, which may change between passes, and buffers for one batch.

    A batch consists of the ``inputs`` of up to :data:`WINDOWS_PER_BATCH` windows and the
    ``classes`` of their targets.
    """

    def __init__(self, weights: np.ndarray, class_priors: np.ndarray):
        self._to_query, self._to_hidden, self._to_classes = split_layers(weights)
        self._embeddings = weights[LAYER_ROWS:]
        self._shares = class_priors

        def allocate_tiles(n_rows: int) -> np.ndarray:
            return _allocate_aligned(
                (_NUM_TILES, n_rows, _COLUMNS_PER_TILE), weights.dtype
            )

        self._embedded = _allocate_aligned(
            (_NUM_TILES, _WINDOWS_PER_TILE, WINDOW, WIDTH), weights.dtype
        )
        self._query = allocate_tiles(WIDTH)
        self._spare = allocate_tiles(WIDTH)
        self._attention = allocate_tiles(WINDOW)
        self._features = allocate_tiles(2 * WIDTH)
        self._boosts = allocate_tiles(CLASSES)
        self._hidden = allocate_tiles(HIDDEN)
        self._d_hidden = allocate_tiles(HIDDEN)
        self._current, self._context = np.split(self._features, 2, axis=1)
        self._attention_total = allocate_tiles(1)
        self._boost_total = allocate_tiles(1)

    def lifts(self, inputs: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return the ratio of each target class's probability in context to its corpus prior."""
        self._forward(inputs)
        return (
            self._boosts.take(_flat_class_indices(classes))
            / self._boost_total.ravel()[: len(classes)]
        )

    def gradients(
        self, inputs: np.ndarray, classes: np.ndarray, target_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the loss gradients with respect to the layers and to each input embedding.

        The loss is the negative log likelihood of the targets selected by ``target_mask``. Each
        backward step overwrites activations that later steps no longer need.
        """
        self._forward(inputs)
        d_to_classes = self._back_to_hidden(classes, target_mask)
        d_to_hidden = _sum_outer_products(self._features, self._d_hidden)
        d_to_query, d_embedded = self._back_to_inputs()
        d_layers = np.concatenate([d_to_query, d_to_hidden, d_to_classes], axis=None)
        return d_layers.reshape(-1, WIDTH), d_embedded.reshape(-1, WIDTH)[: inputs.size]

    def _forward(self, inputs: np.ndarray) -> None:
        embedded = self._embedded
        query = self._query
        attention = self._attention
        hidden, exp_logits = self._hidden, self._boosts
        self._embeddings.take(
            _zero_pad(inputs, embedded.shape[:-1]), 0, out=embedded, mode="clip"
        )
        _view_by_window(self._current)[:] = embedded[:, :, -STRIDE:].mT
        np.tanh(np.matmul(self._to_query.T, self._current, out=query), out=query)
        np.multiply(query, _LOG2_E, out=self._spare)
        np.exp2(_matmul_per_window(embedded, self._spare, out=attention), out=attention)
        attention *= _CAUSAL_MASK
        np.matmul(_ONES, attention, out=self._attention_total)
        _matmul_per_window(embedded.mT, attention, out=self._spare)
        np.divide(self._spare, self._attention_total, out=self._context)
        np.tanh(np.matmul(self._to_hidden.T, self._features, out=hidden), out=hidden)
        np.exp2(
            np.matmul(self._to_classes.T * _LOG2_E, hidden, out=exp_logits),
            out=exp_logits,
        )
        np.matmul(self._shares[None], exp_logits, out=self._boost_total)

    def _back_to_hidden(
        self, classes: np.ndarray, target_mask: np.ndarray
    ) -> np.ndarray:
        """Backpropagate into ``_d_hidden`` and return the class layer's gradient."""
        # The logit gradient is ``error`` scaled per column by ``scale`` and per row by the class
        # priors. Scaling the smaller operands instead saves two passes over this matrix.
        error = self._boosts
        normalizer = self._boost_total
        hidden = self._hidden
        scale = _zero_pad(target_mask, normalizer.shape) / normalizer
        target_terms = normalizer.ravel()[: len(classes)] / self._shares.take(classes)
        np.subtract.at(error.ravel(), _flat_class_indices(classes), target_terms)
        scaled_hidden = np.multiply(hidden, scale, out=self._d_hidden)
        d_to_classes = _sum_outer_products(scaled_hidden, error) * self._shares
        scaled_tanh_grad = np.subtract(
            scale, np.multiply(hidden, scaled_hidden, out=hidden), out=hidden
        )
        np.matmul(self._to_classes * self._shares, error, out=self._d_hidden)
        self._d_hidden *= scaled_tanh_grad
        return d_to_classes

    def _back_to_inputs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of the query layer and the input embeddings."""
        d_current, d_context = (
            self._to_hidden.reshape(2, 1, WIDTH, HIDDEN) @ self._d_hidden
        )
        d_context /= self._attention_total
        d_scores = self._boosts.ravel()[: self._attention.size].reshape(
            self._attention.shape
        )
        _matmul_per_window(self._embedded, d_context, out=d_scores)
        d_scores -= _ONES[:, :WIDTH] @ np.multiply(
            d_context, self._context, out=self._spare
        )
        d_scores *= self._attention
        d_embedded = _view_by_window(self._attention) @ self._by_token(d_context)
        d_embedded += _view_by_window(d_scores) @ self._by_token(self._query)
        d_query = _matmul_per_window(self._embedded.mT, d_scores, out=d_context)
        d_query *= np.subtract(
            1, np.square(self._query, out=self._spare), out=self._spare
        )
        d_current += np.matmul(self._to_query, d_query, out=self._spare)
        d_embedded[:, :, -STRIDE:] += self._by_token(d_current)
        return _sum_outer_products(self._current, d_query), d_embedded

    def _by_token(self, tiles: np.ndarray) -> np.ndarray:
        """Transpose each window to one row per token. An identity matmul is faster than a copy."""
        transposed = np.matmul(
            tiles.mT, _IDENTITY, out=self._spare.reshape(_NUM_TILES, -1, WIDTH)
        )
        return transposed.reshape(_NUM_TILES, -1, STRIDE, WIDTH)


def _view_by_window(tiles: np.ndarray) -> np.ndarray:
    """Return a view of the tiles with one matrix per window."""
    return tiles.reshape(_NUM_TILES, -1, _WINDOWS_PER_TILE, STRIDE).swapaxes(1, 2)


def _matmul_per_window(
    matrices: np.ndarray, tiles: np.ndarray, out: np.ndarray
) -> np.ndarray:
    """Multiply each window's matrix by that window's columns of ``tiles``."""
    np.matmul(matrices, _view_by_window(tiles), out=_view_by_window(out))
    return out


def _sum_outer_products(inputs: np.ndarray, d_outputs: np.ndarray) -> np.ndarray:
    """Compute a layer's gradient by summing input times output gradient over all tokens."""
    return (inputs @ d_outputs.mT).sum(axis=0)


def _flat_class_indices(classes: np.ndarray) -> np.ndarray:
    """Return the flat index of each target's class in the exponentiated logits buffer."""
    return _FIRST_CLASS_INDICES[: len(classes)] + classes * _COLUMNS_PER_TILE


def _zero_pad(values: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    """Flatten ``values``, pad with trailing zeros and reshape to ``shape``."""
    padded = np.zeros(math.prod(shape), values.dtype)
    padded[: values.size] = values.ravel()
    return padded.reshape(shape)


def _allocate_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    n_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.empty(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:n_bytes]
        .view(dtype)
        .reshape(shape)
    )
