"""A one-layer causal self-attention language model in numpy, cheap enough to run on a full corpus.

A single head attends to the preceding tokens with a distance penalty (ALiBi; Press et al., 2022).
A hidden layer over the current token and that context then reweights token classes; within a
class, tokens keep their relative corpus frequencies (Goodman, 2001). Each token therefore costs one
softmax over the classes rather than the vocabulary, and token probabilities still sum to one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from orderlens.llm.attention_layers import (
    WINDOWS_PER_BATCH,
    CLASSES,
    LAYER_ROWS,
    STRIDE,
    WIDTH,
    WINDOW,
    AttentionNetwork,
    split_layers,
)
from orderlens.llm.averaging import Adam
from orderlens.llm.batches import lengths_to_offsets, offsets_to_segment_ids

# Clipping weights to this bound prevents exp overflow, so softmax can skip subtracting the maximum.
_WEIGHT_BOUND = 2.0
# Row n is a mask that selects the first n targets of a window.
_TARGET_MASKS = np.arange(STRIDE) < np.arange(STRIDE + 1)[:, None]
_MEAN_WEIGHTS = np.full(WIDTH, 1 / WIDTH, np.float32)


@dataclass(frozen=True)
class ContextWindows:
    """A batch of windows: input ids, target ids, non-padding mask (``real``) and text indices."""

    inputs: np.ndarray
    targets: np.ndarray
    real: np.ndarray
    text: np.ndarray

    @classmethod
    def over(
        cls, token_ids: np.ndarray, offsets: np.ndarray, shuffled: bool = False
    ) -> Iterator[ContextWindows]:
        """Yield batches of sliding windows in which every token is a target exactly once.

        Each text ends with the end-of-sequence token, which is also used as left padding.
        """
        window_offsets = lengths_to_offsets(-(-np.diff(offsets) // STRIDE))
        text_ids = offsets_to_segment_ids(window_offsets)
        target_starts = (
            offsets[text_ids]
            + (np.arange(len(text_ids)) - window_offsets[text_ids]) * STRIDE
        )
        remaining_tokens = offsets[text_ids + 1] - target_starts
        context_length = WINDOW - STRIDE + 1
        padded_ids = np.insert(token_ids, np.repeat(offsets, WINDOW), token_ids[-1])
        spans = np.lib.stride_tricks.sliding_window_view(padded_ids, WINDOW + 1)
        span_starts = target_starts + (text_ids + 1) * WINDOW - context_length
        order = np.arange(len(text_ids))
        if shuffled:
            np.random.default_rng(0).shuffle(order)
        for batch_start in range(0, len(order), WINDOWS_PER_BATCH):
            batch_indices = order[batch_start : batch_start + WINDOWS_PER_BATCH]
            batch_spans = spans[span_starts[batch_indices]].astype(np.int64)
            target_mask = _TARGET_MASKS.take(
                remaining_tokens[batch_indices], axis=0, mode="clip"
            )
            yield cls(
                batch_spans[:, :-1],
                batch_spans[:, context_length:].ravel(),
                target_mask.ravel(),
                text_ids[batch_indices],
            )


class AttentionModel:
    """Class-based attention language model.

    ``weights`` has :data:`WIDTH` columns: the layer rows first, then one embedding per token id.
    """

    def __init__(
        self, frequencies: np.ndarray, classes: np.ndarray, weights: np.ndarray
    ):
        self.frequencies = frequencies
        self.classes = classes
        self.weights = weights
        class_priors = np.bincount(classes, frequencies, CLASSES).astype(weights.dtype)
        self._network = AttentionNetwork(weights, class_priors)

    def __reduce__(self) -> tuple:
        """Rebuild the network when unpickling, because its arrays are views of shared memory."""
        return AttentionModel, (self.frequencies, self.classes, self.weights)

    @classmethod
    def untrained(cls, counts: np.ndarray, lexical_order: np.ndarray) -> AttentionModel:
        """Initialise a model that predicts add-one smoothed unigram frequencies in any context.

        Classes are equal-frequency ranges of ``lexical_order``, because a subword's prefix is the
        part that its context predicts best.
        """
        frequencies = (counts + 1) / (counts + 1).sum()
        cdf_midpoints = (
            np.cumsum(frequencies[lexical_order]) - frequencies[lexical_order] / 2
        )
        classes = np.empty(len(counts), np.int64)
        classes[lexical_order] = cdf_midpoints * CLASSES
        shape = (LAYER_ROWS + len(counts), WIDTH)
        weights = np.random.default_rng(0).normal(0, 0.2, shape).astype(np.float32)
        split_layers(weights)[-1][:] = 0
        return cls(frequencies, classes, weights)

    def with_weights(self, weights: np.ndarray) -> AttentionModel:
        return AttentionModel(self.frequencies, self.classes, weights)

    def score(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each text."""
        totals = np.zeros(len(offsets) - 1)
        for windows in ContextWindows.over(token_ids, offsets):
            log_probs = np.log10(self.probabilities(windows)) * windows.real
            np.add.at(totals, windows.text, log_probs.reshape(-1, STRIDE).sum(axis=1))
        return totals

    def probabilities(self, windows: ContextWindows) -> np.ndarray:
        """Return the probability of each target given the preceding tokens."""
        lifts = self._network.lifts(windows.inputs, self.classes.take(windows.targets))
        return self.frequencies.take(windows.targets) * lifts

    def train(self, batches: Iterable[ContextWindows], learning_rate: float) -> int:
        """Take one in-place gradient step per batch and return the number of tokens processed."""
        layers, embeddings = np.split(self.weights, [LAYER_ROWS])
        optimiser, token_count = Adam(layers), 0
        # Row-wise Adagrad: one accumulator per token id, so a step updates only the ids in its batch.
        accumulators = np.ones(len(embeddings), np.float32)
        for step, windows in enumerate(batches):
            layer_grad, token_ids, embedding_grad = self.gradients(windows)
            optimiser.step(layer_grad, learning_rate / (1 + step / 100) ** 0.5)
            layers.clip(-_WEIGHT_BOUND, _WEIGHT_BOUND, out=layers)
            accumulators[token_ids] = squared_grad_sums = (
                accumulators.take(token_ids) + np.square(embedding_grad) @ _MEAN_WEIGHTS
            )
            embedding_grad *= (20 * learning_rate / np.sqrt(squared_grad_sums))[:, None]
            updated = embeddings.take(token_ids, axis=0) - embedding_grad
            _as_row_items(embeddings)[token_ids] = _as_row_items(
                updated.clip(-_WEIGHT_BOUND, _WEIGHT_BOUND)
            )
            token_count += int(np.count_nonzero(windows.real))
        return token_count

    def gradients(
        self, windows: ContextWindows
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the gradients of the negative log-likelihood.

        Returns the layer gradient, the unique input token ids and their embedding gradients.
        """
        target_classes = self.classes.take(windows.targets)
        d_layers, d_inputs = self._network.gradients(
            windows.inputs, target_classes, windows.real
        )
        return d_layers, *self._sum_by_id(windows.inputs.ravel(), d_inputs)

    def _sum_by_id(
        self, token_ids: np.ndarray, grads: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        index_by_id = np.empty(len(self.classes), np.int32)
        positions = np.arange(len(token_ids), dtype=np.int32)
        index_by_id[token_ids] = positions
        unique_ids = token_ids.compress(index_by_id.take(token_ids) == positions)
        index_by_id[unique_ids] = positions[: len(unique_ids)]
        # View adjacent floats as complex numbers so that each scatter-add handles two values.
        pairs = grads.view(np.result_type(grads, np.complex64)).ravel()
        flat_indices = np.arange(len(unique_ids) * WIDTH // 2).reshape(
            len(unique_ids), -1
        )
        sums = np.zeros(flat_indices.size, pairs.dtype)
        np.add.at(
            sums, flat_indices.take(index_by_id.take(token_ids), axis=0).ravel(), pairs
        )
        return unique_ids, sums.view(grads.dtype).reshape(-1, WIDTH)


def _as_row_items(matrix: np.ndarray) -> np.ndarray:
    """Return a 1-D view with one element per row, so that each row is copied in one operation."""
    return matrix.view(f"V{matrix.strides[0]}").ravel()
