"""A small neural network for positive-unlabelled (PU) learning.

With no labelled negatives, the negative risk is estimated as the risk on the unlabelled rows minus
the contribution of the positives among them. This estimator is unbiased, but overfitting can drive
it below zero, so it is clamped at zero. See Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator" (2017). The loss is the squared error, which is bounded and yields
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from orderlens.llm.averaging import Adam

BATCH_SIZE = 256

_HIDDEN_UNITS = 16
# Divided by the number of positives: with few of them, an atypical positive row would otherwise be
# classified as negative.
_WEIGHT_DECAY = 0.1


def init_weights(n_features: int) -> np.ndarray:
    """Return random weights: one row per feature, a bias row and an output-layer row."""
    return np.random.default_rng(0).normal(0, 0.1, (n_features + 2, _HIDDEN_UNITS))


def predict(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the probability that each row is positive."""
    return _forward(weights, features)[1]


def compute_pu_risk(
    weights: np.ndarray, positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk and the gradient for the next update.

    If the estimated negative risk is below zero, its gradient is reversed to push it back up.
    """
    pos_loss, d_pos_loss = _loss_and_gradient(weights, positives, 1)
    pos_as_neg_loss, d_pos_as_neg_loss = _loss_and_gradient(weights, positives, 0)
    unlabelled_loss, d_unlabelled_loss = _loss_and_gradient(weights, unlabelled, 0)
    neg_risk = unlabelled_loss - prior * pos_as_neg_loss
    d_neg_risk = d_unlabelled_loss - prior * d_pos_as_neg_loss
    if neg_risk < 0:
        return prior * pos_loss, prior * d_pos_loss - d_neg_risk
    return prior * pos_loss + neg_risk, prior * d_pos_loss + d_neg_risk


def minimise_risk(
    weights: np.ndarray,
    positives: np.ndarray,
    unlabelled_batches: Iterable[np.ndarray],
    prior: float,
    learning_rate: float,
) -> int:
    """Update ``weights`` in place with one Adam step per batch and return the unlabelled row count."""
    optimiser = Adam(weights)
    rng = np.random.default_rng(0)
    n_rows = 0
    for unlabelled in unlabelled_batches:
        _, gradient = compute_pu_risk(
            weights, sample_noisy_batch(positives, rng), unlabelled, prior
        )
        optimiser.step(
            gradient + _WEIGHT_DECAY / len(positives) * weights, learning_rate
        )
        n_rows += len(unlabelled)
    return n_rows


def sample_noisy_batch(rows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample a batch with replacement. The sampling noise limits overfitting to a few rows."""
    return rng.choice(rows, BATCH_SIZE)


def _forward(
    weights: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(features @ weights[:-2] + weights[-2])
    return hidden, 0.5 + 0.5 * np.tanh(hidden @ weights[-1] / 2)


def _loss_and_gradient(
    weights: np.ndarray, features: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    hidden, score = _forward(weights, features)
    d_logit = 2 * (score - label) * score * (1 - score) / len(features)
    d_hidden = np.outer(d_logit, weights[-1]) * (1 - hidden**2)
    gradient = np.vstack(
        [features.T @ d_hidden, d_hidden.sum(axis=0), d_logit @ hidden]
    )
    return float(np.mean((score - label) ** 2)), gradient
