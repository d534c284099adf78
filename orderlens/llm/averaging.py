"""Distributed training of a small model using local gradient steps and parameter averaging.

See McDonald, Hall and Mann, "Distributed Training Strategies for the Structured Perceptron" (2010).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import prepare_workers

# Updates the weights in place from one partition's batches and returns the number of examples.
LocalTrainFn = Callable[[np.ndarray, Iterator[pa.RecordBatch]], int]


def train_averaged_epoch(
    df: DataFrame, weights: np.ndarray, train_fn: LocalTrainFn
) -> np.ndarray:
    """Train a copy of the weights per partition and return the average, weighted by example count.

    Tasks emit deltas only for the matrix rows they changed and Spark sums them, so the driver
    collects at most one matrix regardless of the number of tasks.
    """
    prepare_workers(df.sparkSession)
    broadcast_weights = df.sparkSession.sparkContext.broadcast(weights)
    delta_cols = [f"change_{index}" for index in range(weights.shape[1])]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_weights = broadcast_weights.value.copy()
        if n_examples := train_fn(local_weights, batches):
            # Append a row of ones so the same aggregation also yields the total example count.
            deltas = (
                np.vstack(
                    [local_weights - broadcast_weights.value, np.ones(len(delta_cols))]
                )
                * n_examples
            )
            changed_rows = np.flatnonzero(deltas.any(axis=1))
            yield pa.record_batch(
                [changed_rows, *deltas[changed_rows].T], ["row", *delta_cols]
            )

    schema = ", ".join(["row long", *(f"{name} double" for name in delta_cols)])
    delta_sums = (
        df.mapInArrow(train_partition, schema)
        .groupBy("row")
        .agg(*map(F.sum, delta_cols))
        .toArrow()
    )
    totals = np.zeros((len(weights) + 1, len(delta_cols)))
    totals[delta_sums["row"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in delta_sums.columns[1:]]
    )
    return (weights + totals[:-1] / np.maximum(totals[-1], 1)).astype(weights.dtype)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates a single array in place."""

    def __init__(self, weights: np.ndarray):
        self._weights, self._steps = weights, 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        scale = np.sqrt(self._square / (1 - 0.99**self._steps)) + 1e-8
        self._weights -= learning_rate / (1 - 0.9**self._steps) * self._mean / scale
