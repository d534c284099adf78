"""Multivariate anomaly scoring for orders.

A quantity of eight or a price of ninety passes every single-column check, yet may be implausible
for that product and customer. The model first fits expected values per product and customer, then
estimates the covariance of the residuals. The score is a Mahalanobis distance.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.learning.effects import GroupEffectsModel
from orderlens.operators.joins import join_lookups, join_lookup
from orderlens.sources.scratch import materialize

SIGNALS = ("unusual_quantity", "unusual_price", "off_list_price", "inconsistent_total")
# Under a four-dimensional normal distribution, one row in 10,000 exceeds this distance.
ANOMALY_THRESHOLD = 4.85
# Both are on the log scale. Residuals are clipped during fitting so that extreme outliers don't
# inflate the covariance. The stddev floor keeps deviations of a few percent from being flagged.
_MAX_FIT_SIGNAL = 1.5
_MIN_STDDEV = 0.05


def score_orders(orders: DataFrame, list_prices: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, ``is_anomaly`` and, for anomalies, the strongest ``main_signal``.

    ``list_prices`` has one ``list_price`` per ``product_id``. Nulls produce no signal. Neither do
    unknown customers or products, which the orphan check reports.
    """
    signals_df = _compute_signals(orders, list_prices)
    means, covariance = _fit_gaussian(signals_df)
    deviations = [F.col(name) - float(mean) for name, mean in zip(SIGNALS, means)]
    whitened = [
        sum(deviation * float(weight) for deviation, weight in zip(deviations, weights))
        for weights in np.linalg.inv(np.linalg.cholesky(covariance))
    ]
    strongest_signal = F.greatest(
        *[
            F.struct(
                (F.abs(deviation) / float(stddev)).alias("size"),
                F.lit(name).alias("name"),
            )
            for name, deviation, stddev in zip(
                SIGNALS, deviations, np.sqrt(np.diag(covariance))
            )
        ]
    )
    is_anomaly = F.col("anomaly_score") >= ANOMALY_THRESHOLD
    return signals_df.withColumn(
        "anomaly_score", F.sqrt(sum(component**2 for component in whitened))
    ).select(
        *orders.columns,
        "anomaly_score",
        is_anomaly.alias("is_anomaly"),
        F.when(is_anomaly, strongest_signal["name"]).alias("main_signal"),
    )


def _compute_signals(orders: DataFrame, list_prices: DataFrame) -> DataFrame:
    quantity = F.col("quantity").cast("double")
    price = F.col("unit_price").cast("double")
    priced_df = join_lookup(
        orders, list_prices.withColumn("listed", F.lit(True)), "product_id"
    )
    # An unknown product has no baseline price, so its price is excluded from the price signals.
    log_price = F.when(F.col("listed"), _signed_log(price))
    scaled_df = materialize(priced_df).withColumns(
        {"log_quantity": _signed_log(quantity), "log_price": log_price}
    )
    targets = ("log_quantity", "log_price")
    keys = ("product_id", "customer_id")
    # Each product has one typical price, so even a single order is informative; use weak shrinkage.
    model = GroupEffectsModel.fit(scaled_df, targets, keys, prior_rows=1.0)
    joined_df = join_lookups(scaled_df, *model.offsets.values())
    residuals = (
        F.col("log_quantity") - model.expected("log_quantity"),
        F.col("log_price") - model.expected("log_price"),
        F.col("log_price") - _signed_log(F.col("list_price")),
        _signed_log(F.col("total_amount")) - _signed_log(quantity * price),
    )
    return joined_df.select(
        *orders.columns,
        *[
            F.coalesce(residual, F.lit(0.0)).alias(name)
            for name, residual in zip(SIGNALS, residuals)
        ],
    )


def _signed_log(value: Column) -> Column:
    """Apply asinh, which is logarithmic for large values but defined for zero and negatives."""
    return F.asinh(value.cast("double"))


def _fit_gaussian(signals_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the signals' mean vector and covariance matrix in a single aggregation."""
    limit = F.lit(_MAX_FIT_SIGNAL)
    clipped_df = signals_df.select(
        *[F.least(F.greatest(name, -limit), limit).alias(name) for name in SIGNALS]
    )
    covariance_exprs = [
        F.covar_pop(*pair) for pair in combinations_with_replacement(SIGNALS, 2)
    ]
    means, upper_triangle = clipped_df.agg(
        F.array(*map(F.avg, SIGNALS)), F.array(*covariance_exprs)
    ).first()
    covariance = np.zeros((len(SIGNALS), len(SIGNALS)))
    covariance[np.triu_indices(len(SIGNALS))] = [
        value or 0.0 for value in upper_triangle
    ]
    covariance += np.triu(covariance, 1).T + np.eye(len(SIGNALS)) * _MIN_STDDEV**2
    return np.array([mean or 0.0 for mean in means]), covariance
