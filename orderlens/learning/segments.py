"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.amounts import sales, total
from orderlens.operators.rows import keep
from orderlens.sources.scratch import materialize

RFM_FEATURES = ("recency_days", "order_count", "total_sales")


def compute_rfm_features(orders: DataFrame, as_of_date: date) -> DataFrame:
    """Compute :data:`RFM_FEATURES` per customer, using orders with a non-null ``created_at``."""
    valid_orders = keep(
        orders.filter(F.col("customer_id").isNotNull()), F.col("created_at").isNotNull()
    )
    return valid_orders.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of_date), F.to_date(F.max("created_at"))).alias(
            "recency_days"
        ),
        F.count("*").alias("order_count"),
        total(sales()).alias("total_sales"),
    )


def assign_segments(
    rfm_df: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Add ``segment`` by running k-means on the log-transformed, standardised RFM features.

    The log transform keeps a few very large customers from dominating the clusters.
    """
    rfm_df = materialize(rfm_df)
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_FEATURES
    ]
    row_count, means, stddevs = rfm_df.agg(
        F.count("*"),
        F.array(*map(F.avg, log_features)),
        F.array(*map(F.stddev_pop, log_features)),
    ).first()
    if row_count == 0:
        return rfm_df.withColumn("segment", F.lit(0))
    standardised = [
        (value - mean) / stddev if stddev > 1e-9 else F.lit(0.0)
        for value, mean, stddev in zip(log_features, means, stddevs)
    ]
    features_df = rfm_df.withColumn("features", array_to_vector(F.array(*standardised)))
    k_means = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return k_means.fit(features_df).transform(features_df).drop("features")
