"""Statistical outlier detection with exact and approximate baselines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.amounts import cents
from orderlens.models.shop import Shop
from orderlens.operators.joins import join_lookup
from orderlens.operators.outliers import (
    IqrFences,
    compute_fence_bounds,
    find_iqr_outliers,
    find_zscore_outliers,
)
from orderlens.operators.quantiles import compute_group_quantiles, value_counts
from orderlens.operators.trimming import trim_until_stable

ORDER_MEASURES = ("quantity", "unit_price", "total_amount")


def iqr_quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose quantity is outside the IQR fences computed over all orders."""
    return find_iqr_outliers(
        Shop(spark, data_dir).orders().select("order_id", "quantity"), "quantity"
    )


def zscore_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose total is three or more standard deviations from their product's mean."""
    outliers = find_zscore_outliers(
        _read_order_totals(spark, data_dir), "product_id", "total_amount"
    )
    return outliers.withColumnsRenamed({"mean": "mean_amt", "std": "std_amt"})


def zscore_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order totals removed by iterating the z-score check until no outliers remain."""
    removed = trim_until_stable(
        _read_order_totals(spark, data_dir), "product_id", "total_amount"
    )
    return removed.withColumnRenamed("pass_no", "round_no")


def iqr_event_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose value, a continuous measure, is outside the IQR fences."""
    side = F.when(F.col("value") < F.col("q1"), "low").otherwise("high")
    outliers = find_iqr_outliers(Shop(spark, data_dir).source("events"), "value")
    return outliers.select("event_id", "value", side.alias("side"), "q1", "q3")


def zscore_event_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose value is three or more standard deviations from their type's mean."""
    outliers = find_zscore_outliers(
        Shop(spark, data_dir).source("events"), "event_type", "value"
    )
    return outliers.withColumnsRenamed({"mean": "mean_value", "std": "std_value"})


def product_amount_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, mean, stddev and IQR outlier count of each product's totals."""
    counts = value_counts(
        Shop(spark, data_dir).orders(), "product_id", cents("total_amount")
    )
    quartiles = {"q1": 0.25, "median_amt": 0.5, "q3": 0.75}
    value, weight = F.col("value"), F.col("weight")
    lower, upper = compute_fence_bounds(F.col("q1"), F.col("q3"))
    # Center on the median to keep the sum of squares numerically stable for large totals.
    offset = value - F.col("median_amt")
    count = F.sum(weight)
    offset_sum = F.sum(weight * offset)
    variance = F.try_divide(
        F.sum(weight * offset * offset) - offset_sum * offset_sum / count, count - 1
    )
    return (
        join_lookup(
            counts,
            compute_group_quantiles(counts, "product_id", quartiles),
            "product_id",
        )
        .groupBy("product_id")
        .agg(
            count.alias("amount_count"),
            *[(F.max(name) / 100).alias(name) for name in quartiles],
            ((F.max("median_amt") + offset_sum / count) / 100).alias("mean_amt"),
            (F.sqrt(variance) / 100).alias("std_amt"),
            F.sum(F.when(value.between(lower, upper), 0).otherwise(weight)).alias(
                "outside_fences"
            ),
        )
    )


def approx_iqr_bounds(
    spark: SparkSession, data_dir: str, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate quartiles of quantity, price and total, and count all rows outside their fences."""
    orders = Shop(spark, data_dir).orders()
    measures = orders.select(*[F.col(name).cast("double") for name in ORDER_MEASURES])
    approx_quartiles = measures.approxQuantile(
        list(ORDER_MEASURES), [0.25, 0.75], rank_error
    )
    fences = {
        name: IqrFences(*quartiles)
        for name, quartiles in zip(ORDER_MEASURES, approx_quartiles)
    }

    def build_summary(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            *[
                value.alias(label)
                for label, value in fences[name].quartile_columns().items()
            ],
            F.count_if(fences[name].outside(name)).alias("outlier_rows"),
        )

    summaries = F.array(*map(build_summary, ORDER_MEASURES)).alias("summaries")
    return measures.agg(summaries).select(F.inline("summaries"))


def approx_product_medians(
    spark: SparkSession, data_dir: str, rank_error: float = 0.002
) -> DataFrame:
    """Estimate each product's median total in one pass with bounded memory per product."""
    median = F.percentile_approx(
        F.col("total_amount").cast("double"), 0.5, int(1 / rank_error)
    )
    return (
        _read_order_totals(spark, data_dir)
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count("total_amount").alias("amount_count"), median.alias("median_amt"))
        .filter("amount_count > 0")
    )


def _read_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Shop(spark, data_dir).orders().select("order_id", "product_id", "total_amount")
    )
