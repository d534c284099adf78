"""Source monitoring: freshness, load latency, volume anomalies, null rate drift and cardinality."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.times import timestamp_ntz_literal, seconds_between
from orderlens.models.daily_sales import join_calendar
from orderlens.models.shop import Shop
from orderlens.models.views import FACT_ORDERS, STAR_VIEWS
from orderlens.operators.checks import estimate_cardinality
from orderlens.operators.outliers import is_zscore_outlier, sample_std
from orderlens.operators.quantiles import compute_group_quantiles, value_counts
from orderlens.operators.rows import build_date_spine, with_labels, union_by_name
from orderlens.operators.sessions import longest_gap_per_day
from orderlens.plans.defaults import REFERENCE_TIME
from orderlens.quality.gate import require_no_failures
from orderlens.sources.schemas import SOURCE_SCHEMAS
from orderlens.sources.scratch import materialize

HOUR = 3600


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = REFERENCE_TIME,
    warn_after_seconds: int = 12 * HOUR,
    error_after_seconds: int = 24 * HOUR,
    strict: bool = False,
) -> DataFrame:
    """Report the time since each source's last load; if ``strict``, raise on stale or empty ones."""
    shop = Shop(spark, data_dir)
    load_stats = union_by_name(
        shop.source(name).agg(
            F.lit(name).alias("source_name"),
            F.count("*").alias("row_count"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        for name, columns in SOURCE_SCHEMAS.items()
        if "loaded_at" in columns
    )
    age = F.floor(
        seconds_between(F.col("last_loaded_at"), timestamp_ntz_literal(clock))
    ).cast("bigint")
    freshness = (
        F.when(age.isNull() | (age > error_after_seconds), "error")
        .when(age > warn_after_seconds, "warn")
        .otherwise("pass")
    )
    report = load_stats.withColumns({"age_seconds": age, "freshness": freshness})
    is_stale = F.col("freshness") == "error"
    return require_no_failures(report, is_stale, "stale sources") if strict else report


def load_delay_report(
    spark: SparkSession, data_dir: str, late_after_seconds: int = 24 * HOUR
) -> DataFrame:
    """Report order ingestion latency and the longest gap between loads for each load date."""
    loaded_at = F.col("loaded_at")
    orders = (
        Shop(spark, data_dir)
        .orders("loaded_at")
        .withColumn("load_date", F.to_date(loaded_at))
    )
    delays = value_counts(
        orders, "load_date", seconds_between(F.col("created_at"), loaded_at)
    )
    row_counts = delays.groupBy("load_date").agg(
        F.sum("weight").alias("dated_rows"),
        F.sum(F.when(F.col("value") > late_after_seconds, F.col("weight"))).alias(
            "late_rows"
        ),
    )
    delay_quantiles = compute_group_quantiles(
        delays, "load_date", {"median_delay": 0.5, "p95_delay": 0.95}
    )
    load_gaps = longest_gap_per_day(orders, "loaded_at").toDF(
        "load_date", "longest_silence"
    )
    report = orders.groupBy("load_date").agg(F.count("*").alias("row_count"))
    for metrics_df in (row_counts, delay_quantiles, load_gaps):
        report = report.join(metrics_df, "load_date", "left")
    return report.select(
        "load_date",
        "row_count",
        (F.col("row_count") - F.coalesce("dated_rows", F.lit(0))).alias("undated_rows"),
        F.coalesce("late_rows", F.lit(0)).alias("late_rows"),
        "median_delay",
        "p95_delay",
        "longest_silence",
    )


def daily_sales_anomalies(
    spark: SparkSession, data_dir: str, baseline_days: int = 28
) -> DataFrame:
    """Score daily order counts against a trailing baseline to detect missing or duplicate loads."""
    shop = Shop(spark, data_dir)
    mart = join_calendar(
        shop.orders().groupBy("date_id").count(), shop.model("dim_date")
    )
    volume = materialize(
        mart.groupBy("calendar_date").agg(F.sum("count").alias("orders"))
    )
    daily_counts = (
        build_date_spine(volume, "calendar_date")
        .join(volume, "calendar_date", "left")
        .fillna(0)
    )
    # Explode each day into a row for itself and one for each later day whose baseline includes it.
    exploded = daily_counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
    )
    exploded = exploded.withColumn("earlier", F.when(F.col("age") > 0, F.col("orders")))
    has_full_baseline = F.count("earlier") == baseline_days
    zscore = F.try_divide(
        F.col("order_count") - F.col("baseline_mean"), F.col("baseline_std")
    )
    return (
        exploded.groupBy(F.date_add("calendar_date", "age").alias("calendar_date"))
        .agg(
            F.max(F.when(F.col("age") == 0, F.col("orders"))).alias("order_count"),
            F.when(has_full_baseline, F.avg("earlier")).alias("baseline_mean"),
            F.when(has_full_baseline, sample_std("earlier")).alias("baseline_std"),
        )
        .filter(F.col("order_count").isNotNull())
        .withColumn("zscore", F.coalesce(zscore, F.lit(0.0)))
        .withColumn("is_anomaly", is_zscore_outlier())
    )


def null_rate_drift(
    spark: SparkSession, data_dir: str, min_rise: float = 0.05
) -> DataFrame:
    """Score each fact column's null rate per load date against its median over all dates.

    Staging parses leniently, so an upstream change in number or timestamp format produces nulls
    rather than errors. The median is robust as long as the affected days are a minority.
    ``zscore`` is the number of standard errors by which a day exceeds the median plus ``min_rise``.
    Decreases, noise on low-volume days and small increases on high-volume days are not flagged.
    """
    orders = Shop(spark, data_dir).orders("loaded_at")
    null_counts = [
        F.count_if(F.isnull(name)).alias(name) for name in FACT_ORDERS.columns
    ]
    daily_counts = orders.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count("*").alias("row_count"), *null_counts
    )
    median_rate = F.median("null_rate").over(Window.partitionBy("column_name"))
    threshold = F.least(F.col("usual_rate") + min_rise, F.lit(1.0))
    row_count = F.col("row_count")
    excess_nulls = F.col("null_count") - 0.5 - threshold * row_count
    zscore = F.try_divide(excess_nulls, F.sqrt(row_count * threshold * (1 - threshold)))
    return (
        daily_counts.unpivot(
            ["load_date", "row_count"], None, "column_name", "null_count"
        )
        .withColumn("null_rate", F.col("null_count") / row_count)
        .withColumn("usual_rate", median_rate)
        .withColumn("zscore", F.greatest(zscore, F.lit(0.0)))
        .withColumn("is_drift", is_zscore_outlier())
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of all star schema columns as a cheap check for cardinality drops."""
    shop = Shop(spark, data_dir)
    return union_by_name(
        with_labels(estimate_cardinality(shop.model(v.name)), model=v.name)
        for v in STAR_VIEWS
    )
