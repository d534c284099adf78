"""Customer analytics across orders, clicks and support tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.amounts import sales, total
from orderlens.functions.times import month_start
from orderlens.models.clicks import FUNNEL_STEPS, build_session_funnel, sessions
from orderlens.models.shop import Shop
from orderlens.models.tickets import get_current_tickets, is_open
from orderlens.operators.checks import SKETCH_BITS
from orderlens.operators.components import find_connected_components, build_edges
from orderlens.operators.joins import get_distinct_keys, join_lookup
from orderlens.operators.rows import keep
from orderlens.operators.versions import get_latest_records


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per customer with metrics for their current orders, clicks and tickets."""
    shop = Shop(spark, data_dir)
    order_versions_df = shop.orders("change_no").select(
        "order_id", "change_no", "customer_id", "created_at", sales().alias("sales")
    )
    order_metrics_df = (
        get_latest_records(order_versions_df, "order_id", ["change_no"])
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            total(F.col("sales")).alias("total_sales"),
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
        )
    )
    click_metrics_df = (
        shop.source("raw_clicks")
        .groupBy("customer_id")
        .agg(F.count_distinct("click_id").alias("click_count"))
    )
    ticket_metrics_df = (
        get_current_tickets(shop.source("raw_tickets"), "customer_id", "ticket_status")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("ticket_count"),
            F.count_if(is_open()).alias("open_tickets"),
        )
    )
    overview_df = shop.current("dim_customers", "email", "country")
    for metrics_df in (order_metrics_df, click_metrics_df, ticket_metrics_df):
        overview_df = overview_df.join(metrics_df, "customer_id", "left")
    return overview_df.fillna(0)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    activity_df = _get_dated_orders(Shop(spark, data_dir)).select(
        "customer_id", month_start("order_date").alias("month")
    )
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    # Every customer is active in their first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        activity_df.distinct()
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, trailing_days: int = 30
) -> DataFrame:
    """Estimate distinct buyers per day and over a trailing window by merging daily HLL sketches."""
    buyers_sketch = F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers")
    daily_df = (
        _get_dated_orders(Shop(spark, data_dir))
        .groupBy("order_date")
        .agg(F.count("*").alias("orders"), buyers_sketch)
    )
    is_same_day = F.col("age") == 0
    return (
        daily_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(trailing_days - 1)))
        )
        .groupBy(F.date_add("order_date", "age").alias("order_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("orders"))).alias("order_rows"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("buyers"))).alias(
                "day_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias(
                "trailing_customers"
            ),
        )
        .filter(F.col("order_rows").isNotNull())
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers transitively linked by shared emails, using the lowest ID as the master."""
    customers_df = Shop(spark, data_dir).model("dim_customers")
    with_email_df = customers_df.filter(F.col("email") != "")
    components_df = find_connected_components(
        build_edges(with_email_df, "customer_id", "email")
    )
    master_ids_df = components_df.toDF("customer_id", "master_customer_id")
    group_sizes_df = master_ids_df.groupBy("master_customer_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    members_df = join_lookup(
        get_distinct_keys(customers_df, "customer_id"), master_ids_df, "customer_id"
    ).withColumn("master_customer_id", F.coalesce("master_customer_id", "customer_id"))
    return join_lookup(members_df, group_sizes_df, "master_customer_id").select(
        "customer_id",
        "master_customer_id",
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def click_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize all raw clicks by visitor, using a 30-minute inactivity timeout."""
    return sessions(Shop(spark, data_dir).source("raw_clicks"))


def session_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions per day that reach each funnel step: product, cart, checkout and order."""
    shop = Shop(spark, data_dir)
    return (
        build_session_funnel(shop.source("raw_clicks"), shop.orders())
        .groupBy(F.to_date("session_start").alias("session_date"))
        .agg(
            F.count("*").alias("session_count"),
            *[F.count_if(step).alias(step) for step in FUNNEL_STEPS],
        )
    )


def _get_dated_orders(shop: Shop) -> DataFrame:
    orders_df = shop.orders().select(
        "customer_id", F.to_date("created_at").alias("order_date")
    )
    return keep(
        orders_df.filter(F.col("customer_id").isNotNull()),
        F.col("order_date").isNotNull(),
    )
