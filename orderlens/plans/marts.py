"""Sales and support marts. Where possible, they pre-aggregate by join key to reduce shuffle size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.times import month_start, seconds_between
from orderlens.models.customers import build_customer_history
from orderlens.models.daily_sales import select_sales_measures
from orderlens.models.shop import Shop
from orderlens.models.tickets import TICKET_KEY, get_current_tickets, is_open
from orderlens.operators.joins import join_lookup
from orderlens.operators.ordering import top_n_per_group
from orderlens.operators.quantiles import compute_group_quantiles, value_counts
from orderlens.operators.totals import sum_by_key
from orderlens.sources.scratch import materialize


def product_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by month, category and brand; ``depth`` counts a row's grouping columns."""
    shop = Shop(spark, data_dir)
    sales_month = month_start(F.min("calendar_date")).alias("sales_month")
    month_lookup = shop.model("dim_date").groupBy("date_id").agg(sales_month)
    orders = join_lookup(
        select_sales_measures(shop.orders(), "product_id", "date_id"),
        month_lookup,
        "date_id",
    )
    levels = ("sales_month", "category", "brand")
    measures = ("order_count", "total_qty", "total_sales")
    depth = len(levels) - F.bit_count(F.grouping_id())
    return (
        sum_by_key(orders.drop("date_id"), "product_id", "sales_month")
        .join(shop.current("dim_products", "category", "brand"), "product_id", "left")
        .rollup(*levels)
        .agg(depth.alias("depth"), *[F.sum(name).alias(name) for name in measures])
        .select("depth", *levels, *measures)
    )


def geography_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the customer's current country and state, and by weekend or weekday."""
    shop = Shop(spark, data_dir)
    weekend_lookup = (
        shop.model("dim_date")
        .groupBy("date_id")
        .agg(F.max("is_weekend").alias("is_weekend"))
    )
    orders = join_lookup(
        select_sales_measures(shop.orders(), "customer_id", "date_id"),
        weekend_lookup,
        "date_id",
    )
    return (
        sum_by_key(orders.drop("date_id", "total_qty"), "customer_id", "is_weekend")
        .join(shop.current("dim_customers", "country", "state"), "customer_id", "left")
        .groupBy("country", "state", "is_weekend")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.count("customer_id").alias("customer_count"),
            F.sum("total_sales").alias("total_sales"),
        )
        .withColumn(
            "mean_sales", F.col("total_sales").cast("double") / F.col("order_count")
        )
    )


def best_selling_products(
    spark: SparkSession, data_dir: str, size: int = 10
) -> DataFrame:
    """Return the top ``size`` products by sales per category, with their share of category sales."""
    shop = Shop(spark, data_dir)
    orders = select_sales_measures(shop.orders(), "product_id").select(
        "product_id", "total_sales"
    )
    products = shop.current("dim_products", "product_name", "category")
    product_sales = materialize(
        sum_by_key(orders, "product_id").join(products, "product_id")
    )
    category_totals = product_sales.groupBy(
        F.col("category").alias("whole_category")
    ).agg(F.sum("total_sales").cast("double").alias("category_sales"))
    sort_order = [F.desc("total_sales"), F.asc("product_id")]
    share = F.try_divide("total_sales", "category_sales").alias("category_share")
    return (
        top_n_per_group(product_sales, "category", sort_order, size, "sales_rank")
        .join(category_totals, F.col("category").eqNullSafe(F.col("whole_category")))
        .select(
            "category", "sales_rank", "product_id", "product_name", "total_sales", share
        )
    )


def orders_by_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current order to its customer's location as of the order date.

    Orders that predate the customer's first snapshot use the first version. A customer has at most
    one version per snapshot, so versions are collected into one array per customer, which avoids
    join fan-out.
    """
    shop = Shop(spark, data_dir)
    version_columns = ("version_no", "city", "state", "country")
    sorted_versions = F.sort_array(
        F.collect_list(F.struct(*version_columns, "valid_from", "valid_to"))
    )
    versions = build_customer_history(shop.source("customer_snapshots"))
    histories = versions.groupBy("customer_id").agg(sorted_versions.alias("versions"))
    orders = shop.current("fact_orders", "customer_id", "created_at", "total_amount")
    order_date = F.to_date("created_at")
    first_version = F.get("versions", 0)

    def is_valid_on_order_date(version: Column) -> Column:
        valid_to = version["valid_to"]
        return (version["valid_from"] <= order_date) & (
            valid_to.isNull() | (order_date < valid_to)
        )

    valid_version = F.get(F.filter("versions", is_valid_on_order_date), 0)
    is_before_first = order_date < first_version["valid_from"]
    match_kind = (
        F.when(valid_version.isNotNull(), "valid")
        .when(is_before_first, "before_first")
        .otherwise("none")
    )
    matched_version = F.coalesce(valid_version, F.when(is_before_first, first_version))
    return join_lookup(orders, histories, "customer_id").select(
        "order_id",
        "customer_id",
        order_date.alias("order_date"),
        "total_amount",
        match_kind.alias("match_kind"),
        *[matched_version[name].alias(name) for name in version_columns],
    )


def ticket_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket counts and median and p90 resolution times by week opened and priority.

    Resolution time is measured to a ticket's first resolved version, so a reopened ticket still has
    one and counts as both open and resolved.
    """
    raw_tickets = Shop(spark, data_dir).source("raw_tickets")
    first_resolved_at = F.min("updated_at").alias("resolved_at")
    resolutions = (
        raw_tickets.filter(~is_open()).groupBy(TICKET_KEY).agg(first_resolved_at)
    )
    opened_week = F.trunc(F.to_date("opened_at"), "week").alias("opened_week")
    tickets = materialize(
        get_current_tickets(raw_tickets, "opened_at", "priority", "ticket_status")
        .join(resolutions, TICKET_KEY, "left")
        .withColumn("cohort", F.struct(opened_week, "priority"))
    )
    resolution_seconds = seconds_between(F.col("opened_at"), F.col("resolved_at"))
    probabilities = {"median_seconds": 0.5, "p90_seconds": 0.9}
    quantiles = compute_group_quantiles(
        value_counts(tickets, "cohort", resolution_seconds), "cohort", probabilities
    )
    counts = tickets.groupBy("cohort").agg(
        F.count("*").alias("ticket_count"),
        F.count_if(is_open()).alias("open_tickets"),
        F.count("resolved_at").alias("resolved_tickets"),
    )
    return (
        counts.join(quantiles, "cohort", "left").select("cohort.*", "*").drop("cohort")
    )
