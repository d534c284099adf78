"""Reconciliation checks between tables that should be consistent with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.amounts import line_total, sales
from orderlens.models.customers import clean_customers
from orderlens.models.daily_sales import join_calendar
from orderlens.models.shop import Shop
from orderlens.models.tickets import get_current_tickets
from orderlens.operators.checks import find_duplicate_values
from orderlens.operators.joins import (
    LookupTable,
    join_lookups,
    get_distinct_keys,
    join_lookup,
)
from orderlens.operators.rows import (
    any_of,
    value_for_tag,
    keep,
    union_by_name,
    tag_rows,
)
from orderlens.operators.totals import sum_by_key
from orderlens.operators.versions import join_as_of, get_latest_records
from orderlens.sources.schemas import CUSTOMER_ATTRIBUTES
from orderlens.sources.scratch import materialize

# Order statuses that generate no revenue.
VOID_STATUSES = ("CANCELLED", "RETURNED")


def catalog_price_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose price differs from the list price as of the order's load time."""
    shop = Shop(spark, data_dir)
    orders = shop.orders("loaded_at").select(
        "order_id", "product_id", "loaded_at", "unit_price"
    )
    prices = shop.model("stg_products", "loaded_at", "change_no").select(
        "product_id", "loaded_at", "change_no", F.col("unit_price").alias("list_price")
    )
    joined = join_as_of(orders, prices, "product_id", "loaded_at", "change_no")
    price_gap = (F.col("unit_price") - F.col("list_price")).cast("decimal(12,2)")
    compared = joined.select(*orders.columns, "version.list_price").withColumn(
        "price_gap", price_gap
    )
    return keep(compared, F.col("price_gap") != 0)


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the mart with the fact table: reported, imputed, zeroed and double-counted sales.

    Returns one row per ``date_id``.
    """
    shop = Shop(spark, data_dir)
    reported = F.col("total_amount")
    imputed = F.col("imputed")
    amounts = shop.orders().withColumn(
        "imputed", F.when(reported.isNull(), line_total())
    )
    row_metrics = amounts.select(
        "date_id",
        reported.isNotNull().alias("reported_rows"),
        imputed.isNotNull().alias("imputed_rows"),
        (reported.isNull() & imputed.isNull()).alias("zeroed_rows"),
        reported.alias("reported_sales"),
        imputed.alias("imputed_sales"),
        sales().alias("mart_sales"),
    )
    daily_totals = materialize(sum_by_key(row_metrics, "date_id"))
    mart = join_calendar(
        daily_totals.select("date_id", "mart_sales"), shop.model("dim_date")
    )
    combined = union_by_name(
        [daily_totals.drop("mart_sales"), mart.drop("calendar_date")]
    )
    unexplained = F.col("mart_sales") - F.col("reported_sales") - F.col("imputed_sales")
    return (
        combined.groupBy("date_id")
        .agg(*[F.sum(name).alias(name) for name in combined.columns[1:]])
        .withColumn("unexplained_sales", unexplained)
    )


def daily_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down gross sales per ``date_id`` into duplicate, superseded, voided and net sales.

    The mart sums every loaded row, so ``gross_sales`` includes duplicate rows, versions superseded
    by a later change, and orders whose latest status is cancelled or returned. The remainder is
    ``net_sales``. A row with a null ``order_id`` is treated as a separate order.
    """
    is_void = any_of([F.upper(F.trim("order_status")).isin(*VOID_STATUSES)])
    orders = (
        Shop(spark, data_dir)
        .orders("change_no")
        .withColumns({"sales": sales(), "void": is_void})
    )
    duplicate_keys = find_duplicate_values(
        orders, "order_id", F.max("change_no").alias("last_change_no")
    )
    is_latest = F.col("change_no") == F.coalesce("last_change_no", "change_no")
    changes = (
        join_lookup(orders, duplicate_keys.drop("row_count"), "order_id")
        .groupBy("change_no", "date_id", "sales", "void", is_latest.alias("current"))
        .count()
    )
    amount = F.col("sales")
    is_current = F.col("current")
    change_metrics = changes.select(
        "date_id",
        (amount * F.col("count")).alias("gross_sales"),
        (amount * (F.col("count") - 1)).alias("copied_sales"),
        F.when(~is_current, amount).alias("superseded_sales"),
        F.when(is_current & F.col("void"), amount).alias("voided_sales"),
        F.when(is_current & ~F.col("void"), amount).alias("net_sales"),
        (is_current & ~F.col("void")).alias("net_orders"),
    )
    return sum_by_key(change_metrics, "date_id")


def customer_feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest customer snapshot with the change feed as of the snapshot date.

    ``difference`` is 'missing_in_feed', 'missing_in_snapshot' or the name of an attribute whose
    cleaned values differ. This detects changes and deletes that the feed dropped or delivered late.
    """
    shop = Shop(spark, data_dir)
    snapshots = shop.source("customer_snapshots")
    snapshot_date = F.lit(snapshots.agg(F.max("snapshot_date")).first()[0]).cast("date")
    changes = shop.source("raw_customers").filter(
        F.to_date("loaded_at") <= snapshot_date
    )

    def pack_attributes(df: DataFrame, name: str) -> DataFrame:
        attributes = F.struct(*CUSTOMER_ATTRIBUTES).alias(name)
        return clean_customers(df, "customer_id").select("customer_id", attributes)

    feed = pack_attributes(
        get_latest_records(changes, "customer_id", ["change_no"]), "feed"
    )
    snapshot = pack_attributes(
        snapshots.filter(F.col("snapshot_date") == snapshot_date), "snapshot"
    )
    in_both = F.isnotnull("feed") & F.isnotnull("snapshot")
    differences = {
        **{f"missing_in_{name}": F.isnull(name) for name in ("feed", "snapshot")},
        **{
            a: in_both & ~F.equal_null(f"feed.{a}", f"snapshot.{a}")
            for a in CUSTOMER_ATTRIBUTES
        },
    }
    attribute = F.col("difference")
    value_columns = {
        f"{name}_value": value_for_tag(
            attribute, {a: F.col(name)[a] for a in CUSTOMER_ATTRIBUTES}
        )
        for name in ("feed", "snapshot")
    }
    mismatches = tag_rows(
        feed.join(snapshot, "customer_id", "full"), "difference", differences
    )
    return mismatches.withColumns(value_columns).select(
        "customer_id", "difference", *value_columns
    )


def ticket_link_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current tickets referencing an unknown customer or order, or another buyer's order."""
    shop = Shop(spark, data_dir)
    tickets = materialize(
        get_current_tickets(shop.source("raw_tickets"), "customer_id", "order_id")
    )
    orders = shop.orders("change_no").selectExpr(
        "order_id", "change_no", "customer_id AS buyer_id"
    )
    # Few orders have a ticket, so semi-join first and deduplicate only those.
    referenced_orders = join_lookup(
        orders, get_distinct_keys(tickets, "order_id"), "order_id", "left_semi"
    )
    buyers = LookupTable(
        get_latest_records(referenced_orders, "order_id", ["change_no"]), "order_id"
    )
    customer_keys = get_distinct_keys(
        shop.source("raw_customers"), "customer_id"
    ).withColumn("known", F.lit(True))
    issues = {
        "unknown_customer": F.isnotnull("customer_id") & F.isnull("known"),
        "unknown_order": F.isnotnull("order_id") & F.isnull("change_no"),
        "other_buyer": F.col("customer_id") != F.col("buyer_id"),
    }
    return tag_rows(
        join_lookups(tickets, buyers, LookupTable(customer_keys, "customer_id")),
        "issue",
        issues,
    ).select("issue", "ticket_id", "customer_id", "order_id", "buyer_id")
