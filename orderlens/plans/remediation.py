"""Repairs, review queues and quarantines. All produce new tables; the fact table is not modified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.amounts import sales
from orderlens.models.daily_sales import join_calendar
from orderlens.models.shop import Shop
from orderlens.operators.outliers import IqrFences
from orderlens.operators.totals import sum_by_key
from orderlens.quality import remediation
from orderlens.quality.findings import DimensionKeys, is_orphan
from orderlens.quality.quarantine import Quarantine
from orderlens.sources.loads import find_pending_loads, split_by_load
from orderlens.sources.scratch import short_lived_scratch
from orderlens.sources.warehouse import Warehouse


def recompute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders, with missing and outlier totals recomputed as quantity times price."""
    columns = ("order_id", "product_id", "quantity", "unit_price", "total_amount")
    return remediation.recompute_totals(Shop(spark, data_dir).orders().select(*columns))


def product_median_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders, replacing outlier totals with the median of the product's other totals."""
    orders = Shop(spark, data_dir).orders()
    return remediation.replace_outliers_with_median(
        orders.select("order_id", "product_id", "total_amount")
    )


def clamp_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders, with outlier quantities clamped to the IQR fences."""
    orders = Shop(spark, data_dir).orders().select("order_id", "quantity")
    return remediation.clamp_quantities(orders, IqrFences.fit(orders, "quantity"))


def manual_review_split(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write clean orders and a queue of quantity outliers ranked by severity; return the queue."""
    orders = Shop(spark, data_dir).orders()
    warehouse = Warehouse(spark, out_dir)
    fences = IqrFences.fit(orders, "quantity")
    split_conditions = {"outliers": fences.outside("quantity"), "clean": F.lit(True)}
    outliers = warehouse.replace_tables("review", orders, split_conditions).read(
        "outliers"
    )
    queue = remediation.build_review_queue(outliers, fences)
    return warehouse.replace_table("review.queue", queue)


def quarantine_orphans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write orders with an unknown customer or product to a quarantine table and return them."""
    shop = Shop(spark, data_dir)
    flagged = DimensionKeys.of(shop).flag(shop.orders())
    split_conditions = {"quarantine": is_orphan(), "accepted": F.lit(True)}
    return (
        Warehouse(spark, out_dir)
        .replace_tables("screened", flagged, split_conditions)
        .read("quarantine")
    )


def quarantine_release(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Process the monthly loads; return every order ever quarantined, with its release month."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    orders = shop.orders("change_no", "loaded_at")
    dimension_feeds = [shop.source("raw_customers"), shop.source("raw_products")]
    quarantine = Quarantine(warehouse, orders.drop("loaded_at").schema)
    if loads := find_pending_loads(
        quarantine.labels(), orders, *dimension_feeds, cumulative=True
    ):
        with short_lived_scratch():
            for load, batch_df in zip(loads, split_by_load(orders, loads)):
                quarantine.admit(
                    batch_df,
                    DimensionKeys(*map(load.so_far, dimension_feeds)),
                    load.month,
                    load.label,
                )
    quarantine.publish()
    warehouse.expire_own_writes()
    return quarantine.ever_held().select(
        "order_id",
        "customer_id",
        "product_id",
        "change_no",
        "quarantined_month",
        "released_month",
    )


def remediation_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remediate all findings and write each order to the accepted, review or quarantine table."""
    held_conditions = {
        route: F.col("route") == route for route in remediation.HELD_ROUTES
    }
    warehouse = Warehouse(spark, out_dir)
    with short_lived_scratch():
        routed = _get_routed_orders(Shop(spark, data_dir))
        outputs = warehouse.replace_tables(
            "remediated", routed, {**held_conditions, "accepted": F.lit(True)}
        )
    return outputs.read().drop("order_status", "created_at")


def remediated_daily_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the daily mart of accepted, repaired orders, including original sales for comparison."""
    shop = Shop(spark, data_dir)
    is_accepted = ~F.col("route").isin(*remediation.HELD_ROUTES)
    row_metrics = _get_routed_orders(shop).select(
        "date_id",
        F.when(is_accepted, F.col("quantity")).alias("total_qty"),
        F.when(is_accepted, sales("final_amount")).alias("total_sales"),
        is_accepted.alias("order_count"),
        (~is_accepted).alias("held_rows"),
        sales().alias("original_sales"),
    )
    mart = join_calendar(sum_by_key(row_metrics, "date_id"), shop.model("dim_date"))
    return Warehouse(spark, out_dir).replace_table(
        "analytics.remediated_daily_sales", mart
    )


def _get_routed_orders(shop: Shop) -> DataFrame:
    return remediation.route_orders(shop.orders(), DimensionKeys.of(shop))
