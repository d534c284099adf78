"""Jobs that maintain tables incrementally, one batch at a time.

Rerunning a job with the same ``out_dir`` resumes after the last committed batch and processes any
new data, including late-arriving rows for months that were already processed.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.times import timestamp_ntz_literal
from orderlens.models.current import CurrentRecordsTable, CurrentSalesMart
from orderlens.models.customers import build_customer_history, merge_snapshots
from orderlens.models.daily_sales import (
    KEY_COLUMNS,
    MEASURE_COLUMNS,
    backfill,
    daily_sales,
)
from orderlens.models.publishing import DAILY_SALES_TABLE
from orderlens.models.shop import Shop
from orderlens.models.views import STG_ORDERS
from orderlens.operators.merging import RunningTotals
from orderlens.plans.defaults import HISTORY_CUTOFF
from orderlens.sources.loads import find_pending_loads, filter_by_loads
from orderlens.sources.scratch import materialize
from orderlens.sources.warehouse import Warehouse


def orders_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each month's order changes into a table with the latest record for each order.

    Rows with a null ``order_id`` can't be merged and are stored in a separate table.
    """
    warehouse = Warehouse(spark, out_dir)
    orders_table = CurrentRecordsTable(Shop(spark, data_dir), warehouse, STG_ORDERS)
    orders_table.catch_up()
    warehouse.expire_own_writes()
    return orders_table.read()


def incremental_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert orders and dimensions by month; return the current sales mart as of each month.

    An order is held in ``quality.held_orders`` until its customer and product have been loaded.
    """
    warehouse = Warehouse(spark, out_dir)
    mart = CurrentSalesMart(Shop(spark, data_dir), warehouse)
    mart.catch_up()
    warehouse.expire_own_writes()
    return mart.history()


def customer_snapshot_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge full snapshots into one row per customer, with the latest change type and date."""
    snapshots = Shop(spark, data_dir).source("customer_snapshots")
    return merge_snapshots(Warehouse(spark, out_dir), snapshots)


def customer_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer history: one row per version, with its validity period."""
    history = build_customer_history(Shop(spark, data_dir).source("customer_snapshots"))
    return Warehouse(spark, out_dir).replace_table(
        "analytics.customer_history", history
    )


def daily_sales_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge each month's orders into the daily sales mart and return its change log."""
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    mart = RunningTotals(
        warehouse, "analytics.running_daily_sales", KEY_COLUMNS, MEASURE_COLUMNS
    )
    orders = shop.orders("change_no", "loaded_at")
    if loads := find_pending_loads(mart.labels(), orders):
        # Aggregate all pending months in one scan, so each merge only handles one row per day.
        daily_totals = materialize(
            daily_sales(
                filter_by_loads(orders, loads), shop.model("dim_date"), "load_month"
            )
        )
        for load in loads:
            mart.add(
                daily_totals.filter(F.col("load_month") == load.month),
                load.label,
                str(load.month),
            )
    mart.publish()
    warehouse.expire_own_writes()
    return (
        mart.changes().select(F.to_date("batch").alias("load_month"), "*").drop("batch")
    )


def daily_sales_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: date = date(2024, 4, 20),
    last_day: date = date(2024, 5, 10),
    history_until: datetime = HISTORY_CUTOFF,
) -> DataFrame:
    """Backfill a date range of the daily sales mart from all orders, leaving other days unchanged.

    If ``out_dir`` has no mart yet, it is initialized from orders loaded before ``history_until``.
    """
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    orders = shop.orders("loaded_at")
    calendar = shop.model("dim_date")
    mart_table = warehouse.table(DAILY_SALES_TABLE)
    if not mart_table.exists():
        historical_orders = orders.filter(
            F.col("loaded_at") < timestamp_ntz_literal(history_until)
        )
        mart_table.replace(daily_sales(historical_orders, calendar))
    mart = materialize(
        backfill(mart_table.read(), orders, calendar, first_day, last_day)
    )
    warehouse.replace_table(DAILY_SALES_TABLE, mart.drop("rebuilt"))
    return mart
