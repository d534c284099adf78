"""Build the daily sales mart and backfill date ranges in it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.amounts import MONEY_TYPE, QUANTITY_TYPE, sales
from orderlens.operators.joins import LookupTable, get_distinct_keys
from orderlens.operators.totals import sum_by_key

KEY_COLUMNS = {"date_id": "bigint", "calendar_date": "date"}
MEASURE_COLUMNS = {
    "total_qty": QUANTITY_TYPE,
    "total_sales": MONEY_TYPE,
    "order_count": "bigint",
}


def select_sales_measures(orders_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` and each order's contribution to the :data:`MEASURE_COLUMNS`.

    A missing total is recomputed here, never in the fact table.
    """
    return orders_df.select(
        *columns,
        F.col("quantity").alias("total_qty"),
        sales().alias("total_sales"),
        F.lit(1).alias("order_count"),
    )


def daily_sales(
    orders_df: DataFrame, calendar_df: DataFrame, *group_columns: str
) -> DataFrame:
    """Aggregate orders by ``date_id``, ``calendar_date`` and any additional ``group_columns``."""
    keys = (*group_columns, "date_id")
    return join_calendar(
        sum_by_key(select_sales_measures(orders_df, *keys), *keys),
        calendar_df,
        *group_columns,
    )


def join_calendar(
    totals_df: DataFrame, calendar_df: DataFrame, *group_columns: str
) -> DataFrame:
    """Add ``calendar_date`` to additive totals per ``date_id``.

    Joining after aggregation processes one row per day instead of every order, with the same
    result: an unmatched ID keeps its totals, and an ID that is in the calendar twice counts twice.
    """
    joined_df = totals_df.join(calendar_df.select(*KEY_COLUMNS), "date_id", "left")
    measures = [
        name for name in totals_df.columns if name not in (*group_columns, "date_id")
    ]
    return joined_df.groupBy(*group_columns, *KEY_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in measures]
    )


def backfill(
    mart_df: DataFrame,
    orders_df: DataFrame,
    calendar_df: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return ``mart_df`` with an inclusive date range recomputed from orders and marked ``rebuilt``.

    All other rows are left unchanged, even if stale. The ``date_id`` range filter is pushed down to
    the orders scan, so a backfill reads roughly only the data it rebuilds.
    """
    if start_date > end_date:
        raise ValueError(
            f"the window starts on {start_date}, after its end on {end_date}"
        )
    dates_df = calendar_df.filter(F.col("calendar_date").between(start_date, end_date))
    min_date_id, max_date_id = dates_df.agg(F.min("date_id"), F.max("date_id")).first()
    date_lookup = LookupTable(get_distinct_keys(dates_df, "date_id"), "date_id")
    candidates_df = orders_df.filter(F.col("date_id").between(min_date_id, max_date_id))
    rebuilt_df = date_lookup.join(daily_sales(candidates_df, calendar_df), "left_semi")
    unchanged_df = date_lookup.join(
        mart_df.select(*KEY_COLUMNS, *MEASURE_COLUMNS), "left_anti"
    )
    return unchanged_df.withColumn("rebuilt", F.lit(False)).union(
        rebuilt_df.select("*", F.lit(True))
    )
