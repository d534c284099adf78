"""Clickstream models: payload parsing, late event detection, sessionization and funnels."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.records import parse_json_fields
from orderlens.functions.times import time_bucket
from orderlens.operators.joins import join_lookup
from orderlens.operators.rows import any_of, union_by_name
from orderlens.operators.sessions import sessionize_events
from orderlens.sources.scratch import materialize

SESSION_GAP = timedelta(minutes=30)
MAX_CLICK_DELAY = timedelta(hours=2)
PAYLOAD_FIELDS = {
    "page": "string",
    "device": "string",
    "referrer": "string",
    "dwell_ms": "bigint",
}
FUNNEL_STEPS = ("viewed", "carted", "checked_out", "converted")
_SESSION_KEY = ("visitor_id", "session_start")


def parse_clicks(clicks_df: DataFrame) -> DataFrame:
    """Parse JSON payloads into columns, preserving malformed ones in ``unreadable_payload``."""
    return parse_json_fields(clicks_df, "payload", PAYLOAD_FIELDS, "payload_ok").select(
        "click_id",
        "visitor_id",
        "customer_id",
        "product_id",
        F.lower("click_type").alias("click_type"),
        "event_ts",
        F.to_date("loaded_at").alias("load_date"),
        "payload_ok",
        *PAYLOAD_FIELDS,
        F.when(~F.col("payload_ok"), F.col("payload")).alias("unreadable_payload"),
        "loaded_at",
    )


def is_on_time(event_time_column: str, max_delay: timedelta) -> Column:
    """Return whether a row's ingestion delay is between zero and ``max_delay``. Never null."""
    delay = F.col("loaded_at") - F.col(event_time_column)
    return any_of([delay.between(F.lit(timedelta(0)), F.lit(max_delay))])


def is_click_type(click_type: str) -> Column:
    return F.lower("click_type") == click_type


def sessions(clicks_df: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return one row per visitor session, attributed to its last signed-in customer."""
    deduplicated_df = clicks_df.select(
        "click_id", "visitor_id", "customer_id", "event_ts"
    ).distinct()
    buckets_df = sessionize_events(
        deduplicated_df,
        "visitor_id",
        "event_ts",
        gap,
        F.count("*").alias("clicks"),
        _latest_sign_in(),
    )
    return buckets_df.groupBy(*_SESSION_KEY).agg(
        F.max("last_at").alias("session_end"),
        F.sum("clicks").alias("click_count"),
        F.max("sign_in")["customer_id"].alias("customer_id"),
    )


def build_session_funnel(
    clicks_df: DataFrame, orders_df: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Flag whether each session ``viewed``, ``carted`` and ``checked_out``, in event time order.

    A session is ``converted`` if its customer placed an order during it or within ``gap`` of its
    end. Only the earliest and latest timestamps matter, so clicks need no deduplication.
    """
    buckets_df = sessionize_events(
        clicks_df,
        "visitor_id",
        "event_ts",
        gap,
        _latest_sign_in(),
        F.min(F.when(is_click_type("product_view"), F.col("event_ts"))).alias(
            "first_view"
        ),
        F.max(F.when(is_click_type("checkout"), F.col("event_ts"))).alias(
            "last_checkout"
        ),
    )
    session_window = Window.partitionBy(*_SESSION_KEY)
    buckets_df = materialize(
        buckets_df.select(
            *_SESSION_KEY,
            "slot",
            (F.col("first_at") == F.col("session_start")).alias("opens_session"),
            F.max("last_at").over(session_window).alias("session_end"),
            F.max("sign_in").over(session_window)["customer_id"].alias("customer_id"),
            F.min("first_view").over(session_window).alias("first_view"),
            F.max("last_checkout").over(session_window).alias("last_checkout"),
        )
    )
    sessions_df = buckets_df.filter("opens_session")
    viewed_df = sessions_df.select(
        *_SESSION_KEY, F.col("first_view").isNotNull().alias("viewed")
    )
    steps_df = union_by_name(
        [
            viewed_df,
            _find_carts_after_view(clicks_df, buckets_df, gap),
            _find_conversions(sessions_df, orders_df, gap),
        ]
    )
    step_flags = [any_of([F.max(step)]).alias(step) for step in FUNNEL_STEPS]
    return steps_df.groupBy(*_SESSION_KEY).agg(*step_flags)


def _latest_sign_in() -> Column:
    click = F.struct("event_ts", "click_id", "customer_id")
    return F.max(F.when(F.col("customer_id").isNotNull(), click)).alias("sign_in")


def _find_carts_after_view(
    clicks_df: DataFrame, buckets_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return one row per add-to-cart event at or after its session's first product view."""
    event_ts = F.col("event_ts")
    cart_events_df = clicks_df.filter(is_click_type("add_to_cart")).select(
        "visitor_id", time_bucket(event_ts, gap).alias("slot"), event_ts
    )
    return (
        join_lookup(cart_events_df, buckets_df, ["visitor_id", "slot"], "inner")
        .filter(event_ts >= F.col("first_view"))
        .select(
            *_SESSION_KEY,
            F.lit(True).alias("carted"),
            (F.col("last_checkout") >= event_ts).alias("checked_out"),
        )
    )


def _find_conversions(
    sessions_df: DataFrame, orders_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Find sessions with an order, avoiding a per-customer cross join of sessions and orders.

    The conversion window is at least one time bucket long, so it includes a boundary of every bucket
    it overlaps. It therefore contains an order if and only if it contains the first or last order
    of one of those buckets.
    """
    # A nullable join key would push down a null check that parses every timestamp twice.
    bucket = F.coalesce(time_bucket(F.col("created_at"), gap), F.lit(-1)).alias("slot")
    order_buckets_df = (
        orders_df.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id", bucket)
        .agg(
            F.min("created_at").alias("first_order"),
            F.max("created_at").alias("last_order"),
        )
    )
    start = F.col("session_start")
    end = F.col("session_end") + F.lit(gap)
    session_buckets_df = sessions_df.withColumn(
        "slot", F.explode(F.sequence("slot", time_bucket(end, gap)))
    )
    return (
        session_buckets_df.join(order_buckets_df, ["customer_id", "slot"])
        .filter(
            F.col("first_order").between(start, end)
            | F.col("last_order").between(start, end)
        )
        .select(*_SESSION_KEY, F.lit(True).alias("converted"))
    )
