"""Run each streaming job from scratch by replaying its feed history in several ``batches``.

To run a job on live data, create it with an output directory and pass it streams from
:mod:`orderlens.streaming.feeds`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.times import timestamp_ntz_literal
from orderlens.models.shop import Shop
from orderlens.plans.defaults import HISTORY_CUTOFF
from orderlens.quality.findings import DimensionKeys
from orderlens.session import create_bulk_load_session
from orderlens.streaming.attribution import OrderAttribution
from orderlens.streaming.clicks import ClickIngestion, ClickLatenessMonitor
from orderlens.streaming.orders import (
    StreamingDailySales,
    OrderValidation,
    OrderFileIngestion,
    OrderQualityMonitor,
)
from orderlens.streaming.replay import NUM_BATCHES, replay
from orderlens.streaming.sessions import ClickSessionization
from orderlens.streaming.tickets import MAX_FILES_PER_BATCH, TicketSync


def order_file_landing(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Ingest exported order files as they arrive, loading each line exactly once."""
    job = OrderFileIngestion(spark)
    replay(job, Shop(spark, data_dir), batches)
    return job.orders()


def click_landing(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Ingest and deduplicate clicks, parsing the JSON payload into typed columns."""
    job = ClickIngestion(spark)
    replay(job, Shop(spark, data_dir), batches)
    return job.clicks()


def ticket_sync(
    spark: SparkSession,
    data_dir: str,
    batches: int = NUM_BATCHES,
    max_files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the ticket feed in size-limited batches and return the non-deleted tickets."""
    job = TicketSync(spark)
    replay(job, Shop(spark, data_dir), batches, max_files_per_batch)
    return job.tickets().select(
        "ticket_id",
        "sync_id",
        "customer_id",
        "order_id",
        "ticket_status",
        "priority",
        "message_text",
        F.array_size("tags").alias("tag_count"),
        "opened_at",
        "updated_at",
    )


def stream_click_sessions(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Sessionize on-time clicks as they arrive and return the closed sessions."""
    job = ClickSessionization(spark)
    replay(job, Shop(spark, data_dir), batches)
    return job.sessions()


def stream_click_lateness(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Maintain hourly counts of on-time, late and future-dated (clock-skewed) clicks."""
    job = ClickLatenessMonitor(spark)
    replay(job, Shop(spark, data_dir), batches)
    return job.hourly_counts()


def stream_order_checks(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Validate incoming orders against the row-level rules and return the rejected orders."""
    job = OrderValidation(spark)
    replay(job, Shop(spark, data_dir), batches)
    return job.rejected()


def stream_daily_sales(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Incrementally update the daily sales mart from the order stream."""
    shop = Shop(spark, data_dir)
    job = StreamingDailySales(spark, shop.model("dim_date"))
    replay(job, shop, batches)
    return job.mart()


def stream_quality_screen(
    spark: SparkSession,
    data_dir: str,
    batches: int = NUM_BATCHES,
    history_until: datetime = HISTORY_CUTOFF,
) -> DataFrame:
    """Fit baselines on orders loaded before ``history_until``, then check the later orders."""
    shop = Shop(spark, data_dir)
    is_historical = F.col("loaded_at") < timestamp_ntz_literal(history_until)
    dimensions = DimensionKeys.of(shop)
    job = OrderQualityMonitor(spark, lambda: dimensions)
    job.learn(shop.orders("loaded_at").filter(is_historical))
    replay(job, shop, batches, only=~is_historical)
    return job.findings()


def stream_order_attribution(
    spark: SparkSession, data_dir: str, batches: int = NUM_BATCHES
) -> DataFrame:
    """Join each streamed order to the customer's preceding clicks on the same product."""
    job = OrderAttribution(spark)
    replay(job, Shop(create_bulk_load_session(spark), data_dir), batches)
    return job.matches()
