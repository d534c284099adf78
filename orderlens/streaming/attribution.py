"""Streaming attribution of orders to the clicks that led to them."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.times import time_bucket
from orderlens.models.clicks import MAX_CLICK_DELAY, is_on_time
from orderlens.models.views import STG_ORDERS
from orderlens.operators.joins import join_lookup
from orderlens.operators.merging import find_new_rows
from orderlens.operators.rows import keep, union_by_name
from orderlens.session import run_in_parallel
from orderlens.sources.schemas import to_ddl
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import Table
from orderlens.streaming.job import StreamJob

ATTRIBUTION_WINDOW = timedelta(minutes=60)
MAX_ORDER_DELAY = timedelta(hours=48)

_JOIN_KEYS = ["customer_id", "product_id"]
_ID_COLUMNS = dict.fromkeys(
    ("change_no", "click_id", "order_id", *_JOIN_KEYS), "bigint"
)
_MATCH_SCHEMA = {
    **_ID_COLUMNS,
    "event_ts": "timestamp_ntz",
    "created_at": "timestamp_ntz",
}
_ORDER_COLUMNS = ["change_no", "order_id", *_JOIN_KEYS, "created_at", "hour"]
_CLICK_COLUMNS = ["click_id", *_JOIN_KEYS, "event_ts", "hour"]
# Spark watermarks are exclusive with millisecond precision; event times are inclusive and finer.
_WATERMARK_MARGIN = timedelta(seconds=1)
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Deduplication emits nothing on state eviction, so eviction can wait for the next data batch.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class OrderAttribution(StreamJob):
    """Joins each order to clicks with the same customer and product in the preceding hour.

    Each stream is written to its own table, and each micro-batch joins only the affected hours, so
    either stream may run ahead by any amount. Most orders have no matching click, and holding them
    all in streaming state would cost far more than appending them to a table.

    Clicks are deduplicated in the stream. A click that arrives out of load order may also be
    dropped, and is then counted in :meth:`late_drops`.
    """

    name = "order_attribution"
    sources = ("raw_orders", "raw_clicks")
    needs_load_order = True

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir, _ROCKSDB_STATE_CONFIG)
        column_types = {**_MATCH_SCHEMA, "hour": "bigint"}
        self._orders = self.table(
            "orders", to_ddl({name: column_types[name] for name in _ORDER_COLUMNS})
        )
        self._clicks = self.table(
            "clicks", to_ddl({name: column_types[name] for name in _CLICK_COLUMNS})
        )
        self._matches = self.table("matches", to_ddl(_MATCH_SCHEMA))

    def prepare(self, *streams: DataFrame) -> DataFrame:
        raw_orders, raw_clicks = (
            stream.dropna(subset=_JOIN_KEYS) for stream in streams
        )
        staged_orders = STG_ORDERS(raw_orders, "change_no", "loaded_at")
        orders = _filter_on_time_events(
            staged_orders, "created_at", MAX_ORDER_DELAY
        ).select(*_ORDER_COLUMNS)
        clicks = _filter_on_time_events(raw_clicks, "event_ts", MAX_CLICK_DELAY).select(
            *_CLICK_COLUMNS
        )
        return union_by_name([orders, _deduplicate_clicks(clicks)])

    def apply(self, batch_df: DataFrame, label: str) -> None:
        # Spark commits state only if the batch is evaluated, so materialize it even on a replay.
        events = materialize(batch_df)
        if label in self._matches.labels():
            return
        orders = events.filter(F.isnotnull("created_at")).select(*_ORDER_COLUMNS)
        clicks = events.filter(F.isnotnull("event_ts")).select(*_CLICK_COLUMNS)
        order_hours = _hours(orders)
        click_hours = _hours(clicks)
        stored_orders = (
            [_stored(self._orders, click_hours[0], click_hours[1] + 1)]
            if click_hours
            else []
        )
        writes = (self._orders, orders.distinct(), order_hours), (
            self._clicks,
            clicks,
            click_hours,
        )
        appends = [
            partial(table.append, df, label, span=bounds)
            for table, df, bounds in writes
            if bounds
        ]
        run_in_parallel(self.spark, *appends)
        candidate_orders = union_by_name(
            [self._orders.read_batch(label) if order_hours else orders, *stored_orders]
        )
        if hours := _hours(candidate_orders):
            matches = materialize(
                _pairs(candidate_orders, _stored(self._clicks, hours[0] - 1, hours[1]))
            )
            new_matches, span = find_new_rows(
                matches, self._matches, ["change_no", "click_id"], "created_at"
            )
            self._matches.append(new_matches, label, span=span)

    def publish(self) -> None:
        self._expose("matches", self._matches)

    def matches(self) -> DataFrame:
        return self._matches.read()


def _filter_on_time_events(
    df: DataFrame, time_col: str, max_delay: timedelta
) -> DataFrame:
    """Filter to on-time events and add their ``hour`` bucket."""
    return keep(df, is_on_time(time_col, max_delay)).withColumn(
        "hour", time_bucket(F.col(time_col), ATTRIBUTION_WINDOW)
    )


def _deduplicate_clicks(clicks: DataFrame) -> DataFrame:
    """Deduplicate clicks within the maximum order delay, using a timezone-independent watermark."""
    event_time = F.timestamp_micros(
        time_bucket(F.col("event_ts"), timedelta(microseconds=1))
    )
    delay = f"{(MAX_ORDER_DELAY + _WATERMARK_MARGIN).total_seconds():.0f} seconds"
    watermarked = clicks.withColumn("clock", event_time).withWatermark("clock", delay)
    return watermarked.dropDuplicates(["click_id", "clock"]).drop("clock")


def _hours(events: DataFrame) -> tuple[int, int] | None:
    """Return the min and max hour bucket, or None if there are no events."""
    min_hour, max_hour = events.agg(F.min("hour"), F.max("hour")).first()
    return None if min_hour is None else (min_hour, max_hour)


def _stored(table: Table, min_hour: int, max_hour: int) -> DataFrame:
    """Read the events in an inclusive hour range, skipping writes outside that range."""
    return table.read(span=(min_hour, max_hour)).filter(
        F.col("hour").between(min_hour, max_hour)
    )


def _pairs(orders: DataFrame, clicks: DataFrame) -> DataFrame:
    """Range-join orders to clicks. The ``hour`` join key limits each order to two hour buckets."""
    hour = F.col("hour")
    order_time = F.col("created_at")
    exploded_clicks = clicks.withColumn("hour", F.explode(F.array(hour, hour + 1)))
    joined = join_lookup(orders, exploded_clicks, [*_JOIN_KEYS, "hour"], "inner")
    return joined.filter(
        F.col("event_ts").between(order_time - F.lit(ATTRIBUTION_WINDOW), order_time)
    ).select(*_MATCH_SCHEMA)
