"""Streaming jobs for the click feed, which has at-least-once delivery."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlens.models.clicks import (
    MAX_CLICK_DELAY,
    is_click_type,
    is_on_time,
    parse_clicks,
)
from orderlens.operators.merging import RunningTotals, find_new_rows
from orderlens.sources.scratch import materialize
from orderlens.streaming.feeds import decode_messages, create_empty_source
from orderlens.streaming.job import StreamJob


class ClickIngestion(StreamJob):
    """Ingests deduplicated clicks into a typed table and quarantines unparseable payloads.

    Duplicates of a click share the same message bus timestamp (``loaded_at``), so deduplication
    only needs to scan the batch's own time range.
    """

    name = "click_landing"
    sources = ("raw_clicks",)

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self._clicks = self.table(
            "clicks", parse_clicks(create_empty_source(spark, "raw_clicks")).schema
        )

    def apply(
        self, batch_df: DataFrame, label: str, time_range: Sequence | None = None
    ) -> None:
        new_clicks, span = find_new_rows(
            batch_df, self._clicks, ["click_id"], "loaded_at", time_range
        )
        split_conditions = {"readable": F.col("payload_ok"), "unreadable": F.lit(True)}
        self._clicks.append(
            parse_clicks(new_clicks), label, split_conditions, span=span
        )

    def publish(self) -> None:
        self._expose(
            "clicks", self._clicks, columns="* EXCEPT (unreadable_payload, loaded_at)"
        )
        payload_columns = "click_id, unreadable_payload AS payload"
        self._expose("unreadable_payloads", self._clicks, "unreadable", payload_columns)

    def clicks(self) -> DataFrame:
        return self._clicks.read().drop("unreadable_payload", "loaded_at")

    def unreadable_payloads(self) -> DataFrame:
        payload = F.col("unreadable_payload").alias("payload")
        return self._clicks.read("unreadable").select("click_id", payload)


class BusClickIngestion(ClickIngestion):
    """Ingests clicks from any stream with a ``value`` column, quarantining undecodable messages."""

    name = "click_bus"
    sources = ("click_messages",)

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self._undecodable = self.table("undecodable_messages", "undecodable string")

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return decode_messages(*streams, "raw_clicks")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        is_click = F.isnull("undecodable")
        observation = Observation()
        load_time = F.when(is_click, F.col("loaded_at"))
        decoded = materialize(
            batch_df.observe(
                observation, F.count("undecodable"), F.min(load_time), F.max(load_time)
            )
        )
        undecodable_count, *time_range = observation.get.values()
        if undecodable_count:
            self._undecodable.append(decoded.select("undecodable").dropna(), label)
        super().apply(decoded.filter(is_click).drop("undecodable"), label, time_range)

    def publish(self) -> None:
        super().publish()
        self._expose("undecodable_messages", self._undecodable)


class ClickLatenessMonitor(StreamJob):
    """Maintains hourly counts of on-time, late and future-dated clicks, never dropping late data."""

    name = "click_lateness"
    sources = ("raw_clicks",)

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        delay = F.col("loaded_at") - F.col("event_ts")
        on_time = is_on_time("event_ts", MAX_CLICK_DELAY)
        self._counters = {
            "on_time_clicks": on_time,
            "late_clicks": delay > F.lit(MAX_CLICK_DELAY),
            "ahead_clicks": delay < F.lit(timedelta(0)),
            "checkouts": on_time & F.col("is_checkout"),
        }
        key_schema = {"event_hour": "timestamp_ntz"}
        count_schema = dict.fromkeys(self._counters, "bigint")
        self._hours = RunningTotals(
            self.warehouse, f"{self.name}.hourly_counts", key_schema, count_schema
        )
        self._counted = self.table("counted_clicks")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        event_ts = F.col("event_ts")
        clicks = batch_df.filter(event_ts.isNotNull()).select(
            "click_id",
            event_ts,
            "loaded_at",
            is_click_type("checkout").alias("is_checkout"),
        )
        new_clicks, span = find_new_rows(
            clicks, self._counted, ["click_id"], "loaded_at"
        )
        self._counted.append(new_clicks, label, span=span)
        # Aggregate the committed rows so that a replayed batch produces the same counts.
        hour = F.to_date(event_ts).cast("timestamp_ntz") + F.hour(event_ts) * F.lit(
            timedelta(hours=1)
        )
        count_exprs = [
            F.count_if(condition).alias(name)
            for name, condition in self._counters.items()
        ]
        batch_counts = (
            self._counted.read_batch(label)
            .groupBy(hour.alias("event_hour"))
            .agg(*count_exprs)
        )
        self._hours.add(batch_counts, label)

    def publish(self) -> None:
        self._hours.publish()

    def hourly_counts(self) -> DataFrame:
        return self._hours.read()
