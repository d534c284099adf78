"""Streaming sessionization of clicks by visitor."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.times import timestamp_ntz_literal
from orderlens.models.clicks import MAX_CLICK_DELAY, SESSION_GAP, is_on_time
from orderlens.operators.rows import with_labels, union_by_name
from orderlens.operators.sessions import sessionize_events
from orderlens.sources.schemas import SOURCE_SCHEMAS, to_ddl
from orderlens.streaming.job import StreamJob

_CLICK_COLUMNS = ("click_id", "visitor_id", "event_ts")
_SESSION_SCHEMA = {
    "visitor_id": "bigint",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
    "click_count": "bigint",
}
_STATE_PARTS = ("recent", "open")


class ClickSessionization(StreamJob):
    """Appends each visitor session once it can no longer be extended by an on-time click.

    The watermark is the latest event time minus the maximum allowed delay. Clicks before it are
    final and are aggregated into sessions. Later clicks are kept as state so that the next batch
    can deduplicate against them, along with one row per open session.

    State is kept in a table because Spark's state store shuffles all duplicates of a click to one
    task when deduplicating, and its watermark has only millisecond precision.
    """

    name = "click_sessions"
    sources = ("raw_clicks",)
    needs_load_order = True

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self._table = self.table(
            "sessions", to_ddl({**SOURCE_SCHEMAS["raw_clicks"], **_SESSION_SCHEMA})
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        event_ts = F.col("event_ts")
        is_valid = is_on_time("event_ts", MAX_CLICK_DELAY) & F.isnotnull("visitor_id")
        recent_df = self._table.read("recent").select(
            *_CLICK_COLUMNS, event_ts.alias("carried_ts")
        )
        clicks_df = union_by_name(
            [recent_df, batch_df.filter(is_valid).select(*_CLICK_COLUMNS)]
        )
        old_watermark, new_watermark = (
            timestamp_ntz_literal(max_ts or datetime.min) - F.lit(MAX_CLICK_DELAY)
            for max_ts in clicks_df.agg(F.max("carried_ts"), F.max(event_ts)).first()
        )
        clicks_df = (
            clicks_df.filter(event_ts >= old_watermark)
            .select(*_CLICK_COLUMNS)
            .distinct()
        )
        is_closed = F.col("session_end") < new_watermark - F.lit(SESSION_GAP)
        sessions_df = self._extend_open_sessions(
            clicks_df.filter(event_ts < new_watermark)
        )
        outputs = [
            sessions_df.withColumn(
                "output", F.when(is_closed, "closed").otherwise("open")
            ),
            with_labels(clicks_df.filter(event_ts >= new_watermark), output="recent"),
            with_labels(
                batch_df.filter(~is_valid | (event_ts < old_watermark)),
                output="set_aside",
            ),
        ]
        partitions = {
            name: F.col("output") == name
            for name in ("closed", "set_aside", *_STATE_PARTS)
        }
        self._table.append(
            union_by_name(outputs), label, partitions, replacing=_STATE_PARTS
        )

    def publish(self) -> None:
        self._expose("sessions", self._table, "closed", ", ".join(_SESSION_SCHEMA))
        self._expose(
            "set_aside",
            self._table,
            "set_aside",
            ", ".join(SOURCE_SCHEMAS["raw_clicks"]),
        )

    def sessions(self) -> DataFrame:
        return self._table.read("closed").select(*_SESSION_SCHEMA)

    def set_aside(self) -> DataFrame:
        """Return rejected clicks: late, out of order, future-dated or missing a time or visitor."""
        return self._table.read("set_aside").select(*SOURCE_SCHEMAS["raw_clicks"])

    def _extend_open_sessions(self, clicks_df: DataFrame) -> DataFrame:
        """Sessionize finalized clicks together with the open sessions.

        An open session precedes all of these clicks, so it is treated as a single event at its end
        time, weighted by its click count.
        """
        single_click_sessions_df = clicks_df.select(
            "visitor_id", "event_ts", "event_ts", F.lit(1)
        )
        partial_sessions_df = (
            self._table.read("open")
            .select(*_SESSION_SCHEMA)
            .union(single_click_sessions_df)
        )
        aggregations = F.min("session_start").alias("since"), F.sum(
            "click_count"
        ).alias("clicks")
        return (
            sessionize_events(
                partial_sessions_df,
                "visitor_id",
                "session_end",
                SESSION_GAP,
                *aggregations,
            )
            .groupBy("visitor_id", "session_start")
            .agg(F.min("since"), F.max("last_at"), F.sum("clicks"))
            .drop("session_start")
            .toDF(*_SESSION_SCHEMA)
        )
