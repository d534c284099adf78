"""Sessionization and gap detection for timestamped events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.times import seconds_between, time_bucket


def sessionize_events(
    events_df: DataFrame, key: str, time_col: str, gap: timedelta, *measures: Column
) -> DataFrame:
    """Aggregate events into time buckets one ``gap`` wide and assign each its ``session_start``.

    A session continues while consecutive events are at most ``gap`` apart, so it can't end inside a
    bucket. The window therefore runs over buckets, not events, which limits skew: even a crawler
    that generates most of the traffic contributes just one row per ``gap`` of elapsed time.

    Returns ``key``, ``slot``, ``first_at``, ``last_at``, the ``measures`` and ``session_start``.
    """
    buckets_df = (
        events_df.filter(F.col(key).isNotNull() & F.col(time_col).isNotNull())
        .groupBy(key, time_bucket(F.col(time_col), gap).alias("slot"))
        .agg(
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
            *measures,
        )
    )
    window = Window.partitionBy(key).orderBy("slot")
    idle_time = F.col("first_at") - F.lag("last_at").over(window)
    new_session_start = F.when(idle_time <= F.lit(gap), None).otherwise(
        F.col("first_at")
    )
    return buckets_df.withColumn("session_start", new_session_start).withColumn(
        "session_start", F.max("session_start").over(window)
    )


def longest_gap_per_day(events_df: DataFrame, time_col: str) -> DataFrame:
    """Return each day's ``longest_gap`` in seconds between an event and the previous distinct time.

    Intervals are rolled up from timestamps to minutes to days, so each window partition holds only
    the timestamps of one minute, the minutes of one day, or one row per calendar day.
    """
    intervals_df = (
        events_df.filter(F.col(time_col).isNotNull())
        .select(F.col(time_col).alias("first_at"))
        .distinct()
        .withColumns(
            {"last_at": F.col("first_at"), "longest_gap": F.lit(None).cast("double")}
        )
    )

    def compute_longest_gap(*partition_cols: str) -> Column:
        previous_end = F.lag("last_at").over(
            Window.partitionBy(*partition_cols).orderBy("first_at")
        )
        preceding_gap = seconds_between(previous_end, F.col("first_at")).cast("double")
        return F.greatest(F.col("longest_gap"), preceding_gap)

    for bucket_width in (timedelta(minutes=1), timedelta(days=1)):
        intervals_df = (
            intervals_df.withColumn(
                "slot", time_bucket(F.col("first_at"), bucket_width)
            )
            .withColumn("longest_gap", compute_longest_gap("slot"))
            .groupBy("slot")
            .agg(
                F.min("first_at").alias("first_at"),
                F.max("last_at").alias("last_at"),
                F.max("longest_gap").alias("longest_gap"),
            )
        )
    return intervals_df.select(
        F.to_date("first_at").alias("day"), compute_longest_gap().alias("longest_gap")
    )
