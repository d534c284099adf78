"""Operators for versioned records: deduplication, as-of joins and SCD Type 2 history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.times import time_bucket
from orderlens.operators.joins import join_lookup
from orderlens.operators.ordering import top_n_per_group
from orderlens.operators.rows import any_of, collect_distinct_values, union_by_name
from orderlens.sources.scratch import materialize

MAX_VERSIONS_PER_PROBE = 32


def get_latest_records(rows: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each non-null key."""
    return _first_per_key(rows, key, [F.desc(name) for name in order_by])


def get_earliest_records(
    rows: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order_by`` values for each non-null key."""
    return _first_per_key(rows, key, [F.asc(name) for name in order_by])


def _first_per_key(rows: DataFrame, key: str, order_by: list[Column]) -> DataFrame:
    return top_n_per_group(
        rows.filter(F.isnotnull(key)), key, order_by, 1, "_place"
    ).drop("_place")


def join_as_of(
    rows: DataFrame,
    versions_df: DataFrame,
    key: str,
    time: str,
    rank_col: str,
    max_versions: int = MAX_VERSIONS_PER_PROBE,
) -> DataFrame:
    """Join each row to its key's version with the highest ``rank_col`` as of the row's ``time``.

    Only versions at or before that time match, and unmatched rows are dropped. The version's other
    columns are returned in the ``version`` struct. Keys with few versions use a range join on their
    validity periods. For hot keys that would compare every row with every version, so their
    versions are forward-filled over time instead.
    """
    payload_cols = [
        name for name in versions_df.columns if name not in (key, time, rank_col)
    ]
    arrivals = (
        versions_df.filter(F.col(key).isNotNull() & F.col(time).isNotNull())
        .groupBy(key, time)
        .agg(F.max(F.struct(rank_col, *payload_cols)).alias("version"))
    )
    hot_keys_df = (
        arrivals.groupBy(key).count().filter(F.col("count") > max_versions).select(key)
    )
    if hot_keys_df.isEmpty():
        return _as_of_by_range_join(rows, arrivals, key, time)
    hot_keys_df = materialize(hot_keys_df)
    return union_by_name(
        join_fn(
            join_lookup(rows, hot_keys_df, key, how),
            join_lookup(arrivals, hot_keys_df, key, how),
            key,
            time,
        )
        for join_fn, how in (
            (_as_of_by_range_join, "left_anti"),
            (_as_of_by_forward_fill, "left_semi"),
        )
    ).select(*rows.columns, "version")


def _as_of_by_range_join(
    rows: DataFrame, arrivals: DataFrame, key: str, time: str
) -> DataFrame:
    window = Window.partitionBy(key).orderBy(time)
    periods_df = arrivals.select(
        key,
        F.col(time).alias("_from"),
        F.lead(time).over(window).alias("_to"),
        F.max("version").over(window).alias("version"),
    )
    row_time = F.col(time)
    in_period = (row_time >= F.col("_from")) & (
        F.col("_to").isNull() | (row_time < F.col("_to"))
    )
    return (
        join_lookup(rows, periods_df, key, "inner")
        .filter(in_period)
        .select(*rows.columns, "version")
    )


def _as_of_by_forward_fill(
    rows: DataFrame, arrivals: DataFrame, key: str, time: str
) -> DataFrame:
    """Forward-fill the highest-ranked version within each hour, then across hours."""
    max_version = F.max("version")
    timeline_df = materialize(
        union_by_name([arrivals, rows.select(key, time)])
        .groupBy(key, time)
        .agg(max_version.alias("version"))
        .withColumn("hour", time_bucket(F.col(time), timedelta(hours=1)))
    )
    prior_hours_window = (
        Window.partitionBy(key)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly_df = timeline_df.groupBy(key, "hour").agg(max_version.alias("version"))
    prior_versions_df = hourly_df.select(
        key, "hour", max_version.over(prior_hours_window).alias("carried")
    )
    running_max_in_hour = max_version.over(
        Window.partitionBy(key, "hour").orderBy(time)
    )
    filled_df = join_lookup(timeline_df, prior_versions_df, [key, "hour"]).select(
        key, time, F.greatest(running_max_in_hour, F.col("carried")).alias("version")
    )
    filled_df = filled_df.filter(F.col("version").isNotNull())
    return join_lookup(rows, filled_df, [key, time], "inner").select(
        *rows.columns, "version"
    )


def build_scd2_history(
    snapshots_df: DataFrame, key: str, date_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history from full snapshots.

    Returns one row per key and run of consecutive snapshots with unchanged attributes. ``valid_to``
    is the first snapshot date after the run, or null if the run is current. A key has at most one
    row per snapshot, so window partitions are bounded by the number of snapshot dates.
    """
    snapshot_dates = F.lit(collect_distinct_values(snapshots_df, F.col(date_col))).cast(
        "array<date>"
    )
    window = Window.partitionBy(key).orderBy("snapshot_no")
    tracked_values = F.struct(*attributes)
    continues_run = (F.lag("snapshot_no").over(window) == F.col("snapshot_no") - 1) & (
        F.lag(tracked_values).over(window).eqNullSafe(tracked_values)
    )
    return (
        snapshots_df.withColumn(
            "snapshot_no", F.array_position(snapshot_dates, F.col(date_col)).cast("int")
        )
        .withColumn("starts_run", ~any_of([continues_run]))
        .withColumn("version_no", F.count_if("starts_run").over(window).cast("int"))
        .groupBy(key, "version_no", *attributes)
        .agg(
            F.min(date_col).alias("valid_from"),
            F.get(snapshot_dates, F.max("snapshot_no")).alias("valid_to"),
        )
    )
