"""Incremental processing of growing tables in monthly batches, based on load time.

Load time does not determine when a row becomes visible: a whole month may arrive late, a load may
be partially written, and one feed may lag behind another. A high-water mark therefore can't track
progress. Instead, each batch label stores a checksum of the rows it consumed, and a month is
reprocessed when its checksum changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.times import timestamp_ntz_literal, month_start
from orderlens.operators.rows import union_by_name
from orderlens.sources.folders import Folder
from orderlens.sources.scratch import create_temporary_folder, write_scratch


@dataclass(frozen=True)
class MonthlyLoad:
    """A batch covering the month that starts on ``month``, with its commit label."""

    month: date
    label: str

    def so_far(self, df: DataFrame) -> DataFrame:
        """Return the rows loaded in or before this month."""
        next_month = (self.month + timedelta(days=31)).replace(day=1)
        return df.filter(F.col("loaded_at") < timestamp_ntz_literal(next_month))


def find_pending_loads(
    labels: Sequence[str], *feeds: DataFrame, cumulative: bool = False
) -> list[MonthlyLoad]:
    """Return the months that are new or changed since the batches in ``labels``, oldest first.

    Only two columns are read, since rows with the same ``change_no`` are duplicates. Set
    ``cumulative`` if each month depends on earlier ones: a month is then also pending when an
    earlier month is pending or has since been reprocessed.
    """
    committed: dict[date, str] = {}
    for label in labels:
        month_str, checksum, _ = label.split("/")
        month = date.fromisoformat(month_str)
        committed = {
            m: c for m, c in committed.items() if m < month or not cumulative
        } | {month: checksum}
    loads: list[MonthlyLoad] = []
    for month, checksum in sorted(_compute_monthly_checksums(feeds).collect()):
        if committed.get(month) != checksum or (cumulative and loads):
            loads.append(
                MonthlyLoad(month, f"{month}/{checksum}/{len(labels) + len(loads)}")
            )
    return loads


def filter_by_loads(df: DataFrame, loads: Sequence[MonthlyLoad]) -> DataFrame:
    """Filter to the rows of one or more loads and add ``load_month``. Older files are skipped."""
    recent_df = df.filter(F.col("loaded_at") >= timestamp_ntz_literal(loads[0].month))
    with_month_df = recent_df.withColumn("load_month", month_start("loaded_at"))
    return with_month_df.filter(
        F.col("load_month").isin([load.month for load in loads])
    )


def split_by_load(
    df: DataFrame, loads: Sequence[MonthlyLoad], apart: Column | None = None
) -> list[DataFrame]:
    """Return one DataFrame per load, without ``loaded_at``, using one partitioned scratch write.

    Rows matching ``apart`` go to separate files, so that a filter on them can skip the other files.
    """
    spark = df.sparkSession
    folder = Folder(spark, create_temporary_folder(spark, "loads"))
    loads_df = filter_by_loads(df, loads).drop("loaded_at")
    partition_cols = ["load_month"]
    if apart is not None:
        loads_df = loads_df.withColumn("apart", apart)
        partition_cols = [*partition_cols, "apart"]
    write_scratch(loads_df, folder.path, partition_cols)
    reader = spark.read.schema(df.drop("loaded_at").schema)
    monthly_dfs = []
    for load in loads:
        folder.make_folder(partition_dir := f"load_month={load.month}")
        monthly_dfs.append(
            reader.parquet(f"{folder.path}/{partition_dir}", recursiveFileLookup=True)
        )
    return monthly_dfs


def _compute_monthly_checksums(feeds: Sequence[DataFrame]) -> DataFrame:
    hashes_df = union_by_name(
        feed.select("loaded_at", F.hash(F.lit(feed_index), "change_no").alias("hash"))
        for feed_index, feed in enumerate(feeds)
    )
    hash_sum = F.sum(F.col("hash").cast("decimal(20,0)"))
    return hashes_df.groupBy(month_start("loaded_at")).agg(
        F.concat_ws(":", F.count("*"), hash_sum)
    )
