"""Replay already landed data through a streaming job, for backfills or testing."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.times import timestamp_ntz_literal
from orderlens.models.shop import Shop
from orderlens.operators.joins import estimated_bytes
from orderlens.session import run_in_parallel
from orderlens.sources.folders import Folder
from orderlens.sources.scratch import (
    short_lived_scratch,
    create_temporary_folder,
    write_scratch,
)
from orderlens.streaming.feeds import read_landing
from orderlens.streaming.job import StreamJob

NUM_BATCHES = 3
# Maximum input file bytes in a batch, per cluster core.
MAX_BATCH_BYTES_PER_CORE = 512 << 20


def replay(
    job: StreamJob,
    shop: Shop,
    num_batches: int = NUM_BATCHES,
    max_files_per_batch: int | None = None,
    only: Column | None = None,
) -> None:
    """Stream the job's source tables through it, optionally filtered by the ``only`` predicate.

    ``num_batches`` is increased if needed to meet the file and byte limits. Tables with enough
    files are streamed in place. If there are too few files, or the job requires load order, the
    data is first partitioned by ``loaded_at`` and each partition is processed as one micro-batch.
    """
    only = F.lit(True) if only is None else only
    feeds = [shop.source(name) for name in job.sources]
    num_files = max(len(feed.inputFiles()) for feed in feeds)
    max_bytes = MAX_BATCH_BYTES_PER_CORE * job.spark.sparkContext.defaultParallelism
    min_batch_counts = (
        num_files / (max_files_per_batch or math.inf),
        sum(map(estimated_bytes, feeds)) / max_bytes,
    )
    num_batches = math.ceil(max(num_batches, *min_batch_counts))
    if job.needs_load_order or num_files < max(num_batches, 2):
        _replay_feeds(job, [feed.filter(only) for feed in feeds], num_batches)
        return
    read_stream = partial(
        read_landing, job.spark, max_files_per_batch=math.ceil(num_files / num_batches)
    )
    job.catch_up(
        *[read_stream(shop.path(name), name).filter(only) for name in job.sources]
    )


@short_lived_scratch()
def _replay_feeds(job: StreamJob, feeds: list[DataFrame], count: int) -> None:
    """Partition the feeds into batches in one pass, then simulate one scheduled run per batch."""
    spark = job.spark
    batch_number_col = _assign_batch_number(feeds[0], count)
    folders = [Folder(spark, create_temporary_folder(spark, "replay")) for _ in feeds]

    def stage_batches(feed: DataFrame, folder: Folder) -> None:
        write_scratch(
            feed.withColumn("delivery", batch_number_col),
            f"{folder.path}/waiting",
            "delivery",
        )
        folder.make_folder("landing")

    run_in_parallel(
        spark, *[partial(stage_batches, *pair) for pair in zip(feeds, folders)]
    )
    landing_dirs = [f"{folder.path}/landing" for folder in folders]
    streams = [
        read_landing(spark, *dir_and_source)
        for dir_and_source in zip(landing_dirs, job.sources)
    ]
    for batch_number in range(count):
        for folder in folders:
            if folder.exists(staged_path := f"waiting/delivery={batch_number}"):
                folder.rename(staged_path, f"landing/{batch_number}")
        job.catch_up(*streams)


def _assign_batch_number(feed: DataFrame, count: int) -> Column:
    """Assign rows to ``count`` equal-width ``loaded_at`` buckets.

    The first and last buckets are unbounded, so the expression can be applied to any feed.
    """
    loaded_at = F.col("loaded_at")
    min_ts, max_ts = feed.agg(F.min(loaded_at), F.max(loaded_at)).first()
    if min_ts is None or not (bucket_width := (max_ts - min_ts) / count):
        return F.lit(0)
    bucket = F.call_function(
        "div", loaded_at - timestamp_ntz_literal(min_ts), F.lit(bucket_width)
    )
    return F.greatest(F.least(bucket, F.lit(count - 1)), F.lit(0))
