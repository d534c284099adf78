"""Create Spark sessions and run jobs concurrently or with config overrides."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One open writer per table partition lets a task write its rows without sorting them first.
    MAX_FILE_WRITERS_SETTING: "8",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Rows are about ten times larger in memory than in well-compressed files.
_BULK_BYTES_PER_TASK = 32 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("orderlens")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def run_in_parallel(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent Spark jobs concurrently. Wait for all, then raise the first error, if any."""
    # Each step needs its own copy of this thread's Spark local properties.
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides. Jobs running in ``spark`` are unaffected."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    return cloned_session


def create_bulk_load_session(spark: SparkSession) -> SparkSession:
    """Return a session tuned for bulk loading entire feeds into small files without spilling.

    Publish tables through ``spark`` itself, because each session caches table locations separately.
    """
    bytes_per_task = min(spark._jconf.filesMaxPartitionBytes(), _BULK_BYTES_PER_TASK)
    settings = {
        # Each month of a feed may need a second file for its null-key rows.
        MAX_FILE_WRITERS_SETTING: str(
            2 * int(SESSION_SETTINGS[MAX_FILE_WRITERS_SETTING])
        ),
        "spark.sql.files.maxPartitionBytes": str(bytes_per_task),
        "spark.sql.parquet.compression.codec": "zstd",
    }
    is_configured = all(
        spark.conf.get(name) == value for name, value in settings.items()
    )
    return spark if is_configured else clone_session(spark, settings)
