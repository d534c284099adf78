"""Base class for streaming jobs, covering checkpointing, startup and recovery."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlens.operators.rows import create_literal_df
from orderlens.session import clone_session
from orderlens.sources.scratch import short_lived_scratch
from orderlens.sources.tables import Table
from orderlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_REPORT_INTERVAL_SECONDS = 5


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in one directory and resumes from it.

    On restart, Spark replays the last micro-batch with the same rows and commit label, and tables
    skip labels they have already committed. Together these give exactly-once writes. After each
    batch, the job's tables are published in the namespace given by ``name``.

    Read input streams with ``job.spark``, which has the session settings the job requires.
    """

    name: str
    sources: tuple[str, ...]
    output_mode = "append"
    # Whether the result depends on each source arriving in ``loaded_at`` order.
    needs_load_order = False

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        settings: Mapping[str, str] | None = None,
    ):
        self.spark = clone_session(spark, settings) if settings else spark
        self.warehouse = Warehouse(spark, out_dir)
        self._late = self.table("late_drops", "batch_no bigint, dropped_rows bigint")

    def table(self, name: str, schema: StructType | str | None = None) -> Table:
        return self.warehouse.table(f"{self.name}.{name}", schema)

    def catalog_name(self, name: str) -> str:
        """Return the catalog name of one of the job's published tables."""
        return self.warehouse.catalog_name(f"{self.name}.{name}")

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the stream to process in micro-batches from one stream per entry in ``sources``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch to the job's tables. Materialized data is scoped to that batch."""

    @abstractmethod
    def publish(self) -> None:
        """Update the job's catalog entries to point to its current data."""

    def catch_up(self, *streams: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.run(*streams, availableNow=True)

    def run(self, *streams: DataFrame, **trigger_options) -> None:
        """Run until the query ends, passing ``trigger_options`` to ``DataStreamWriter.trigger``."""
        query = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", self.warehouse.folder(f"{self.name}.checkpoint")
            )
            .foreachBatch(self._run_batch)
            .trigger(**trigger_options)
            .start()
        )
        try:
            while not query.awaitTermination(_REPORT_INTERVAL_SECONDS):
                self._report_late_drops(query)
        finally:
            query.stop()
            self._report_late_drops(query)
        if not any(progress.numInputRows for progress in query.recentProgress):
            self.publish()

    def late_drops(self) -> DataFrame:
        """Return the number of late rows dropped by stateful operators in each affected batch."""
        return self._late.read()

    def _expose(
        self, name: str, table: Table, partition: str | None = None, columns: str = "*"
    ) -> None:
        query = f"SELECT {columns} FROM stored"
        self.warehouse.publish_view(f"{self.name}.{name}", table, partition, query)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            self.apply(batch_df, f"batch-{batch_id}")
        self.publish()
        self.warehouse.expire_own_writes()

    def _report_late_drops(self, query: StreamingQuery) -> None:
        for progress in query.recentProgress:
            num_dropped = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if (
                num_dropped
                and (label := f"batch-{progress.batchId}") not in self._late.labels()
            ):
                log.warning(
                    "%s dropped %d rows as late in %s", self.name, num_dropped, label
                )
                record = {"batch_no": [progress.batchId], "dropped_rows": [num_dropped]}
                self._late.append(create_literal_df(self.spark, record), label)
