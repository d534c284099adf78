"""Hybrid ingestion pipeline for exports, bus messages, tickets, order changes and snapshots."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from orderlens.models.current import CurrentRecordsTable
from orderlens.models.customers import CUSTOMER_SNAPSHOT_TABLE, merge_snapshots
from orderlens.models.shop import Shop
from orderlens.models.views import STG_ORDERS
from orderlens.session import create_bulk_load_session, run_in_parallel
from orderlens.sources.warehouse import Warehouse
from orderlens.streaming.clicks import BusClickIngestion
from orderlens.streaming.exports import CsvExportIngestion
from orderlens.streaming.feeds import read_landing, read_text_landing
from orderlens.streaming.tickets import MAX_FILES_PER_BATCH, TicketSync


class IngestionPipeline:
    """Incrementally loads new data from ``landing_dir`` into five warehouse tables.

    ``order_exports`` holds CSV files and ``click_messages`` holds newline-delimited JSON messages.
    ``raw_tickets.parquet``, ``raw_orders.parquet`` and ``customer_snapshots.parquet`` are
    append-only directories. Each feed detects its own new data, and an interrupted run is safe to
    retry.
    """

    def __init__(
        self, spark: SparkSession, landing_dir: str, out_dir: str | None = None
    ):
        self._landing = Shop(create_bulk_load_session(spark), landing_dir)
        self._warehouse = Warehouse(spark, out_dir)
        self._exports = CsvExportIngestion(spark, out_dir)
        self._clicks = BusClickIngestion(spark, out_dir)
        self._tickets = TicketSync(spark, out_dir)

    def run(self) -> dict[str, str]:
        """Ingest all feeds in parallel and return the catalog name for each source table."""
        landing = self._landing
        spark = self._landing.spark
        export_stream, click_stream = (
            read_text_landing(spark, f"{landing.data_dir}/{folder}")
            for folder in (*self._exports.sources, *self._clicks.sources)
        )
        (source,) = self._tickets.sources
        ticket_stream = read_landing(
            spark, landing.path(source), source, "parquet", MAX_FILES_PER_BATCH
        )
        orders_table = CurrentRecordsTable(landing, self._warehouse, STG_ORDERS)
        run_in_parallel(
            spark,
            partial(self._exports.catch_up, export_stream),
            partial(self._clicks.catch_up, click_stream),
            partial(self._tickets.catch_up, ticket_stream),
            orders_table.catch_up,
            partial(
                merge_snapshots, self._warehouse, landing.source("customer_snapshots")
            ),
        )
        return {
            "order_export_lines": self._exports.catalog_name("orders"),
            "raw_clicks": self._clicks.catalog_name("clicks"),
            "raw_tickets": self._tickets.catalog_name("tickets"),
            "raw_orders": self._warehouse.catalog_name(orders_table.name),
            "customer_snapshots": self._warehouse.catalog_name(CUSTOMER_SNAPSHOT_TABLE),
        }
