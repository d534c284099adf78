"""Maintain the current state of each ticket from the help desk's change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.models.tickets import TICKET_KEY, VERSION_ORDER, drop_deleted_tickets
from orderlens.operators.merging import KeyedTable
from orderlens.session import MAX_FILE_WRITERS_SETTING, SESSION_SETTINGS
from orderlens.sources.schemas import SOURCE_SCHEMAS, to_ddl
from orderlens.streaming.job import StreamJob

MAX_FILES_PER_BATCH = 4096


class TicketSync(StreamJob):
    """Upserts each batch, keeping tombstones so a late older version can't undo a delete."""

    name = "ticket_sync"
    sources = ("raw_tickets",)

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(
            spark,
            out_dir,
            {MAX_FILE_WRITERS_SETTING: SESSION_SETTINGS[MAX_FILE_WRITERS_SETTING]},
        )
        self._stored = self.table("tickets", to_ddl(SOURCE_SCHEMAS["raw_tickets"]))
        self._tickets = KeyedTable(self._stored, TICKET_KEY, VERSION_ORDER)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self._tickets.merge(batch_df, label)

    def publish(self) -> None:
        view_query = f"SELECT * FROM ({self._tickets.current_query()}) WHERE is_deleted IS NOT TRUE"
        self.warehouse.publish_view(
            f"{self.name}.tickets", self._stored, query=view_query
        )

    def tickets(self) -> DataFrame:
        return drop_deleted_tickets(self._tickets.read())
