"""Quarantine orphan orders until their late-arriving customer and product records are loaded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.operators.rows import union_by_name
from orderlens.quality.findings import DimensionKeys, is_orphan
from orderlens.sources.warehouse import Warehouse

_QUARANTINED = "held"


class Quarantine:
    """Stores quarantined and accepted orders, with their quarantine and release months.

    Each batch commits both sets atomically, so an order is always in exactly one of them and
    moves exactly once without needing a unique key.
    """

    def __init__(self, warehouse: Warehouse, order_schema: StructType):
        schema = StructType(list(order_schema))
        self._warehouse = warehouse
        self._table = warehouse.table(
            "quality.held",
            schema.add("quarantined_month", "date").add("released_month", "date"),
        )

    def admit(
        self, orders: DataFrame, dimensions: DimensionKeys, month: date, label: str
    ) -> None:
        """Validate a month's orders and all quarantined orders against that month's dimensions.

        If this month or later months were already processed, the same commit rolls them back.
        """
        month_part = month.isoformat()
        replaced_parts = [
            part
            for part in self._table.parts()
            if part == _QUARANTINED or part >= month_part
        ]
        carryover_dfs = [
            self._table.read(p).filter(F.col("quarantined_month") < month)
            for p in replaced_parts
        ]
        was_quarantined = F.isnotnull("quarantined_month")
        validated_df = dimensions.flag(
            union_by_name([self.held().limit(0), *carryover_dfs, orders])
        ).select(
            *orders.columns,
            F.coalesce("quarantined_month", F.when(is_orphan(), month)).alias(
                "quarantined_month"
            ),
            F.when(was_quarantined & ~is_orphan(), month).alias("released_month"),
        )
        partitions = {
            _QUARANTINED: was_quarantined & F.isnull("released_month"),
            month_part: F.lit(True),
        }
        self._table.append(
            validated_df, label, split=partitions, replacing=replaced_parts
        )

    def publish(self) -> None:
        """Publish the ``quality.held`` and ``quality.accepted`` views."""
        accepted_filter = "quarantined_month IS NULL OR released_month IS NOT NULL"
        self._warehouse.publish_view("quality.held", self._table, _QUARANTINED)
        self._warehouse.publish_view(
            "quality.accepted",
            self._table,
            query=f"SELECT * FROM stored WHERE {accepted_filter}",
        )

    def labels(self) -> list[str]:
        """Return the labels of the committed batches, oldest first."""
        return self._table.labels()

    def held(self) -> DataFrame:
        return self._table.read(_QUARANTINED)

    def ever_held(self) -> DataFrame:
        """Return all orders that were ever quarantined, including those since released."""
        return self._table.read().filter(F.isnotnull("quarantined_month"))
