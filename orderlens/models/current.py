"""Current-state tables for orders, customers and products, and the sales mart built on them."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orderlens.functions.amounts import MONEY_TYPE, sales, total
from orderlens.models.shop import Shop
from orderlens.models.views import STG_CUSTOMERS, STG_ORDERS, STG_PRODUCTS, View
from orderlens.operators.joins import (
    LookupTable,
    join_lookups,
    get_distinct_keys,
    estimate_row_bytes,
)
from orderlens.operators.merging import KeyedTable
from orderlens.operators.rows import any_of
from orderlens.operators.totals import sum_by_key
from orderlens.session import create_bulk_load_session, run_in_parallel
from orderlens.sources.loads import MonthlyLoad, find_pending_loads, split_by_load
from orderlens.sources.schemas import to_ddl
from orderlens.sources.scratch import materialize, short_lived_scratch
from orderlens.sources.warehouse import Warehouse

_MART_COLUMNS = {
    "load_month": "date",
    "date_id": "bigint",
    "country": "string",
    "is_held": "boolean",
    "order_count": "bigint",
    "total_sales": MONEY_TYPE,
}
# Maps each order foreign key to the column that holds its value when it has no dimension match.
_UNKNOWN_KEY_COLUMNS = {
    "customer_id": "unknown_customer",
    "product_id": "unknown_product",
}


class CurrentRecordsTable:
    """The latest record per key of a staging model, published as ``analytics.current_<entity>``.

    Rows with a null key can't be merged and are stored in ``quality.keyless_<entity>``.
    """

    def __init__(self, shop: Shop, warehouse: Warehouse, view: View):
        entity = view.reads.removeprefix("raw_")
        shop = replace(shop, spark=create_bulk_load_session(shop.spark))
        self.feed = shop.model(view.name, "change_no", "loaded_at")
        self.name = f"analytics.current_{entity}"
        self._keyless_name = f"quality.keyless_{entity}"
        self._warehouse, self._key = warehouse, view.key
        schema = self.feed.drop("loaded_at").schema
        self._stored = warehouse.table(self.name, schema)
        self._keyless = warehouse.table(self._keyless_name, schema)
        self._keyed = KeyedTable(self._stored, view.key, ["change_no"])

    @short_lived_scratch()
    def catch_up(self) -> None:
        """Merge all new or changed monthly loads, then publish."""
        if loads := find_pending_loads(self._stored.labels(), self.feed):
            for load, batch_df in zip(loads, self.batches(loads)):
                self.merge(batch_df, load)
        self.publish()

    def batches(self, loads: list[MonthlyLoad]) -> list[DataFrame]:
        """Return one batch per load, partitioned so null-key rows can be read without a full scan."""
        return split_by_load(self.feed, loads, apart=F.isnull(self._key))

    def merge(self, batch_df: DataFrame, load: MonthlyLoad) -> None:
        """Upsert all rows of one monthly load. Idempotent."""
        self._keyless.replace_part(
            load.month.isoformat(), batch_df.filter(F.isnull(self._key))
        )
        self._keyed.merge(batch_df, load.label)

    def publish(self) -> None:
        self._warehouse.publish_view(
            self.name, self._stored, query=self._keyed.current_query()
        )
        self._warehouse.publish_view(self._keyless_name, self._keyless)

    def read(self) -> DataFrame:
        return self._keyed.read()

    def version(self) -> int:
        return self._stored.version()

    def refresh(self, df: DataFrame, since_version: int) -> DataFrame:
        return self._keyed.refresh(df, since_version)

    def max_bytes(self) -> int | None:
        return self._keyed.max_bytes()


class CurrentSalesMart:
    """Sales of current orders by day, current customer country and quarantine status.

    A change of country affects all of a customer's orders, in any partition. Each batch therefore
    recomputes the mart from the current tables, avoiding the drift that incremental adjustments
    could cause. If the customer table is too large to broadcast, only the columns that the mart
    needs are shuffled for the join.

    Quarantined orders are then selected using the unmatched keys from that aggregation. Keys are
    never deleted from a dimension, so only orders that were already quarantined or have been merged
    since the last check are revalidated.
    """

    def __init__(self, shop: Shop, warehouse: Warehouse):
        self._warehouse = warehouse
        shop = replace(shop, spark=create_bulk_load_session(shop.spark))
        views = (STG_ORDERS, STG_CUSTOMERS, STG_PRODUCTS)
        self._tables = [CurrentRecordsTable(shop, warehouse, view) for view in views]
        self._marts = warehouse.table("analytics.current_sales", to_ddl(_MART_COLUMNS))
        order_schema = self._tables[0].feed.drop("loaded_at").schema
        self._held = warehouse.table("quality.held_orders", order_schema)

    @short_lived_scratch()
    def catch_up(self) -> None:
        """Process all new or changed monthly loads, then publish.

        Late-arriving rows for an earlier month update the latest mart snapshot; older snapshots are
        left unchanged.
        """
        spark = self._warehouse.spark
        feeds = [table.feed for table in self._tables]
        if loads := find_pending_loads(self._marts.labels(), *feeds):
            batches_by_table = run_in_parallel(
                spark, *[partial(table.batches, loads) for table in self._tables]
            )
            for load, *batches in zip(loads, *batches_by_table):
                merges = zip(self._tables, batches)
                run_in_parallel(
                    spark,
                    *[
                        partial(table.merge, batch_df, load)
                        for table, batch_df in merges
                    ],
                )
                self._restate(load)
        for table in self._tables:
            table.publish()
        latest_partition = max(self._marts.parts(), default=None)
        self._warehouse.publish_view("quality.held_orders", self._held)
        self._warehouse.publish_view(
            "analytics.current_sales", self._marts, latest_partition
        )

    def history(self) -> DataFrame:
        """Return the full mart snapshot for every ``load_month``."""
        return self._marts.read()

    @short_lived_scratch()
    def _restate(self, load: MonthlyLoad) -> None:
        spark = self._warehouse.spark
        orders_df, customers_df, products_df = run_in_parallel(
            spark, *[table.read for table in self._tables]
        )
        match_flag = F.lit(True)
        customer_lookup = customers_df.select(
            "customer_id", "country", match_flag.alias("buyer")
        )
        product_lookup = products_df.select("product_id", match_flag.alias("goods"))
        customer_bytes, product_bytes = (
            table.max_bytes() for table in self._tables[1:]
        )
        customer_lookup, product_lookup = run_in_parallel(
            spark,
            partial(LookupTable, customer_lookup, "customer_id", customer_bytes),
            partial(LookupTable, product_lookup, "product_id", product_bytes),
        )
        totals_df = _aggregate_sales(orders_df, customer_lookup, product_lookup)
        size_observation = Observation()
        totals_df = materialize(
            totals_df.observe(
                size_observation, total(estimate_row_bytes(totals_df)).alias("bytes")
            )
        )
        self._update_quarantine(totals_df, size_observation.get["bytes"])
        month = max([load.month.isoformat(), *self._marts.parts()])
        mart_df = totals_df.withColumn("load_month", F.lit(month).cast("date")).select(
            *_MART_COLUMNS
        )
        self._marts.replace_part(
            month, sum_by_key(mart_df, *mart_df.columns[:4]), load.label
        )

    def _update_quarantine(self, totals_df: DataFrame, totals_bytes: int) -> None:
        """Rewrite the quarantine, prefixing the commit label with the orders version it covers."""
        orders_table = self._tables[0]
        labels = self._held.labels()
        last_checked_version = int(labels[-1].partition("/")[0]) if labels else 0
        quarantined_df = _find_held_orders(
            orders_table.refresh(self._held.read(), last_checked_version),
            totals_df,
            totals_bytes,
        )
        self._held.replace(quarantined_df, f"{orders_table.version()}/{len(labels)}")


def _aggregate_sales(
    orders_df: DataFrame, customer_lookup: LookupTable, product_lookup: LookupTable
) -> DataFrame:
    """Aggregate the mart's measures, grouping each unmatched customer and product separately."""
    unknown_product = F.when(F.isnull("goods"), F.col("product_id")).alias(
        "unknown_product"
    )
    amounts_df = product_lookup.join(orders_df).select(
        "customer_id", "date_id", "goods", unknown_product, sales().alias("total_sales")
    )
    measures_df = customer_lookup.join(amounts_df).select(
        "date_id",
        "country",
        (F.isnull("buyer") | F.isnull("goods")).alias("is_held"),
        F.when(F.isnull("buyer"), F.col("customer_id")).alias("unknown_customer"),
        "unknown_product",
        F.lit(1).alias("order_count"),
        "total_sales",
    )
    return sum_by_key(measures_df, *measures_df.columns[:-2])


def _find_held_orders(
    orders_df: DataFrame, totals_df: DataFrame, totals_bytes: int
) -> DataFrame:
    """Return orders whose customer or product key is null or unmatched according to ``totals_df``."""
    unknown_key_lookups = [
        LookupTable(
            get_distinct_keys(totals_df, unknown_column).withColumn(
                key, F.col(unknown_column)
            ),
            key,
            totals_bytes,
        )
        for key, unknown_column in _UNKNOWN_KEY_COLUMNS.items()
    ]
    is_quarantined = any_of(
        F.isnull(key) | F.isnotnull(unknown_column)
        for key, unknown_column in _UNKNOWN_KEY_COLUMNS.items()
    )
    return (
        join_lookups(orders_df, *unknown_key_lookups)
        .filter(is_quarantined)
        .select(*orders_df.columns)
    )
