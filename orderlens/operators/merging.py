"""Merge batches into stored tables: column defaults, deduplication, upserts and running totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.amounts import total
from orderlens.operators.joins import (
    LookupTable,
    can_broadcast,
    estimate_row_bytes,
    split_by_bloom_filter,
)
from orderlens.operators.rows import union_by_name
from orderlens.operators.versions import get_latest_records
from orderlens.sources.schemas import SchemaMismatchError, to_ddl
from orderlens.sources.tables import ValueRange, Table
from orderlens.sources.warehouse import Warehouse

MERGES_PER_COMPACTION = 32


def conform_to_schema(
    df: DataFrame, columns: Mapping[str, str], defaults: Mapping[str, Column]
) -> DataFrame:
    """Cast ``df`` to a table's schema, matching columns by name like an INSERT with a column list.

    A missing column takes its default, or null if it has none. Explicit nulls are preserved.
    """
    input_cols = df.columns
    unknown_cols = [name for name in input_cols if name not in columns]
    if unknown_cols:
        raise SchemaMismatchError(f"the table has no column {', '.join(unknown_cols)}")
    missing_cols = {
        name: defaults.get(name, F.lit(None))
        for name in columns
        if name not in input_cols
    }
    cast_exprs = [
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items()
    ]
    return df.withColumns(missing_cols).selectExpr(*cast_exprs)


def find_new_rows(
    df: DataFrame,
    table: Table,
    keys: Sequence[str],
    range_col: str,
    bounds: Sequence | None = None,
) -> tuple[DataFrame, ValueRange | None]:
    """Return one row per key not yet in ``table``, and the value range to append those rows with.

    ``range_col`` increases from batch to batch and is the same for all duplicates of a row. Only
    writes whose range overlaps the batch are scanned, so duplicates are detected however late they
    arrive, without a watermark or a full table scan. If the minimum and maximum of ``range_col``
    in ``df`` are already known, pass them as ``bounds`` to avoid an extra scan.
    """
    min_value, max_value = bounds or df.agg(F.min(range_col), F.max(range_col)).first()
    if min_value is None:
        return df, None
    value_range = [
        bound if isinstance(bound, int) else bound.isoformat()
        for bound in (min_value, max_value)
    ]
    new_df = df.dropDuplicates(list(keys))
    if table.paths(span=value_range):
        existing_df = table.read(span=value_range).filter(
            F.col(range_col).between(*value_range)
        )
        new_df = new_df.join(existing_df.select(*keys), list(keys), "left_anti")
    return new_df.select(*df.columns), value_range


class RunningTotals:
    """Persisted totals per key, updated exactly once per batch, with a per-batch change log.

    The totals are fully rewritten on each update, so keys should have low cardinality, e.g. days.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Mapping[str, str],
        measures: Mapping[str, str],
    ):
        self._warehouse, self._name = warehouse, name
        self._keys = list(keys)
        self._measures = list(measures)
        metadata_cols = {"_batches": "bigint", "batch": "string"}
        self._table = warehouse.table(
            name, to_ddl({**keys, **measures, **metadata_cols})
        )

    def add(
        self, batch_df: DataFrame, label: str, batch_name: str | None = None
    ) -> None:
        """Add a batch's per-key sums to the totals, unless ``label`` was already applied.

        If ``batch_name`` matches an earlier batch, the new sums replace that batch's sums.
        """
        batch_name = batch_name or label
        sum_cols = [*self._measures, "_batches"]
        delta_df = batch_df.select(
            *self._keys, *self._measures, F.lit(1).cast("long").alias("_batches")
        )
        retractions_df = self._table.read(batch_name).withColumns(
            {name: -F.col(name) for name in sum_cols}
        )
        totals_df = (
            union_by_name([self._table.read("sums"), retractions_df, delta_df])
            .groupBy(*self._keys)
            .agg(*[F.sum(name).alias(name) for name in sum_cols])
            .filter("_batches > 0")
        )
        partitions = {"sums": F.isnull("batch"), batch_name: F.lit(True)}
        output_df = union_by_name(
            [totals_df, delta_df.withColumn("batch", F.lit(batch_name))]
        )
        self._table.append(output_df, label, partitions, replacing=partitions)

    def publish(self) -> None:
        query = f"SELECT {', '.join([*self._keys, *self._measures])} FROM stored"
        self._warehouse.publish_view(self._name, self._table, "sums", query)

    def labels(self) -> list[str]:
        """Return the labels of the batches added so far, oldest first."""
        return self._table.labels()

    def read(self) -> DataFrame:
        return self._table.read("sums").select(*self._keys, *self._measures)

    def changes(self) -> DataFrame:
        """Return the keys affected by each ``batch``, with cumulative totals in batch name order.

        ``change_kind`` is 'insert' for a key's first entry and 'update' after that.
        """
        window = Window.partitionBy(*self._keys).orderBy("batch")
        cumulative_sums = [
            F.sum(name).over(window).alias(name) for name in self._measures
        ]
        change_kind = F.when(F.row_number().over(window) == 1, "insert").otherwise(
            "update"
        )
        deltas_df = self._table.read().filter(F.isnotnull("batch"))
        return deltas_df.select(
            "batch", *self._keys, *cumulative_sums, change_kind.alias("change_kind")
        )


class KeyedTable:
    """A merge-on-read table with one row per key: the latest version according to ``order_by``.

    Late changes are scattered across the table, so copy-on-write would rewrite nearly all of it for
    every batch. A merge instead reads only the stored keys and versions and appends the newer rows,
    each with its key's next revision number. Reads skip superseded revisions, and periodic
    compaction removes them. Merges and reads prefilter the stored rows, which keeps unchanged keys
    out of the shuffles.

    Updates are written to separate files, so scans for them can skip other files using statistics.
    Each write records its size, so broadcast decisions do not require a scan.
    """

    def __init__(
        self,
        table: Table,
        key: str,
        order_by: Sequence[str],
        merges_per_compaction: int = MERGES_PER_COMPACTION,
    ):
        self._table = table
        self._key = key
        self._order = order_by
        self._merges_per_compaction = merges_per_compaction

    def merge(self, changes_df: DataFrame, label: str | None = None) -> None:
        """Upsert ``changes_df`` by key. Rows with a null key are ignored."""
        if label in self._table.labels():
            return
        num_writes = len(self._table.paths()) - len(self._table.paths("successors"))
        if num_writes >= self._merges_per_compaction:
            self.compact()
        latest_df = get_latest_records(changes_df, self._key, self._order)
        partitions = None
        if self._table.exists():
            latest_df = self._newer_than_stored(latest_df, changes_df)
            partitions = {"first": F.col("_revision") == 0, "successors": F.lit(True)}
        else:
            latest_df = _with_initial_revision(latest_df)
        output_df = latest_df.select(*changes_df.columns, "_revision")
        self._table.append(output_df, label, partitions, sums=self._sizes(output_df))

    def read(self, since: int = 0) -> DataFrame:
        """Return the current rows, optionally only those written after table version ``since``."""
        stored_df = self._table.read(since=since)
        if self._table.version() - since <= 1:
            # Keys are unique within a single write.
            return stored_df.drop("_revision")
        outdated_df = stored_df.filter("_revision > 0").selectExpr(
            self._key, "_revision - 1 AS _revision"
        )
        outdated_lookup = LookupTable(
            outdated_df, [self._key, "_revision"], self._table.total("outdated_bytes")
        )
        if outdated_lookup.fits_broadcast:
            current_df = outdated_lookup.join(stored_df, "left_anti")
        else:
            candidates_df, unchanged_df = split_by_bloom_filter(
                stored_df, outdated_df, self._key
            )
            current_df = union_by_name(
                [
                    unchanged_df,
                    candidates_df.join(
                        outdated_lookup.table, outdated_lookup.keys, "left_anti"
                    ),
                ]
            )
        return current_df.select(*stored_df.columns).drop("_revision")

    def refresh(self, df: DataFrame, since: int) -> DataFrame:
        """Update ``df``, a subset of the rows at version ``since``, and add all later writes."""
        if self._table.paths(since=since) == self._table.paths():
            return self.read()
        updated_keys_df = (
            self._table.read(since=since).filter("_revision > 0").select(self._key)
        )
        stale_lookup = LookupTable(
            updated_keys_df, self._key, self._table.total("outdated_bytes")
        )
        return union_by_name([self.read(since), stale_lookup.join(df, "left_anti")])

    def max_bytes(self) -> int | None:
        """Return a bound on the current rows' in-memory size, if every write recorded its size."""
        return self._table.total("bytes")

    def current_query(self) -> str:
        """Return the SQL equivalent of :meth:`read` over the relation ``stored``."""
        if not self._table.exists():
            return "SELECT * FROM stored"
        outdated_query = f"SELECT {self._key}, _revision - 1 AS _revision FROM stored WHERE _revision > 0"
        fits_broadcast = can_broadcast(
            self._table.spark, self._table.total("outdated_bytes")
        )
        hint = "/*+ BROADCAST(outdated) */ " if fits_broadcast else ""
        return (
            f"SELECT {hint}* EXCEPT (_revision) FROM stored"
            f" ANTI JOIN ({outdated_query}) outdated USING ({self._key}, _revision)"
        )

    def compact(self) -> None:
        """Rewrite the table with only its current rows."""
        current_df = _with_initial_revision(self.read()).hint("rebalance")
        self._table.replace(current_df, sums=self._sizes(current_df))

    def _sizes(self, df: DataFrame) -> list[Column]:
        """Build in-memory size aggregates for a write's rows and the revision keys they supersede."""
        outdated_bytes = F.when(
            F.col("_revision") > 0,
            estimate_row_bytes(df.select(self._key, "_revision")),
        )
        return [
            total(estimate_row_bytes(df)).alias("bytes"),
            total(outdated_bytes).alias("outdated_bytes"),
        ]

    def _newer_than_stored(
        self, latest_df: DataFrame, changes_df: DataFrame
    ) -> DataFrame:
        version = (
            F.struct(*self._order) if len(self._order) > 1 else F.col(*self._order)
        )
        candidates_df, _ = split_by_bloom_filter(
            self._table.read(), changes_df, self._key
        )
        stored_versions_df = candidates_df.groupBy(self._key).agg(
            F.max(version).alias("_stored"), F.count("*").alias("_revision")
        )
        return (
            latest_df.join(stored_versions_df, self._key, "left")
            .filter(F.isnull("_stored") | (version > F.col("_stored")))
            .fillna({"_revision": 0})
        )


def _with_initial_revision(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "0L AS _revision")
