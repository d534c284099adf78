"""Joins between a large, arbitrarily skewed table and a lookup table.

The lookup table is broadcast only if it is known to be small. Otherwise a shuffle join is used with
the hot keys salted, so that the large table is spread roughly evenly across tasks.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from orderlens.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.orderlens.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 << 20

# If a table's files are this many times smaller than the limit, recomputing beats materializing.
_RECOMPUTE_MARGIN = 10
_SAMPLE_FRACTION = 0.01
_SALT_BUCKETS_PER_PARTITION = 4
# Each bitmap row holds 64 bits and takes an estimated 32 bytes.
_BITS_PER_BROADCAST_BYTE = 2


class LookupTable:
    """A table with few rows per key, whose size is measured once and reused for every join.

    File sizes are unreliable: sequential keys compress a thousandfold, and an aggregate of a huge
    table is often small enough to broadcast, which avoids shuffling the large side. Measuring is
    skipped if ``max_bytes``, a known bound on the sum of :func:`estimate_row_bytes`, is below the
    broadcast limit.
    """

    def __init__(
        self, table: DataFrame, on: str | Sequence[str], max_bytes: int | None = None
    ):
        self.keys = [on] if isinstance(on, str) else list(on)
        if can_broadcast(table.sparkSession, max_bytes):
            self.table, self.fits_broadcast = table, True
            return
        broadcast_limit = _get_broadcast_limit(table.sparkSession)
        is_cheap_to_recompute = (
            estimated_bytes(table) * _RECOMPUTE_MARGIN < broadcast_limit
        )
        self.table = table if is_cheap_to_recompute else materialize(table)
        size_bytes = _estimate_table_bytes(self.table)
        self.fits_broadcast = size_bytes < broadcast_limit
        if (
            broadcast_limit
            <= size_bytes
            < broadcast_limit * _get_shuffle_partitions(table)
        ):
            # Each partition fits in a task's memory, so a hash join avoids sorting the large side.
            self.table = self.table.hint("shuffle_hash")

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join with ``df`` on the left. ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'."""
        if self.fits_broadcast:
            return df.join(F.broadcast(self.table), self.keys, how)
        return _salted_join(
            df, self.table, self.keys, how, *_find_hot_keys(df, [self.keys])
        )


class KeySet:
    """The distinct keys of a dimension, used to detect orphaned rows in other tables."""

    def __init__(self, dimension_df: DataFrame, key: str):
        self._key, self._mark = key, f"_listed_{key}"
        self._known = self._listing(get_distinct_keys(dimension_df, key))

    def probe(self, df: DataFrame) -> tuple[LookupTable, Column]:
        """Return a lookup to join to ``df`` and a predicate that then flags null or unmatched keys.

        Even when the known keys are too large to broadcast, the unmatched keys rarely are. Finding
        those shuffles only distinct keys, which avoids shuffling the rows themselves.
        """
        if self._known.fits_broadcast:
            return self._known, F.isnull(self._mark)
        unmatched_df = get_distinct_keys(df, self._key).join(
            self._known.table, self._key, "left_anti"
        )
        return self._listing(unmatched_df), F.isnull(self._key) | F.isnotnull(
            self._mark
        )

    def _listing(self, keys_df: DataFrame) -> LookupTable:
        return LookupTable(keys_df.withColumn(self._mark, F.lit(True)), self._key)


def join_lookup(
    df: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``table`` through a single-use :class:`LookupTable`."""
    return LookupTable(table, on).join(df, how)


def join_lookups(df: DataFrame, *lookups: LookupTable) -> DataFrame:
    """Left-join lookups with one row per key, shuffling ``df`` at most once per join key."""
    large_tables_by_keys = defaultdict(list)
    for lookup in lookups:
        if not lookup.fits_broadcast:
            large_tables_by_keys[tuple(lookup.keys)].append(lookup.table)
    joined_df = df
    for (keys, (table, *other_tables)), hot_keys_df in zip(
        large_tables_by_keys.items(), _find_hot_keys(df, list(large_tables_by_keys))
    ):
        for other_table in other_tables:
            table = table.join(other_table, list(keys), "full")
        joined_df = _salted_join(joined_df, table, keys, "left", hot_keys_df)
    for lookup in lookups:
        if lookup.fits_broadcast:
            joined_df = lookup.join(joined_df)
    return joined_df


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``table`` and rows where it definitely is not.

    ``df`` is not shuffled, and only the first group needs an exact join. The table's keys are hashed
    into a bitmap that can always be broadcast; the false positive rate grows with the key count.
    """
    key_type = table.schema[key].dataType
    numeric_key = (
        F.col(key)
        if isinstance(key_type, IntegralType)
        else F.xxhash64(F.col(key).cast(key_type))
    )
    # An odd bitmap size avoids collisions between keys that differ only in their high bits.
    num_bits = max(
        _get_broadcast_limit(df.sparkSession) * _BITS_PER_BROADCAST_BYTE - 1, 1
    )
    bit_index = F.pmod(numeric_key.cast("long"), F.lit(num_bits))
    word_index = F.shiftright(bit_index, 6)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    bitmap_df = table.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    probed_df = df.join(F.broadcast(bitmap_df), word_index == F.col("_word"), "left")
    is_set = F.coalesce(F.col("_bits").bitwiseAND(bit_mask) != 0, F.lit(False))
    return probed_df.filter(is_set).select(*df.columns), probed_df.filter(
        ~is_set
    ).select(*df.columns)


def get_distinct_keys(dimension_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys, so that duplicate dimension rows cannot fan out a join."""
    return dimension_df.select(key).filter(f"{key} IS NOT NULL").distinct()


def estimated_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate for a table, which is based on compressed file sizes."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's in-memory size: a generous overhead per field plus variable-length data."""
    num_fields = table.schema.simpleString().count(":")
    variable_length_cols = [
        name
        for name, dtype in table.dtypes
        if re.search("string|binary|array|map", dtype)
    ]
    length_exprs = [
        f"coalesce(octet_length(string(`{name}`)), 0)" for name in variable_length_cols
    ]
    return F.expr(" + ".join([f"{16 * num_fields}L", *length_exprs]))


def can_broadcast(spark: SparkSession, max_bytes: int | None) -> bool:
    """Return whether the in-memory size bound is known and below the broadcast limit."""
    return max_bytes is not None and max_bytes < _get_broadcast_limit(spark)


def _salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys_df: DataFrame,
) -> DataFrame:
    """Join by splitting each hot key into salt buckets, replicating its ``table`` rows per bucket.

    A row's salt is derived from its input partition. This spreads even identical rows and, unlike
    a random salt, stays the same when a task is retried.
    """

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        tagged_df = input_df.join(
            F.broadcast(hot_keys_df), F.xxhash64(*keys) == F.col("_hash"), "left"
        )
        return (
            tagged_df.fillna({"_pieces": 1})
            .withColumn("_salt", F.expr(salt_expr))
            .drop(*hot_keys_df.columns)
        )

    salted_df = add_salt(df, "spark_partition_id() % _pieces")
    replicated_df = add_salt(table, "explode(sequence(0, _pieces - 1))")
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(
    df: DataFrame, join_keys: Sequence[Sequence[str]]
) -> list[DataFrame]:
    """For each join, return the ``_hash`` of each hot key and its salt bucket count, ``_pieces``.

    A single sampling pass covers all joins. A key, including null, is hot only if it accounts for
    more than ``1 / num_buckets`` of the sample. There are therefore fewer than ``num_buckets`` hot
    keys, and the result can always be broadcast.
    """
    if not join_keys:
        return []
    num_buckets = _get_shuffle_partitions(df) * _SALT_BUCKETS_PER_PARTITION
    key_hashes = F.posexplode(
        F.array(*[F.xxhash64(*keys) for keys in join_keys])
    ).alias("join", "_hash")
    sample_df = df.sample(_SAMPLE_FRACTION, seed=0).select(key_hashes)
    counts_df = materialize(sample_df.groupBy("join", "_hash").count())
    sample_size = (counts_df.agg(F.sum("count")).first()[0] or 1) / len(join_keys)
    buckets_per_key = F.ceil(F.col("count") * num_buckets / sample_size).cast("int")
    hot_keys_df = counts_df.withColumn("_pieces", buckets_per_key).filter("_pieces > 1")
    return [
        hot_keys_df.filter(F.col("join") == i).select("_hash", "_pieces")
        for i in range(len(join_keys))
    ]


def _get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_table_bytes(table: DataFrame) -> int:
    return table.select(F.sum(estimate_row_bytes(table))).first()[0] or 0
