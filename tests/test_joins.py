"""Test that lookup joins match plain joins, broadcast only small tables and salt hot keys."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlens.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    KeySet,
    LookupTable,
    join_lookups,
    join_lookup,
    split_by_bloom_filter,
)
from tests.support import assert_same_rows, get_physical_plan, temporary_settings

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(NUM_ROWS, numPartitions=24).selectExpr(key_expr, "id")


def keys(spark, step, value_column):
    return spark.range(1, NUM_ROWS, step).selectExpr(
        "id AS key", f"-id AS {value_column}"
    )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = keys(spark, 2, "value")
    assert_same_rows(
        join_lookup(skewed, lookup_df, "key", how), skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_hot_key_is_spread_across_partitions(spark, skewed):
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, settings):
        joined_df = join_lookup(skewed, keys(spark, 2, "value"), "key")
        partition_sizes = dict(
            joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
    assert sum(partition_sizes.values()) == NUM_ROWS
    assert max(partition_sizes.values()) < NUM_ROWS / 6


@pytest.mark.usefixtures("no_broadcasts")
def test_large_lookups_on_same_key_share_one_salted_join(spark, skewed):
    lookup_dfs = keys(spark, 2, "a"), keys(spark, 3, "b")
    joined_df = join_lookups(skewed, *[LookupTable(df, "key") for df in lookup_dfs])
    assert get_physical_plan(joined_df).count("SPARK_PARTITION_ID") == 1
    assert_same_rows(
        joined_df,
        skewed.join(lookup_dfs[0], "key", "left").join(lookup_dfs[1], "key", "left"),
    )


def test_broadcast_depends_on_lookup_size_not_source_size(spark, skewed):
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        small_df = skewed.selectExpr("key % 5 AS key").distinct()
        assert LookupTable(small_df, "key").fits_broadcast
        assert not LookupTable(
            small_df.withColumn("text", F.lit("x" * 5000)), "key"
        ).fits_broadcast
        assert not LookupTable(skewed.select("key").distinct(), "key").fits_broadcast


def test_large_dimension_probe_broadcasts_only_missing_keys(spark, skewed):
    dimension_df = (
        spark.range(NUM_ROWS).selectExpr("id AS key").filter("key NOT IN (2, 7)")
    )
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        missing_keys, is_unknown = KeySet(dimension_df, "key").probe(skewed)
    assert missing_keys.fits_broadcast and missing_keys.table.count() == 2
    orphans_df = missing_keys.join(skewed).filter(is_unknown).select("key", "id")
    assert_same_rows(orphans_df, skewed.join(dimension_df, "key", "left_anti"))


def test_large_dimension_in_highly_compressed_file_is_not_broadcast(spark, tmp_path):
    path = tmp_path / "keys.parquet"
    encoding = {"key": "DELTA_BINARY_PACKED"}
    key_table = pa.table({"key": range(200_000)})
    pq.write_table(key_table, path, use_dictionary=False, column_encoding=encoding)
    assert path.stat().st_size < 10_000
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: "1000000"}):
        assert not LookupTable(spark.read.parquet(str(path)), "key").fits_broadcast


@pytest.mark.parametrize("limit", ["0", "4096"])
@pytest.mark.parametrize(
    "key", ["int(id - 90)", "shiftleft(id, 53)", "xxhash64(id)", "string(id)"]
)
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(
    spark, key, limit
):
    df = spark.range(1000).selectExpr(f"if(id = 1, NULL, {key}) AS key", "id")
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        splits = split_by_bloom_filter(df, df.filter("id % 20 = 0"), "key")
        candidate_ids, unmatched_ids = (
            [row.id for row in split_df.collect()] for split_df in splits
        )
    assert sorted(candidate_ids + unmatched_ids) == list(range(1000))
    assert set(range(0, 1000, 20)) <= set(candidate_ids)
    assert limit == "0" or len(candidate_ids) < 100
