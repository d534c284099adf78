"""Test row numbering, ranking, as-of joins and connected components against brute-force results."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from orderlens.operators.components import find_connected_components, build_edges
from orderlens.operators.ordering import add_row_numbers, rank_descending
from orderlens.operators.versions import join_as_of
from tests.support import assert_same_rows, make_df, temporary_settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so that small inputs still span multiple partitions."""
    settings = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, settings):
        yield


def test_row_numbers_are_contiguous_across_partitions(spark):
    entries = Random(0).sample(range(-(10**15), 10**15), 500)
    df = make_df(spark, "entry bigint", [(entry,) for entry in entries])
    numbered_df = add_row_numbers(
        df, "entry", "key", first=2**40, only=F.col("entry") % 3 != 0
    )
    expected_keys = {
        entry: key
        for key, entry in enumerate(sorted(e for e in entries if e % 3), 2**40)
    }
    assert_same_rows(
        numbered_df, [(entry, expected_keys.get(entry)) for entry in entries]
    )


def test_row_numbers_are_deterministic_under_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor was lost")

    df = spark.range(0, 900, 3, numPartitions=4).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    assert_same_rows(
        add_row_numbers(df, "id", "key"), [(3 * n, n + 1) for n in range(300)]
    )


def test_ties_share_rank_across_partitions(spark):
    values = Random(0).choices(range(60), k=200) + [30] * 100
    ranked_df = rank_descending(
        make_df(spark, "x int", [(x,) for x in values]), "x", "rank"
    )
    assert_same_rows(
        ranked_df, [(x, 1 + sum(other > x for other in values)) for x in values]
    )


@pytest.mark.parametrize("max_versions", [1000, 4], ids=["by_periods", "along_time"])
def test_as_of_join_selects_highest_ranked_version_at_or_before_timestamp(
    spark, max_versions
):
    rng = Random(0)
    timestamps = [datetime(2024, 3, 10) + timedelta(minutes=20 * n) for n in range(30)]
    keys = [1] * 40 + [2, 2, 3, None]
    versions = [
        (k, rng.choice(timestamps), n, rng.choice([n, None]))
        for n, k in enumerate(keys)
    ]
    left_rows = [
        (key, timestamp) for key in (1, 1, 2, 3, 4, None) for timestamp in timestamps
    ]
    joined_df = join_as_of(
        make_df(spark, "key int, at timestamp_ntz", left_rows),
        make_df(spark, "key int, at timestamp_ntz, rank int, price int", versions),
        *("key", "at", "rank", max_versions),
    )
    expected_rows = [
        (key, timestamp, *max(candidates))
        for key, timestamp in left_rows
        if key
        and (
            candidates := [v[2:] for v in versions if v[0] == key and v[1] <= timestamp]
        )
    ]
    assert_same_rows(joined_df.select("key", "at", "version.*"), expected_rows)


def test_connected_components_resolves_long_chain_and_hub(spark):
    chain = Random(0).sample(range(300), 300)
    hub = range(1000, 1500)
    node_attributes = [
        (node, f"link{n + offset}") for n, node in enumerate(chain) for offset in (0, 1)
    ]
    node_attributes += [(node, "hub") for node in hub] + [
        (5000, "alone"),
        (5001, None),
        (None, "hub"),
    ]
    edges_df = build_edges(
        make_df(spark, "id bigint, shared string", node_attributes), "id", "shared"
    )
    assert edges_df.count() < len(node_attributes)
    expected_rows = [
        (node, min(component))
        for component in (chain, hub)
        for node in component
        if node > min(component)
    ]
    assert_same_rows(find_connected_components(edges_df), expected_rows)
