"""Exact, linearly interpolated quantiles without collecting a column or a skewed group in one task.

Spark's ``percentile`` builds one map of all distinct values per group. This module uses histograms
to locate the target ranks, and only inspects individual values in the bins that contain them.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.amounts import finite_or_null
from orderlens.operators.joins import join_lookup
from orderlens.sources.scratch import materialize

MAX_VALUES_PER_TASK = 250_000
_INITIAL_BINS_PER_DOUBLING = 64
_BINS_PER_PASS = 4096
_EXPONENT_LOWER_BOUND = -1076
_BINS_PER_DOUBLING = (2**4, 2**20, 2**36)


class _Bin(NamedTuple):
    low: float
    high: float
    size: int


def compute_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Compute quantiles of a column's finite values; each is None if there are no such values.

    Each pass is one scan with a map-side aggregate and returns a histogram of bounded size. Counts
    and other discrete measures need one pass, and no column needs more than five.
    """
    values_df = df.select(finite_or_null(column).alias("value"))
    bins = _collect_histogram(values_df, _log_scale_bin(_INITIAL_BINS_PER_DOUBLING))
    if not bins:
        return [None] * len(probabilities)
    positions = [
        probability * (sum(b.size for b in bins) - 1) for probability in probabilities
    ]
    ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    while True:
        end_ranks = list(accumulate(b.size for b in bins))
        bin_by_rank = {rank: bins[bisect_right(end_ranks, rank)] for rank in ranks}
        bins_to_split = sorted({b for b in bin_by_rank.values() if b.low < b.high})
        if not bins_to_split:
            break
        bins = sorted(
            [b for b in bins if b not in bins_to_split]
            + _collect_histogram(values_df, _slice(bins_to_split))
        )
    intervals = [
        (bin_by_rank[math.floor(p)].low, bin_by_rank[math.ceil(p)].low, p % 1)
        for p in positions
    ]
    return [
        low if low == high else low * (1 - frac) + high * frac
        for low, high, frac in intervals
    ]


def value_counts(df: DataFrame, group_col: str, value: Column) -> DataFrame:
    """Materialize the row count (``weight``) per group and value, excluding nulls in either."""
    values_df = df.filter(F.col(group_col).isNotNull()).select(
        group_col, value.cast("double").alias("value")
    )
    counts_df = values_df.groupBy(group_col, "value").agg(
        F.count("value").alias("weight")
    )
    return materialize(counts_df.filter(F.col("weight") > 0))


def wide_groups(counts_df: DataFrame, group_col: str, max_values: int) -> DataFrame:
    """Return the :func:`value_counts` groups with more than ``max_values`` distinct values."""
    return (
        counts_df.groupBy(group_col)
        .count()
        .filter(F.col("count") > max_values)
        .select(group_col)
    )


def compute_group_quantiles(
    counts_df: DataFrame,
    group_col: str,
    probabilities: Mapping[str, float],
    max_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Return one row per :func:`value_counts` group, with a column for each named quantile."""
    for bins_per_doubling in _BINS_PER_DOUBLING:
        if wide_groups(counts_df, group_col, max_values).isEmpty():
            break
        counts_df = materialize(
            _compress_value_counts(
                counts_df, group_col, probabilities.values(), bins_per_doubling
            )
        )

    def value_at_rank_sql(rank: str) -> str:
        return f"max(if({_contains_rank_sql(rank)}, value, NULL))"

    def interpolate_quantile(probability: float) -> Column:
        low, high = map(value_at_rank_sql, _bounding_ranks_sql(probability))
        frac = f"max({_quantile_position_sql(probability)} % 1)"
        return F.expr(
            f"if({low} = {high}, {low}, {low} * (1 - {frac}) + {high} * {frac})"
        )

    ranked_df = _with_ranks(counts_df, group_col)
    return ranked_df.groupBy(group_col).agg(
        *[interpolate_quantile(p).alias(name) for name, p in probabilities.items()]
    )


def _compress_value_counts(
    counts_df: DataFrame,
    group_col: str,
    probabilities: Iterable[float],
    bins_per_doubling: int,
) -> DataFrame:
    """Collapse each bin that contains no target rank into one value with the bin's total weight.

    The values at the target ranks are unchanged. Each resolution splits a bin of the previous one
    into at most 65,536 bins, which bounds a group's rows per task for any value distribution.
    """
    binned_df = counts_df.withColumn("band", _log_scale_bin(bins_per_doubling))
    bins_df = binned_df.groupBy(group_col, "band").agg(
        F.min("value").alias("value"), F.sum("weight").alias("weight")
    )
    has_target_rank = F.expr(
        " OR ".join(
            _contains_rank_sql(rank)
            for p in probabilities
            for rank in _bounding_ranks_sql(p)
        )
    )
    bins_df = materialize(
        _with_ranks(bins_df, group_col).withColumn("wanted", has_target_rank)
    )
    candidates_df = join_lookup(
        binned_df,
        bins_df.filter("wanted").select(group_col, "band"),
        [group_col, "band"],
        "left_semi",
    )
    return (
        bins_df.filter("NOT wanted")
        .select(*counts_df.columns)
        .union(candidates_df.select(*counts_df.columns))
    )


def _with_ranks(counts_df: DataFrame, group_col: str) -> DataFrame:
    """Add each value's zero-based, exclusive ``end_rank`` and its ``group_size``."""
    window = Window.partitionBy(group_col).orderBy("value")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.withColumns(
        {
            "end_rank": F.sum("weight").over(running_window),
            "group_size": F.sum("weight").over(full_window),
        }
    )


def _quantile_position_sql(probability: float) -> str:
    return f"((group_size - 1) * {float(probability)!r}D)"


def _bounding_ranks_sql(probability: float) -> tuple[str, str]:
    """Return SQL for the two ranks between which a quantile is interpolated."""
    return (
        f"floor{_quantile_position_sql(probability)}",
        f"ceil{_quantile_position_sql(probability)}",
    )


def _contains_rank_sql(rank: str) -> str:
    return f"({rank} >= end_rank - weight AND {rank} < end_rank)"


def _log_scale_bin(bins_per_doubling: int) -> Column:
    """Return an order-preserving, log-scale bin ID that needs no statistics about the data."""
    magnitude = (
        f"floor((log2(abs(value)) - {_EXPONENT_LOWER_BOUND}) * {bins_per_doubling})"
    )
    return F.expr(f"if(value = 0, 0, bigint(signum(value)) * {magnitude})")


def _slice(bins: Sequence[_Bin]) -> Column:
    """Return an order-preserving bin ID that splits each of ``bins`` evenly; null outside them."""
    value = F.col("value")
    return F.coalesce(
        *[
            F.when(
                value.between(low, high),
                F.floor((2 * index + (value - low) / (high - low)) * _BINS_PER_PASS),
            )
            for index, (low, high, _) in enumerate(bins)
        ]
    )


def _collect_histogram(values_df: DataFrame, bin_id: Column) -> list[_Bin]:
    bins_df = values_df.groupBy(bin_id.alias("bin")).agg(
        F.min("value"), F.max("value"), F.count("value")
    )
    return sorted(_Bin(*row[1:]) for row in bins_df.collect() if row["bin"] is not None)
