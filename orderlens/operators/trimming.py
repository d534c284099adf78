"""Iterative z-score trimming (sigma clipping), to detect outliers masked by larger ones.

Convergence may take dozens of passes, so they run within a task instead of as one Spark job each.
The task receives each group as bins that are kept or removed as a unit: one bin per distinct value
or, for a high-cardinality group, coarse bins that are split until none straddles a pass's threshold.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.amounts import finite_or_null
from orderlens.operators.joins import LookupTable, join_lookup
from orderlens.operators.outliers import ZSCORE_THRESHOLD, zscore
from orderlens.operators.quantiles import MAX_VALUES_PER_TASK, value_counts, wide_groups
from orderlens.operators.rows import keep
from orderlens.sources.scratch import materialize

# The values in a coarse bin share this many leading bits, and this many more after each split.
_BITS_PER_SPLIT = 8
_REMOVAL_COLUMNS = ("pass_no", "mean", "std")


def trim_until_stable(
    df: DataFrame,
    group_col: str,
    column: str,
    threshold: float = ZSCORE_THRESHOLD,
    max_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Return the outlier rows, with the ``pass_no`` that removes each and its ``zscore`` there."""
    counts_df = value_counts(df, group_col, finite_or_null(column))
    wide_groups_df = wide_groups(counts_df, group_col, max_values)
    if wide_groups_df.isEmpty():
        outliers_df = _trim_values(counts_df, group_col, threshold)
    else:
        wide_lookup = LookupTable(wide_groups_df, group_col)
        outliers_df = _trim_values(
            wide_lookup.join(counts_df, "left_anti"), group_col, threshold
        ).union(
            _trim_coarse_bins(
                wide_lookup.join(counts_df, "left_semi"), group_col, threshold
            )
        )
    join_keys = [group_col, "_value"]
    joined_df = join_lookup(
        df.withColumn("_value", finite_or_null(column)),
        outliers_df.toDF(*join_keys, *_REMOVAL_COLUMNS),
        join_keys,
    )
    score = zscore("_value").alias("zscore")
    return keep(joined_df, F.isnotnull("pass_no")).select(*df.columns, "pass_no", score)


def _trim_values(counts_df: DataFrame, group_col: str, threshold: float) -> DataFrame:
    """Return each outlier value with the number, mean and stddev of the pass that removes it."""
    single_value_bin = (
        "struct(0 AS bits, value AS low, value AS high, weight, value, 0D AS scatter)"
    )
    return _run_trim_passes(
        counts_df, group_col, F.expr(single_value_bin), threshold
    ).select(group_col, "low", *_REMOVAL_COLUMNS)


def _trim_coarse_bins(
    counts_df: DataFrame, group_col: str, threshold: float
) -> DataFrame:
    """Compute the same result as :func:`_trim_values` for groups of any cardinality."""
    bin_key = [group_col, "bits", "floor"]
    binned_df = counts_df.withColumn("bits", F.lit(_BITS_PER_SPLIT))
    while True:
        binned_df = materialize(binned_df.withColumn("floor", _floor_to_bits("value")))
        # Use offsets from the bin's floor to keep the sum of squares numerically stable.
        weight = F.col("weight")
        offset = F.col("value") - F.col("floor")
        bin_size = F.sum(weight)
        offset_sum = F.sum(weight * offset)
        bin_summary = F.struct(
            "bits",
            F.min("value"),
            F.max("value"),
            bin_size,
            F.col("floor") + offset_sum / bin_size,
            F.sum(weight * offset * offset) - offset_sum * offset_sum / bin_size,
        )
        bins_df = binned_df.groupBy(*bin_key).agg(bin_summary.alias("bin"))
        results_df = materialize(
            _run_trim_passes(bins_df, group_col, F.col("bin"), threshold).withColumn(
                "floor", _floor_to_bits("low")
            )
        )
        if results_df.filter("cut").isEmpty():
            return join_lookup(binned_df, results_df, bin_key, "inner").select(
                group_col, "value", *_REMOVAL_COLUMNS
            )
        bins_to_split_df = results_df.filter("cut").select(*bin_key, "cut").distinct()
        refined_bits = F.col("bits") + F.when(F.col("cut"), _BITS_PER_SPLIT).otherwise(
            0
        )
        binned_df = join_lookup(binned_df, bins_to_split_df, bin_key).select(
            *counts_df.columns, refined_bits.alias("bits")
        )


def _floor_to_bits(column: str) -> Column:
    """Round ``column`` down to the number of leading bits given by the ``bits`` column."""
    step = f"pow(2, floor(log2(abs({column}))) - bits)"
    return F.expr(f"{column} - coalesce(pmod({column}, nullif({step}, 0)), 0)")


def _run_trim_passes(
    df: DataFrame, group_col: str, bin_summary: Column, threshold: float
) -> DataFrame:
    """Return the bins that a pass removes or that straddle its threshold (flagged as ``cut``).

    A straddling bin is kept or removed based on its mean. ``bin_summary`` holds a bin's bits,
    minimum, maximum, weight, mean and sum of squared deviations from that mean. Trimming is
    vectorized across groups, and executors need only numpy and Arrow.
    """

    def trim_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bin_fields = [
                batch["bins"].value_parent_indices(),
                *batch["bins"].flatten().flatten(),
            ]
            bin_fields = [field.to_numpy() for field in bin_fields]
            for pass_no in itertools.count(1):
                group_idx, bits, low, high, weight, bin_mean, bin_sum_sq = bin_fields
                group_size = np.bincount(group_idx, weight)[group_idx]
                mean = np.bincount(group_idx, weight * bin_mean)[group_idx] / group_size
                sum_sq = np.bincount(
                    group_idx, bin_sum_sq + weight * (bin_mean - mean) ** 2
                )[group_idx]
                has_variance = (np.bincount(group_idx)[group_idx] > 1) | (low < high)
                with np.errstate(divide="ignore", invalid="ignore"):
                    std = np.sqrt(sum_sq / (group_size - 1))
                    zscores = (np.array([low, bin_mean, high]) - mean) / std
                outlier_sign = np.where(
                    has_variance & (np.abs(zscores) >= threshold), np.sign(zscores), 0
                )
                straddles_threshold = outlier_sign[0] != outlier_sign[2]
                is_outlier = (
                    np.where(straddles_threshold, outlier_sign[1], outlier_sign[0]) != 0
                )
                results = {
                    group_col: batch[group_col].take(group_idx),
                    "bits": bits,
                    "low": low,
                    "cut": straddles_threshold,
                    "pass_no": np.full(len(group_idx), pass_no, dtype=np.int32),
                    "mean": mean,
                    "std": std,
                }
                yield pa.record_batch(results).filter(is_outlier | straddles_threshold)
                needs_next_pass = ~is_outlier & (
                    np.bincount(group_idx, is_outlier)[group_idx] > 0
                )
                if not needs_next_pass.any():
                    break
                bin_fields = [field[needs_next_pass] for field in bin_fields]

    grouped_df = df.groupBy(group_col).agg(F.collect_list(bin_summary).alias("bins"))
    result_schema = (
        "bits int, low double, cut boolean, pass_no int, mean double, std double"
    )
    return grouped_df.mapInArrow(
        trim_batches, f"{group_col} {dict(df.dtypes)[group_col]}, {result_schema}"
    )
