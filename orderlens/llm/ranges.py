"""Range partitioning and global prefix sums, using only built-in functions.

``repartitionByRange`` resamples its bounds on every run, so per-partition sums are valid only after
the shuffled rows are materialized. Here the bounds are literals in the query plan: the sums read
only the key columns, the payload is shuffled once, and a retried task gets the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from orderlens.llm.columns import long_array_literal

_RANGES_PER_PARTITION = 4
_SAMPLES_PER_RANGE = 16


def range_partition_id(df: DataFrame, order_cols: Sequence[str]) -> Column:
    """Assign each row to one of several ascending, roughly equal-sized ranges of ``order_cols``.

    The bounds come from a sample, which affects only load balancing.
    """
    keys = df.select(*order_cols)
    return range_id_from_sample(
        keys.sample(compute_sample_fraction(keys.sparkSession, keys.count()), seed=0)
    )


def compute_sample_fraction(spark: SparkSession, row_count: int) -> float:
    """Return a sample fraction that yields enough range bounds for the session's shuffle partitions."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        1.0,
        n_partitions * _RANGES_PER_PARTITION * _SAMPLES_PER_RANGE / max(row_count, 1),
    )


def range_id_from_sample(sample_df: DataFrame, max_ranges: int | None = None) -> Column:
    """Return each row's range id, using bounds collected from the keys in ``sample_df``. Nulls sort first."""
    order_cols = sample_df.columns
    sorted_df = sample_df.repartition(1).sortWithinPartitions(*order_cols)
    json_keys = [
        key for (key,) in sorted_df.select(F.to_json(F.struct(*order_cols))).collect()
    ]
    stride = max(
        _SAMPLES_PER_RANGE, -(-len(json_keys) // max_ranges) if max_ranges else 0
    )
    json_bounds = json_keys[stride::stride]
    bounds = F.from_json(
        F.lit(f"[{','.join(json_bounds)}]"), ArrayType(sample_df.schema)
    )

    def binary_search_step(range_id: Column, step: Column) -> Column:
        candidate_id = (range_id + step).cast("int")
        meets_bound = F.try_element_at(bounds, candidate_id) <= F.struct(*order_cols)
        return F.when(meets_bound, candidate_id).otherwise(range_id)

    step_sizes = [
        1 << power for power in reversed(range(len(json_bounds).bit_length()))
    ]
    return F.aggregate(long_array_literal(step_sizes), F.lit(0), binary_search_step)


def exclusive_prefix_sum(
    df: DataFrame, range_col: str, order_cols: Sequence[str], value_col: str
) -> Column:
    """Sum ``value_col`` over all lower ranges and the preceding rows in the current row's range.

    Collects one total per range to the driver.
    """
    totals = dict(df.groupBy(range_col).agg(F.sum(value_col)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    window = (
        Window.partitionBy(range_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        long_array_literal(list(offsets))[F.col(range_col)]
        + F.sum(value_col).over(window)
        - F.col(value_col)
    )
