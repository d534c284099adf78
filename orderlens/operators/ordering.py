"""Global row numbering and ranking without a single-partition sort.

Rows are range-partitioned and materialized, so that a retried task can't renumber them. A row's
global position is its index within its partition plus the sizes of all preceding partitions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.joins import join_lookup
from orderlens.sources.scratch import materialize

# The low bits of monotonically_increasing_id, which hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def add_row_numbers(
    df: DataFrame,
    order_col: str,
    output_col: str,
    first: int = 1,
    only: Column | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at ``first``, sorted by the unique column ``order_col``.

    Rows for which ``only`` is false are kept with a null row number.
    """
    only = F.lit(True) if only is None else only
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    partitioned_df = materialize(
        df.repartitionByRange(order_col)
        .sortWithinPartitions(only.desc(), order_col)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_place": F.when(only, row_index)}
        )
    )
    row_number = (
        _compute_partition_offset(partitioned_df, F.count("_place"))
        + F.col("_place")
        + first
    )
    return partitioned_df.select(*df.columns, row_number.alias(output_col))


def rank_descending(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add a descending rank with gaps. Ties are aggregated to one row first to avoid skew."""
    counts_df = (
        df.groupBy(value_col)
        .agg(F.count(value_col).alias("_ties"))
        .repartitionByRange(F.desc(value_col))
    )
    partitioned_df = materialize(counts_df.withColumn("_slice", F.spark_partition_id()))
    running_count = F.sum("_ties").over(
        Window.partitionBy("_slice").orderBy(F.desc(value_col))
    )
    preceding_count = (
        _compute_partition_offset(partitioned_df, F.sum("_ties"))
        + running_count
        - F.col("_ties")
    )
    ranks_df = partitioned_df.select(value_col, (preceding_count + 1).alias(output_col))
    return join_lookup(df, ranks_df, value_col).select(*df.columns, output_col)


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: list[Column], n: int, output_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark applies the limit in each map task before the shuffle, so hot groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def _compute_partition_offset(partitioned_df: DataFrame, size_expr: Column) -> Column:
    """Return each row's partition offset. Collects one value per partition to the driver."""
    sizes = dict(partitioned_df.groupBy("_slice").agg(size_expr).collect())
    offsets = np.cumsum(
        [0] + [sizes.get(index, 0) for index in range(max(sizes, default=0))]
    )
    return F.lit(offsets.astype(np.int64))[F.col("_slice")]
