"""Small helpers for filtering, tagging and combining rows."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def keep(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows without predicate pushdown, for expensive columns such as parsed text.

    Spark pushes a ``where`` below the projection and repeats the parsing for every reference to the
    column. Such a predicate cannot skip any files, so blocking the pushdown is faster.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(1))))).drop(
        "_kept"
    )


def tag_rows(
    df: DataFrame, tag_col: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return each row once per matching condition, with that condition's tag in ``tag_col``."""
    tags = [F.when(condition, tag) for tag, condition in conditions.items()]
    tag_array = F.when(F.isnotnull(F.coalesce(*tags)), F.array(*tags))
    return df.select(F.explode(tag_array).alias(tag_col), "*").filter(
        F.isnotnull(tag_col)
    )


def value_for_tag(tag: Column, values_by_tag: Mapping[str, Column | str]) -> Column:
    """Return the value mapped to the row's tag, or null if the tag is not in the mapping."""
    return F.coalesce(
        *[F.when(tag == name, value) for name, value in values_by_tag.items()]
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, treating null as false."""
    return F.coalesce(reduce(operator.or_, conditions), F.lit(False))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    # Spark re-analyses the plan on every union, so a balanced tree is much faster than a chain.
    mid = len(dfs) // 2
    return union_by_name(dfs[:mid]).unionByName(
        union_by_name(dfs[mid:]), allowMissingColumns=True
    )


def with_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal columns that identify the source of the rows."""
    return df.select(*[F.lit(value).alias(name) for name, value in labels.items()], "*")


def create_literal_df(
    spark: SparkSession, columns: Mapping[str, Sequence]
) -> DataFrame:
    """Create a small DataFrame from Python lists, with a size known to the query planner."""
    return spark.createDataFrame(pa.table(dict(columns)))


def collect_distinct_values(df: DataFrame, expr: Column) -> list:
    """Collect the sorted, distinct, non-null values of a low-cardinality expression, like a date."""
    return sorted(
        row[0] for row in df.select(expr).distinct().collect() if row[0] is not None
    )


def build_date_spine(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row for each date from the earliest to the latest in ``date_col``."""
    bounds_df = df.agg(
        F.min(date_col).alias("first_day"), F.max(date_col).alias("last_day")
    )
    offsets = F.explode(
        F.sequence(F.lit(0), F.datediff("last_day", "first_day"))
    ).alias("offset")
    return bounds_df.select("first_day", offsets).select(
        F.date_add("first_day", "offset").alias(date_col)
    )
