"""Reusable data quality checks and column profiling for any table."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.rows import union_by_name, tag_rows

# 2**14 registers give a standard error of 0.8 percent.
SKETCH_BITS = 14
_SKETCH_MERGE_BUCKETS = 256
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
_COLUMN_METADATA_SCHEMA = (
    "array<struct<key array<string>, name string, is_text boolean>>"
)


def find_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Return each full row once per null value in ``columns``, tagged with ``column_name``."""
    return tag_rows(df, "column_name", {name: F.isnull(name) for name in columns})


def find_negative_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Return each full row once per negative value, tagged with ``column_name``. Nulls pass."""
    return tag_rows(df, "column_name", {name: F.col(name) < 0 for name in columns})


def find_duplicate_values(df: DataFrame, column: str, *measures: Column) -> DataFrame:
    """Return the duplicated non-null values with their ``row_count`` and any ``measures``."""
    counts_df = df.groupBy(column).agg(F.count(column).alias("row_count"), *measures)
    return counts_df.filter("row_count > 1")


def aggregate_rows(df: DataFrame, select_lists: Sequence[str]) -> DataFrame:
    """Compute one row of aggregates per SQL select list, in a single scan."""
    structs = ", ".join(f"struct({select_list})" for select_list in select_lists)
    return df.selectExpr(f"array({structs}) AS entries").select(F.inline("entries"))


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **measures: str
) -> DataFrame:
    """Return one row per ``column_name`` with its ``measures``, computed in a single scan.

    Each measure is a SQL aggregate in which ``{name}`` is a placeholder for the column name.
    """
    fields = "".join(f", {agg_expr} AS {alias}" for alias, agg_expr in measures.items())
    select_lists = [
        f"'{name}' AS column_name{fields.format(name=name)}" for name in columns
    ]
    return aggregate_rows(df, select_lists)


def null_rate(df: DataFrame, *columns: str) -> DataFrame:
    """Compute the null rate of ``columns`` (default: all). The rate is null for an empty table."""
    counts_df = aggregate_per_column(
        df,
        columns or df.columns,
        row_count="count(*)",
        null_count="count(*) - count(`{name}`)",
    )
    return counts_df.withColumn("null_rate", F.try_divide("null_count", "row_count"))


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Compute each column's exact ``value_count`` and its ``distinct_estimate`` in a single scan.

    The per-task HyperLogLog sketches are merged in two stages, so that no task receives them all.
    """
    columns = df.columns
    hashed_df = df.selectExpr(
        *[f"if(`{c}` IS NULL, NULL, xxhash64(`{c}`)) AS `{c}`" for c in columns]
    )
    partial_df = hashed_df.groupBy(F.spark_partition_id() % _SKETCH_MERGE_BUCKETS).agg(
        *[F.expr(f"count(`{c}`) AS `{c}_count`") for c in columns],
        *[
            F.expr(f"hll_sketch_agg(`{c}`, {SKETCH_BITS}) AS `{c}_sketch`")
            for c in columns
        ],
    )
    merged_df = aggregate_per_column(
        partial_df,
        columns,
        value_count="coalesce(sum(`{name}_count`), 0)",
        distinct_estimate="hll_sketch_estimate(hll_union_agg(`{name}_sketch`))",
    )
    return merged_df.withColumn(
        "distinct_estimate", F.least("distinct_estimate", "value_count")
    )


def profile_tables(
    tables: Mapping[tuple[str, ...], DataFrame], labels: Sequence[str]
) -> DataFrame:
    """Compute row, null and distinct counts for every column, and character counts for strings.

    Each key in ``tables`` holds that table's values for the output columns named in ``labels``. All
    tables share two shuffles, in which a column is identified by its global position. Up to 64
    adjacent integers are packed into one row's bitmask, which greatly reduces the shuffle for IDs.
    """
    cell_dfs, column_metadata = [], []
    for key, df in tables.items():
        cell_exprs = [
            _encode_cell_sql(i, *column)
            for i, column in enumerate(df.dtypes, len(column_metadata))
        ]
        cell_dfs.append(df.selectExpr(f"inline(array({', '.join(cell_exprs)}))"))
        column_metadata += [
            {"key": key, "name": name, "is_text": dtype == "string"}
            for name, dtype in df.dtypes
        ]
    # Add a placeholder row per column so that empty tables still report zero counts.
    positions_df = cell_dfs[0].sparkSession.range(0, len(column_metadata), 1, 1)
    placeholders_df = positions_df.selectExpr("int(id)", "NULL", "0L", "0L")
    agg_exprs = F.count("*").alias("count"), F.bit_or("bit").alias("bits")
    counts_df = (
        union_by_name(cell_dfs)
        .groupBy("position", "value")
        .agg(*agg_exprs)
        .union(placeholders_df)
    )
    stats_df = counts_df.groupBy("position").agg(
        F.expr("sum(count) AS row_count"),
        F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
        F.expr("sum(if(value IS NULL, 0, bit_count(bits))) AS distinct_count"),
        F.expr("coalesce(sum(length(value) * count), 0) AS chars"),
    )
    metadata_array = F.from_json(
        F.lit(json.dumps(column_metadata)), _COLUMN_METADATA_SCHEMA
    )
    return stats_df.withColumn("about", metadata_array[F.col("position")]).selectExpr(
        *(f"about.key[{i}] AS `{label}`" for i, label in enumerate(labels)),
        "about.name AS column_name",
        "row_count",
        "null_count",
        "distinct_count",
        "if(about.is_text, chars, NULL) AS char_count",
    )


def _encode_cell_sql(position: int, name: str, dtype: str) -> str:
    """Build SQL that encodes a cell as a ``value`` and ``bit`` pair, unique per distinct value."""
    value, bit = f"`{name}`", "1L"
    if dtype in _INTEGER_TYPES:
        value, bit = (
            f"shiftright(bigint({value}), 6)",
            f"shiftleft(1L, int({value} & 63))",
        )
    return f"struct({position} AS position, CAST({value} AS STRING) AS value, {bit} AS bit)"
