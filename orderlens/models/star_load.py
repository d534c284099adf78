"""Bulk-load source entries without surrogate keys into the constrained star schema tables.

An entry is identified by its ``entry_no``. An order entry references its customer and product by
entry number and its day by date; the load replaces these natural keys with generated surrogate keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.models.constraints import (
    DIM_CUSTOMERS,
    DIM_DATE,
    FACT_ORDERS,
    DIM_PRODUCTS,
    STAR_TABLES,
    StarTable,
    column_defaults,
)
from orderlens.models.shop import Shop
from orderlens.operators.checks import find_duplicate_values
from orderlens.operators.joins import LookupTable, join_lookups, join_lookup
from orderlens.operators.merging import conform_to_schema
from orderlens.operators.ordering import add_row_numbers
from orderlens.operators.rows import any_of, union_by_name
from orderlens.session import run_in_parallel
from orderlens.sources.scratch import short_lived_scratch
from orderlens.sources.warehouse import Warehouse

NAMESPACE = "star"
REJECTED_ENTRIES_TABLE = f"{NAMESPACE}.refused_entries"

# Maps each foreign key to the order entry column that holds the corresponding natural key.
_FK_SOURCE_COLUMNS = {
    "customer_id": "customer_entry",
    "product_id": "product_entry",
    "date_id": "order_date",
}


class StarInputs(NamedTuple):
    """The input rows for each star table. ``dates`` may include any date dimension attribute."""

    customers: DataFrame
    products: DataFrame
    dates: DataFrame
    orders: DataFrame

    @classmethod
    def of(cls, shop: Shop) -> StarInputs:
        sources = (
            "customer_entries",
            "product_entries",
            "raw_date_dim",
            "order_entries",
        )
        return cls(*map(shop.source, sources))

    def with_bare_dates(self) -> StarInputs:
        """Return the same inputs without calendar attributes, so that their defaults apply."""
        return self._replace(dates=self.dates.select("calendar_date"))


@short_lived_scratch()
def load_star(warehouse: Warehouse, entries: StarInputs, clock: datetime) -> None:
    """Overwrite the four star tables with the valid entries, and record the rejected ones.

    Surrogate keys are consecutive from 1 in entry order, so the same entries yield the same keys.
    """

    def assign_keys(validated_df: DataFrame, table: StarTable) -> DataFrame:
        return add_row_numbers(
            validated_df,
            _get_natural_key(table),
            table.key,
            only=F.col("broken").isNull(),
        )

    validated = _validate_all(entries, assign_keys)
    outputs = {REJECTED_ENTRIES_TABLE: _explode_violations(validated)}
    for table, df in zip(STAR_TABLES, validated):
        valid_df = _filter_valid(df).drop(
            "entry_no", "broken", *_FK_SOURCE_COLUMNS.values()
        )
        outputs[f"{NAMESPACE}.{table.name}"] = conform_to_schema(
            valid_df, table.columns, column_defaults(clock)
        )
    run_in_parallel(
        warehouse.spark,
        *[partial(warehouse.replace_table, *output) for output in outputs.items()],
    )


def refused_entries(entries: StarInputs) -> DataFrame:
    """Dry-run the load, returning one row per rejected entry and violated constraint."""
    validated = _validate_all(
        entries, lambda df, table: df.withColumn(table.key, F.lit(0))
    )
    return _explode_violations(validated)


def order_details(warehouse: Warehouse) -> DataFrame:
    """Denormalize the published fact, replacing its foreign keys with the dimension attributes."""
    customers, products, dates, orders = (
        warehouse.published(f"{NAMESPACE}.{table.name}").drop("created_at")
        for table in STAR_TABLES
    )
    dimensions = (
        customers,
        products.withColumnRenamed("unit_price", "list_price"),
        dates,
    )
    joined_df = join_lookups(
        orders, *map(LookupTable, dimensions, FACT_ORDERS.foreign_keys)
    )
    columns = [name for df in (orders, *dimensions) for name in df.columns]
    return joined_df.select(
        *[name for name in columns if name not in FACT_ORDERS.foreign_keys]
    )


def _deduplicate_dates(dates: DataFrame) -> DataFrame:
    """Return one row per date. An attribute is null if the date's rows have conflicting values."""
    attributes = [name for name in list(DIM_DATE.columns)[2:] if name in dates.columns]
    agg_exprs = [
        F.when(F.min(name) == F.max(name), F.min(name)).alias(name)
        for name in attributes
    ]
    non_null_df = dates.select("calendar_date", *attributes).filter(
        F.isnotnull("calendar_date")
    )
    return (
        non_null_df.groupBy("calendar_date").agg(*agg_exprs)
        if agg_exprs
        else non_null_df.distinct()
    )


def _validate_all(
    entries: StarInputs, assign_keys: Callable[[DataFrame, StarTable], DataFrame]
) -> StarInputs:
    """Validate the dimensions, then validate the orders against the valid dimension rows."""

    def build_dimension(df: DataFrame, table: StarTable) -> DataFrame:
        return assign_keys(_validate_entries(df, table, {}), table)

    tables = (DIM_CUSTOMERS, DIM_PRODUCTS, DIM_DATE)
    input_dfs = (entries.customers, entries.products, _deduplicate_dates(entries.dates))
    dimensions = run_in_parallel(
        entries.orders.sparkSession,
        *[partial(build_dimension, *pair) for pair in zip(input_dfs, tables)],
    )
    key_mappings = {
        table.key: _filter_valid(df).select(
            F.col(_get_natural_key(table)).alias(_FK_SOURCE_COLUMNS[table.key]),
            table.key,
        )
        for df, table in zip(dimensions, tables)
    }
    return StarInputs(
        *dimensions,
        assign_keys(
            _validate_entries(entries.orders, FACT_ORDERS, key_mappings), FACT_ORDERS
        ),
    )


def _validate_entries(
    entries: DataFrame, table: StarTable, key_mappings: Mapping[str, DataFrame]
) -> DataFrame:
    """Resolve foreign keys and add ``broken``, an entry's constraint violations (null if none)."""
    required_columns = [
        _FK_SOURCE_COLUMNS.get(column, column) for column in table.required
    ]
    violations = {
        ("not_null", column): F.col(column).isNull() for column in required_columns
    }
    violations |= {("check", check.column): check.broken() for check in table.checks}
    passes_row_checks = ~any_of(violations.values())
    df = entries
    for column in table.unique:
        first_entry_col = f"first_with_{column}"
        duplicates_df = find_duplicate_values(
            entries.filter(passes_row_checks),
            column,
            F.min("entry_no").alias(first_entry_col),
        )
        df = join_lookup(df, duplicates_df.select(column, first_entry_col), column)
        violations["unique", column] = passes_row_checks & (
            F.col("entry_no") > F.col(first_entry_col)
        )
    lookup_builders = [
        partial(LookupTable, key_mappings[key], _FK_SOURCE_COLUMNS[key])
        for key in table.foreign_keys
    ]
    df = join_lookups(df, *run_in_parallel(df.sparkSession, *lookup_builders))
    for key in table.foreign_keys:
        source_col = _FK_SOURCE_COLUMNS[key]
        violations["foreign_key", source_col] = (
            F.col(source_col).isNotNull() & F.col(key).isNull()
        )
    violation_structs = [
        F.when(
            is_violated,
            F.struct(
                F.lit(rule).alias("rule_name"), F.lit(column).alias("column_name")
            ),
        )
        for (rule, column), is_violated in violations.items()
    ]
    violation_array = F.when(
        any_of(violations.values()), F.array(*violation_structs)
    ).alias("broken")
    return df.select(*entries.columns, *table.foreign_keys, violation_array)


def _explode_violations(validated: StarInputs) -> DataFrame:
    dfs_by_source = {
        "customer_entries": validated.customers,
        "product_entries": validated.products,
        "order_entries": validated.orders,
    }
    return union_by_name(
        df.select(F.lit(name).alias("source_table"), "entry_no", F.inline("broken"))
        for name, df in dfs_by_source.items()
    ).filter(F.col("rule_name").isNotNull())


def _filter_valid(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("broken").isNull())


def _get_natural_key(table: StarTable) -> str:
    """Return the unique column used to sort a table's entries and to reference them from orders."""
    return "calendar_date" if table is DIM_DATE else "entry_no"
