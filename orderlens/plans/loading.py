"""Bulk load jobs for the raw zone, constrained star schema, new customers and order exports."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlens.models import star_load
from orderlens.models.constraints import column_defaults
from orderlens.models.customers import KEYED_CUSTOMER_COLUMNS, append_customers
from orderlens.models.order_files import LINE_KEY, rejected_lines, require_valid_keys
from orderlens.models.publishing import load_raw_delivery
from orderlens.models.shop import Shop
from orderlens.operators.checks import profile_tables
from orderlens.operators.merging import conform_to_schema
from orderlens.plans.defaults import REFERENCE_TIME
from orderlens.session import run_in_parallel
from orderlens.sources.deliveries import FILE_FORMATS, write_delivery
from orderlens.sources.schemas import RAW_ZONE_TABLES, SOURCE_SCHEMAS, to_ddl
from orderlens.sources.scratch import short_lived_scratch, create_temporary_folder
from orderlens.sources.warehouse import Warehouse


def raw_zone_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the raw tables in every file format, load each export and profile the results.

    Matching profiles show that no format loses rows, whitespace, precision or empty strings.
    """
    shop = Shop(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    with short_lived_scratch():
        export_dirs = {
            file_format: create_temporary_folder(spark, "outbox")
            for file_format in FILE_FORMATS
        }
        export_tasks = [
            partial(
                write_delivery, shop.source(name), f"{export_dir}/{name}", file_format
            )
            for file_format, export_dir in export_dirs.items()
            for name in RAW_ZONE_TABLES
        ]
        run_in_parallel(spark, *export_tasks)
        loaded_tables = {
            (file_format, name): df
            for file_format, export_dir in export_dirs.items()
            for name, df in load_raw_delivery(
                warehouse, export_dir, file_format
            ).items()
        }
    return profile_tables(loaded_tables, labels=["file_format", "table_name"])


def star_seed_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime = REFERENCE_TIME,
) -> DataFrame:
    """Load the source entries into the constrained star schema and return the fact table."""
    warehouse = Warehouse(spark, out_dir)
    inputs = star_load.StarInputs.of(Shop(spark, data_dir))
    star_load.load_star(warehouse, inputs.with_bare_dates(), clock)
    return warehouse.published(f"{star_load.NAMESPACE}.fact_orders")


def star_order_details(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime = REFERENCE_TIME,
) -> DataFrame:
    """Load the star schema with all date attributes; publish orders joined to their dimensions."""
    warehouse = Warehouse(spark, out_dir)
    star_load.load_star(
        warehouse, star_load.StarInputs.of(Shop(spark, data_dir)), clock
    )
    details = star_load.order_details(warehouse)
    return warehouse.replace_table(f"{star_load.NAMESPACE}.order_details", details)


def star_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries the star schema would reject, with one row per constraint violation."""
    return star_load.refused_entries(star_load.StarInputs.of(Shop(spark, data_dir)))


def customer_append_new_keys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    clock: datetime = REFERENCE_TIME,
) -> DataFrame:
    """Append customer entries with new emails to the staged customers; return the inserted rows."""
    shop = Shop(spark, data_dir)
    table = Warehouse(spark, out_dir).table(
        "analytics.keyed_customers", to_ddl(KEYED_CUSTOMER_COLUMNS)
    )
    table.append(
        conform_to_schema(shop.model("dim_customers"), KEYED_CUSTOMER_COLUMNS, {}),
        "initial",
    )
    return append_customers(table, shop.source("customer_entries"), clock)


def append_order_feeds(
    spark: SparkSession,
    feeds: Mapping[str, DataFrame],
    out_dir: str | None = None,
    clock: datetime = REFERENCE_TIME,
) -> DataFrame:
    """Idempotently append named feeds of order entries to a single table and return it.

    Feeds may reorder or omit columns. If any feed has an unknown column, nothing is appended.
    """
    schema = {**SOURCE_SCHEMAS["order_entries"], "created_at": "timestamp_ntz"}
    conformed_feeds = {
        name: conform_to_schema(feed, schema, column_defaults(clock))
        for name, feed in feeds.items()
    }
    table = Warehouse(spark, out_dir).table("intake.order_entries", to_ddl(schema))
    for name, df in conformed_feeds.items():
        table.append(df, name)
    return table.read()


def order_file_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the order export lines that fail validation, each with its rejection reason.

    With ``strict``, any invalid key fails the job before anything is published.
    """
    lines = Shop(spark, data_dir).source("order_export_lines")
    if strict:
        require_valid_keys(lines)
    rejects = rejected_lines(lines).dropDuplicates(list(LINE_KEY))
    return Warehouse(spark, out_dir).replace_table("quality.rejected_lines", rejects)
