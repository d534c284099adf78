"""Publish the raw zone and the models to the catalog so they can be queried with SQL."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from orderlens.models.daily_sales import daily_sales
from orderlens.models.shop import Shop
from orderlens.models.views import DIM_DATE, FACT_ORDERS, VIEWS
from orderlens.session import create_bulk_load_session, run_in_parallel
from orderlens.sources.deliveries import read_delivery
from orderlens.sources.schemas import RAW_ZONE_TABLES, SOURCE_SCHEMAS
from orderlens.sources.warehouse import Warehouse

RAW_NAMESPACE = "raw"
DAILY_SALES_TABLE = "analytics.fct_daily_sales"


def load_raw_tables(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Copy tables into the raw zone unchanged, overwriting their existing contents."""
    load_tasks = [
        partial(warehouse.replace_table, f"{RAW_NAMESPACE}.{name}", df)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_in_parallel(warehouse.spark, *load_tasks)))


def load_raw_delivery(
    warehouse: Warehouse, input_dir: str, file_format: str
) -> dict[str, DataFrame]:
    """Load the raw zone from ``input_dir/<table>``; nothing loads if any table has a schema mismatch."""
    spark = create_bulk_load_session(warehouse.spark)
    read_tasks = [
        partial(
            read_delivery,
            spark,
            f"{input_dir}/{name}",
            SOURCE_SCHEMAS[name],
            file_format,
        )
        for name in RAW_ZONE_TABLES
    ]
    return load_raw_tables(
        warehouse, dict(zip(RAW_ZONE_TABLES, run_in_parallel(spark, *read_tasks)))
    )


def register_raw_tables(warehouse: Warehouse, shop: Shop) -> None:
    """Register the source files as raw zone tables without copying them."""
    for name in RAW_ZONE_TABLES:
        warehouse.publish(
            f"{RAW_NAMESPACE}.{name}", shop.as_stored(name).schema, shop.path(name)
        )


def publish_models(warehouse: Warehouse) -> None:
    """Publish the views over the raw zone in dependency order, then refresh the daily mart.

    The first failure aborts the build and leaves the previous mart in place.
    """
    for view in VIEWS.values():
        upstream = VIEWS.get(view.reads)
        relation = upstream.full_name if upstream else f"{RAW_NAMESPACE}.{view.reads}"
        query = view.query(warehouse.spark, warehouse.catalog_name(relation))
        warehouse.replace_view(view.full_name, query)
    orders_df, calendar_df = (
        warehouse.published(view.full_name) for view in (FACT_ORDERS, DIM_DATE)
    )
    warehouse.replace_table(DAILY_SALES_TABLE, daily_sales(orders_df, calendar_df))


def read_model(warehouse: Warehouse, model: str) -> DataFrame:
    """Read a published model from the catalog."""
    return warehouse.published(
        VIEWS[model].full_name if model in VIEWS else DAILY_SALES_TABLE
    )
