"""Jobs that build the eight models individually or publish them all together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.models.publishing import (
    DAILY_SALES_TABLE,
    register_raw_tables,
    publish_models,
)
from orderlens.models.shop import Shop
from orderlens.models.views import VIEWS
from orderlens.operators.joins import get_distinct_keys
from orderlens.operators.rows import with_labels, union_by_name
from orderlens.sources.warehouse import Warehouse


def stg_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw orders: parse numbers and timestamps (null if invalid) and default the status."""
    return Shop(spark, data_dir).model("stg_orders")


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw customers: normalize names and emails, nullify blank locations, parse sign-up time."""
    return Shop(spark, data_dir).model("stg_customers")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw products: capitalize text columns and parse the price and timestamp."""
    return Shop(spark, data_dir).model("stg_products")


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension, which includes every staged customer row."""
    return Shop(spark, data_dir).model("dim_customers")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension: every staged product row, with null prices set to zero."""
    return Shop(spark, data_dir).model("dim_products")


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension: typed or all-string input, strictly cast without corrections."""
    return Shop(spark, data_dir).model("dim_date")


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders fact table: every staged order row, without imputation."""
    return Shop(spark, data_dir).orders()


def fct_daily_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fully refresh the mart of daily quantity, sales and order counts."""
    mart = Shop(spark, data_dir).model("fct_daily_sales")
    return Warehouse(spark, out_dir).replace_table(DAILY_SALES_TABLE, mart)


def build_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish all models to the catalog and return statistics for each published table or view."""
    warehouse = Warehouse(spark, out_dir)
    register_raw_tables(warehouse, Shop(spark, data_dir))
    publish_models(warehouse)
    model_names = [*(view.full_name for view in VIEWS.values()), DAILY_SALES_TABLE]
    stat_columns = ("row_count", "distinct_keys", "null_cells")
    return (
        union_by_name(_compute_model_stats(warehouse, name) for name in model_names)
        .groupBy("model", "namespace_name", "stored_as")
        .agg(*[F.max(name).alias(name) for name in stat_columns])
    )


def _compute_model_stats(warehouse: Warehouse, name: str) -> DataFrame:
    """Return statistics as two partial rows, so the distinct count shuffles only the key column."""
    df = warehouse.published(name)
    catalog_entry = warehouse.spark.catalog.getTable(warehouse.catalog_name(name))
    null_count_expr = " + ".join(f"count_if({column} IS NULL)" for column in df.columns)
    row_stats = df.selectExpr(
        "count(*) AS row_count", f"{null_count_expr} AS null_cells"
    )
    key_stats = get_distinct_keys(df, df.columns[0]).selectExpr(
        "count(*) AS distinct_keys"
    )
    stored_as = "view" if catalog_entry.tableType == "VIEW" else "table"
    namespace, model = name.split(".")
    stats = union_by_name([row_stats, key_stats])
    return with_labels(
        stats, model=model, namespace_name=namespace, stored_as=stored_as
    )
