"""Jobs that train and apply machine learning models."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.cleaning import blank_to_null
from orderlens.functions.times import timestamp_ntz_literal
from orderlens.learning.anomalies import score_orders
from orderlens.learning.categories import predict_categories
from orderlens.learning.quantities import (
    fit_quantity_model,
    is_typical_quantity,
    predict_quantities,
)
from orderlens.learning.segments import assign_segments, compute_rfm_features
from orderlens.learning.volume import forecast_volume
from orderlens.models.shop import Shop
from orderlens.operators.rows import tag_rows
from orderlens.plans.defaults import REFERENCE_TIME, FIRST_TRADING_DAY


def learned_quantity_imputation(
    spark: SparkSession, data_dir: str, train_until: datetime = datetime(2024, 6, 1)
) -> DataFrame:
    """Predict quantities for rows where they are missing ('impute') and for a holdout set ('test')."""
    orders = Shop(spark, data_dir).orders("change_no", "loaded_at")
    is_training = F.col("loaded_at") < timestamp_ntz_literal(train_until)
    role_conditions = {
        "impute": F.col("quantity").isNull(),
        "test": is_typical_quantity() & ~is_training,
    }
    model = fit_quantity_model(orders.filter(is_training))
    return predict_quantities(
        model, tag_rows(orders, "row_role", role_conditions)
    ).select("order_id", "change_no", "row_role", "quantity", "predicted_quantity")


def learned_category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's known category and one predicted from other products' names and brands."""
    products = Shop(spark, data_dir).current(
        "dim_products", "product_name", "brand", "category"
    )
    known_category = F.expr(blank_to_null("category"))
    return predict_categories(products.withColumn("known_category", known_category))


def daily_orders_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_TRADING_DAY,
    last_training_day: date = date(2024, 6, 2),
    horizon_days: int = 28,
) -> DataFrame:
    """Return the forecast and actual order counts for each day of the forecast horizon."""
    orders = Shop(spark, data_dir).orders()
    return forecast_volume(orders, first_day, last_training_day, horizon_days)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = REFERENCE_TIME,
    segments: int = 5,
) -> DataFrame:
    """Cluster customers by recency, frequency and monetary value (RFM)."""
    return assign_segments(
        compute_rfm_features(Shop(spark, data_dir).orders(), clock.date()), segments
    )


def learned_order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order for anomalous quantity, price and total, given its product and customer."""
    shop = Shop(spark, data_dir)
    orders = shop.orders("change_no").drop("date_id", "order_status", "created_at")
    list_prices = shop.current("stg_products", "unit_price").toDF(
        "product_id", "list_price"
    )
    return score_orders(orders, list_prices)
