"""Order quantity prediction from price band, product and customer effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.learning.effects import GroupEffectsModel
from orderlens.operators.rows import keep
from orderlens.sources.scratch import materialize

# Quantities outside this range are returns, errors or bulk orders, and would bias the model.
FEWEST, MOST = 1, 15
_GROUP_KEYS = ("price_band", "product_id", "customer_id")


def is_typical_quantity() -> Column:
    return F.col("quantity").between(FEWEST, MOST)


def fit_quantity_model(orders: DataFrame) -> GroupEffectsModel:
    training_df = _with_price_band(keep(orders, is_typical_quantity()))
    return GroupEffectsModel.fit(
        materialize(training_df.select(*_GROUP_KEYS, F.col("quantity").cast("double"))),
        ["quantity"],
        _GROUP_KEYS,
    )


def predict_quantities(model: GroupEffectsModel, orders: DataFrame) -> DataFrame:
    """Add ``predicted_quantity``, which never depends on the row's own quantity or total."""
    clipped_quantity = F.least(
        F.greatest("expected_quantity", F.lit(FEWEST)), F.lit(MOST)
    )
    return model.predict(_with_price_band(orders)).select(
        *orders.columns, clipped_quantity.alias("predicted_quantity")
    )


def _with_price_band(orders: DataFrame) -> DataFrame:
    """Add a log-scale ``price_band`` (two bands per doubling); null for non-positive prices."""
    return orders.withColumn("price_band", F.floor(F.log2("unit_price") * 2))
