"""Test that approximate jobs stay within their error bounds relative to exact results."""

import math
from datetime import timedelta

import numpy as np
import pyarrow.compute as pc
import pytest

from orderlens.plans.customers import approx_active_customers
from orderlens.plans.monitoring import approx_column_cardinality
from orderlens.plans.outliers import approx_iqr_bounds, approx_product_medians
from tests.support import expected

pytestmark = pytest.mark.parametrize(
    "data_dir", ["large", "messy", "empty"], indirect=True
)


def load_expected_fact_orders(data_dir, *columns):
    return expected("fact_orders", data_dir).select(columns).drop_null().to_pandas()


def assert_near_rank(estimate, values, quantile, relative_error):
    sorted_values, size = np.sort(values), len(values)
    min_rank = max(math.floor((quantile - relative_error) * size), 1)
    max_rank = min(math.ceil((quantile + relative_error) * size + 1), size)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_quartiles_are_within_tolerance_and_outlier_counts_are_exact(
    spark, data_dir
):
    rows = approx_iqr_bounds(spark, data_dir).collect()
    assert sorted(row.column_name for row in rows) == [
        "quantity",
        "total_amount",
        "unit_price",
    ]
    for column, value_count, q1, q3, outlier_count in rows:
        values = load_expected_fact_orders(data_dir, column)[column].astype(float)
        assert value_count == len(values)
        if values.empty:
            assert (q1, q3, outlier_count) == (None, None, 0)
            continue
        assert_near_rank(q1, values, 0.25, 0.001)
        assert_near_rank(q3, values, 0.75, 0.001)
        assert (
            outlier_count
            == (~values.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))).sum()
        )


def test_approx_medians_are_within_one_percent_rank_error(spark, data_dir):
    amounts_by_product = load_expected_fact_orders(
        data_dir, "product_id", "total_amount"
    ).groupby("product_id")["total_amount"]
    rows = approx_product_medians(spark, data_dir).collect()
    assert {
        row.product_id: row.amount_count for row in rows
    } == amounts_by_product.size().to_dict()
    for row in rows:
        assert_near_rank(
            row.median_amt,
            amounts_by_product.get_group(row.product_id).astype(float),
            0.5,
            0.01,
        )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    rows = approx_column_cardinality(spark, data_dir).collect()
    models = {model: expected(model, data_dir) for model in {row.model for row in rows}}
    assert len(rows) == 30
    for model, column, value_count, estimate in rows:
        values = models[model][column].drop_null()
        assert estimate <= value_count == len(values)
        assert estimate == pytest.approx(
            pc.count_distinct(values).as_py(), rel=0.05, abs=2
        )


def test_approx_active_customers_are_within_five_percent(spark, data_dir):
    orders = load_expected_fact_orders(data_dir, "customer_id", "created_at")
    order_dates = orders["created_at"].to_numpy().astype("datetime64[D]")
    rows = approx_active_customers(spark, data_dir).collect()
    assert sorted(row.order_date for row in rows) == np.unique(order_dates).tolist()
    for day, order_count, daily_estimate, trailing_estimate in rows:
        daily_customer_ids = orders["customer_id"][order_dates == np.datetime64(day)]
        window_start = np.datetime64(day - timedelta(29))
        window_end = np.datetime64(day)
        trailing_customer_ids = orders["customer_id"][
            (order_dates >= window_start) & (order_dates <= window_end)
        ]
        assert order_count == len(daily_customer_ids)
        assert daily_estimate == pytest.approx(
            daily_customer_ids.nunique(), rel=0.05, abs=3
        )
        assert trailing_estimate == pytest.approx(
            trailing_customer_ids.nunique(), rel=0.05, abs=3
        )
