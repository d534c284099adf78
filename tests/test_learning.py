"""Test that ML jobs beat naive baselines on held-out data, avoid leakage and handle edge cases."""

from datetime import datetime
from random import Random

import numpy as np
import pytest

from orderlens.learning.categories import predict_categories
from orderlens.plans import learned
from orderlens.plans.models_sql import FACT, LANDED_ORDERS, SALES
from tests.shops import LOADED_AT, make_messy_tables
from tests.support import assert_same_rows, make_df, query, write_source_tables

parametrize_all_datasets = pytest.mark.parametrize(
    "data_dir", ["sample", "messy", "tidy", "empty"], indirect=True
)
parametrize_sample_datasets = pytest.mark.parametrize(
    "data_dir", ["sample", "large"], indirect=True
)


def query_scalar(sql, data_dir):
    return query(sql, data_dir)[0][0].as_py()


@parametrize_sample_datasets
def test_quantity_imputation_beats_mean_baseline_on_held_out_orders(spark, data_dir):
    test_df = learned.learned_quantity_imputation(spark, data_dir).where(
        "row_role = 'test'"
    )
    actual, predicted = np.array(
        test_df.select("quantity", "predicted_quantity").collect(), float
    ).T
    train_filter = "quantity BETWEEN 1 AND 15 AND loaded_at < '2024-06-01'"
    train_mean = query_scalar(
        f"SELECT avg(quantity) FROM {LANDED_ORDERS} WHERE {train_filter}", data_dir
    )
    assert np.linalg.norm(actual - predicted) <= 0.95 * np.linalg.norm(
        actual - train_mean
    )


@parametrize_all_datasets
def test_every_missing_or_held_out_quantity_gets_prediction_in_range(spark, data_dir):
    predictions_df = learned.learned_quantity_imputation(spark, data_dir)
    expected_sql = f"""
        SELECT order_id, change_no, if(quantity IS NULL, 'impute', 'test') AS row_role, quantity
        FROM {LANDED_ORDERS}
        WHERE quantity IS NULL OR quantity BETWEEN 1 AND 15 AND loaded_at >= '2024-06-01'"""
    in_range_df = predictions_df.where("predicted_quantity BETWEEN 1 AND 15").drop(
        "predicted_quantity"
    )
    assert_same_rows(in_range_df, query(expected_sql, data_dir))


@parametrize_sample_datasets
def test_category_imputation_beats_majority_class_baseline(spark, data_dir):
    predictions = learned.learned_category_imputation(spark, data_dir).toPandas()
    labelled = predictions.dropna(subset="known_category")
    accuracy = (labelled["known_category"] == labelled["predicted_category"]).mean()
    assert (
        accuracy >= labelled["known_category"].value_counts(normalize=True).max() + 0.1
    )
    assert accuracy >= 0.75 or len(labelled) < 1000


@parametrize_all_datasets
def test_every_product_is_assigned_a_known_category(spark, data_dir):
    rows = learned.learned_category_imputation(spark, data_dir).collect()
    assert len(rows) == query_scalar(
        "SELECT count(DISTINCT product_id) FROM raw_products", data_dir
    )
    known_categories = {row.known_category for row in rows} - {None}
    assert {row.predicted_category for row in rows} <= known_categories


def test_product_label_does_not_leak_into_its_own_prediction(spark):
    training_rows = [(n, "red mug", "Kiln", "Kitchen") for n in range(1, 4)]
    training_rows += [(n, "red lamp", None, "Home") for n in range(4, 8)]
    schema = "product_id int, product_name string, brand string, known_category string"
    for label in ("Home", "Garden", None):
        products_df = make_df(
            spark, schema, [(0, "speckled mug", "Solo", label), *training_rows]
        )
        (row,) = predict_categories(products_df).where("product_id = 0").collect()
        assert row.predicted_category == "Kitchen"


@parametrize_sample_datasets
def test_forecast_beats_mean_baseline(spark, data_dir):
    forecast_df = learned.daily_orders_forecast(spark, data_dir)
    volume_sql = f"""
        SELECT created_at::DATE AS order_date, count(*) AS actual_orders FROM {FACT}
        GROUP BY order_date HAVING order_date BETWEEN"""
    held_out = query(f"{volume_sql} '2024-06-03' AND '2024-06-30'", data_dir)
    assert_same_rows(forecast_df.drop("forecast_orders"), held_out)
    train_mean = (
        np.sum(
            query(f"{volume_sql} '2024-01-01' AND '2024-06-02'", data_dir)[1].to_numpy()
        )
        / 154
    )
    actual, forecast = np.array(forecast_df.drop("order_date").collect()).T
    assert np.abs(actual - forecast).mean() <= 0.75 * np.abs(actual - train_mean).mean()


def test_forecast_does_not_train_on_holdout_period(
    spark, messy_dir, empty_dir, tmp_path
):
    spike_orders = [
        {"created_at": "2024-06-03", "change_no": -1, "loaded_at": datetime(2024, 1, 1)}
    ] * 500
    spike_dir = write_source_tables(
        tmp_path, raw_orders=make_messy_tables()["raw_orders"] + spike_orders
    )
    baseline_df, spike_df, empty_input_df = (
        learned.daily_orders_forecast(spark, data_dir).drop("actual_orders")
        for data_dir in (messy_dir, spike_dir, empty_dir)
    )
    assert_same_rows(spike_df, baseline_df)
    assert [row.forecast_orders for row in empty_input_df.collect()] == [0] * 28


@parametrize_sample_datasets
def test_segment_clusters_are_compact_and_converged(spark, data_dir):
    rows = np.array(
        learned.customer_segments(spark, data_dir).drop("customer_id").collect(), float
    )
    log_features = np.log1p(rows[:, :3].clip(0))
    labels = rows[:, 3].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(5)])
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * (points**2).sum()


@parametrize_all_datasets
def test_every_customer_with_orders_gets_rfm_features_and_segment(spark, data_dir):
    rfm_sql = f"""
        SELECT customer_id, DATE '2024-07-01' - max(created_at)::DATE AS recency_days,
               count(*) AS order_count, sum({SALES}) AS total_sales
        FROM {FACT} WHERE customer_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL"""
    segments_df = learned.customer_segments(spark, data_dir).where(
        "segment BETWEEN 0 AND 4"
    )
    assert_same_rows(segments_df.drop("segment"), query(rfm_sql, data_dir))


@parametrize_all_datasets
def test_every_order_gets_finite_anomaly_score(spark, data_dir):
    scores = (
        learned.learned_order_anomalies(spark, data_dir)
        .toArrow()["anomaly_score"]
        .to_numpy()
    )
    assert len(scores) == query_scalar("SELECT count(*) FROM raw_orders", data_dir)
    assert np.isfinite(scores).all()


def test_detects_multivariate_anomalies_that_pass_single_column_checks(spark, tmp_path):
    rng, prices = Random(0), {1: 3, 2: 30, 3: 90}

    def make_order(order_id, customer_id, product_id, quantity, price):
        values = map(str, (quantity, price, quantity * price))
        return (
            order_id,
            customer_id,
            product_id,
            1,
            *values,
            None,
            None,
            order_id,
            LOADED_AT,
        )

    # Customer 0 is a wholesaler; all other customers order one or two units.
    orders = [
        make_order(
            n,
            n % 20,
            product_id,
            rng.randint(1, 2) if n % 20 else 12,
            prices[product_id],
        )
        for n, product_id in enumerate(rng.choices(list(prices), k=3000))
    ]
    injected_anomalies = [
        make_order(-1, 5, 1, 1, prices[3]),
        make_order(-2, 6, 2, 12, prices[2]),
    ]
    orphans = [
        make_order(-3, 999, 2, 1, prices[2]),
        make_order(-4, None, 1, 2, prices[1]),
    ]
    orphans.append(make_order(-5, 3, 77, 1, 500))
    data_dir = write_source_tables(
        tmp_path,
        raw_orders=orders + injected_anomalies + orphans,
        raw_customers=[{"customer_id": n} for n in range(20)],
        raw_products=[
            {"product_id": n, "unit_price": str(price)} for n, price in prices.items()
        ],
    )
    anomalies_df = learned.learned_order_anomalies(spark, data_dir).where("is_anomaly")
    signals = {row.order_id: row.main_signal for row in anomalies_df.collect()}
    assert signals.keys() == {-1, -2}
    assert signals[-1].endswith("price") and signals[-2] == "unusual_quantity"
