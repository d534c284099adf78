"""Daily order volume forecasting with a linear trend and multiplicative weekday seasonality.

Spark aggregates the orders to daily counts. The fit on that short series uses medians for
robustness, since the history also contains the outages and duplicate loads it is meant to detect.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.rows import keep, create_literal_df

_DAYS_PER_WEEK = 7
_FIT_ITERATIONS = 3


def forecast_volume(
    orders: DataFrame, first_day: date, last_training_day: date, horizon_days: int
) -> DataFrame:
    """Return ``order_date``, ``actual_orders`` and ``forecast_orders`` for each forecast day."""
    training_days = (last_training_day - first_day).days + 1
    if training_days < 2 * _DAYS_PER_WEEK or horizon_days < 1:
        raise ValueError(
            "a forecast needs two weeks of training days and a day to predict"
        )
    days = [first_day + timedelta(n) for n in range(training_days + horizon_days)]
    order_dates_df = orders.select(F.to_date("created_at").alias("day"))
    in_period_df = keep(order_dates_df, F.col("day").between(days[0], days[-1]))
    counts_by_day = dict(in_period_df.groupBy("day").count().collect())
    volume = np.array([counts_by_day.get(day, 0) for day in days], dtype=np.int64)
    return create_literal_df(
        orders.sparkSession,
        {
            "order_date": days[training_days:],
            "actual_orders": volume[training_days:],
            "forecast_orders": _extrapolate(volume[:training_days], horizon_days),
        },
    )


def _extrapolate(history: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast ``horizon`` days by alternately fitting the trend and the weekday factors."""
    day_index = np.arange(len(history) + horizon)
    train_index = day_index[: len(history)]
    weekday = day_index[: len(history)] % _DAYS_PER_WEEK
    factors = np.ones(_DAYS_PER_WEEK)
    trend = np.zeros(len(day_index))
    for _ in range(_FIT_ITERATIONS):
        is_active = factors[weekday] > 0
        if not is_active.any():
            break
        slope, intercept = _fit_theil_line(
            train_index[is_active], history[is_active] / factors[weekday][is_active]
        )
        trend = np.maximum(intercept + slope * day_index, 1e-6)
        detrended = history / trend[train_index]
        factors = np.array(
            [np.median(detrended[weekday == n]) for n in range(_DAYS_PER_WEEK)]
        )
    return (trend * factors[day_index % _DAYS_PER_WEEK])[len(history) :]


def _fit_theil_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Return Theil's slope and intercept, using the median slope of pairs half a series apart."""
    half = len(x) // 2
    slope = np.median((y[-half:] - y[:half]) / (x[-half:] - x[:half]))
    return slope, np.median(y - slope * x)
