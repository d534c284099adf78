"""Check sums, quantiles, IQR fences and z-scores against NumPy and plain Python references."""

import itertools
import statistics
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from orderlens.operators.outliers import (
    IqrFences,
    find_iqr_outliers,
    find_zscore_outliers,
)
from orderlens.operators.quantiles import (
    compute_group_quantiles,
    compute_quantiles,
    value_counts,
)
from orderlens.operators.totals import sum_by_key
from orderlens.operators.trimming import trim_until_stable
from tests.support import assert_same_rows, make_df, collect_sorted_rows

random = np.random.default_rng(0)
DISTRIBUTIONS = {
    "single": [4.0],
    "discrete": random.integers(-2, 9, 1001),
    "heavy_tails": random.standard_cauchy(3000) ** 3,
    "narrow": 1 + random.integers(0, 500, 2000) * 2.0**-52,
    "one_third_equal": [*random.normal(5, 1, 2000), *[4.5] * 1000],
    "far_apart": [-1e300, 1e300],
    "extreme": [-1e300, -5e-324, -0.0, 0.0, 5e-324, 1e-310, 1e300],
}
QUANTILES = {"low": 0.0, "q1": 0.25, "median": 0.5, "p95": 0.95, "high": 1.0}


def make_grouped_df(spark, groups):
    rows = [
        (name, v if v is None else float(v))
        for name, values in groups.items()
        for v in values
    ]
    return make_df(spark, "name string, x double", rows)


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_column_quantiles_are_exact(spark, shape):
    df = make_grouped_df(
        spark, {shape: [*DISTRIBUTIONS[shape], None, np.nan, np.inf, -np.inf]}
    )
    expected = np.quantile(DISTRIBUTIONS[shape], list(QUANTILES.values()))
    np.testing.assert_allclose(
        compute_quantiles(df, "x", list(QUANTILES.values())), expected, rtol=1e-15
    )


@pytest.mark.parametrize(
    "max_values", [10_000, 20], ids=["narrow_groups", "wide_groups"]
)
def test_group_quantiles_are_exact(spark, max_values):
    counts_df = value_counts(
        make_grouped_df(spark, {**DISTRIBUTIONS, None: [1], "void": [None]}),
        "name",
        F.col("x"),
    )
    actual = collect_sorted_rows(
        compute_group_quantiles(counts_df, "name", QUANTILES, max_values)
    )
    assert [row[0] for row in actual] == sorted(DISTRIBUTIONS)
    for name, *values in actual:
        expected = np.quantile(DISTRIBUTIONS[name], list(QUANTILES.values()))
        np.testing.assert_allclose(values, expected, rtol=1e-15)


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    df = make_grouped_df(
        spark, {"a": [-1.5, -1, *[2] * 5, *[4] * 5, 7, 7.5, None, np.inf]}
    )
    assert collect_sorted_rows(find_iqr_outliers(df, "x")) == [
        ("a", -1.5, 2, 4),
        ("a", 7.5, 2, 4),
    ]


def test_clamp_is_idempotent(spark):
    fences = IqrFences(2.0, 4.0)
    clamped_df = make_grouped_df(spark, {"a": [-9, 3, 99, None]}).select(
        fences.clamp("x").alias("x")
    )
    assert_same_rows(clamped_df, [(-1.0,), (3.0,), (7.0,), (None,)])
    assert_same_rows(clamped_df.select(fences.clamp("x").alias("x")), clamped_df)


def test_small_constant_and_null_key_groups_have_no_zscore_outliers(spark):
    skewed = [1] * 10 + [1000]
    groups = {"ten": skewed[1:], "eleven": skewed, "flat": [0.1] * 999, None: skewed}
    outliers_df = find_zscore_outliers(
        make_grouped_df(spark, groups).repartition(7), "name", "x"
    )
    assert_same_rows(
        outliers_df.select("name", "x", "zscore"), [("eleven", 1000.0, 10 / 11**0.5)]
    )


def trim_outliers(name, values):
    for pass_no in itertools.count(1):
        mean, std = statistics.fmean(values), len(values) > 1 and statistics.stdev(
            values
        )
        outliers = [value for value in values if std and abs(value - mean) / std >= 3]
        if not outliers:
            return
        yield from ((name, value, pass_no, (value - mean) / std) for value in outliers)
        values = [value for value in values if abs(value - mean) / std < 3]


@pytest.mark.parametrize("max_values", [10_000, 5], ids=["by_values", "by_coarse_bins"])
def test_iterative_trimming_detects_masked_outliers(spark, max_values):
    groups = {
        "masked": [*map(float, range(60)), 400.0, 400.0, 9e3, -1e6],
        "ends_flat": [0.1] * 40 + [5.0, 70.0],
        "single": [1.0],
    }
    expected = [
        row for name, values in groups.items() for row in trim_outliers(name, values)
    ]
    assert max(pass_no for _, _, pass_no, _ in expected) == 3
    outliers_df = trim_until_stable(
        make_grouped_df(spark, groups), "name", "x", max_values=max_values
    )
    assert_same_rows(outliers_df, expected)


def test_bin_splitting_makes_trimming_exact_on_dense_values(spark):
    groups = {
        "long_tail": np.round(random.lognormal(5, 1.3, 20_000), 2).tolist(),
        "both_signs": [0.0, *random.standard_t(2, 5000).tolist()],
        "one_coarse_bin": (2**20 + 500 + random.standard_t(3, 2000)).tolist(),
    }
    expected = [
        row for name, values in groups.items() for row in trim_outliers(name, values)
    ]
    assert_same_rows(
        trim_until_stable(make_grouped_df(spark, groups), "name", "x", max_values=50),
        expected,
    )


def test_sum_by_key_is_exact_for_typical_and_very_large_values(spark):
    cents = [
        *map(int, random.integers(-2_000_000, 2_000_000, 500)),
        10**35 + 1,
        10**35 + 1,
        29,
        57,
    ]
    rows = [(1, Decimal(f"{n}e-2"), n > 0) for n in cents] + [
        (1, None, None),
        (None, None, None),
    ]
    totals_df = sum_by_key(
        make_df(spark, "key int, amount decimal(38,2), paid boolean", rows), "key"
    )
    expected = [
        (1, Decimal(f"{sum(cents)}e-2"), sum(n > 0 for n in cents)),
        (None, 0, 0),
    ]
    assert_same_rows(totals_df, expected)


def test_sum_by_key_raises_on_decimal_overflow(spark):
    df = make_df(
        spark,
        "key int, amount decimal(38,0)",
        [(1, Decimal("9" * 38)), (1, Decimal(1))],
    )
    with pytest.raises(ArithmeticException):
        sum_by_key(df, "key").collect()
