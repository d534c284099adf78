"""Outlier detection for any numeric column, using IQR fences or per-group z-scores.

Null, NaN and infinite values are excluded from the statistics and never flagged as outliers.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.amounts import finite_or_null
from orderlens.operators.joins import join_lookup
from orderlens.operators.quantiles import compute_quantiles
from orderlens.operators.rows import keep

IQR_MULTIPLIER = 1.5
ZSCORE_THRESHOLD = 3.0

Number = TypeVar("Number", float, Column)


@dataclass(frozen=True)
class IqrFences:
    """Tukey's fences, from ``q1 - reach * IQR`` to ``q3 + reach * IQR``.

    Fences fitted on empty input have no quartiles and flag no outliers.
    """

    q1: float | None = None
    q3: float | None = None
    reach: float = IQR_MULTIPLIER

    @classmethod
    def fit(
        cls, df: DataFrame, column: str, multiplier: float = IQR_MULTIPLIER
    ) -> IqrFences:
        return cls(*compute_quantiles(df, column, (0.25, 0.75)), multiplier)

    def quartile_columns(self) -> dict[str, Column]:
        return {
            "q1": F.lit(self.q1).cast("double"),
            "q3": F.lit(self.q3).cast("double"),
        }

    def bounds(self) -> tuple[float, float]:
        if self.q1 is None:
            return float("-inf"), float("inf")
        return compute_fence_bounds(self.q1, self.q3, self.reach)

    def outside(self, column: str) -> Column:
        """Return whether the value is strictly outside the fences; never null."""
        return F.coalesce(~finite_or_null(column).between(*self.bounds()), F.lit(False))

    def excess(self, column: str) -> Column:
        """Return the distance beyond the nearest fence; zero or negative within the fences."""
        lower, upper = self.bounds()
        return F.greatest(
            lower - finite_or_null(column), finite_or_null(column) - upper
        )

    def clamp(self, column: str) -> Column:
        """Clamp outliers to the nearest fence, leaving other values unchanged."""
        lower, upper = self.bounds()
        value = finite_or_null(column)
        nearest_fence = F.when(value < lower, lower).when(value > upper, upper)
        return nearest_fence.otherwise(F.col(column).cast("double"))


def compute_fence_bounds(
    q1: Number, q3: Number, multiplier: float = IQR_MULTIPLIER
) -> tuple[Number, Number]:
    margin = (q3 - q1) * multiplier
    return q1 - margin, q3 + margin


def find_iqr_outliers(
    df: DataFrame, column: str, multiplier: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the rows outside the column's global IQR fences, with ``q1`` and ``q3`` added."""
    fences = IqrFences.fit(df, column, multiplier)
    return keep(df, fences.outside(column)).withColumns(fences.quartile_columns())


def sample_std(column: str) -> Column:
    """Compute the sample standard deviation, which is exactly 0 when all values are equal.

    Merging partial aggregates introduces floating-point error, and dividing by that near-zero
    result would flag false outliers in a constant group.
    """
    return F.expr(f"stddev_samp({column}) * int(min({column}) < max({column}))")


def compute_group_moments(df: DataFrame, group_col: str, column: str) -> DataFrame:
    """Compute the ``mean`` and sample ``std`` for each non-null group."""
    values_df = df.filter(F.isnotnull(group_col)).select(
        group_col, finite_or_null(column).alias("value")
    )
    return values_df.groupBy(group_col).agg(
        F.avg("value").alias("mean"), sample_std("value").alias("std")
    )


def zscore(column: str) -> Column:
    """Compute the z-score from the ``mean`` and ``std`` columns; null if ``std`` is null or 0."""
    return F.try_divide(finite_or_null(column) - F.col("mean"), "std")


def is_zscore_outlier(threshold: float = ZSCORE_THRESHOLD) -> Column:
    """Return whether the absolute ``zscore`` is at least ``threshold``; never null."""
    return F.expr(f"coalesce(abs(nanvl(zscore, 0D)) >= {threshold!r}D, false)")


def with_zscore(df: DataFrame, group_col: str, column: str) -> DataFrame:
    """Add the group's ``mean`` and ``std`` and the row's ``zscore`` to every row.

    The moments are aggregated and joined back; a window would put a hot group in one task.
    """
    moments_df = compute_group_moments(df, group_col, column)
    scored_df = join_lookup(df, moments_df, group_col).withColumn(
        "zscore", zscore(column)
    )
    return scored_df.select(*df.columns, "mean", "std", "zscore")


def find_zscore_outliers(
    df: DataFrame, group_col: str, column: str, threshold: float = ZSCORE_THRESHOLD
) -> DataFrame:
    """Return the rows of :func:`with_zscore` whose absolute z-score is at least ``threshold``."""
    return keep(with_zscore(df, group_col, column), is_zscore_outlier(threshold))
