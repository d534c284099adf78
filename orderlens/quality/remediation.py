"""Remediate quality findings. Repaired values go in new columns, preserving the originals.

Rows are evaluated on their own values and never joined back on ``order_id``, which may be null or
shared with a valid row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.amounts import MONEY_TYPE, cents, line_total
from orderlens.operators.joins import (
    LookupTable,
    join_lookups,
    get_distinct_keys,
    join_lookup,
)
from orderlens.operators.ordering import rank_descending
from orderlens.operators.outliers import IqrFences, is_zscore_outlier, with_zscore
from orderlens.operators.quantiles import compute_group_quantiles, value_counts
from orderlens.quality.findings import (
    Baselines,
    DimensionKeys,
    amount_moments,
    flag_amount_outliers,
    flag_orders,
    is_orphan,
)
from orderlens.sources.scratch import materialize

HELD_ROUTES = ("quarantine", "review")


def recompute_totals(fact: DataFrame) -> DataFrame:
    """Add ``repaired_amount``, recomputing null or outlier totals as quantity times unit price."""
    should_impute = (
        is_zscore_outlier() | F.col("total_amount").isNull()
    ) & _can_recompute()
    repaired_amount = F.when(F.col("imputed"), line_total()).otherwise(
        F.col("total_amount").cast(MONEY_TYPE)
    )
    return (
        with_zscore(fact, "product_id", "total_amount")
        .withColumn("imputed", should_impute)
        .select(*fact.columns, repaired_amount.alias("repaired_amount"), "imputed")
    )


def replace_outliers_with_median(fact: DataFrame) -> DataFrame:
    """Add ``repaired_amount``, replacing outlier totals with the product's inlier median."""
    moments = amount_moments(fact)
    is_outlier = F.col("amount_outlier")
    original_amount = F.col("total_amount").cast("double")
    repaired_amount = F.when(is_outlier, F.col("median_cents") / 100).otherwise(
        original_amount
    )
    return flag_amount_outliers(
        join_lookups(fact, moments, _compute_inlier_medians(fact, moments))
    ).select(
        *fact.columns,
        repaired_amount.alias("repaired_amount"),
        is_outlier.alias("imputed"),
    )


def clamp_quantities(fact: DataFrame, fences: IqrFences) -> DataFrame:
    """Add ``clamped_quantity``, clamping outlier quantities to the nearest IQR fence."""
    return fact.withColumns(
        {
            "clamped_quantity": fences.clamp("quantity"),
            "imputed": fences.outside("quantity"),
        }
    )


def build_review_queue(outliers_df: DataFrame, fences: IqrFences) -> DataFrame:
    """Add each quantity's ``excess`` beyond the nearest fence and rank by it, largest first."""
    queue_df = outliers_df.withColumn("excess", fences.excess("quantity"))
    return rank_descending(queue_df, "excess", "review_rank")


def route_orders(fact: DataFrame, dimensions: DimensionKeys) -> DataFrame:
    """Add a remediation ``route``, a ``final_amount`` and an ``imputed`` flag to every row.

    The first matching rule applies: orphans go to 'quarantine' and quantity outliers to 'review',
    both with a null amount; an outlier total is 'recomputed' from quantity and price, or replaced
    by the product's 'median' if either is null; all other rows are 'clean'.
    """
    # Materialize the four columns that all statistics read so they are parsed only once.
    measures_df = materialize(
        fact.select(
            "product_id", F.col("quantity").cast("double"), "unit_price", "total_amount"
        )
    )
    baselines = Baselines.fit(measures_df)
    incomplete_df = flag_amount_outliers(
        baselines.moments.join(measures_df.filter(~_can_recompute()))
    )
    products_to_impute_df = materialize(
        get_distinct_keys(incomplete_df.filter("amount_outlier"), "product_id")
    )
    median_input_df = join_lookup(
        measures_df, products_to_impute_df, "product_id", "left_semi"
    )
    medians = _compute_inlier_medians(median_input_df, baselines.moments)
    route_expr = (
        F.when(is_orphan(), "quarantine")
        .when(F.col("quantity_outlier"), "review")
        .when(F.col("amount_outlier") & _can_recompute(), "recomputed")
        .when(F.col("amount_outlier"), "median")
        .otherwise("clean")
    )
    route_col = F.col("route")
    final_amount = (
        F.when(route_col == "clean", F.col("total_amount").cast(MONEY_TYPE))
        .when(route_col == "recomputed", line_total())
        .when(
            route_col == "median",
            (F.col("median_cents").cast("decimal(18,0)") / 100).cast(MONEY_TYPE),
        )
    )
    return (
        flag_orders(fact, baselines, dimensions, medians)
        .withColumn("route", route_expr)
        .select(
            *fact.columns,
            "route",
            final_amount.alias("final_amount"),
            route_col.isin("recomputed", "median").alias("imputed"),
        )
    )


def _can_recompute() -> Column:
    return F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()


def _compute_inlier_medians(fact: DataFrame, moments: LookupTable) -> LookupTable:
    """Compute each product's ``median_cents``, excluding outlier totals."""
    inlier_cents = F.when(~F.col("amount_outlier"), cents("total_amount"))
    counts_df = value_counts(
        flag_amount_outliers(moments.join(fact)), "product_id", inlier_cents
    )
    return LookupTable(
        compute_group_quantiles(counts_df, "product_id", {"median_cents": 0.5}),
        "product_id",
    )
