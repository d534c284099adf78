"""Fact table checks: quantity outliers, per-product amount outliers and orphan foreign keys."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.models.shop import Shop
from orderlens.operators.joins import KeySet, LookupTable, join_lookups
from orderlens.operators.outliers import (
    IqrFences,
    compute_group_moments,
    is_zscore_outlier,
    zscore,
)
from orderlens.operators.rows import value_for_tag, union_by_name, tag_rows
from orderlens.session import run_in_parallel
from orderlens.sources.scratch import materialize
from orderlens.sources.tables import Table
from orderlens.sources.warehouse import Warehouse

# Suggested remediation for each check's findings.
SUGGESTIONS = {
    "iqr_quantity": "Clamp quantity to IQR bounds or send to manual review.",
    "zscore_amount": (
        "Recompute TOTAL_AMOUNT as QUANTITY * UNIT_PRICE or replace with product median."
    ),
    "fk_breaks": "Verify upstream dimension load; quarantine row until resolved.",
}
ORPHAN_ISSUES = {"customer_id": "missing_customer", "product_id": "missing_product"}
# Maps each kind of finding to the flag column that :func:`flag_orders` adds for it.
FLAG_COLUMNS = {
    "iqr_quantity": "quantity_outlier",
    "zscore_amount": "amount_outlier",
    **{issue: issue for issue in ORPHAN_ISSUES.values()},
}


@dataclass(frozen=True)
class Baselines:
    """Outlier baselines: IQR fences for quantity and per-product moments of the total amount."""

    fences: IqrFences
    moments: LookupTable

    @classmethod
    def fit(cls, fact: DataFrame) -> Baselines:
        steps = partial(IqrFences.fit, fact, "quantity"), partial(amount_moments, fact)
        return cls(*run_in_parallel(fact.sparkSession, *steps))

    def save(self, table: Table) -> None:
        """Save the quartiles and moments in a single commit, for scoring future orders."""
        partitions = {"quartiles": F.isnull("product_id"), "moments": F.lit(True)}
        table.replace(self._rows(), split=partitions)

    def publish(self, warehouse: Warehouse, name: str) -> None:
        """Publish the per-product moments and one quartile row with a null ``product_id``."""
        warehouse.replace_table(name, self._rows())

    @classmethod
    def load(cls, table: Table) -> Baselines:
        fences = IqrFences(*table.read("quartiles").select("q1", "q3").first())
        return cls(
            fences, LookupTable(table.read("moments").drop("q1", "q3"), "product_id")
        )

    def _rows(self) -> DataFrame:
        moments_df = self.moments.table
        single_row_df = moments_df.sparkSession.range(1, numPartitions=1).drop("id")
        return union_by_name(
            [single_row_df.withColumns(self.fences.quartile_columns()), moments_df]
        )


class DimensionKeys:
    """The valid customer and product keys, used for referential integrity checks on orders."""

    def __init__(self, customers: DataFrame, products: DataFrame):
        steps = [
            partial(KeySet, *pair) for pair in zip((customers, products), ORPHAN_ISSUES)
        ]
        self._key_sets = run_in_parallel(customers.sparkSession, *steps)

    @classmethod
    def of(cls, shop: Shop) -> DimensionKeys:
        return cls(shop.source("raw_customers"), shop.source("raw_products"))

    def flag(self, fact: DataFrame, *extra_lookups: LookupTable) -> DataFrame:
        """Add the ``missing_customer`` and ``missing_product`` flags, preserving the row count.

        Any ``extra_lookups`` are joined too, and share the shuffle if their join key needs one.
        """
        lookups, missing_exprs = zip(
            *[key_set.probe(fact) for key_set in self._key_sets]
        )
        flags = [
            flag.alias(issue)
            for flag, issue in zip(missing_exprs, ORPHAN_ISSUES.values())
        ]
        extra_columns = [
            c
            for lookup in extra_lookups
            for c in lookup.table.columns
            if c not in lookup.keys
        ]
        return join_lookups(fact, *lookups, *extra_lookups).select(
            *fact.columns, *flags, *extra_columns
        )

    def breaks(self, fact: DataFrame) -> DataFrame:
        """Return one row per fact row and null or unmatched foreign key, labeled by ``issue``."""
        issues = {issue: F.col(issue) for issue in ORPHAN_ISSUES.values()}
        return tag_rows(self.flag(fact), "issue", issues).drop(*issues)


def is_orphan() -> Column:
    """Return whether :meth:`DimensionKeys.flag` marked either foreign key as missing."""
    return F.col("missing_customer") | F.col("missing_product")


def amount_moments(fact: DataFrame) -> LookupTable:
    """Materialize each product's ``mean`` and ``std`` so downstream steps use identical values."""
    return LookupTable(
        materialize(compute_group_moments(fact, "product_id", "total_amount")),
        "product_id",
    )


def flag_amount_outliers(df: DataFrame) -> DataFrame:
    """Add ``zscore`` and ``amount_outlier`` to rows already joined with :func:`amount_moments`."""
    scored_df = df.withColumn("zscore", zscore("total_amount"))
    return scored_df.withColumn("amount_outlier", is_zscore_outlier())


def flag_orders(
    fact: DataFrame,
    baselines: Baselines,
    dimensions: DimensionKeys,
    *extra_lookups: LookupTable,
) -> DataFrame:
    """Add ``zscore`` and all :data:`FLAG_COLUMNS` in a single pass, preserving the row count."""
    flagged_df = flag_amount_outliers(
        dimensions.flag(fact, baselines.moments, *extra_lookups)
    )
    return flagged_df.withColumn(
        "quantity_outlier", baselines.fences.outside("quantity")
    )


def find_issues(
    fact: DataFrame, baselines: Baselines, dimensions: DimensionKeys
) -> DataFrame:
    """Return one row per fact row and finding, with the fact columns and a suggested fix."""
    flags = {kind: F.col(flag) for kind, flag in FLAG_COLUMNS.items()}
    kind = F.col("kind")
    is_orphan_issue = kind.isin(*ORPHAN_ISSUES.values())
    check_name = F.when(is_orphan_issue, "fk_breaks").otherwise(kind)
    observed_values = {
        "iqr_quantity": F.col("quantity").cast("double"),
        "zscore_amount": F.col("total_amount").cast("double"),
    }
    return tag_rows(flag_orders(fact, baselines, dimensions), "kind", flags).select(
        check_name.alias("check_name"),
        F.when(is_orphan_issue, kind).alias("issue"),
        *fact.columns,
        value_for_tag(kind, observed_values).alias("observed"),
        F.when(kind == "zscore_amount", F.col("zscore")).alias("zscore"),
        value_for_tag(check_name, SUGGESTIONS).alias("suggestion"),
        "mean",
        "std",
    )
