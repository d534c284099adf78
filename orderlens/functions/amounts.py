"""Exact arithmetic on order quantities and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

QUANTITY_TYPE = "decimal(38,0)"
UNIT_PRICE = "decimal(10,2)"
TOTAL_AMOUNT = "decimal(12,2)"
MONEY_TYPE = "decimal(38,2)"

_LINE_TOTAL_SQL = f"CAST(quantity * unit_price AS {MONEY_TYPE})"


def line_total() -> Column:
    """Return quantity times unit price, or null if either is null."""
    return F.expr(_LINE_TOTAL_SQL)


def sales(amount_col: str = "total_amount") -> Column:
    """Return a row's sales amount, falling back to quantity times unit price, then to 0."""
    return F.expr(f"coalesce(CAST({amount_col} AS {MONEY_TYPE}), {_LINE_TOTAL_SQL}, 0)")


def total(column: Column | str) -> Column:
    """Return the exact sum, or 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def cents(amount_col: str) -> Column:
    """Convert an amount to whole cents so that quartiles and IQR fences are exact as doubles."""
    return F.expr(f"rint(double({amount_col}) * 100)")


def finite_or_null(column: str) -> Column:
    """Cast to double, replacing NaN and infinite values with null."""
    return F.expr(
        f"if(abs(double(`{column}`)) < double('inf'), double(`{column}`), NULL)"
    )
