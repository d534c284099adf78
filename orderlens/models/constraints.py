"""Column types, constraints and defaults for the star schema.

Parquet enforces none of these. The bulk load enforces them at ingestion, and the audits validate
the built models against them. Both use the definitions in this module.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.amounts import QUANTITY_TYPE, TOTAL_AMOUNT, UNIT_PRICE
from orderlens.functions.times import timestamp_ntz_literal
from orderlens.models.views import DEFAULT_STATUS, ORDER_KEYS
from orderlens.sources.schemas import CUSTOMER_ATTRIBUTES


@dataclass(frozen=True)
class CheckConstraint:
    """A row-level constraint. As with SQL's CHECK, a null operand never violates it."""

    name: str
    column: str
    broken_when: str

    def broken(self) -> Column:
        return F.expr(self.broken_when)


@dataclass(frozen=True)
class StarTable:
    """The first column is the primary key; ``foreign_keys`` maps a column to its dimension."""

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...]
    unique: tuple[str, ...] = ()
    checks: tuple[CheckConstraint, ...] = ()
    foreign_keys: Mapping[str, str] = field(default_factory=dict)

    @property
    def key(self) -> str:
        return next(iter(self.columns))


QUANTITY_POSITIVE = CheckConstraint("quantity_positive", "quantity", "quantity <= 0")
PRICE_NON_NEGATIVE = CheckConstraint(
    "price_non_negative", "unit_price", "unit_price < 0"
)
TOTAL_NON_NEGATIVE = CheckConstraint(
    "total_non_negative", "total_amount", "total_amount < 0"
)
# try_multiply returns null on overflow, which violates the constraint instead of failing the job.
TOTAL_MATCHES = CheckConstraint(
    "total_matches",
    "total_amount",
    "quantity IS NOT NULL AND unit_price IS NOT NULL AND total_amount IS NOT NULL"
    " AND total_amount IS DISTINCT FROM try_multiply(quantity, unit_price)",
)

DIM_CUSTOMERS = StarTable(
    "dim_customers",
    columns={
        "customer_id": "bigint",
        **dict.fromkeys(CUSTOMER_ATTRIBUTES, "string"),
        "created_at": "timestamp_ntz",
    },
    required=("first_name", "last_name", "email"),
    unique=("email",),
)
DIM_PRODUCTS = StarTable(
    "dim_products",
    columns={
        "product_id": "bigint",
        **dict.fromkeys(("product_name", "category", "brand"), "string"),
        "unit_price": UNIT_PRICE,
        "created_at": "timestamp_ntz",
    },
    required=("product_name", "unit_price"),
)
DIM_DATE = StarTable(
    "dim_date",
    columns={
        "date_id": "bigint",
        "calendar_date": "date",
        **dict.fromkeys(("year", "month", "day"), "int"),
        "day_of_week": "string",
        "is_weekend": "boolean",
    },
    required=("calendar_date",),
)
FACT_ORDERS = StarTable(
    "fact_orders",
    columns={
        **dict.fromkeys(ORDER_KEYS, "bigint"),
        "quantity": QUANTITY_TYPE,
        "unit_price": UNIT_PRICE,
        "total_amount": TOTAL_AMOUNT,
        "order_status": "string",
        "created_at": "timestamp_ntz",
    },
    required=(
        "customer_id",
        "product_id",
        "date_id",
        "quantity",
        "unit_price",
        "total_amount",
    ),
    checks=(QUANTITY_POSITIVE, PRICE_NON_NEGATIVE, TOTAL_MATCHES),
    foreign_keys={
        table.key: table.name for table in (DIM_CUSTOMERS, DIM_PRODUCTS, DIM_DATE)
    },
)
STAR_TABLES = (DIM_CUSTOMERS, DIM_PRODUCTS, DIM_DATE, FACT_ORDERS)


def column_defaults(insert_time: datetime) -> dict[str, Column]:
    """Return default values for columns omitted from an insert at ``insert_time``."""
    return {
        "created_at": timestamp_ntz_literal(insert_time),
        "is_weekend": F.lit(False),
        "order_status": F.lit(DEFAULT_STATUS),
    }
