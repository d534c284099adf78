"""The staging, dimension and fact models.

These models only clean values. They keep every raw row, including duplicates and older versions,
and impute nothing in the fact, so that it can always be audited against the source.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.amounts import QUANTITY_TYPE, TOTAL_AMOUNT, UNIT_PRICE
from orderlens.functions.cleaning import (
    blank_to_null,
    strict,
    title_case,
    tolerant_count,
    tolerant_number,
    try_parse_timestamp,
)

DEFAULT_STATUS = "COMPLETED"


@dataclass(frozen=True)
class TypedColumn:
    """A rule that casts a column to a required data type, unless it already has that type."""

    kind: str


# Each column maps to either a required type or the SQL expression that computes it.
ColumnRules = Mapping[str, str | TypedColumn]


@dataclass(frozen=True)
class View:
    """A row-by-row projection of the upstream source or model named by ``reads``."""

    namespace: str
    name: str
    reads: str
    columns: ColumnRules

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def full_name(self) -> str:
        return f"{self.namespace}.{self.name}"

    def __call__(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Apply the model to a batch or streaming DataFrame, also keeping ``passthrough_cols``."""
        return df.selectExpr(*build_select_exprs(self.columns, df), *passthrough_cols)

    def query(self, spark: SparkSession, relation: str) -> str:
        """Return the model as a SQL query over a named table or view."""
        select_exprs = build_select_exprs(self.columns, spark.table(relation))
        return f"SELECT {', '.join(select_exprs)} FROM {relation}"


def build_select_exprs(rules: ColumnRules, df: DataFrame) -> list[str]:
    """Build the SQL select expressions that apply ``rules`` to ``df``."""
    dtypes = dict(df.dtypes)

    def build_expr(name: str, rule: str | TypedColumn) -> str:
        if isinstance(rule, str):
            return rule
        return name if dtypes.get(name) == rule.kind else strict(name, rule.kind)

    return [f"{build_expr(name, rule)} AS {name}" for name, rule in rules.items()]


def _passthrough_columns(view: View) -> dict[str, str]:
    return {name: name for name in view.columns}


CUSTOMER_CLEANING_RULES = {
    "first_name": title_case("trim(first_name)"),
    "last_name": title_case("trim(last_name)"),
    "email": "lower(trim(email))",
    **{name: blank_to_null(name) for name in ("city", "state", "country")},
}
ORDER_KEYS = ("order_id", "customer_id", "product_id", "date_id")

STG_CUSTOMERS = View(
    "raw_stg",
    "stg_customers",
    reads="raw_customers",
    columns={
        "customer_id": TypedColumn("bigint"),
        **CUSTOMER_CLEANING_RULES,
        "created_at": try_parse_timestamp("created_at"),
    },
)
STG_PRODUCTS = View(
    "raw_stg",
    "stg_products",
    reads="raw_products",
    columns={
        "product_id": TypedColumn("bigint"),
        **{name: title_case(name) for name in ("product_name", "category", "brand")},
        "unit_price": tolerant_number("unit_price", UNIT_PRICE),
        "created_at": try_parse_timestamp("created_at"),
    },
)
STG_ORDERS = View(
    "raw_stg",
    "stg_orders",
    reads="raw_orders",
    columns={
        **dict.fromkeys(ORDER_KEYS, TypedColumn("bigint")),
        "quantity": tolerant_count("quantity", QUANTITY_TYPE),
        "unit_price": tolerant_number("unit_price", UNIT_PRICE),
        "total_amount": tolerant_number("total_amount", TOTAL_AMOUNT),
        "order_status": f"coalesce(order_status, '{DEFAULT_STATUS}')",
        "created_at": try_parse_timestamp("created_at"),
    },
)
DIM_CUSTOMERS = View(
    "analytics",
    "dim_customers",
    reads="stg_customers",
    columns=_passthrough_columns(STG_CUSTOMERS),
)
DIM_PRODUCTS = View(
    "analytics",
    "dim_products",
    reads="stg_products",
    columns={
        **_passthrough_columns(STG_PRODUCTS),
        "unit_price": "coalesce(unit_price, 0.00)",
    },
)
DIM_DATE = View(
    "analytics",
    "dim_date",
    reads="raw_date_dim",
    columns={
        "date_id": TypedColumn("bigint"),
        "calendar_date": TypedColumn("date"),
        **dict.fromkeys(("year", "month", "day"), TypedColumn("int")),
        "day_of_week": TypedColumn("string"),
        "is_weekend": TypedColumn("boolean"),
    },
)
FACT_ORDERS = View(
    "analytics",
    "fact_orders",
    reads="stg_orders",
    columns=_passthrough_columns(STG_ORDERS),
)

STAGING_VIEWS = (STG_CUSTOMERS, STG_PRODUCTS, STG_ORDERS)
STAR_VIEWS = (DIM_CUSTOMERS, DIM_PRODUCTS, DIM_DATE, FACT_ORDERS)
# In dependency order: a view comes after the one it reads.
VIEWS = {view.name: view for view in STAGING_VIEWS + STAR_VIEWS}
