"""DuckDB reference SQL for the audit jobs."""

from orderlens.plans.models_sql import (
    DIM_PRODUCTS_SQL,
    FACT,
    FACT_ORDERS_SQL,
    FCT_DAILY_SALES_SQL,
    LANDED_ORDERS,
    SALES,
    STAR_MODELS,
    STG_CUSTOMERS_SQL,
    VIEW_MODELS,
    parse_number_sql,
    parse_timestamp_sql,
    union,
)

_MODEL_CTES = "WITH " + ", ".join(
    f"{name} AS ({query})" for name, (_, query) in VIEW_MODELS.items()
)
_ORDER_MEASURES = ("quantity", "unit_price", "total_amount")
_REQUIRED_COLUMNS = {
    "dim_customers": ("first_name", "last_name", "email"),
    "dim_products": ("product_name", "unit_price"),
    "dim_date": ("calendar_date",),
    "fact_orders": ("customer_id", "product_id", "date_id", *_ORDER_MEASURES),
}
_ORDER_RULES = (
    ("quantity_positive", "quantity", "quantity <= 0"),
    ("price_non_negative", "unit_price", "unit_price < 0"),
    ("total_matches", "total_amount", "total_amount <> quantity * unit_price"),
)

_FAILURE_QUERIES = {
    "not_null": "SELECT 1 FROM {model} WHERE {column} IS NULL",
    "unique": "SELECT 1 FROM {model} GROUP BY {column} HAVING count({column}) > 1",
}
_TESTS = [
    (model, key, test)
    for model, (key, _) in VIEW_MODELS.items()
    for test in _FAILURE_QUERIES
]
MODEL_TESTS_SQL = _MODEL_CTES + union(
    f"""
SELECT '{model}' AS model, '{column}' AS column_name, '{test}' AS test_name, count(*) AS failures,
       CASE WHEN count(*) = 0 THEN 'pass' ELSE 'fail' END AS outcome
FROM ({_FAILURE_QUERIES[test].format(model=model, column=column)})"""
    for model, column, test in [*_TESTS, ("stg_customers", "email", "not_null")]
)


def _is_duplicate_sql(model: str, column: str) -> str:
    return (
        f"{column} IN (SELECT {column} FROM {model} GROUP BY ALL HAVING count(*) > 1)"
    )


def is_missing_key_sql(key: str, dimension: str) -> str:
    return f"({key} IN (SELECT {key} FROM {dimension})) IS NOT TRUE"


_CONSTRAINTS = [
    *[
        (model, key, "primary_key", f"{key} IS NULL OR {_is_duplicate_sql(model, key)}")
        for model, (key, _) in STAR_MODELS.items()
    ],
    ("dim_customers", "email", "unique", _is_duplicate_sql("dim_customers", "email")),
    *[
        (model, c, "not_null", f"{c} IS NULL")
        for model, columns in _REQUIRED_COLUMNS.items()
        for c in columns
    ],
    *[
        ("fact_orders", column, "check", violation_sql)
        for _, column, violation_sql in _ORDER_RULES
    ],
    *[
        ("fact_orders", key, "foreign_key", is_missing_key_sql(key, model))
        for model, (key, _) in STAR_MODELS.items()
        if model != "fact_orders"
    ],
]
CONSTRAINT_REPORT_SQL = _MODEL_CTES + union(
    f"""
SELECT '{model}' AS model, '{column}' AS column_name, '{kind}' AS constraint_kind,
       (SELECT count(*) FROM {model}) AS rows_checked,
       count(*) AS violations, count(*) = 0 AS passed
FROM {model} WHERE {violation_sql}"""
    for model, column, kind, violation_sql in _CONSTRAINTS
)

NOT_NULL_FAILURES_SQL = _MODEL_CTES + union(
    f"""
SELECT '{model}' AS model, '{column}' AS column_name, {key} AS row_key
FROM {model} WHERE {column} IS NULL"""
    for model, (key, _) in STAR_MODELS.items()
    for column in (key, *_REQUIRED_COLUMNS[model])
)

DUPLICATE_KEYS_SQL = _MODEL_CTES + union(
    f"""
SELECT '{model}' AS model, {key} AS key_value, count(*) AS row_count,
       count(DISTINCT whole_row) AS distinct_rows
FROM {model} AS whole_row WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"""
    for model, (key, _) in STAR_MODELS.items()
)

DUPLICATE_EMAILS_SQL = f"""
SELECT email, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
       min(customer_id) AS first_customer_id
FROM ({STG_CUSTOMERS_SQL}) WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
"""

_MEASURES = (
    ("fact_orders", FACT_ORDERS_SQL, "order_id", _ORDER_MEASURES),
    ("dim_products", DIM_PRODUCTS_SQL, "product_id", ("unit_price",)),
    ("fct_daily_sales", FCT_DAILY_SALES_SQL, "date_id", ("total_qty", "total_sales")),
)
NEGATIVE_VALUES_SQL = union(
    f"""
SELECT '{model}' AS model, '{column}' AS column_name, {key} AS row_key,
       {column}::DECIMAL(38, 2) AS bad_value
FROM ({query}) WHERE {column} < 0"""
    for model, query, key, columns in _MEASURES
    for column in columns
)

NULL_RATES_SQL = _MODEL_CTES + union(
    f"""
SELECT '{model}' AS model, column_name, row_count,
       row_count - filled AS null_count, null_count / nullif(row_count, 0) AS null_rate
FROM (UNPIVOT (SELECT count(COLUMNS(*)), count(*) AS row_count FROM {model})
      ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled)"""
    for model in STAR_MODELS
)

ORDER_RULE_VIOLATIONS_SQL = _MODEL_CTES + union(f"""
SELECT '{rule}' AS rule_name, order_id, quantity, unit_price, total_amount,
       (quantity * unit_price)::DECIMAL(38, 2) AS expected_total
FROM fact_orders WHERE {violation_sql}""" for rule, _, violation_sql in _ORDER_RULES)

_ORPHANS = f"""(
SELECT 'missing_customer' AS issue, customer_id AS missing_key, *
FROM {LANDED_ORDERS} ANTI JOIN raw_customers USING (customer_id)
UNION ALL
SELECT 'missing_product', product_id, *
FROM {LANDED_ORDERS} ANTI JOIN raw_products USING (product_id))"""
FK_BREAKS_SQL = f"SELECT issue, order_id FROM {_ORPHANS}"
MISSING_DIMENSION_KEYS_SQL = f"""
SELECT issue, missing_key, count(*) AS order_rows, count(DISTINCT order_id) AS distinct_orders,
       sum({SALES}) AS held_sales, min(loaded_at) AS first_loaded_at
FROM {_ORPHANS} GROUP BY ALL
"""

MISSING_DATES_SQL = f"""
SELECT 'missing_date' AS issue, order_id, date_id, created_at::DATE AS created_date
FROM {FACT} ANTI JOIN raw_date_dim USING (date_id)
"""

_PARSED_COLUMNS = (
    ("raw_orders", "quantity", parse_number_sql("quantity", "DECIMAL(38, 0)")),
    ("raw_orders", "unit_price", parse_number_sql("unit_price", "DECIMAL(10, 2)")),
    ("raw_orders", "total_amount", parse_number_sql("total_amount", "DECIMAL(12, 2)")),
    ("raw_orders", "created_at", parse_timestamp_sql("created_at")),
    ("raw_products", "unit_price", parse_number_sql("unit_price", "DECIMAL(10, 2)")),
    ("raw_products", "created_at", parse_timestamp_sql("created_at")),
    ("raw_customers", "created_at", parse_timestamp_sql("created_at")),
)
PARSE_LOSSES_SQL = union(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_text,
       count(*) AS lost_rows, count(*) / (SELECT count({column}) FROM {table}) AS column_share
FROM {table} WHERE {column} IS NOT NULL AND {parse_sql} IS NULL GROUP BY {column}"""
    for table, column, parse_sql in _PARSED_COLUMNS
)

CALENDAR_AUDIT_SQL = f"""
WITH dated AS (SELECT * FROM raw_date_dim WHERE calendar_date IS NOT NULL),
days AS (
  SELECT unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY))::DATE
           AS calendar_date
  FROM dated),
issues AS (
  SELECT calendar_date, 'missing_day' AS issue FROM days ANTI JOIN dated USING (calendar_date)
  UNION
  SELECT calendar_date, 'repeated_day' FROM dated GROUP BY calendar_date HAVING count(*) > 1
  UNION
  SELECT calendar_date, 'bad_key' FROM dated AS own
  WHERE date_id IS NULL OR EXISTS (
    SELECT 1 FROM dated WHERE date_id = own.date_id AND calendar_date <> own.calendar_date)
  UNION
  SELECT calendar_date, 'wrong_attribute' FROM dated
  WHERE (year = year(calendar_date) AND month = month(calendar_date) AND day = day(calendar_date)
         AND day_of_week = dayname(calendar_date)
         AND is_weekend = (isodow(calendar_date) >= 6)) IS NOT TRUE)
SELECT calendar_date, issue, count(created_at) AS order_rows
FROM issues LEFT JOIN {FACT} ON created_at::DATE = calendar_date GROUP BY ALL
"""
