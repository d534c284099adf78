"""DuckDB SQL equivalents of the bulk load jobs."""

from orderlens.plans.models_sql import (
    REFERENCE_TIME,
    CUSTOMER_ATTRIBUTES,
    STG_CUSTOMERS_SQL,
    parse_number_sql,
    union,
)
from orderlens.sources.schemas import RAW_ZONE_TABLES, SOURCE_SCHEMAS

_SOURCE_PROFILES = union(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
       count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
       {f"coalesce(sum(length({column})), 0)" if dtype == "string" else "NULL"}::BIGINT AS char_count
FROM {table}"""
    for table in RAW_ZONE_TABLES
    for column, dtype in SOURCE_SCHEMAS[table].items()
)
RAW_ZONE_LOAD_SQL = f"""
SELECT unnest(['csv', 'json', 'parquet']) AS file_format, * FROM ({_SOURCE_PROFILES})
"""

_STAR_DIMENSION_CTES = """
complete_customers AS (
  SELECT *, entry_no = min(entry_no) OVER (PARTITION BY email) AS is_first
  FROM customer_entries
  WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL),
customer_keys AS (
  SELECT entry_no AS customer_entry, row_number() OVER (ORDER BY entry_no) AS customer_id
  FROM complete_customers WHERE is_first),
product_keys AS (
  SELECT entry_no AS product_entry, row_number() OVER (ORDER BY entry_no) AS product_id
  FROM product_entries WHERE product_name IS NOT NULL AND unit_price IS NOT NULL),
date_keys AS (
  SELECT DISTINCT calendar_date AS order_date, dense_rank() OVER (ORDER BY calendar_date) AS date_id
  FROM raw_date_dim WHERE calendar_date IS NOT NULL)
"""
STAR_SEED_LOAD_SQL = f"""
WITH {_STAR_DIMENSION_CTES}
SELECT row_number() OVER (ORDER BY entry_no) AS order_id, customer_id, product_id, date_id,
       quantity::DECIMAL(38, 0) AS quantity, unit_price, total_amount, order_status,
       {REFERENCE_TIME} AS created_at
FROM order_entries
JOIN customer_keys USING (customer_entry)
JOIN product_keys USING (product_entry)
JOIN date_keys USING (order_date)
WHERE quantity > 0 AND unit_price >= 0 AND total_amount = quantity::DECIMAL(20, 0) * unit_price
"""

_DAY_ATTRIBUTES = ", ".join(
    f'CASE WHEN count(DISTINCT "{name}") = 1 THEN max("{name}") END AS "{name}"'
    for name in ("year", "month", "day", "day_of_week", "is_weekend")
)
STAR_ORDER_DETAILS_SQL = f"""
WITH {_STAR_DIMENSION_CTES}
SELECT order_id, quantity, fact.unit_price, total_amount, order_status, c.* EXCLUDE (entry_no),
       product_name, category, brand, p.unit_price AS list_price, days.*
FROM ({STAR_SEED_LOAD_SQL}) AS fact
JOIN customer_keys USING (customer_id) JOIN customer_entries AS c ON c.entry_no = customer_entry
JOIN product_keys USING (product_id) JOIN product_entries AS p ON p.entry_no = product_entry
JOIN date_keys USING (date_id)
JOIN (SELECT calendar_date, {_DAY_ATTRIBUTES} FROM raw_date_dim GROUP BY 1) AS days
  ON calendar_date = order_date
"""

_REQUIRED_COLUMNS = {
    "customer_entries": "first_name last_name email",
    "product_entries": "product_name unit_price",
    "order_entries": "customer_entry product_entry order_date quantity unit_price total_amount",
}
_CHECKS = {
    "quantity": "quantity <= 0",
    "unit_price": "unit_price < 0",
    "total_amount": "total_amount <> quantity::DECIMAL(20, 0) * unit_price",
}
_FOREIGN_KEYS = {
    "customer_entry": "customer_keys",
    "product_entry": "product_keys",
    "order_date": "date_keys",
}
_FK_VIOLATION = "{0} IS NOT NULL AND {0} NOT IN (SELECT {0} FROM {1})"
_DUPLICATE_EMAIL = (
    "entry_no IN (SELECT entry_no FROM complete_customers WHERE NOT is_first)"
)
_REJECT_RULES = [
    *[
        (t, "not_null", c, f"{c} IS NULL")
        for t, columns in _REQUIRED_COLUMNS.items()
        for c in columns.split()
    ],
    ("customer_entries", "unique", "email", _DUPLICATE_EMAIL),
    *[
        ("order_entries", "check", column, violation)
        for column, violation in _CHECKS.items()
    ],
    *[
        ("order_entries", "foreign_key", c, _FK_VIOLATION.format(c, parent))
        for c, parent in _FOREIGN_KEYS.items()
    ],
]
STAR_LOAD_REJECTS_SQL = f"WITH {_STAR_DIMENSION_CTES}" + union(f"""
SELECT '{table}' AS source_table, entry_no, '{rule}' AS rule_name, '{column}' AS column_name
FROM {table} WHERE {violation}""" for table, rule, column, violation in _REJECT_RULES)

CUSTOMER_APPEND_NEW_KEYS_SQL = f"""
WITH stored AS ({STG_CUSTOMERS_SQL}),
appended AS (
  SELECT * FROM (SELECT entry_no, {CUSTOMER_ATTRIBUTES} FROM customer_entries)
  ANTI JOIN stored USING (email)
  WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY email ORDER BY entry_no) = 1)
SELECT (SELECT coalesce(max(customer_id), 0) FROM stored) + row_number() OVER (ORDER BY entry_no)
         AS customer_id,
       *, {REFERENCE_TIME} AS created_at
FROM appended
"""

_CSV_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
_FIELD_NAMES = list(SOURCE_SCHEMAS["raw_orders"])[:9]
ID_FIELDS = {
    name: f"TRY_CAST({parse_number_sql(name, 'DECIMAL(38, 0)')} AS BIGINT)"
    for name in _FIELD_NAMES[:4]
}
_BAD_COLUMN = " ".join(
    f"WHEN {name} IS NOT NULL AND {cast_expr} IS NULL THEN '{name}'"
    for name, cast_expr in ID_FIELDS.items()
)
VALIDATED_LINES = f"""(
WITH split AS (
  SELECT DISTINCT file_id, line_no, line_text,
         CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{8}}') THEN
           [nullif(CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)] END AS fields
  FROM order_export_lines WHERE line_no <> 1),
named AS (
  SELECT *, {", ".join(f"fields[{n}] AS {name}" for n, name in enumerate(_FIELD_NAMES, 1))}
  FROM split)
SELECT *, CASE {_BAD_COLUMN} END AS bad_column,
       CASE WHEN coalesce(trim(line_text, ' '), '') = '' THEN 'blank'
            WHEN fields IS NULL THEN 'malformed'
            WHEN bad_column IS NOT NULL THEN 'bad_key' END AS reason
FROM named)"""
ORDER_FILE_REJECTS_SQL = f"""
SELECT file_id, line_no, reason, bad_column, line_text FROM {VALIDATED_LINES} WHERE reason IS NOT NULL
"""
