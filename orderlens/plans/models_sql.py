"""DuckDB SQL for the models, plus SQL fragments shared by the other queries."""

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"
_WORD_DELIMITERS = r"""\t\n\v\f\r !"#$%&()*+,\-./:;<>?@\[\\\]^_{|}~"""


def _extract_match_sql(column: str, pattern: str) -> str:
    return f"nullif(regexp_extract({column}, '^{_WHITESPACE_PATTERN}({pattern}){_WHITESPACE_PATTERN}$', 1), '')"


def parse_number_sql(column: str, sql_type: str) -> str:
    number_text = _extract_match_sql(
        column, r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    )
    return f"TRY_CAST({number_text} AS {sql_type})"


def parse_timestamp_sql(column: str) -> str:
    time_pattern = r"[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
    iso = _extract_match_sql(column, rf"\d{{4}}-\d\d-\d\d(?:{time_pattern})?")
    epoch = _extract_match_sql(column, r"\d{1,10}")
    return f"coalesce(TRY_CAST({iso} AS TIMESTAMP), make_timestamp({epoch}::BIGINT * 1000000))"


def _title_case_sql(column: str) -> str:
    tokens = (
        f"regexp_extract_all({column}, '[^{_WORD_DELIMITERS}]+|[{_WORD_DELIMITERS}]')"
    )
    return f"array_to_string([upper(w[1]) || lower(w[2:]) FOR w IN {tokens}], '')"


SALES = "coalesce(total_amount, quantity * unit_price, 0)::DECIMAL(38, 2)"
REFERENCE_TIME = "TIMESTAMP '2024-07-01 06:00:00'"
CUSTOMER_ATTRIBUTES = f"""
  {_title_case_sql("trim(first_name, ' ')")} AS first_name,
  {_title_case_sql("trim(last_name, ' ')")} AS last_name,
  lower(trim(email, ' ')) AS email,
  nullif(trim(city, ' '), '') AS city,
  nullif(trim(state, ' '), '') AS state,
  nullif(trim(country, ' '), '') AS country
"""
ORDER_VALUES = f"""
  {parse_number_sql("quantity", "DECIMAL(38, 0)")} AS quantity,
  {parse_number_sql("unit_price", "DECIMAL(10, 2)")} AS unit_price,
  {parse_number_sql("total_amount", "DECIMAL(12, 2)")} AS total_amount,
  coalesce(order_status, 'COMPLETED') AS order_status,
  {parse_timestamp_sql("created_at")} AS created_at
"""

# Staged rows, including the change_no and loaded_at metadata columns.
LANDED_ORDERS = f"(SELECT * REPLACE ({ORDER_VALUES}) FROM raw_orders)"
LANDED_CUSTOMERS = f"""(
SELECT * REPLACE ({CUSTOMER_ATTRIBUTES}, {parse_timestamp_sql("created_at")} AS created_at) FROM raw_customers)"""
LANDED_PRODUCTS = f"""(
SELECT * REPLACE (
  {_title_case_sql("product_name")} AS product_name,
  {_title_case_sql("category")} AS category,
  {_title_case_sql("brand")} AS brand,
  {parse_number_sql("unit_price", "DECIMAL(10, 2)")} AS unit_price,
  {parse_timestamp_sql("created_at")} AS created_at)
FROM raw_products)"""

STG_ORDERS_SQL = f"SELECT * EXCLUDE (change_no, loaded_at) FROM {LANDED_ORDERS}"
STG_CUSTOMERS_SQL = f"SELECT * EXCLUDE (change_no, loaded_at) FROM {LANDED_CUSTOMERS}"
STG_PRODUCTS_SQL = f"SELECT * EXCLUDE (change_no, loaded_at) FROM {LANDED_PRODUCTS}"
FACT_ORDERS_SQL = STG_ORDERS_SQL
DIM_CUSTOMERS_SQL = STG_CUSTOMERS_SQL
DIM_PRODUCTS_SQL = f"""
SELECT * REPLACE (coalesce(unit_price, 0)::DECIMAL(10, 2) AS unit_price) FROM ({STG_PRODUCTS_SQL})
"""
DIM_DATE_SQL = "SELECT * EXCLUDE (loaded_at) FROM raw_date_dim"
FACT = f"({FACT_ORDERS_SQL})"


def latest_records_sql(relation: str, key: str) -> str:
    return f"""(
SELECT * FROM {relation} WHERE {key} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY change_no DESC) = 1)"""


def mart(orders: str) -> str:
    return f"""
SELECT date_id, calendar_date,
       coalesce(sum(quantity), 0)::DECIMAL(38, 0) AS total_qty,
       sum({SALES}) AS total_sales,
       count(*) AS order_count
FROM {orders} LEFT JOIN raw_date_dim USING (date_id)
GROUP BY ALL
"""


def as_of_previous_close(query: str) -> str:
    """Wrap the query so that it reads only raw rows loaded before June 2024."""
    filtered_ctes = ", ".join(
        f"raw_{name} AS (FROM main.raw_{name} WHERE loaded_at < TIMESTAMP '2024-06-01')"
        for name in ("customers", "products", "orders", "date_dim")
    )
    return f"WITH {filtered_ctes} SELECT * FROM ({query})"


def union(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


FCT_DAILY_SALES_SQL = mart(FACT)

# Maps each star schema model to its key column and query.
STAR_MODELS = {
    "dim_customers": ("customer_id", DIM_CUSTOMERS_SQL),
    "dim_products": ("product_id", DIM_PRODUCTS_SQL),
    "dim_date": ("date_id", DIM_DATE_SQL),
    "fact_orders": ("order_id", FACT_ORDERS_SQL),
}
VIEW_MODELS = {
    "stg_customers": ("customer_id", STG_CUSTOMERS_SQL),
    "stg_products": ("product_id", STG_PRODUCTS_SQL),
    "stg_orders": ("order_id", STG_ORDERS_SQL),
    **STAR_MODELS,
}
_ALL_MODELS = {**VIEW_MODELS, "fct_daily_sales": ("date_id", FCT_DAILY_SALES_SQL)}

BUILD_MODELS_SQL = union(f"""
SELECT '{model}' AS model,
       '{"raw_stg" if model.startswith("stg") else "analytics"}' AS namespace_name,
       '{"view" if model in VIEW_MODELS else "table"}' AS stored_as,
       count(*) AS row_count,
       count(DISTINCT {key}) AS distinct_keys,
       (SELECT coalesce(sum(list_sum([*COLUMNS(*)])), 0)::BIGINT
        FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM ({query}))) AS null_cells
FROM ({query})""" for model, (key, query) in _ALL_MODELS.items())
