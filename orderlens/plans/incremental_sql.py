"""DuckDB SQL for the final state of the incrementally maintained tables."""

from orderlens.plans.models_sql import (
    CUSTOMER_ATTRIBUTES,
    FCT_DAILY_SALES_SQL,
    LANDED_CUSTOMERS,
    LANDED_ORDERS,
    SALES,
    mart,
    latest_records_sql,
    union,
)

ORDERS_UPSERT_SQL = (
    f"SELECT * EXCLUDE (loaded_at) FROM {latest_records_sql(LANDED_ORDERS, 'order_id')}"
)

_ATTRIBUTES = "first_name, last_name, email, city, state, country"
CUSTOMER_HISTORY_SQL = f"""
WITH days AS (
  SELECT snapshot_date, row_number() OVER in_order AS day_no,
         lead(snapshot_date) OVER in_order AS next
  FROM (SELECT DISTINCT snapshot_date FROM customer_snapshots)
  WINDOW in_order AS (ORDER BY snapshot_date)),
islands AS (
  SELECT *, day_no - row_number() OVER (PARTITION BY customer_id, {_ATTRIBUTES} ORDER BY day_no)
              AS island
  FROM (SELECT customer_id, snapshot_date, {CUSTOMER_ATTRIBUTES} FROM customer_snapshots)
  JOIN days USING (snapshot_date))
SELECT customer_id,
       (row_number() OVER (PARTITION BY customer_id ORDER BY min(day_no)))::INT AS version_no,
       {_ATTRIBUTES},
       min(snapshot_date) AS valid_from,
       CASE WHEN count(next) = count(*) THEN max(next) END AS valid_to
FROM islands GROUP BY customer_id, island, {_ATTRIBUTES}
"""

CUSTOMER_SNAPSHOT_MERGE_SQL = f"""
SELECT customer_id, {_ATTRIBUTES},
       CASE WHEN valid_to IS NOT NULL THEN 'delete'
            WHEN lag(valid_to) OVER versions = valid_from THEN 'update'
            ELSE 'insert' END AS last_change,
       coalesce(valid_to, valid_from) AS changed_on,
       valid_to IS NOT NULL AS is_deleted
FROM ({CUSTOMER_HISTORY_SQL})
WINDOW versions AS (PARTITION BY customer_id ORDER BY version_no)
QUALIFY lead(version_no) OVER versions IS NULL
"""

DAILY_SALES_INCREMENTAL_SQL = f"""
WITH added AS (
  SELECT date_trunc('month', orders.loaded_at)::DATE AS load_month, date_id, calendar_date,
         coalesce(sum(quantity), 0) AS qty, sum({SALES}) AS sales, count(*) AS order_rows
  FROM {LANDED_ORDERS} AS orders LEFT JOIN raw_date_dim USING (date_id) GROUP BY ALL)
SELECT load_month, date_id, calendar_date,
       (sum(qty) OVER so_far)::DECIMAL(38, 0) AS total_qty,
       sum(sales) OVER so_far AS total_sales,
       (sum(order_rows) OVER so_far)::BIGINT AS order_count,
       CASE WHEN row_number() OVER so_far = 1 THEN 'insert' ELSE 'update' END AS change_kind
FROM added WINDOW so_far AS (PARTITION BY date_id, calendar_date ORDER BY load_month)
"""

HISTORICAL_ORDERS = (
    f"(SELECT * FROM {LANDED_ORDERS} WHERE loaded_at < TIMESTAMP '2024-05-01')"
)
DAILY_SALES_BACKFILL_SQL = f"""
WITH backfilled AS (
  SELECT date_id FROM raw_date_dim WHERE calendar_date BETWEEN '2024-04-20' AND '2024-05-10')
SELECT *, true AS rebuilt FROM ({FCT_DAILY_SALES_SQL}) SEMI JOIN backfilled USING (date_id)
UNION ALL
SELECT *, false FROM ({mart(HISTORICAL_ORDERS)}) ANTI JOIN backfilled USING (date_id)
"""


def _monthly_snapshots_sql(source: str, key: str) -> str:
    return f"""(
SELECT * EXCLUDE (change_no, loaded_at, created_at)
FROM months JOIN {source} ON loaded_at < load_month + INTERVAL 1 MONTH WHERE {key} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY load_month, {key} ORDER BY change_no DESC) = 1)"""


INCREMENTAL_RUN_SQL = f"""
WITH months AS (
  SELECT DISTINCT date_trunc('month', loaded_at)::DATE AS load_month
  FROM ({union(f"SELECT loaded_at FROM raw_{t}" for t in ("orders", "customers", "products"))}))
SELECT load_month, date_id, country, c.customer_id IS NULL OR p.product_id IS NULL AS is_held,
       count(*) AS order_count, sum({SALES}) AS total_sales
FROM {_monthly_snapshots_sql(LANDED_ORDERS, "order_id")}
LEFT JOIN {_monthly_snapshots_sql(LANDED_CUSTOMERS, "customer_id")} AS c USING (load_month, customer_id)
LEFT JOIN (SELECT load_month, product_id FROM {_monthly_snapshots_sql("raw_products", "product_id")})
  AS p USING (load_month, product_id)
GROUP BY ALL
"""
