"""DuckDB SQL for the reconciliation checks."""

from orderlens.plans.audits_sql import is_missing_key_sql
from orderlens.plans.models_sql import (
    CUSTOMER_ATTRIBUTES,
    FACT,
    FCT_DAILY_SALES_SQL,
    LANDED_CUSTOMERS,
    LANDED_ORDERS,
    LANDED_PRODUCTS,
    SALES,
    latest_records_sql,
    union,
)
from orderlens.plans.streams_sql import TICKET_SYNC_SQL

CATALOG_PRICE_MISMATCHES_SQL = f"""
WITH known AS (
  SELECT orders.product_id, orders.loaded_at,
         arg_max_null(products.unit_price, products.change_no) AS list_price
  FROM (SELECT DISTINCT product_id, loaded_at FROM raw_orders) AS orders
  JOIN {LANDED_PRODUCTS} AS products
    ON products.product_id = orders.product_id AND products.loaded_at <= orders.loaded_at
  GROUP BY ALL)
SELECT order_id, product_id, loaded_at, unit_price, list_price,
       (unit_price - list_price)::DECIMAL(12, 2) AS price_gap
FROM {LANDED_ORDERS} JOIN known USING (product_id, loaded_at) WHERE unit_price <> list_price
"""

IMPUTATION_AUDIT_SQL = f"""
WITH fact AS (
  SELECT date_id,
         count(total_amount) AS reported_rows,
         count(quantity * unit_price) FILTER (total_amount IS NULL) AS imputed_rows,
         count(*) - reported_rows - imputed_rows AS zeroed_rows,
         coalesce(sum(total_amount), 0) AS reported_sales,
         coalesce(sum(quantity * unit_price) FILTER (total_amount IS NULL), 0) AS imputed_sales
  FROM {FACT} GROUP BY date_id),
mart AS (SELECT date_id, sum(total_sales) AS mart_sales FROM ({FCT_DAILY_SALES_SQL}) GROUP BY ALL)
SELECT fact.*, mart_sales, mart_sales - reported_sales - imputed_sales AS unexplained_sales
FROM fact JOIN mart ON fact.date_id IS NOT DISTINCT FROM mart.date_id
"""

DAILY_NET_SALES_SQL = f"""
WITH sorted_out AS (
  SELECT date_id, {SALES} AS sales,
         CASE WHEN row_number() OVER (PARTITION BY change_no) > 1 THEN 'copy'
              WHEN EXISTS (SELECT 1 FROM raw_orders
                           WHERE order_id = own.order_id AND change_no > own.change_no) THEN 'old'
              WHEN upper(trim(order_status, ' ')) IN ('CANCELLED', 'RETURNED') THEN 'void'
              ELSE 'net' END AS kind
  FROM {LANDED_ORDERS} AS own)
SELECT date_id, sum(sales) AS gross_sales,
       coalesce(sum(sales) FILTER (kind = 'copy'), 0) AS copied_sales,
       coalesce(sum(sales) FILTER (kind = 'old'), 0) AS superseded_sales,
       coalesce(sum(sales) FILTER (kind = 'void'), 0) AS voided_sales,
       coalesce(sum(sales) FILTER (kind = 'net'), 0) AS net_sales,
       count(*) FILTER (kind = 'net') AS net_orders
FROM sorted_out GROUP BY date_id
"""

_DIFFERING_ATTRIBUTES = union(
    f"""
SELECT customer_id, '{name}', feed.{name}, snapshot.{name}
FROM feed JOIN snapshot USING (customer_id) WHERE feed.{name} IS DISTINCT FROM snapshot.{name}"""
    for name in ("first_name", "last_name", "email", "city", "state", "country")
)
_LATEST_SNAPSHOT_DATE = "(SELECT max(snapshot_date) FROM customer_snapshots)"
_CUSTOMERS_AS_OF_SNAPSHOT = f"(SELECT * FROM {LANDED_CUSTOMERS} WHERE loaded_at::DATE <= {_LATEST_SNAPSHOT_DATE})"
CUSTOMER_FEED_DRIFT_SQL = f"""
WITH feed AS {latest_records_sql(_CUSTOMERS_AS_OF_SNAPSHOT, "customer_id")},
snapshot AS (
  SELECT customer_id, {CUSTOMER_ATTRIBUTES}
  FROM customer_snapshots WHERE snapshot_date = {_LATEST_SNAPSHOT_DATE})
SELECT customer_id, 'missing_in_feed' AS difference, NULL AS feed_value, NULL AS snapshot_value
FROM snapshot ANTI JOIN feed USING (customer_id)
UNION ALL
SELECT customer_id, 'missing_in_snapshot', NULL, NULL
FROM feed ANTI JOIN snapshot USING (customer_id)
UNION ALL
{_DIFFERING_ATTRIBUTES}
"""

TICKET_LINK_BREAKS_SQL = f"""
WITH flagged AS (
  SELECT ticket_id, customer_id, order_id, buyer_id, customer_id <> buyer_id AS other_buyer,
         customer_id IS NOT NULL AND {is_missing_key_sql("customer_id", "raw_customers")} AS unknown_customer,
         order_id IS NOT NULL AND {is_missing_key_sql("order_id", "raw_orders")} AS unknown_order
  FROM ({TICKET_SYNC_SQL})
  LEFT JOIN (SELECT order_id, customer_id AS buyer_id FROM {latest_records_sql("raw_orders", "order_id")})
    USING (order_id))
SELECT issue, ticket_id, customer_id, order_id, buyer_id
FROM (UNPIVOT flagged ON unknown_customer, unknown_order, other_buyer INTO NAME issue VALUE applies)
WHERE applies
"""
