"""DuckDB SQL equivalents of the sales and support marts."""

from orderlens.plans.incremental_sql import CUSTOMER_HISTORY_SQL, ORDERS_UPSERT_SQL
from orderlens.plans.models_sql import (
    FACT,
    LANDED_CUSTOMERS,
    LANDED_PRODUCTS,
    SALES,
    latest_records_sql,
)
from orderlens.plans.streams_sql import TICKET_SYNC_SQL

_PRODUCTS = f"""(
SELECT product_id, product_name, category, brand FROM {latest_records_sql(LANDED_PRODUCTS, "product_id")})"""

PRODUCT_SALES_ROLLUP_SQL = f"""
SELECT (3 - grouping(sales_month) - grouping(category) - grouping(brand))::INT AS depth,
       sales_month, category, brand, count(*) AS order_count,
       coalesce(sum(quantity), 0)::DECIMAL(38, 0) AS total_qty, sum({SALES}) AS total_sales
FROM {FACT}
LEFT JOIN (SELECT date_id, date_trunc('month', min(calendar_date))::DATE AS sales_month
           FROM raw_date_dim GROUP BY date_id) USING (date_id)
LEFT JOIN {_PRODUCTS} USING (product_id)
GROUP BY ROLLUP (sales_month, category, brand) HAVING count(*) > 0
"""

GEOGRAPHY_SALES_SQL = f"""
SELECT country, state, is_weekend, count(*) AS order_count,
       count(DISTINCT customer_id) AS customer_count, sum({SALES}) AS total_sales,
       total_sales::DOUBLE / order_count AS mean_sales
FROM {FACT}
LEFT JOIN (SELECT date_id, bool_or(is_weekend) AS is_weekend FROM raw_date_dim GROUP BY date_id)
  USING (date_id)
LEFT JOIN {latest_records_sql(LANDED_CUSTOMERS, "customer_id")} USING (customer_id)
GROUP BY country, state, is_weekend
"""

BEST_SELLING_PRODUCTS_SQL = f"""
SELECT category,
       (row_number() OVER (PARTITION BY category ORDER BY total_sales DESC, product_id))::INT
         AS sales_rank,
       product_id, product_name, total_sales,
       total_sales::DOUBLE / nullif(sum(total_sales) OVER (PARTITION BY category), 0)
         AS category_share
FROM (SELECT category, product_id, product_name, sum({SALES}) AS total_sales
      FROM {FACT} JOIN {_PRODUCTS} USING (product_id) GROUP BY ALL)
QUALIFY sales_rank <= 10
"""

ORDERS_BY_CUSTOMER_VERSION_SQL = f"""
SELECT order_id, o.customer_id, created_at::DATE AS order_date, total_amount,
       CASE WHEN version_no IS NULL THEN 'none' WHEN order_date < valid_from THEN 'before_first'
            ELSE 'valid' END AS match_kind,
       version_no, city, state, country
FROM ({ORDERS_UPSERT_SQL}) AS o LEFT JOIN ({CUSTOMER_HISTORY_SQL}) AS h
  ON o.customer_id = h.customer_id AND (version_no = 1 OR valid_from <= created_at::DATE)
     AND created_at::DATE < coalesce(valid_to, DATE 'infinity')
"""

_RESOLVED = "lower(ticket_status) IN ('solved', 'closed')"
TICKET_RESOLUTION_TIMES_SQL = f"""
SELECT date_trunc('week', opened_at)::DATE AS opened_week, priority, count(*) AS ticket_count,
       count(*) FILTER (({_RESOLVED}) IS NOT TRUE) AS open_tickets,
       count(resolved_at) AS resolved_tickets,
       quantile_cont((epoch_us(resolved_at) - epoch_us(opened_at)) / 1e6, 0.5) AS median_seconds,
       quantile_cont((epoch_us(resolved_at) - epoch_us(opened_at)) / 1e6, 0.9) AS p90_seconds
FROM ({TICKET_SYNC_SQL}) LEFT JOIN (
  SELECT ticket_id, min(updated_at) AS resolved_at FROM raw_tickets WHERE {_RESOLVED} GROUP BY 1)
  USING (ticket_id)
GROUP BY 1, 2
"""
