"""DuckDB SQL equivalents of the exact (non-approximate) customer analytics jobs."""

from orderlens.plans.incremental_sql import ORDERS_UPSERT_SQL
from orderlens.plans.models_sql import FACT, LANDED_CUSTOMERS, SALES, latest_records_sql
from orderlens.plans.streams_sql import CLICKS, TICKET_SYNC_SQL, with_session_start

CUSTOMER_OVERVIEW_SQL = f"""
SELECT customer_id, email, country, coalesce(orders, 0) AS order_count,
       coalesce(sales, 0) AS total_sales, first_order_at, last_order_at,
       coalesce(clicks, 0) AS click_count, coalesce(tickets, 0) AS ticket_count,
       coalesce(unsolved, 0) AS open_tickets
FROM {latest_records_sql(LANDED_CUSTOMERS, "customer_id")}
LEFT JOIN (SELECT customer_id, count(*) AS orders, sum({SALES}) AS sales,
                  min(created_at) AS first_order_at, max(created_at) AS last_order_at
           FROM ({ORDERS_UPSERT_SQL}) GROUP BY ALL) USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS clicks FROM {CLICKS} GROUP BY ALL) USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS tickets,
                  count(*) FILTER ((lower(ticket_status) IN ('solved', 'closed')) IS NOT TRUE)
                    AS unsolved
           FROM ({TICKET_SYNC_SQL}) GROUP BY ALL) USING (customer_id)
"""

COHORT_RETENTION_SQL = f"""
WITH dated AS (SELECT * FROM {FACT} WHERE customer_id IS NOT NULL AND created_at IS NOT NULL),
cohorts AS (
  SELECT customer_id, date_trunc('month', min(created_at))::DATE AS cohort_month,
         count(*) OVER (PARTITION BY cohort_month) AS cohort_size
  FROM dated GROUP BY customer_id)
SELECT cohort_month, date_diff('month', cohort_month, created_at)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM dated JOIN cohorts USING (customer_id) GROUP BY cohort_month, months_since, cohort_size
"""

CUSTOMER_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE held AS (
  SELECT DISTINCT customer_id, nullif(email, '') AS email
  FROM {LANDED_CUSTOMERS} WHERE customer_id IS NOT NULL),
reached(customer_id, other_id) AS (
  SELECT customer_id, customer_id FROM held
  UNION
  SELECT reached.customer_id, neighbour.customer_id
  FROM reached JOIN held ON held.customer_id = other_id
  JOIN held AS neighbour ON neighbour.email = held.email)
SELECT customer_id, min(other_id) AS master_customer_id, count(*) AS group_size
FROM reached GROUP BY customer_id
"""

CLICK_SESSIONS_SQL = f"""
SELECT visitor_id, session_start, max(event_ts) AS session_end, count(*) AS click_count,
       any_value(customer_id ORDER BY event_ts DESC, click_id DESC) AS customer_id
FROM {with_session_start(CLICKS)} GROUP BY visitor_id, session_start
"""

SESSION_CONVERSION_SQL = f"""
WITH orders AS {FACT},
views AS (
  SELECT *, min(event_ts) FILTER (lower(click_type) = 'product_view')
              OVER (PARTITION BY visitor_id, session_start) AS viewed_at
  FROM {with_session_start(CLICKS)}),
carts AS (
  SELECT *, min(event_ts) FILTER (lower(click_type) = 'add_to_cart' AND event_ts >= viewed_at)
              OVER (PARTITION BY visitor_id, session_start) AS carted_at
  FROM views),
funnel AS (
  SELECT visitor_id, session_start, min(viewed_at) AS viewed_at, min(carted_at) AS carted_at,
         min(event_ts) FILTER (lower(click_type) = 'checkout' AND event_ts >= carted_at) AS paid_at
  FROM carts GROUP BY visitor_id, session_start),
sessions AS (
  SELECT *, EXISTS (SELECT 1 FROM orders
                    WHERE customer_id = visit.customer_id
                      AND created_at BETWEEN session_start AND session_end + INTERVAL 30 MINUTES)
              AS ordered
  FROM ({CLICK_SESSIONS_SQL}) AS visit)
SELECT session_start::DATE AS session_date, count(*) AS session_count, count(viewed_at) AS viewed,
       count(carted_at) AS carted, count(paid_at) AS checked_out,
       count(*) FILTER (ordered) AS converted
FROM sessions JOIN funnel USING (visitor_id, session_start) GROUP BY ALL
"""
