"""DuckDB SQL for the expected output of each streaming job after it has processed all input."""

from orderlens.plans.audits_sql import is_missing_key_sql
from orderlens.plans.incremental_sql import HISTORICAL_ORDERS
from orderlens.plans.loading_sql import ID_FIELDS, VALIDATED_LINES
from orderlens.plans.models_sql import (
    FACT,
    FCT_DAILY_SALES_SQL,
    LANDED_ORDERS,
    ORDER_VALUES,
)
from orderlens.plans.outliers_sql import OUTSIDE_FENCES

CLICKS = "(SELECT DISTINCT * FROM raw_clicks)"
_ON_TIME = "event_ts BETWEEN loaded_at - INTERVAL 2 HOURS AND loaded_at"
_ON_TIME_CLICKS = f"(SELECT * FROM {CLICKS} WHERE {_ON_TIME})"


def with_session_start(clicks: str) -> str:
    return f"""(
SELECT *, max(opens_at) OVER (PARTITION BY visitor_id ORDER BY event_ts) AS session_start
FROM (
  SELECT *, CASE WHEN lag(event_ts) OVER (PARTITION BY visitor_id ORDER BY event_ts)
                      >= event_ts - INTERVAL 30 MINUTES THEN NULL ELSE event_ts END AS opens_at
  FROM {clicks} WHERE visitor_id IS NOT NULL AND event_ts IS NOT NULL))"""


ORDER_FILE_LANDING_SQL = f"""
SELECT file_id, line_no, {", ".join(f"{value} AS {name}" for name, value in ID_FIELDS.items())},
       {ORDER_VALUES}
FROM {VALIDATED_LINES} WHERE reason IS NULL
"""

_TEXT_MEMBERS = ", ".join(
    f"CASE WHEN json_type(body, '$.{name}') = 'VARCHAR' THEN body ->> '$.{name}' END AS {name}"
    for name in ("page", "device", "referrer")
)
CLICK_LANDING_SQL = f"""
SELECT click_id, visitor_id, customer_id, product_id, lower(click_type) AS click_type, event_ts,
       loaded_at::DATE AS load_date, body IS NOT NULL AS payload_ok, {_TEXT_MEMBERS},
       CASE WHEN json_type(body, '$.dwell_ms') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(body ->> '$.dwell_ms' AS BIGINT) END AS dwell_ms
FROM (SELECT *, CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN payload END AS body
      FROM {CLICKS})
"""

TICKET_SYNC_SQL = """
SELECT ticket_id, sync_id, customer_id, order_id, ticket_status, priority, message_text,
       len(tags)::INT AS tag_count, opened_at, updated_at
FROM raw_tickets
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC, sync_id DESC) = 1
        AND is_deleted IS NOT TRUE
"""

STREAM_CLICK_SESSIONS_SQL = f"""
SELECT visitor_id, session_start, max(event_ts) AS session_end, count(*) AS click_count
FROM {with_session_start(_ON_TIME_CLICKS)}
GROUP BY visitor_id, session_start
QUALIFY session_end < max(session_end) OVER () - INTERVAL 150 MINUTES
"""

STREAM_CLICK_LATENESS_SQL = f"""
SELECT date_trunc('hour', event_ts) AS event_hour,
       count(*) FILTER ({_ON_TIME}) AS on_time_clicks,
       count(*) FILTER (loaded_at > event_ts + INTERVAL 2 HOURS) AS late_clicks,
       count(*) FILTER (event_ts > loaded_at) AS ahead_clicks,
       count(*) FILTER ({_ON_TIME} AND lower(click_type) = 'checkout') AS checkouts
FROM {CLICKS} WHERE event_ts IS NOT NULL GROUP BY ALL
"""

STREAM_ORDER_CHECKS_SQL = f"""
SELECT *, concat_ws(',',
  CASE WHEN order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR date_id IS NULL
         OR quantity IS NULL OR unit_price IS NULL OR total_amount IS NULL THEN 'not_null' END,
  CASE WHEN quantity <= 0 THEN 'quantity_positive' END,
  CASE WHEN unit_price < 0 THEN 'price_non_negative' END,
  CASE WHEN total_amount < 0 THEN 'total_non_negative' END,
  CASE WHEN total_amount <> quantity * unit_price THEN 'total_matches' END) AS broken_rules
FROM {FACT} WHERE broken_rules <> ''
"""

STREAM_DAILY_SALES_SQL = FCT_DAILY_SALES_SQL

STREAM_QUALITY_SCREEN_SQL = f"""
WITH history AS {HISTORICAL_ORDERS},
moments AS (
  SELECT product_id, avg(total_amount) AS mean, stddev_samp(total_amount) AS std
  FROM history GROUP BY product_id HAVING min(total_amount) < max(total_amount)),
scored AS (
  SELECT *, (total_amount - mean) / std AS score,
         (SELECT quantile_cont(quantity::DOUBLE, 0.25) FROM history) AS q1,
         (SELECT quantile_cont(quantity::DOUBLE, 0.75) FROM history) AS q3
  FROM {LANDED_ORDERS} LEFT JOIN moments USING (product_id)
  WHERE loaded_at >= TIMESTAMP '2024-05-01'),
flagged AS (
  SELECT *, {OUTSIDE_FENCES.format("quantity")} AS iqr_quantity, abs(score) >= 3 AS zscore_amount,
         {is_missing_key_sql("customer_id", "raw_customers")} AS missing_customer,
         {is_missing_key_sql("product_id", "raw_products")} AS missing_product
  FROM scored)
SELECT change_no, order_id, product_id, issue,
       CASE WHEN issue = 'zscore_amount' THEN score END AS zscore
FROM (UNPIVOT flagged ON iqr_quantity, zscore_amount, missing_customer, missing_product
      INTO NAME issue VALUE applies)
WHERE applies
"""

STREAM_ORDER_ATTRIBUTION_SQL = f"""
SELECT change_no, click_id, order_id, customer_id, product_id, event_ts, created_at
FROM (SELECT DISTINCT * FROM {LANDED_ORDERS}
      WHERE created_at BETWEEN loaded_at - INTERVAL 48 HOURS AND loaded_at)
JOIN {_ON_TIME_CLICKS} USING (customer_id, product_id)
WHERE event_ts BETWEEN created_at - INTERVAL 60 MINUTES AND created_at
"""
