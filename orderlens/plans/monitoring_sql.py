"""DuckDB SQL for the source monitoring reports."""

from orderlens.plans.models_sql import (
    REFERENCE_TIME,
    FCT_DAILY_SALES_SQL,
    LANDED_ORDERS,
    union,
)
from orderlens.sources.schemas import RAW_ZONE_TABLES

SOURCE_FRESHNESS_SQL = union(
    f"""
SELECT '{source}' AS source_name, count(*) AS row_count, max(loaded_at) AS last_loaded_at,
       floor((epoch_us({REFERENCE_TIME}) - epoch_us(last_loaded_at)) / 1e6)::BIGINT AS age_seconds,
       CASE WHEN age_seconds <= 43200 THEN 'pass' WHEN age_seconds <= 86400 THEN 'warn'
            ELSE 'error' END AS freshness
FROM {source}"""
    for source in (*RAW_ZONE_TABLES, "raw_clicks", "raw_tickets", "order_export_lines")
)

LOAD_DELAY_REPORT_SQL = f"""
SELECT loaded_at::DATE AS load_date, count(*) AS row_count, count(*) - count(delay) AS undated_rows,
       count(*) FILTER (delay > 86400) AS late_rows, median(delay) AS median_delay,
       quantile_cont(delay, 0.95) AS p95_delay, max(nullif(silence, 0)) AS longest_silence
FROM (
  SELECT loaded_at, (epoch_us(loaded_at) - epoch_us(created_at)) / 1e6 AS delay,
         (epoch_us(loaded_at) - epoch_us(lag(loaded_at) OVER (ORDER BY loaded_at))) / 1e6 AS silence
  FROM {LANDED_ORDERS})
GROUP BY ALL
"""

DAILY_SALES_ANOMALIES_SQL = f"""
WITH mart AS ({FCT_DAILY_SALES_SQL}),
days AS (
  SELECT unnest(generate_series(min(calendar_date), max(calendar_date), INTERVAL 1 DAY))::DATE
           AS calendar_date
  FROM mart),
volume AS (
  SELECT calendar_date, coalesce(sum(order_count), 0)::BIGINT AS order_count
  FROM days LEFT JOIN mart USING (calendar_date) GROUP BY ALL)
SELECT *,
       CASE WHEN count(*) OVER earlier = 28 THEN avg(order_count) OVER earlier END AS baseline_mean,
       CASE WHEN count(*) OVER earlier = 28 THEN stddev_samp(order_count) OVER earlier END
         AS baseline_std,
       coalesce((order_count - baseline_mean) / nullif(baseline_std, 0), 0) AS zscore,
       abs(zscore) >= 3 AS is_anomaly
FROM volume WINDOW earlier AS (ORDER BY calendar_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
"""

NULL_RATE_DRIFT_SQL = f"""
WITH cells AS (
  UNPIVOT (SELECT loaded_at::DATE AS load_date, COLUMNS(* EXCLUDE (change_no, loaded_at)) IS NULL
           FROM {LANDED_ORDERS})
  ON COLUMNS(* EXCLUDE (load_date)) INTO NAME column_name VALUE missing),
days AS (
  SELECT load_date, count(*) AS row_count, column_name, count(*) FILTER (missing) AS null_count,
         null_count / row_count AS null_rate
  FROM cells GROUP BY load_date, column_name),
usual AS (
  SELECT column_name, median(null_rate) AS usual_rate, usual_rate + 0.05 AS p
  FROM days GROUP BY column_name)
SELECT days.*, usual_rate,
       CASE WHEN p >= 1 THEN 0
            ELSE greatest((null_count - 0.5 - p * row_count) / sqrt(row_count * p * (1 - p)), 0)
       END AS zscore,
       zscore >= 3 AS is_drift
FROM days JOIN usual USING (column_name)
"""
