"""DuckDB SQL for the exact outlier checks."""

from orderlens.plans.models_sql import FACT

OUTSIDE_FENCES = "{0} NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)"


def with_quartiles(relation: str, column: str) -> str:
    return f"""(
SELECT *, quantile_cont({column}::DOUBLE, 0.25) OVER () AS q1,
          quantile_cont({column}::DOUBLE, 0.75) OVER () AS q3
FROM {relation})"""


def with_zscore(relation: str, group_key: str, column: str) -> str:
    return f"""(
SELECT *, avg({column}::DOUBLE) OVER peers AS mean, stddev_samp({column}::DOUBLE) OVER peers AS std,
       CASE WHEN {group_key} IS NOT NULL AND min({column}) OVER peers < max({column}) OVER peers
            THEN ({column}::DOUBLE - mean) / std END AS zscore
FROM {relation} WINDOW peers AS (PARTITION BY {group_key}))"""


IQR_QUANTITY_OUTLIERS_SQL = f"""
SELECT order_id, quantity, q1, q3 FROM {with_quartiles(FACT, "quantity")}
WHERE {OUTSIDE_FENCES.format("quantity")}
"""

ZSCORE_AMOUNT_OUTLIERS_SQL = f"""
SELECT order_id, product_id, total_amount, mean AS mean_amt, std AS std_amt, zscore
FROM {with_zscore(FACT, "product_id", "total_amount")} WHERE abs(zscore) >= 3
"""

_FINITE_EVENTS = "(SELECT * FROM events WHERE isfinite(value))"
IQR_EVENT_OUTLIERS_SQL = f"""
SELECT event_id, value, CASE WHEN value < q1 THEN 'low' ELSE 'high' END AS side, q1, q3
FROM {with_quartiles(_FINITE_EVENTS, "value")} WHERE {OUTSIDE_FENCES.format("value")}
"""

ZSCORE_EVENT_OUTLIERS_SQL = f"""
SELECT event_id, event_type, value, mean AS mean_value, std AS std_value, zscore
FROM {with_zscore(_FINITE_EVENTS, "event_type", "value")} WHERE abs(zscore) >= 3
"""

PRODUCT_AMOUNT_BASELINES_SQL = f"""
WITH totals AS (
  SELECT product_id, (total_amount * 100)::DOUBLE AS cents,
         quantile_cont(cents, 0.25) OVER (PARTITION BY product_id) AS q1,
         quantile_cont(cents, 0.75) OVER (PARTITION BY product_id) AS q3
  FROM {FACT} WHERE product_id IS NOT NULL AND total_amount IS NOT NULL)
SELECT product_id, count(*) AS amount_count, max(q1) / 100 AS q1, median(cents) / 100 AS median_amt,
       max(q3) / 100 AS q3, avg(cents) / 100 AS mean_amt, stddev_samp(cents) / 100 AS std_amt,
       count(*) FILTER ({OUTSIDE_FENCES.format("cents")}) AS outside_fences
FROM totals GROUP BY product_id
"""

ZSCORE_UNTIL_STABLE_SQL = f"""
WITH RECURSIVE passes AS (
  SELECT order_id, product_id, total_amount, 1 AS round_no, zscore
  FROM {with_zscore(FACT, "product_id", "total_amount")} WHERE zscore IS NOT NULL
  UNION ALL
  SELECT order_id, product_id, total_amount, round_no + 1,
         CASE WHEN min(total_amount) OVER peers < max(total_amount) OVER peers
              THEN (total_amount - avg(total_amount) OVER peers)
                   / stddev_samp(total_amount) OVER peers END
  FROM (SELECT * FROM passes QUALIFY max(abs(zscore)) OVER (PARTITION BY product_id) >= 3)
  WHERE abs(zscore) < 3 WINDOW peers AS (PARTITION BY product_id))
SELECT * FROM passes WHERE abs(zscore) >= 3
"""
