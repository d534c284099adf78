"""DuckDB SQL equivalents of the daily run report and check history."""

from orderlens.plans.audits_sql import (
    MODEL_TESTS_SQL,
    NEGATIVE_VALUES_SQL,
    NULL_RATES_SQL,
)
from orderlens.plans.loading_sql import STAR_SEED_LOAD_SQL
from orderlens.plans.models_sql import (
    BUILD_MODELS_SQL,
    FACT,
    FCT_DAILY_SALES_SQL,
    as_of_previous_close,
)
from orderlens.plans.quality_sql import FINDING_COUNTS, QUALITY_PASS_SQL

DAILY_RUN_SQL = f"""
WITH findings AS {FINDING_COUNTS},
outputs(output_name, row_count, amount_sum) AS (
  SELECT 'fact_orders', count(*), coalesce(sum(total_amount), 0) FROM {FACT}
  UNION ALL SELECT 'dim_customers', count(*), NULL FROM raw_customers
  UNION ALL SELECT 'dim_products', count(*), NULL FROM raw_products
  UNION ALL SELECT 'dim_date', count(*), NULL FROM raw_date_dim
  UNION ALL
  SELECT 'fct_daily_sales', count(*), coalesce(sum(total_sales), 0) FROM ({FCT_DAILY_SALES_SQL})
  UNION ALL
  SELECT 'star_fact_orders', count(*), coalesce(sum(total_amount), 0) FROM ({STAR_SEED_LOAD_SQL})
  UNION ALL SELECT 'iqr_quantity', iqr_quantity, NULL FROM findings
  UNION ALL SELECT 'zscore_amount', zscore_amount, NULL FROM findings
  UNION ALL SELECT 'fk_breaks', fk_breaks, NULL FROM findings)
SELECT *, (SELECT CASE WHEN passed THEN 'passed' ELSE 'failed' END FROM findings) AS run_outcome
FROM outputs
"""

_RUN_OUTCOMES = f"""
WITH found AS (
  SELECT model, column_name, 'non_negative' AS check_name FROM ({NEGATIVE_VALUES_SQL})
  UNION ALL
  SELECT 'fact_orders',
         CASE check_name WHEN 'iqr_quantity' THEN 'quantity'
                         WHEN 'zscore_amount' THEN 'total_amount'
                         ELSE issue[9:] || '_id' END, check_name
  FROM ({QUALITY_PASS_SQL})),
listed(model, column_names, check_name) AS (VALUES
  ('fact_orders', ['quantity', 'unit_price', 'total_amount'], 'non_negative'),
  ('dim_products', ['unit_price'], 'non_negative'),
  ('fct_daily_sales', ['total_qty', 'total_sales'], 'non_negative'),
  ('fact_orders', ['quantity'], 'iqr_quantity'),
  ('fact_orders', ['total_amount'], 'zscore_amount'),
  ('fact_orders', ['customer_id', 'product_id'], 'fk_breaks')),
counted AS (
  SELECT model, column_name, check_name, count(found.model) AS failures
  FROM (SELECT *, unnest(column_names) AS column_name FROM listed)
  LEFT JOIN found USING (model, column_name, check_name) GROUP BY ALL
  UNION ALL SELECT * EXCLUDE (outcome) FROM ({MODEL_TESTS_SQL})
  UNION ALL SELECT model, column_name, 'null_rate', null_count FROM ({NULL_RATES_SQL}))
SELECT model, column_name, check_name, row_count AS rows_checked, failures,
       failures / nullif(row_count, 0) AS failure_rate
FROM counted JOIN ({BUILD_MODELS_SQL}) USING (model)
"""
RUN_CHECK_HISTORY_SQL = f"""
SELECT *, lag(failure_rate) OVER (PARTITION BY model, column_name, check_name ORDER BY run_no)
            AS previous_rate,
       CASE WHEN check_name = 'null_rate' THEN 'measured' WHEN failures = 0 THEN 'pass'
            ELSE 'fail' END AS outcome
FROM (SELECT 1 AS run_no, * FROM ({as_of_previous_close(_RUN_OUTCOMES)})
      UNION ALL SELECT 2, * FROM ({_RUN_OUTCOMES}))
"""
