"""DuckDB SQL for the remediation, manual review and quarantine plans."""

from orderlens.plans.models_sql import SALES
from orderlens.plans.quality_sql import FLAGGED_FACT

_IDS_AND_MEASURES = (
    "order_id, customer_id, product_id, date_id, quantity, unit_price, total_amount"
)
_FACT_COLUMNS = f"{_IDS_AND_MEASURES}, order_status, created_at"
_LOWER = "(q1 - 1.5 * (q3 - q1))"
_UPPER = "(q3 + 1.5 * (q3 - q1))"
_MEDIAN_CENTS = """
median((total_amount * 100)::BIGINT) FILTER (NOT amount_outlier) OVER (PARTITION BY product_id)"""

RECOMPUTE_TOTALS_SQL = f"""
SELECT order_id, product_id, quantity, unit_price, total_amount,
       (CASE WHEN imputed THEN quantity * unit_price ELSE total_amount END)::DECIMAL(38, 2)
         AS repaired_amount,
       imputed
FROM (SELECT *, quantity IS NOT NULL AND unit_price IS NOT NULL
                AND (amount_outlier OR total_amount IS NULL) AS imputed
      FROM {FLAGGED_FACT})
"""

PRODUCT_MEDIAN_TOTALS_SQL = f"""
SELECT order_id, product_id, total_amount,
       CASE WHEN amount_outlier THEN {_MEDIAN_CENTS} / 100 ELSE total_amount::DOUBLE END
         AS repaired_amount,
       amount_outlier AS imputed
FROM {FLAGGED_FACT}
"""

CLAMP_QUANTITIES_SQL = f"""
SELECT order_id, quantity,
       CASE WHEN quantity < {_LOWER} THEN {_LOWER} WHEN quantity > {_UPPER} THEN {_UPPER}
            ELSE quantity::DOUBLE END AS clamped_quantity,
       quantity_outlier AS imputed
FROM {FLAGGED_FACT}
"""

MANUAL_REVIEW_SPLIT_SQL = f"""
SELECT {_FACT_COLUMNS}, greatest({_LOWER} - quantity, quantity - {_UPPER}) AS excess,
       rank() OVER (ORDER BY excess DESC) AS review_rank
FROM {FLAGGED_FACT} WHERE quantity_outlier
"""

QUARANTINE_ORPHANS_SQL = f"""
SELECT {_FACT_COLUMNS}, missing_customer, missing_product
FROM {FLAGGED_FACT} WHERE missing_customer OR missing_product
"""

_LOAD_MONTH = "date_trunc('month', loaded_at)::DATE"
QUARANTINE_RELEASE_SQL = f"""
SELECT order_id, customer_id, product_id, change_no, {_LOAD_MONTH} AS quarantined_month,
       CASE WHEN customer_since > product_since THEN customer_since
            WHEN customer_since <= product_since THEN product_since END AS released_month
FROM raw_orders
LEFT JOIN (SELECT customer_id, min({_LOAD_MONTH}) AS customer_since FROM raw_customers GROUP BY ALL)
  USING (customer_id)
LEFT JOIN (SELECT product_id, min({_LOAD_MONTH}) AS product_since FROM raw_products GROUP BY ALL)
  USING (product_id)
WHERE released_month IS NULL OR released_month > quarantined_month
"""

REMEDIATION_RUN_SQL = f"""
SELECT {_IDS_AND_MEASURES},
       CASE WHEN missing_customer OR missing_product THEN 'quarantine'
            WHEN quantity_outlier THEN 'review'
            WHEN NOT amount_outlier THEN 'clean'
            WHEN quantity IS NULL OR unit_price IS NULL THEN 'median'
            ELSE 'recomputed' END AS route,
       (CASE route WHEN 'clean' THEN total_amount
                   WHEN 'recomputed' THEN quantity * unit_price
                   WHEN 'median' THEN round({_MEDIAN_CENTS})::BIGINT * 0.01 END)::DECIMAL(38, 2)
         AS final_amount,
       route IN ('recomputed', 'median') AS imputed
FROM {FLAGGED_FACT}
"""

REMEDIATED_DAILY_SALES_SQL = f"""
SELECT date_id, calendar_date,
       coalesce(sum(quantity) FILTER (NOT held), 0)::DECIMAL(38, 0) AS total_qty,
       coalesce(sum(coalesce(final_amount, quantity * unit_price)) FILTER (NOT held), 0)
         AS total_sales,
       count(*) FILTER (NOT held) AS order_count,
       count(*) FILTER (held) AS held_rows,
       sum({SALES}) AS original_sales
FROM (SELECT *, route IN ('quarantine', 'review') AS held FROM ({REMEDIATION_RUN_SQL}))
LEFT JOIN raw_date_dim USING (date_id)
GROUP BY ALL
"""
