"""DuckDB SQL for the data quality checks and their reports."""

from orderlens.plans.audits_sql import is_missing_key_sql
from orderlens.plans.loading_sql import STAR_SEED_LOAD_SQL
from orderlens.plans.models_sql import FACT, LANDED_ORDERS, SALES, as_of_previous_close
from orderlens.plans.outliers_sql import OUTSIDE_FENCES, with_quartiles, with_zscore
from orderlens.quality.findings import SUGGESTIONS


def _with_outlier_flags(fact: str) -> str:
    return f"""(
SELECT *, ({OUTSIDE_FENCES.format("quantity")}) IS TRUE AS quantity_outlier,
          (abs(zscore) >= 3) IS TRUE AS amount_outlier
FROM {with_zscore(with_quartiles(fact, "quantity"), "product_id", "total_amount")})"""


def _with_all_flags(fact: str) -> str:
    return f"""(
SELECT *, {is_missing_key_sql("customer_id", "raw_customers")} AS missing_customer,
          {is_missing_key_sql("product_id", "raw_products")} AS missing_product
FROM {_with_outlier_flags(fact)})"""


FLAGGED_FACT = _with_all_flags(FACT)

_OUTLIER_FINDINGS = f"""
SELECT 'iqr_quantity' AS check_name, NULL::VARCHAR AS issue, order_id, product_id,
       quantity::DOUBLE AS observed, NULL::DOUBLE AS zscore,
       '{SUGGESTIONS["iqr_quantity"]}' AS suggestion
FROM flagged WHERE quantity_outlier
UNION ALL
SELECT 'zscore_amount', NULL, order_id, product_id, total_amount::DOUBLE, zscore,
       '{SUGGESTIONS["zscore_amount"]}'
FROM flagged WHERE amount_outlier
"""

QUALITY_PASS_SQL = f"""
WITH flagged AS {FLAGGED_FACT}
{_OUTLIER_FINDINGS}
UNION ALL
SELECT 'fk_breaks', issue, order_id, product_id, NULL, NULL, '{SUGGESTIONS["fk_breaks"]}'
FROM (UNPIVOT flagged ON missing_customer, missing_product INTO NAME issue VALUE applies)
WHERE applies
"""

STAR_QUALITY_PASS_SQL = f"""
WITH flagged AS {_with_outlier_flags(f"({STAR_SEED_LOAD_SQL})")}
SELECT * EXCLUDE (issue) FROM ({_OUTLIER_FINDINGS})
"""

FINDING_COUNTS = f"""(
SELECT count(*) FILTER (check_name = 'iqr_quantity') AS iqr_quantity,
       count(*) FILTER (check_name = 'zscore_amount') AS zscore_amount,
       count(*) FILTER (check_name = 'fk_breaks') AS fk_breaks,
       count(*) = 0 AS passed
FROM ({QUALITY_PASS_SQL}))"""

QUALITY_GATE_SQL = f"""
SELECT setting, iqr_quantity AS iqr_findings, zscore_amount AS zscore_findings,
       fk_breaks AS fk_findings, lower(setting) IN ('unset', '1', 'true', 'yes') AS fail_enabled,
       CASE WHEN passed THEN 'passed' WHEN fail_enabled THEN 'failed' ELSE 'warned' END AS outcome
FROM (SELECT unnest(['unset', 'true', 'YES', '1', 'false', 'on', '']) AS setting, *
      FROM {FINDING_COUNTS})
"""

QUALITY_TREND_SQL = f"""
SELECT date_id, count(*) AS row_count,
       count(*) FILTER (quantity_outlier) AS quantity_outliers,
       count(*) FILTER (amount_outlier) AS amount_outliers,
       count(*) FILTER (missing_customer) AS missing_customers,
       count(*) FILTER (missing_product) AS missing_products,
       count(*) FILTER (flagged) AS flagged_rows,
       flagged_rows / row_count AS flagged_rate,
       coalesce(sum({SALES}) FILTER (flagged), 0) AS flagged_sales
FROM (SELECT *, quantity_outlier OR amount_outlier OR missing_customer OR missing_product AS flagged
      FROM {FLAGGED_FACT})
GROUP BY date_id
"""

_RUN_FINDINGS = f"""
SELECT DISTINCT ON (change_no, issue) change_no, issue, order_id,
       CASE issue WHEN 'iqr_quantity' THEN quantity::DOUBLE
                  WHEN 'zscore_amount' THEN total_amount::DOUBLE END AS observed,
       if(issue = 'iqr_quantity', q1, NULL) AS q1, if(issue = 'iqr_quantity', q3, NULL) AS q3,
       if(issue = 'zscore_amount', mean, NULL) AS mean_amt,
       if(issue = 'zscore_amount', std, NULL) AS std_amt
FROM (UNPIVOT {_with_all_flags(LANDED_ORDERS)}
      ON quantity_outlier AS iqr_quantity, amount_outlier AS zscore_amount,
         missing_customer, missing_product
      INTO NAME issue VALUE applies)
WHERE applies
"""
FINDING_CHANGES_SQL = f"""
WITH earlier AS ({as_of_previous_close(_RUN_FINDINGS)}), later AS ({_RUN_FINDINGS})
SELECT change_no, issue, later.order_id,
       CASE WHEN earlier.issue IS NOT NULL THEN 'open'
            WHEN change_no IN ({as_of_previous_close("SELECT change_no FROM raw_orders")})
            THEN 'newly_flagged' ELSE 'new_row' END AS finding_status,
       later.* EXCLUDE (change_no, issue, order_id)
FROM later LEFT JOIN earlier USING (change_no, issue)
UNION ALL BY NAME
SELECT *, 'resolved' AS finding_status FROM earlier ANTI JOIN later USING (change_no, issue)
"""
