"""Data quality checks on the fact table, the quality gate, and reports on the findings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.amounts import sales
from orderlens.models import star_load
from orderlens.models.shop import Shop
from orderlens.operators.rows import any_of, create_literal_df
from orderlens.operators.totals import sum_by_key
from orderlens.plans.defaults import REFERENCE_TIME, PREVIOUS_CLOSE
from orderlens.quality.findings import (
    FLAG_COLUMNS,
    Baselines,
    DimensionKeys,
    flag_orders,
)
from orderlens.quality.gate import QualityGate, QualityPass
from orderlens.quality.history import FindingLog
from orderlens.sources.warehouse import Warehouse

# Values that operators commonly use for the fail-on-findings setting; None means unset.
USUAL_SETTINGS = (None, "true", "YES", "1", "false", "on", "")


def quality_pass(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write and return all fact table findings with suggested fixes.

    If ``strict``, raise after writing when there are any findings.
    """
    return _run_quality_pass(spark, data_dir, out_dir, strict).findings()


def star_quality_pass(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    clock: datetime = REFERENCE_TIME,
) -> DataFrame:
    """Load the constrained star schema tables, then run the quality checks on them by name."""
    warehouse = Warehouse(spark, out_dir)
    star_load.load_star(
        warehouse, star_load.StarInputs.of(Shop(spark, data_dir)), clock
    )
    checks = QualityPass(warehouse, "quality.star_findings")
    checks.run_on(star_load.NAMESPACE, QualityGate(strict))
    return checks.findings().drop("issue")


def quality_gate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Sequence[str | None] = USUAL_SETTINGS,
) -> DataFrame:
    """Return the gate's outcome on the current findings for each fail-on-findings setting."""
    counts = _run_quality_pass(spark, data_dir, out_dir, strict=False).counts()
    gates = [QualityGate.from_setting(setting) for setting in settings]
    return create_literal_df(
        spark,
        {
            "setting": [
                "unset" if setting is None else setting for setting in settings
            ],
            "iqr_findings": [counts["iqr_quantity"]] * len(gates),
            "zscore_findings": [counts["zscore_amount"]] * len(gates),
            "fk_findings": [counts["fk_breaks"]] * len(gates),
            "fail_enabled": [gate.fail_enabled for gate in gates],
            "outcome": [gate.outcome(counts) for gate in gates],
        },
    )


def findings_log_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = 20
) -> DataFrame:
    """Return each check's finding count and its first ``size`` findings as JSON records."""
    return _run_quality_pass(spark, data_dir, out_dir, strict=False).sample(size)


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows flagged by each check and sum the sales of flagged rows per ``date_id``."""
    shop = Shop(spark, data_dir)
    orders = shop.orders().withColumn("sales", sales())
    is_flagged = any_of(map(F.col, FLAG_COLUMNS.values()))
    row_metrics = flag_orders(
        orders, Baselines.fit(orders), DimensionKeys.of(shop)
    ).select(
        "date_id",
        F.lit(1).alias("row_count"),
        *[F.col(flag).alias(f"{flag}s") for flag in FLAG_COLUMNS.values()],
        is_flagged.alias("flagged_rows"),
        F.when(is_flagged, F.col("sales")).alias("flagged_sales"),
    )
    flagged_rate = (F.col("flagged_rows") / F.col("row_count")).alias("flagged_rate")
    return sum_by_key(row_metrics, "date_id").select(
        *row_metrics.columns[:-1], flagged_rate, "flagged_sales"
    )


def finding_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    previous_close: datetime = PREVIOUS_CLOSE,
) -> DataFrame:
    """Classify findings as new, open or resolved since the previous close, with their baselines.

    A new finding is 'newly_flagged' if its row existed in the previous run, otherwise 'new_row'.
    """
    finding_log = FindingLog(Warehouse(spark, out_dir))
    for run_no, loaded_before in enumerate([previous_close, None], 1):
        shop = Shop(spark, data_dir, loaded_before)
        finding_log.record(run_no, shop.orders("change_no"), DimensionKeys.of(shop))
    return finding_log.changes(2)


def _run_quality_pass(
    spark: SparkSession, data_dir: str, out_dir: str | None, strict: bool
) -> QualityPass:
    shop = Shop(spark, data_dir)
    checks = QualityPass(Warehouse(spark, out_dir))
    checks.run(shop.orders(), DimensionKeys.of(shop), QualityGate(strict))
    return checks
