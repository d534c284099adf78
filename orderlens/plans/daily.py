"""Daily pipeline: load raw and star tables, build models, run checks and record completion."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.amounts import MONEY_TYPE, total
from orderlens.functions.times import timestamp_ntz_literal
from orderlens.models import star_load
from orderlens.models.publishing import (
    DAILY_SALES_TABLE,
    register_raw_tables,
    load_raw_tables,
    publish_models,
)
from orderlens.models.shop import Shop
from orderlens.models.views import STAR_VIEWS
from orderlens.operators.rows import create_literal_df, union_by_name
from orderlens.plans.defaults import REFERENCE_TIME, PREVIOUS_CLOSE
from orderlens.quality.gate import QualityGate, QualityError
from orderlens.quality.history import CheckRun
from orderlens.session import run_in_parallel
from orderlens.sources.schemas import RAW_ZONE_TABLES
from orderlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_OUTPUTS = {
    **{view.name: view.full_name for view in STAR_VIEWS},
    "fct_daily_sales": DAILY_SALES_TABLE,
    "star_fact_orders": f"{star_load.NAMESPACE}.fact_orders",
}
_AMOUNT_COLUMNS = ("total_amount", "total_sales")


class DailyRun:
    """A daily pipeline run. Stages overwrite their outputs, so it is safe to retry."""

    def __init__(
        self, shop: Shop, warehouse: Warehouse, gate: QualityGate, clock: datetime
    ):
        self._shop = shop
        self._warehouse = warehouse
        self._gate = gate
        self._clock = clock
        self._checks = CheckRun(warehouse)
        self.completions = warehouse.table(
            "runs.completed", "run_at timestamp_ntz, outcome string"
        )

    def run(self) -> None:
        """Run all stages.

        Raises :class:`QualityError` without recording completion if the quality gate fails.
        """

        def load_raw_and_build_models() -> None:
            self.land()
            self.build()

        run_in_parallel(self._shop.spark, load_raw_and_build_models, self.load_star)
        self.check()
        self.complete()

    def land(self) -> None:
        load_raw_tables(
            self._warehouse, {name: self._shop.source(name) for name in RAW_ZONE_TABLES}
        )

    def load_star(self) -> None:
        star_load.load_star(
            self._warehouse, star_load.StarInputs.of(self._shop), self._clock
        )

    def build(self) -> None:
        publish_models(self._warehouse)

    def check(self) -> None:
        """Run all quality checks, using the date (e.g. 20240701) as the history's run number."""
        self._checks.run(int(f"{self._clock:%Y%m%d}"), self._gate)

    def complete(self) -> None:
        completion_df = self._shop.spark.range(1, numPartitions=1).select(
            timestamp_ntz_literal(self._clock).alias("run_at"),
            F.lit(self._outcome()).alias("outcome"),
        )
        self.completions.append(completion_df, f"{self._clock:%Y%m%dT%H%M%S}")
        log.info("the run of %s is complete", self._clock)

    def report(self) -> DataFrame:
        """Return row counts and amount totals of published outputs, and each check's finding count."""
        spark = self._shop.spark
        counts = self._checks.quality_pass.counts()
        findings = create_literal_df(
            spark, {"output_name": [*counts], "row_count": [*counts.values()]}
        )
        summaries = [
            _summarize_output(name, self._warehouse.published(table))
            for name, table in _OUTPUTS.items()
        ]
        return union_by_name([*summaries, findings]).withColumn(
            "run_outcome", F.lit(self._outcome())
        )

    def _outcome(self) -> str:
        return self._gate.outcome(self._checks.quality_pass.counts())


def daily_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fail_on_issue: str | None = None,
    clock: datetime = REFERENCE_TIME,
    strict: bool = False,
) -> DataFrame:
    """Run the daily pipeline and return a summary of its outputs.

    ``fail_on_issue`` overrides the quality gate's environment variable. If the gate fails, no
    completion is recorded and ``run_outcome`` reports the failure; with ``strict``,
    :class:`QualityError` is raised instead.
    """
    gate = QualityGate.for_run(fail_on_issue)
    run = DailyRun(Shop(spark, data_dir), Warehouse(spark, out_dir), gate, clock)
    try:
        run.run()
    except QualityError as error:
        if strict:
            raise
        log.error("the daily run failed: %s", error)
    return run.report()


def run_check_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    previous_close: datetime = PREVIOUS_CLOSE,
) -> DataFrame:
    """Build and check the models as of ``previous_close`` and now; return the check history.

    Each run includes the declared model tests, the reusable checks and the quality pass. The
    quality gate runs in warn-only mode.
    """
    warehouse = Warehouse(spark, out_dir)
    gate = QualityGate(fail_enabled=False)
    checks = CheckRun(warehouse)
    previous_shop = Shop(spark, data_dir, loaded_before=previous_close)
    load_raw_tables(
        warehouse, {name: previous_shop.source(name) for name in RAW_ZONE_TABLES}
    )
    publish_models(warehouse)
    checks.run(1, gate)
    register_raw_tables(warehouse, Shop(spark, data_dir))
    publish_models(warehouse)
    checks.run(2, gate)
    return checks.history()


def _summarize_output(name: str, df: DataFrame) -> DataFrame:
    amount_sums = [total(column) for column in _AMOUNT_COLUMNS if column in df.columns]
    return df.agg(
        F.lit(name).alias("output_name"),
        F.count("*").alias("row_count"),
        (amount_sums[0] if amount_sums else F.lit(None))
        .cast(MONEY_TYPE)
        .alias("amount_sum"),
    )
