"""Streaming jobs for incoming orders. Rows are cleaned by the same staging model as batch jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.amounts import total
from orderlens.models.constraints import (
    FACT_ORDERS,
    PRICE_NON_NEGATIVE,
    QUANTITY_POSITIVE,
    TOTAL_MATCHES,
    TOTAL_NON_NEGATIVE,
)
from orderlens.models.daily_sales import (
    KEY_COLUMNS,
    MEASURE_COLUMNS,
    join_calendar,
    select_sales_measures,
)
from orderlens.models.order_files import (
    LINE_KEY,
    ORDER_COLUMNS,
    REJECT_COLUMNS,
    parse_order_lines,
    require_valid_keys,
)
from orderlens.models.views import STG_ORDERS
from orderlens.operators.merging import find_new_rows
from orderlens.operators.rows import any_of
from orderlens.quality.findings import Baselines, DimensionKeys, find_issues
from orderlens.sources.schemas import to_ddl
from orderlens.streaming.feeds import create_empty_source
from orderlens.streaming.job import StreamJob

ROW_RULES = (QUANTITY_POSITIVE, PRICE_NON_NEGATIVE, TOTAL_NON_NEGATIVE, TOTAL_MATCHES)
_CORES_PER_STATE_STORE = 32
_FINDING_SCHEMA = {
    **dict.fromkeys(("change_no", "order_id", "product_id"), "bigint"),
    "issue": "string",
    "zscore": "double",
}


class OrderFileIngestion(StreamJob):
    """Ingests each exported order line exactly once, even if its file is redelivered.

    Invalid lines are quarantined in a separate table. With ``strict``, an invalid key fails the job
    before any of its batch is written.
    """

    name = "order_file_landing"
    sources = ("order_export_lines",)

    def __init__(
        self, spark: SparkSession, out_dir: str | None = None, strict: bool = False
    ):
        super().__init__(spark, out_dir)
        self._strict = strict
        self._lines = self.table(
            "lines",
            parse_order_lines(create_empty_source(spark, "order_export_lines")).schema,
        )

    def apply(
        self, batch_df: DataFrame, label: str, key_bounds: Sequence | None = None
    ) -> None:
        if self._strict:
            require_valid_keys(batch_df)
        new_df, key_range = find_new_rows(
            batch_df, self._lines, LINE_KEY, "file_id", key_bounds
        )
        partitions = {"orders": F.isnull("reason"), "rejected": F.lit(True)}
        self._lines.append(parse_order_lines(new_df), label, partitions, span=key_range)

    def publish(self) -> None:
        self._expose("orders", self._lines, "orders", ", ".join(ORDER_COLUMNS))
        self._expose(
            "rejected_lines", self._lines, "rejected", ", ".join(REJECT_COLUMNS)
        )

    def orders(self) -> DataFrame:
        return self._lines.read("orders").select(*ORDER_COLUMNS)

    def rejected_lines(self) -> DataFrame:
        return self._lines.read("rejected").select(*REJECT_COLUMNS)


class OrderValidation(StreamJob):
    """Stages orders and splits them into valid and rejected rows, recording any failed rules."""

    name = "order_checks"
    sources = ("raw_orders",)

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir)
        self._orders = self.table(
            "orders",
            _with_failed_rules(create_empty_source(spark, "raw_orders")).schema,
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        partitions = {"valid": F.col("broken_rules") == "", "rejected": F.lit(True)}
        self._orders.append(_with_failed_rules(batch_df), label, partitions)

    def publish(self) -> None:
        self._expose("valid", self._orders, "valid", "* EXCEPT (broken_rules)")
        self._expose("rejected", self._orders, "rejected")

    def valid(self) -> DataFrame:
        return self._orders.read("valid").drop("broken_rules")

    def rejected(self) -> DataFrame:
        return self._orders.read("rejected")


class StreamingDailySales(StreamJob):
    """Maintains the daily sales mart using a streaming aggregation with one state row per day.

    There is no watermark, so an order updates its day's totals no matter how late it arrives.
    """

    name = "daily_sales"
    sources = ("raw_orders",)
    output_mode = "complete"

    def __init__(
        self, spark: SparkSession, calendar_df: DataFrame, out_dir: str | None = None
    ):
        # Each state partition writes files on every batch, so use few for this small state.
        num_partitions = max(
            spark.sparkContext.defaultParallelism // _CORES_PER_STATE_STORE, 2
        )
        super().__init__(
            spark, out_dir, {"spark.sql.shuffle.partitions": str(num_partitions)}
        )
        self._calendar = calendar_df
        self._mart = self.table("mart", to_ddl({**KEY_COLUMNS, **MEASURE_COLUMNS}))

    def prepare(self, *streams: DataFrame) -> DataFrame:
        orders_df = select_sales_measures(STG_ORDERS(*streams), "date_id")
        return orders_df.groupBy("date_id").agg(
            *[total(name).alias(name) for name in MEASURE_COLUMNS]
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        # Omit the commit label so that replayed batches are not skipped: Spark only saves its
        # state if the batch is computed.
        self._mart.replace(join_calendar(batch_df, self._calendar))

    def publish(self) -> None:
        for path in self._mart.paths():
            self.warehouse.publish(f"{self.name}.mart", self._mart.schema(), path)

    def mart(self) -> DataFrame:
        return self._mart.read()


class OrderQualityMonitor(StreamJob):
    """Runs data quality checks on incoming orders, using baselines fitted on historical data.

    ``load_dimensions`` is called for every batch, so newly arrived dimension keys are picked up.
    """

    name = "quality_screen"
    sources = ("raw_orders",)

    def __init__(
        self,
        spark: SparkSession,
        load_dimensions: Callable[[], DimensionKeys],
        out_dir: str | None = None,
    ):
        super().__init__(spark, out_dir)
        self._dimensions = load_dimensions
        self._statistics = self.table("statistics")
        self._findings = self.table("findings", to_ddl(_FINDING_SCHEMA))

    def learn(self, history_df: DataFrame) -> None:
        """Fit baseline statistics on staged orders and save them for checking later batches."""
        Baselines.fit(history_df).save(self._statistics)

    def has_learned(self) -> bool:
        return self._statistics.exists()

    def apply(self, batch_df: DataFrame, label: str) -> None:
        baselines = Baselines.load(self._statistics)
        findings_df = find_issues(
            STG_ORDERS(batch_df, "change_no"), baselines, self._dimensions()
        )
        issues_df = findings_df.withColumn("issue", F.coalesce("issue", "check_name"))
        self._findings.append(issues_df.select(*_FINDING_SCHEMA), label)

    def publish(self) -> None:
        self._expose("findings", self._findings)

    def findings(self) -> DataFrame:
        return self._findings.read()


def _with_failed_rules(raw_orders_df: DataFrame) -> DataFrame:
    violations = {
        "not_null": any_of(map(F.isnull, (FACT_ORDERS.key, *FACT_ORDERS.required))),
        **{rule.name: rule.broken() for rule in ROW_RULES},
    }
    failed_rules = F.concat_ws(
        ",", *[F.when(is_violated, name) for name, is_violated in violations.items()]
    )
    return STG_ORDERS(raw_orders_df).withColumn("broken_rules", failed_rules)
