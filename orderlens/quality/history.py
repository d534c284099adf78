"""Track check outcomes and the status of each finding across runs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.models.publishing import read_model
from orderlens.models.views import FACT_ORDERS, STAR_VIEWS
from orderlens.operators.checks import aggregate_rows
from orderlens.operators.joins import join_lookup
from orderlens.operators.rows import create_literal_df, union_by_name
from orderlens.quality.declared import (
    MODEL_TESTS,
    NON_NEGATIVE_COLUMNS,
    ColumnTest,
    ModelReader,
    run_tests,
)
from orderlens.quality.findings import Baselines, DimensionKeys, find_issues
from orderlens.quality.gate import QualityGate, QualityPass
from orderlens.session import run_in_parallel
from orderlens.sources.schemas import to_ddl
from orderlens.sources.tables import Table
from orderlens.sources.warehouse import Warehouse

HISTORY_TABLE = "quality.check_history"
ALL_TESTS = (
    *MODEL_TESTS,
    *[
        ColumnTest(m, c, "non_negative")
        for m, names in NON_NEGATIVE_COLUMNS.items()
        for c in names
    ],
    *[
        ColumnTest(view.name, column, "null_rate")
        for view in STAR_VIEWS
        for column in view.columns
    ],
)

_CHECK_KEY = ["model", "column_name", "check_name"]
_OUTCOME_SCHEMA = {
    "run_no": "int",
    **dict.fromkeys(_CHECK_KEY, "string"),
    **dict.fromkeys(("rows_checked", "failures"), "bigint"),
    **dict.fromkeys(("failure_rate", "previous_rate"), "double"),
    "outcome": "string",
}
_FAILURE_PREDICATES = {
    "not_null": "IS NULL",
    "null_rate": "IS NULL",
    "non_negative": "< 0",
}
# Maps each kind of finding to the (column, check name) it is reported under.
_FINDING_CHECKS = {
    "iqr_quantity": ("quantity", "iqr_quantity"),
    "zscore_amount": ("total_amount", "zscore_amount"),
    "missing_customer": ("customer_id", "fk_breaks"),
    "missing_product": ("product_id", "fk_breaks"),
}


class CheckRun:
    """Runs all checks on a warehouse's published models and stores the history of outcomes."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.quality_pass = QualityPass(warehouse)
        self._history = warehouse.table(HISTORY_TABLE, to_ddl(_OUTCOME_SCHEMA))

    def run(self, run_no: int, gate: QualityGate) -> None:
        """Store all outcomes, findings and statistics before enforcing the gate.

        Rerunning a ``run_no`` overwrites only that run's outcomes.
        """
        spark = self._warehouse.spark
        (failures, row_counts), _ = run_in_parallel(
            spark,
            partial(
                _count_failures_and_rows,
                partial(read_model, self._warehouse),
                ALL_TESTS,
            ),
            partial(
                self.quality_pass.run_on,
                FACT_ORDERS.namespace,
                QualityGate(fail_enabled=False),
            ),
        )
        finding_counts = self.quality_pass.counts_by_kind()
        for kind, check in _FINDING_CHECKS.items():
            failures[FACT_ORDERS.name, *check] = finding_counts.get(kind, 0)
        self._history.replace_part(
            str(run_no), self._outcomes(run_no, failures, row_counts)
        )
        self._warehouse.publish_view(HISTORY_TABLE, self._history)
        gate.enforce(self.quality_pass.counts())

    def history(self) -> DataFrame:
        return self._history.read()

    def _outcomes(
        self, run_no: int, failures: Mapping[tuple, int], row_counts: Mapping[str, int]
    ) -> DataFrame:
        counts = {
            "rows_checked": [row_counts[key[0]] for key in failures],
            "failures": [*failures.values()],
        }
        counts_df = create_literal_df(
            self._warehouse.spark, dict(zip(_CHECK_KEY, zip(*failures))) | counts
        )
        previous_run_df = self._history.read(
            _get_previous_run_part(self._history, run_no)
        )
        previous_rates_df = previous_run_df.selectExpr(
            *_CHECK_KEY, "failure_rate AS previous_rate"
        )
        outcome = (
            F.when(F.col("check_name") == "null_rate", "measured")
            .when(F.col("failures") == 0, "pass")
            .otherwise("fail")
        )
        failure_rate = F.try_divide("failures", "rows_checked")
        return (
            counts_df.join(previous_rates_df, _CHECK_KEY, "left")
            .withColumns(
                {
                    "run_no": F.lit(run_no),
                    "failure_rate": failure_rate,
                    "outcome": outcome,
                }
            )
            .select(*_OUTCOME_SCHEMA)
            .coalesce(1)
        )


class FindingLog:
    """Stores each run's findings, their baseline statistics and which order rows were checked.

    Findings are keyed by ``change_no`` and ``issue``: duplicate rows produce a single finding,
    while each version of an order produces its own.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._findings = warehouse.table("quality.finding_log")
        self._seen = warehouse.table("quality.checked_rows", "change_no bigint")

    def record(self, run_no: int, fact: DataFrame, dimensions: DimensionKeys) -> None:
        """Check a fact table that includes ``change_no`` and publish the findings as ``run_no``."""
        baselines = Baselines.fit(fact)
        check_name = F.col("check_name")
        quartiles = baselines.fences.quartile_columns().items()
        moments = {"mean_amt": F.col("mean"), "std_amt": F.col("std")}.items()
        findings_df = find_issues(fact, baselines, dimensions).select(
            F.lit(run_no).alias("run_no"),
            "change_no",
            F.coalesce("issue", check_name).alias("issue"),
            "order_id",
            "observed",
            *[
                F.when(check_name == "iqr_quantity", value).alias(name)
                for name, value in quartiles
            ],
            *[
                F.when(check_name == "zscore_amount", value).alias(name)
                for name, value in moments
            ],
        )
        self._seen.replace_part(str(run_no), fact.select("change_no"))
        self._findings.replace_part(str(run_no), findings_df.distinct())
        self._warehouse.publish_view("quality.finding_log", self._findings)
        baselines.publish(self._warehouse, "quality.finding_log_statistics")

    def changes(self, run_no: int) -> DataFrame:
        """Return one row per finding in this or the previous run, with its ``finding_status``."""
        key = ["change_no", "issue"]
        previous_part = _get_previous_run_part(self._findings, run_no)
        combined_df = self._findings.read(str(run_no)).union(
            self._findings.read(previous_part)
        )
        detail_columns = combined_df.drop("run_no", *key).columns
        merged_df = combined_df.groupBy(*key).agg(
            F.min("run_no").alias("first_run"),
            F.max("run_no").alias("last_run"),
            *[F.max_by(name, "run_no").alias(name) for name in detail_columns],
        )
        seen_df = join_lookup(
            self._seen.read(previous_part),
            combined_df.select("change_no"),
            "change_no",
            "left_semi",
        )
        status = (
            F.when(F.col("last_run") < run_no, "resolved")
            .when(F.col("first_run") < run_no, "open")
            .when(F.col("seen"), "newly_flagged")
            .otherwise("new_row")
        )
        joined_df = merged_df.join(
            seen_df.distinct().selectExpr("*", "true AS seen"), "change_no", "left"
        )
        return joined_df.select(
            *key, detail_columns[0], status.alias("finding_status"), *detail_columns[1:]
        )


def _get_previous_run_part(table: Table, run_no: int) -> str:
    """Return the previous run's partition name, or a placeholder that matches no partition."""
    return str(max((n for n in map(int, table.parts()) if n < run_no), default="none"))


def _count_failures_and_rows(
    read: ModelReader, tests: Iterable[ColumnTest]
) -> tuple[dict[tuple, int], dict[str, int]]:
    """Count failures per test and rows per model. Each model's row-level tests share one scan."""
    row_tests_by_model = defaultdict(list)
    cross_row_tests = []
    for test in tests:
        (
            row_tests_by_model[test.model]
            if test.test_name in _FAILURE_PREDICATES
            else cross_row_tests
        ).append(test)

    def build_expr(test: ColumnTest) -> str:
        labels = ", ".join(
            f"'{value}' AS {name}" for name, value in test._asdict().items()
        )
        predicate = f"{test.column_name} {_FAILURE_PREDICATES[test.test_name]}"
        return f"{labels}, count_if({predicate}) AS failures, count(*) AS size"

    result_dfs = [
        aggregate_rows(read(m), [*map(build_expr, row_tests)])
        for m, row_tests in row_tests_by_model.items()
    ]
    rows = union_by_name([*result_dfs, run_tests(read, cross_row_tests)]).collect()
    row_counts = {row.model: row.size for row in rows if row.size is not None}
    return {row[:3]: row.failures for row in rows}, row_counts
