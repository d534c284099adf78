"""Run the data quality checks, storing and logging all findings before enforcing the gate."""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.ordering import top_n_per_group
from orderlens.quality.findings import (
    ORPHAN_ISSUES,
    SUGGESTIONS,
    Baselines,
    DimensionKeys,
    find_issues,
)
from orderlens.sources.schemas import to_ddl
from orderlens.sources.scratch import materialize
from orderlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Environment variable that controls whether findings fail the run, and the values that enable it.
FAIL_ON_ISSUE_ENV_VAR = "DQ_FAIL_ON_ISSUE"
TRUTHY_VALUES = ("1", "true", "yes")

FINDING_COLUMNS = {
    "check_name": "string",
    "issue": "string",
    "order_id": "bigint",
    "product_id": "bigint",
    "observed": "double",
    "zscore": "double",
    "suggestion": "string",
}


class QualityError(RuntimeError):
    """Raised when the data fails an enforced quality check."""


@dataclass(frozen=True)
class QualityGate:
    """Maps finding counts to an outcome: 'passed', 'warned' or 'failed'."""

    fail_enabled: bool = True

    @classmethod
    def from_setting(cls, setting: str | None) -> QualityGate:
        """Create a gate from a setting. If it is ``None``, findings fail the run."""
        return cls(setting is None or setting.lower() in TRUTHY_VALUES)

    @classmethod
    def for_run(cls, setting: str | None = None) -> QualityGate:
        """Create a gate from ``setting``, falling back to the environment variable."""
        return cls.from_setting(
            os.environ.get(FAIL_ON_ISSUE_ENV_VAR) if setting is None else setting
        )

    def outcome(self, counts: Mapping[str, int]) -> str:
        if not any(counts.values()):
            return "passed"
        return "failed" if self.fail_enabled else "warned"

    def enforce(self, counts: Mapping[str, int]) -> None:
        if self.outcome(counts) == "failed":
            raise QualityError(
                f"the quality gate is closed by these findings: {dict(counts)}"
            )


class QualityPass:
    """Publishes a warehouse's quality findings as JSON records that persist even if the run fails.

    The quartiles and moments used to detect them are published as ``<name>_statistics``.
    """

    def __init__(self, warehouse: Warehouse, name: str = "quality.findings"):
        self._warehouse, self._name = warehouse, name
        self._table = warehouse.table(name, to_ddl(FINDING_COLUMNS), "json")
        self._counts: dict[str, int] | None = None

    def run(
        self, fact: DataFrame, dimensions: DimensionKeys, gate: QualityGate
    ) -> None:
        """Overwrite the stored findings, log a summary and enforce the gate."""
        baselines = Baselines.fit(fact)
        # Publish the statistics first so that findings are never stored without them.
        baselines.publish(self._warehouse, f"{self._name}_statistics")
        findings_df = find_issues(fact, baselines, dimensions)
        self._warehouse.replace_table(self._name, findings_df.select(*FINDING_COLUMNS))
        self._counts = None
        counts = self.counts()
        if gate.outcome(counts) == "passed":
            log.info("quality pass: no findings")
        for check, count in counts.items():
            if count:
                log.warning(
                    "quality pass: %d %s findings. %s", count, check, SUGGESTIONS[check]
                )
        gate.enforce(counts)

    def run_on(self, namespace: str, gate: QualityGate) -> None:
        """Run the checks on the fact and dimension tables published in ``namespace``."""
        table_names = ("fact_orders", "dim_customers", "dim_products")
        fact, *dimensions = (
            self._warehouse.published(f"{namespace}.{name}") for name in table_names
        )
        self.run(fact, DimensionKeys(*dimensions), gate)

    def findings(self) -> DataFrame:
        return self._table.read()

    def counts(self) -> dict[str, int]:
        """Return the number of stored findings per check."""
        counts = dict.fromkeys(SUGGESTIONS, 0)
        for kind, count in self.counts_by_kind().items():
            counts["fk_breaks" if kind in ORPHAN_ISSUES.values() else kind] += count
        return counts

    def counts_by_kind(self) -> dict[str, int]:
        """Count each kind of finding present, keeping missing customers and products separate."""
        if self._counts is None:
            grouped = self.findings().groupBy(F.coalesce("issue", "check_name"))
            self._counts = dict(grouped.count().collect())
        return self._counts

    def sample(self, size: int) -> DataFrame:
        """Return each check's first ``size`` findings by ``order_id`` as JSON, for concise logs."""
        findings_df = self.findings()
        order_by = [F.asc_nulls_last("order_id")]
        counts_df = findings_df.groupBy("check_name").agg(
            F.count("*").alias("finding_count")
        )
        record_json = F.to_json(F.struct(*FINDING_COLUMNS)).alias("record_json")
        return (
            top_n_per_group(findings_df, "check_name", order_by, size, "sample_no")
            .join(counts_df, "check_name")
            .select("check_name", "sample_no", "finding_count", "order_id", record_json)
        )


def require_no_failures(
    report: DataFrame, is_failure: Column, message: str, max_rows: int = 25
) -> DataFrame:
    """Materialize and return the full report, or raise :class:`QualityError` if any row fails."""
    report = materialize(report)
    failures = report.filter(is_failure).take(max_rows)
    if failures:
        raise QualityError(f"{message}: {[row.asDict() for row in failures]}")
    return report
