"""Test the outputs and failure handling of the daily run, model build and quality gate."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from orderlens.jobs import JOBS
from orderlens.models.shop import Shop
from orderlens.plans.daily import daily_run
from orderlens.plans.models import build_models
from orderlens.plans.monitoring import source_freshness
from orderlens.plans.quality import findings_log_sample
from orderlens.quality.declared import ColumnTest, run_tests
from orderlens.quality.gate import FAIL_ON_ISSUE_ENV_VAR, QualityGate, QualityError
from orderlens.sources.scratch import short_lived_scratch
from orderlens.sources.warehouse import Warehouse
from tests.support import assert_same_rows, expected, collect_sorted_rows


def completions(spark, out_dir):
    table = Warehouse(spark, str(out_dir)).table("runs.completed")
    return [row.outcome for row in table.read().collect()] if table.exists() else []


def test_clean_data_passes_and_records_completion_once(spark, tidy_dir, tmp_path):
    source_bytes = {path: path.read_bytes() for path in Path(tidy_dir).iterdir()}
    first_report = collect_sorted_rows(
        daily_run(spark, tidy_dir, str(tmp_path), strict=True)
    )
    assert (
        collect_sorted_rows(daily_run(spark, tidy_dir, str(tmp_path), strict=True))
        == first_report
    )
    assert {row[-1] for row in first_report} == {"passed"}
    assert completions(spark, tmp_path) == ["passed"]
    assert collect_sorted_rows(
        spark.sql("SELECT * FROM analytics.fct_daily_sales")
    ) == [
        (1, date(2024, 3, 1), 3, Decimal("29.00"), 2),
        (2, date(2024, 3, 2), 4, Decimal("18.00"), 2),
        (3, date(2024, 3, 3), 4, Decimal("80.00"), 2),
    ]
    dates_df = spark.sql("SELECT day, day_of_week, is_weekend FROM star.dim_date")
    assert collect_sorted_rows(dates_df) == [
        (1, "Friday", False),
        (2, "Saturday", True),
        (3, "Sunday", True),
    ]
    outcomes_df = spark.sql(
        "SELECT run_no, outcome, count(*) FROM quality.check_history GROUP BY ALL"
    )
    assert collect_sorted_rows(outcomes_df) == [
        (20240701, "measured", 30),
        (20240701, "pass", 25),
    ]
    assert {
        path: path.read_bytes() for path in Path(tidy_dir).iterdir()
    } == source_bytes


def test_dates_loaded_without_attributes_use_column_defaults(spark, tidy_dir, tmp_path):
    JOBS["star_seed_load"](spark, tidy_dir, str(tmp_path))
    dates_df = spark.sql("SELECT DISTINCT year, is_weekend FROM star.dim_date")
    assert collect_sorted_rows(dates_df) == [(None, False)]


def test_trial_run_does_not_overwrite_published_tables(
    spark, tidy_dir, messy_dir, tmp_path
):
    build_models(spark, tidy_dir, str(tmp_path))
    assert_same_rows(
        build_models(spark, messy_dir), expected("build_models", messy_dir)
    )
    for model in ("fct_daily_sales", "fact_orders"):
        assert_same_rows(spark.table(f"analytics.{model}"), expected(model, tidy_dir))
        assert_same_rows(
            spark.table(f"trial_analytics.{model}"), expected(model, messy_dir)
        )


def test_failed_quality_gate_blocks_completion_but_persists_findings(
    spark, messy_dir, tmp_path
):
    with pytest.raises(QualityError):
        daily_run(spark, messy_dir, str(tmp_path), strict=True)
    assert completions(spark, tmp_path) == []
    findings_df = spark.sql("SELECT * FROM quality.findings")
    assert_same_rows(findings_df, expected("quality_pass", messy_dir))
    quartiles_df = spark.sql(
        "SELECT q1, q3 FROM quality.findings_statistics WHERE product_id IS NULL"
    )
    assert_same_rows(
        quartiles_df,
        expected("iqr_quantity_outliers", messy_dir).select(["q1", "q3"])[:1],
    )
    assert spark.table("quality.check_history").count() == 55

    daily_run(spark, messy_dir, str(tmp_path), fail_on_issue="false", strict=True)
    assert completions(spark, tmp_path) == ["warned"]


def test_daily_run_recovers_from_commit_failure_at_each_stage(
    spark, messy_dir, tmp_path, stop_at_commit
):
    for table in (
        "raw/raw_orders",
        "star/fact_orders",
        "fct_daily_sales",
        "quality/findings",
    ):
        stop_at_commit(table)
        with pytest.raises(OSError):
            daily_run(spark, messy_dir, str(tmp_path))
        assert not Warehouse(spark, str(tmp_path)).table("quality.findings").exists()
    assert_same_rows(
        daily_run(spark, messy_dir, str(tmp_path)), expected("daily_run", messy_dir)
    )


def test_failed_build_preserves_previous_mart(
    spark, tidy_dir, messy_dir, tmp_path, stop_at_commit
):
    build_models(spark, tidy_dir, str(tmp_path))
    stop_at_commit("fct_daily_sales")
    with pytest.raises(OSError):
        build_models(spark, messy_dir, str(tmp_path))
    mart_df = spark.table("analytics.fct_daily_sales")
    assert_same_rows(mart_df, expected("fct_daily_sales", tidy_dir))


def test_tables_can_be_republished_after_their_files_are_deleted(
    spark, tidy_dir, messy_dir
):
    with short_lived_scratch():
        daily_run(spark, tidy_dir)
    assert_same_rows(
        build_models(spark, messy_dir), expected("build_models", messy_dir)
    )


@pytest.mark.parametrize(
    ("environment", "argument", "outcome"),
    [
        (None, None, "failed"),
        ("no", None, "warned"),
        ("no", "YES", "failed"),
        ("1", "", "warned"),
    ],
)
def test_fail_on_issue_argument_overrides_env_var(
    monkeypatch, environment, argument, outcome
):
    monkeypatch.delenv(FAIL_ON_ISSUE_ENV_VAR, raising=False)
    if environment:
        monkeypatch.setenv(FAIL_ON_ISSUE_ENV_VAR, environment)
    gate = QualityGate.for_run(argument)
    assert (gate.outcome({"a": 0, "b": 1}), gate.outcome({"a": 0})) == (
        outcome,
        "passed",
    )


@pytest.mark.parametrize("job", ["quality_pass", "model_tests", "constraint_report"])
def test_strict_checks_raise_only_on_bad_data(spark, tidy_dir, messy_dir, job):
    JOBS[job](spark, tidy_dir, strict=True)
    with pytest.raises(QualityError):
        JOBS[job](spark, messy_dir, strict=True)


def test_source_freshness_uses_reference_time_and_thresholds(spark, tidy_dir):
    def get_freshness(second):
        report_df = source_freshness(
            spark, tidy_dir, datetime(2024, 7, 1, 0, 0, second), 10, 20
        )
        return report_df.filter("source_name = 'raw_orders'").first().freshness

    assert [get_freshness(second) for second in (10, 11, 20, 21)] == [
        "pass",
        "warn",
        "warn",
        "error",
    ]
    with pytest.raises(QualityError, match="raw_clicks"):
        source_freshness(spark, tidy_dir, strict=True)


def test_column_tests_can_be_declared_on_any_model(spark, tidy_dir):
    tests = [
        ColumnTest("fct_daily_sales", "total_sales", "non_negative"),
        ColumnTest("fact_orders", "customer_id", "unique"),
    ]
    report_df = run_tests(Shop(spark, tidy_dir).model, tests)
    assert_same_rows(report_df, [(*tests[0], 0, "pass"), (*tests[1], 3, "fail")])


@pytest.mark.parametrize("data_dir", ["sample", "messy", "empty"], indirect=True)
def test_log_sample_contains_first_findings_per_check(spark, data_dir):
    sample = findings_log_sample(spark, data_dir).orderBy("sample_no").collect()
    findings = expected("quality_pass", data_dir).to_pylist()
    checks = {finding["check_name"] for finding in findings}
    assert {row.check_name for row in sample} == checks
    for check in checks:
        order_ids = [
            finding["order_id"]
            for finding in findings
            if finding["check_name"] == check
        ]
        order_ids.sort(key=lambda order_id: (order_id is None, order_id))
        sampled_rows = [row[1:4] for row in sample if row.check_name == check]
        assert sampled_rows == [
            (n, len(order_ids), order_id)
            for n, order_id in enumerate(order_ids[:20], 1)
        ]
    for row in sample:
        record = dict.fromkeys(findings[0]) | json.loads(row.record_json)
        assert pytest.approx(record) in [
            f for f in findings if f["order_id"] == row.order_id
        ]
