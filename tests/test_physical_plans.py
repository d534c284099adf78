"""Test physical plan properties that don't affect results but determine performance at scale."""

import re
from datetime import date

import pytest

from orderlens.jobs import JOBS
from orderlens.models.daily_sales import backfill
from orderlens.models.shop import Shop
from orderlens.quality.findings import Baselines, DimensionKeys, find_issues
from tests.support import get_physical_plan


@pytest.fixture
def shop(spark, tidy_dir):
    return Shop(spark, tidy_dir)


def get_scanned_columns(plan):
    return [
        re.findall(r"(\w+):", read_schema)
        for read_schema in re.findall("ReadSchema: (.*)", plan)
    ]


@pytest.mark.parametrize(
    "job", ["fact_orders", "dim_customers", "order_rule_violations"]
)
def test_row_level_jobs_have_no_shuffles_or_python_udfs(spark, tidy_dir, job):
    assert not re.search(
        "Exchange|Python", get_physical_plan(JOBS[job](spark, tidy_dir))
    )


def test_mart_prunes_unused_columns(shop):
    assert get_scanned_columns(get_physical_plan(shop.model("fct_daily_sales"))) == [
        ["date_id", "quantity", "unit_price", "total_amount"],
        ["date_id", "calendar_date"],
    ]


def test_backfill_pushes_date_filter_down_to_orders_scan(shop):
    mart_df = shop.model("fct_daily_sales")
    day = date(2024, 3, 2)
    plan = get_physical_plan(
        backfill(mart_df, shop.orders(), shop.model("dim_date"), day, day)
    )
    assert "GreaterThanOrEqual(date_id,2), LessThanOrEqual(date_id,2)" in plan


def test_quality_checks_share_one_fact_table_scan(shop):
    findings_df = find_issues(
        shop.orders(), Baselines.fit(shop.orders()), DimensionKeys.of(shop)
    )
    assert get_physical_plan(findings_df).count("raw_orders.parquet") == 1


def test_older_versions_are_dropped_before_shuffle(shop):
    assert re.search(
        r"row_number\(\), 1, Partial", get_physical_plan(shop.current("dim_customers"))
    )
