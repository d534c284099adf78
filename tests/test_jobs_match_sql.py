"""Test that every job with an exact result matches its independent DuckDB reference query."""

import pytest

from orderlens.jobs import JOBS
from tests.support import assert_same_rows, expected, get_reference_sql

EXACT_JOBS = [name for name in JOBS if get_reference_sql(name)]
JOBS_WITH_LOOKUPS = [
    "quality_pass",
    "remediation_run",
    "star_seed_load",
    "catalog_price_mismatches",
    "duplicate_keys",
    "missing_dates",
    "session_conversion",
    "star_order_details",
    "orders_by_customer_version",
]


@pytest.mark.parametrize("data_dir", ["sample", "messy", "empty"], indirect=True)
@pytest.mark.parametrize("job", EXACT_JOBS)
def test_job_matches_reference_sql(spark, job, data_dir):
    assert_same_rows(JOBS[job](spark, data_dir), expected(job, data_dir))


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("job", JOBS_WITH_LOOKUPS)
def test_job_matches_reference_sql_without_broadcast_joins(spark, job, messy_dir):
    assert_same_rows(JOBS[job](spark, messy_dir), expected(job, messy_dir))


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_reference_result_is_non_empty_on_messy_dataset(job, messy_dir):
    assert expected(job, messy_dir).num_rows > 0
