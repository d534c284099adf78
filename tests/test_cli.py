"""Test CLI commands, options and exit codes."""

import pytest
from pyspark.errors import StreamingQueryException

from orderlens.cli import main
from orderlens.jobs import JOBS
from orderlens.models.shop import Shop
from orderlens.sources.deliveries import write_delivery
from orderlens.sources.schemas import RAW_ZONE_TABLES
from orderlens.sources.warehouse import Warehouse
from orderlens.streaming.orders import OrderFileIngestion
from tests.support import assert_same_rows, expected


def test_list_prints_all_jobs(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines if line.startswith(" ")] == list(JOBS)


def test_run_passes_typed_options_and_saves_result(spark, tidy_dir, tmp_path):
    date_args = ["--first-day", "2024-03-01", "--last-day", "2024-03-02"]
    path_args = ["--data-dir", tidy_dir, "--save", str(tmp_path / "result")]
    assert main(["run", "daily_sales_backfill", *path_args, *date_args], spark) == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


def test_failed_check_returns_exit_code_one(spark, messy_dir, tmp_path):
    assert main(["run", "model_tests", "--data-dir", messy_dir], spark) == 0
    assert main(["run", "model_tests", "--data-dir", messy_dir, "--strict"], spark) == 1
    assert (
        main(["daily", "--data-dir", messy_dir, "--out-dir", str(tmp_path)], spark) == 1
    )


def test_csv_deliveries_can_be_batch_loaded_or_streamed(spark, messy_dir, tmp_path):
    delivery_dir = str(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    for table_name in RAW_ZONE_TABLES:
        write_delivery(
            Shop(spark, messy_dir).source(table_name),
            f"{delivery_dir}/{table_name}",
            "csv",
        )
    options = ["--out-dir", out_dir, "--format", "csv"]
    assert main(["load", "--delivery-dir", delivery_dir, *options], spark) == 0
    stream_args = [
        "stream",
        "daily_sales",
        "--landing-dir",
        delivery_dir,
        "--data-dir",
        messy_dir,
    ]
    assert main([*stream_args, *options], spark) == 0
    for table_name in ("analytics.fct_daily_sales", "daily_sales.mart"):
        stored_df = Warehouse(spark, out_dir).table(table_name).read()
        assert_same_rows(stored_df, expected("fct_daily_sales", messy_dir))


def test_batch_rejected_in_strict_mode_is_ingested_on_non_strict_retry(
    spark, messy_dir, tmp_path
):
    source = "order_export_lines"
    landing_dir = str(tmp_path / "in")
    out_dir = str(tmp_path / "out")
    write_delivery(
        Shop(spark, messy_dir).source(source), f"{landing_dir}/{source}", "parquet"
    )
    command = [
        "stream",
        "order_file_landing",
        "--landing-dir",
        landing_dir,
        "--out-dir",
        out_dir,
    ]
    with pytest.raises(StreamingQueryException, match="BadKeyError"):
        main([*command, "--strict"], spark)
    assert main(command, spark) == 0
    ingested_df = OrderFileIngestion(spark, out_dir).orders()
    assert_same_rows(ingested_df, expected("order_file_landing", messy_dir))


def test_job_requiring_complete_deliveries_rejects_max_files(spark, tmp_path):
    path_args = ["--landing-dir", str(tmp_path), "--out-dir", str(tmp_path)]
    with pytest.raises(SystemExit, match="takes no --max-files"):
        main(["stream", "click_sessions", *path_args, "--max-files", "1"], spark)
