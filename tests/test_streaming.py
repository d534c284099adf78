"""Tests that streaming results are independent of batch size, batch order and restarts."""

import json
from datetime import datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from orderlens.jobs import JOBS, discover_jobs
from orderlens.models.shop import Shop
from orderlens.plans import streams
from orderlens.quality.findings import DimensionKeys
from orderlens.streaming.attribution import OrderAttribution
from orderlens.streaming.clicks import (
    BusClickIngestion,
    ClickIngestion,
    ClickLatenessMonitor,
)
from orderlens.streaming.exports import CsvExportIngestion
from orderlens.streaming.feeds import read_landing, read_text_landing
from orderlens.streaming.orders import (
    StreamingDailySales,
    OrderValidation,
    OrderFileIngestion,
    OrderQualityMonitor,
)
from orderlens.streaming.replay import replay
from orderlens.streaming.sessions import ClickSessionization
from orderlens.streaming.tickets import TicketSync
from tests.shops import make_messy_tables
from tests.support import (
    assert_same_rows,
    expected,
    make_df,
    collect_sorted_rows,
    count_rows_read,
    temporary_settings,
    write_source,
)

TABLES = make_messy_tables()
NOON = datetime(2024, 3, 1, 12)
ONE_MICROSECOND = timedelta(microseconds=1)


class LandingZone:
    """Landing directories that a test populates one file at a time."""

    def __init__(self, root):
        self._root, self._numbers = root, count()

    def deliver(self, source, rows):
        write_source(
            self._root / source / f"{next(self._numbers)}.parquet", source, rows
        )

    def run(self, job):
        job.catch_up(
            *[read_landing(job.spark, str(self._root / s), s) for s in job.sources]
        )
        return job


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(tmp_path / "landing")


@pytest.fixture
def run_with_crash(landing, tmp_path, stop_at_commit):
    """Run a job on the messy tables in three chunks, failing a table commit during the second.

    Each run creates a new job instance, so only persisted state survives a restart.
    """

    def run(make_job, table):
        out_dir = str(tmp_path / "out")
        job = make_job(out_dir)
        for i in range(3):
            for source in job.sources:
                rows = (
                    get_rows_in_load_order(source)
                    if job.needs_load_order
                    else TABLES[source]
                )
                landing.deliver(source, split_into_chunks(rows, 3)[i])
            if i == 1:
                stop_at_commit(f"{job.name}/{table}")
                with pytest.raises(
                    StreamingQueryException, match="stopped before the commit"
                ):
                    landing.run(make_job(out_dir))
            landing.run(make_job(out_dir))
        return make_job(out_dir)

    return run


def get_rows_in_load_order(source):
    return sorted(TABLES[source], key=lambda row: row[-1])


def split_into_chunks(rows, num_chunks):
    return [
        rows[len(rows) * i // num_chunks : len(rows) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


def click(click_id, visitor_id, event_ts, delay=timedelta(0)):
    return {
        "click_id": click_id,
        "visitor_id": visitor_id,
        "event_ts": event_ts,
        "loaded_at": event_ts + delay,
    }


def test_clicks_are_ingested_exactly_once_and_malformed_payloads_are_retained(
    spark, messy_dir, run_with_crash
):
    job = run_with_crash(lambda out_dir: ClickIngestion(spark, out_dir), "clicks")
    expected_clicks = expected("click_landing", messy_dir)
    assert_same_rows(job.clicks(), expected_clicks)
    malformed_ids = {
        row["click_id"] for row in expected_clicks.to_pylist() if not row["payload_ok"]
    }
    payloads = {
        (row[0], row[6]) for row in TABLES["raw_clicks"] if row[0] in malformed_ids
    }
    assert_same_rows(job.unreadable_payloads(), list(payloads))


def test_hourly_counts_survive_crash_between_table_commits(
    spark, messy_dir, run_with_crash
):
    job = run_with_crash(
        lambda out_dir: ClickLatenessMonitor(spark, out_dir), "hourly_counts"
    )
    assert_same_rows(job.hourly_counts(), expected("stream_click_lateness", messy_dir))


def test_each_export_line_is_ingested_or_rejected_exactly_once(
    spark, messy_dir, run_with_crash
):
    job = run_with_crash(lambda out_dir: OrderFileIngestion(spark, out_dir), "lines")
    assert_same_rows(job.orders(), expected("order_file_landing", messy_dir))
    assert_same_rows(job.rejected_lines(), expected("order_file_rejects", messy_dir))


def test_strict_ingestion_fails_on_bad_key(spark, landing):
    landing.deliver("order_export_lines", TABLES["order_export_lines"])
    job = OrderFileIngestion(spark, strict=True)
    with pytest.raises(StreamingQueryException, match="BadKeyError"):
        landing.run(job)
    assert not job.table("lines").exists()


def test_valid_and_rejected_orders_reconcile_with_staging(
    spark, messy_dir, run_with_crash
):
    job = run_with_crash(lambda out_dir: OrderValidation(spark, out_dir), "orders")
    assert_same_rows(job.rejected(), expected("stream_order_checks", messy_dir))
    all_orders_df = job.valid().union(job.rejected().drop("broken_rules"))
    assert_same_rows(all_orders_df, expected("stg_orders", messy_dir))


def test_streaming_mart_matches_batch_mart(spark, messy_dir, run_with_crash):
    calendar_df = Shop(spark, messy_dir).model("dim_date")
    job = run_with_crash(
        lambda out_dir: StreamingDailySales(spark, calendar_df, out_dir), "mart"
    )
    assert_same_rows(job.mart(), expected("fct_daily_sales", messy_dir))


def test_ticket_sync_keeps_latest_version_regardless_of_arrival_order(
    spark, messy_dir, run_with_crash
):
    job = run_with_crash(lambda out_dir: TicketSync(spark, out_dir), "tickets")
    expected_tickets = expected("ticket_sync", messy_dir).drop_columns("tag_count")
    assert_same_rows(
        job.tickets().select(*expected_tickets.column_names), expected_tickets
    )


def test_quality_monitor_resumes_with_persisted_statistics(
    spark, messy_dir, run_with_crash
):
    shop = Shop(spark, messy_dir)

    def make_monitor(out_dir):
        job = OrderQualityMonitor(spark, lambda: DimensionKeys.of(shop), out_dir)
        if not job.has_learned():
            job.learn(shop.orders())
        return job

    columns = ["order_id", "product_id", "zscore"]
    findings_df = run_with_crash(make_monitor, "findings").findings().select(*columns)
    assert_same_rows(findings_df, expected("quality_pass", messy_dir).select(columns))


def test_sessions_survive_crash_and_late_redelivery(
    spark, messy_dir, run_with_crash, landing
):
    job = run_with_crash(
        lambda out_dir: ClickSessionization(spark, out_dir), "sessions"
    )
    out_of_range = (
        "(event_ts BETWEEN loaded_at - INTERVAL 2 HOURS AND loaded_at) IS NOT TRUE"
    )
    clicks_df = Shop(spark, messy_dir).source("raw_clicks")
    assert_same_rows(
        job.set_aside(), clicks_df.filter(f"visitor_id IS NULL OR {out_of_range}")
    )
    landing.deliver("raw_clicks", TABLES["raw_clicks"])
    assert_same_rows(
        landing.run(job).sessions(), expected("stream_click_sessions", messy_dir)
    )


def test_session_closes_only_after_gap_and_allowed_lateness_are_exceeded(
    spark, landing
):
    job = ClickSessionization(spark)
    gap = timedelta(minutes=30)
    delay = timedelta(hours=2)
    for clicks in (
        [click(1, 1, NOON), click(2, 2, NOON + gap + delay)],
        [click(3, 1, NOON + gap, delay), click(4, 2, NOON + 2 * gap + delay)],
    ):
        landing.deliver("raw_clicks", clicks)
        assert landing.run(job).sessions().isEmpty()
    landing.deliver(
        "raw_clicks", [click(5, 2, NOON + 2 * gap + delay + ONE_MICROSECOND)]
    )
    assert collect_sorted_rows(landing.run(job).sessions()) == [
        (1, NOON, NOON + gap, 2)
    ]


def test_attribution_matches_survive_crash_and_late_redelivery(
    spark, messy_dir, run_with_crash, landing
):
    job = run_with_crash(lambda out_dir: OrderAttribution(spark, out_dir), "matches")
    for source in job.sources:
        landing.deliver(source, TABLES[source])
    assert job.late_drops().isEmpty()
    assert_same_rows(
        landing.run(job).matches(), expected("stream_order_attribution", messy_dir)
    )
    assert job.late_drops().first().dropped_rows > 0


@pytest.mark.parametrize("lagging", OrderAttribution.sources)
def test_attribution_tolerates_lag_in_either_stream(spark, messy_dir, landing, lagging):
    job = OrderAttribution(spark)
    (leading,) = set(job.sources) - {lagging}
    landing.deliver(leading, TABLES[leading])
    for rows in [[], *split_into_chunks(get_rows_in_load_order(lagging), 4)]:
        landing.deliver(lagging, rows)
        landing.run(job)
    assert_same_rows(job.matches(), expected("stream_order_attribution", messy_dir))


def make_click_and_order(record_id, event_ts):
    """Return a click and a matching order with the same timestamp."""
    join_keys = {"customer_id": 1, "product_id": 2}
    order = {"change_no": record_id, "created_at": str(event_ts), "loaded_at": event_ts}
    return click(record_id, 1, event_ts) | join_keys, order | join_keys


def test_attribution_keeps_one_state_row_per_click_and_none_per_order(
    spark, landing, tmp_path
):
    clicks, orders = zip(
        *[make_click_and_order(record_id, NOON) for record_id in range(50)]
    )
    landing.deliver("raw_clicks", clicks[:3] * 2)
    landing.deliver("raw_orders", orders)
    job = OrderAttribution(spark)
    feeds = [
        read_landing(job.spark, str(tmp_path / "landing" / s), s) for s in job.sources
    ]
    writer = job.prepare(*feeds).writeStream.trigger(availableNow=True)
    query = writer.start(format="noop", checkpointLocation=str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert (
        sum(state.numRowsTotal for state in query.recentProgress[0].stateOperators) == 3
    )


def test_late_arriving_order_is_matched_to_its_click_exactly_once(spark, landing):
    job = OrderAttribution(spark)
    for record_id in range(3):
        click_row, order_row = make_click_and_order(
            record_id, NOON + timedelta(days=10 * record_id)
        )
        landing.deliver("raw_clicks", [click_row])
        landing.deliver("raw_orders", [order_row])
        landing.run(job)
    landing.deliver(
        "raw_orders",
        [make_click_and_order(record_id, NOON)[1] for record_id in (0, 7, 7)],
    )
    matches_df = landing.run(job).matches().select("change_no", "click_id")
    assert collect_sorted_rows(matches_df) == [(0, 0), (1, 1), (2, 2), (7, 0)]


@pytest.fixture(scope="module")
def many_files_dir(spark, tmp_path_factory):
    """Write each messy table as three files with overlapping load times."""
    data_dir = tmp_path_factory.mktemp("many_files")
    for source, rows in TABLES.items():
        for i, chunk in enumerate(split_into_chunks(rows, 3)):
            write_source(data_dir / f"{source}.parquet" / f"{i}.parquet", source, chunk)
    return str(data_dir)


@pytest.mark.parametrize("job", discover_jobs(streams))
def test_multi_file_sources_produce_same_result(spark, messy_dir, many_files_dir, job):
    assert_same_rows(
        JOBS[job](spark, many_files_dir, batches=2), expected(job, messy_dir)
    )


@pytest.mark.parametrize("limit", [1, 2, None])
def test_jobs_requiring_load_order_are_independent_of_batch_size(
    spark, messy_dir, many_files_dir, limit
):
    sessionization = ClickSessionization(spark)
    attribution = OrderAttribution(spark)
    for job in (sessionization, attribution):
        replay(job, Shop(spark, many_files_dir), 1, max_files_per_batch=limit)
    assert_same_rows(
        sessionization.sessions(), expected("stream_click_sessions", messy_dir)
    )
    assert_same_rows(
        attribution.matches(), expected("stream_order_attribution", messy_dir)
    )
    assert attribution.late_drops().isEmpty()


@pytest.mark.parametrize(("limit", "batches"), [(1, 3), (2, 2)])
def test_ticket_sync_respects_max_files_per_batch(
    spark, many_files_dir, limit, batches
):
    job = TicketSync(spark)
    replay(job, Shop(spark, many_files_dir), 1, max_files_per_batch=limit)
    assert len(job.table("tickets").labels()) == batches
    published_df = spark.table(job.catalog_name("tickets"))
    assert_same_rows(published_df.select(*job.tickets().columns), job.tickets())


def test_bus_messages_are_deduplicated_and_undecodable_ones_are_retained(
    spark, tmp_path
):
    # The malformed messages are synthetic.
    valid = json.dumps(
        {"click_id": 1, "payload": '{"page":"/a"}', "loaded_at": NOON.isoformat()}
    )
    malformed = ["not json", valid[:20], valid.replace("1,", '"one",'), "{}"]
    (tmp_path / "bus").mkdir()
    for i, messages in enumerate([[valid, *malformed], [valid]]):
        (tmp_path / "bus" / f"{i}.jsonl").write_text("\n".join(messages))
        job = BusClickIngestion(spark, str(tmp_path / "out"))
        job.catch_up(
            read_text_landing(spark, str(tmp_path / "bus")).selectExpr("binary(value)")
        )
    assert collect_sorted_rows(
        spark.sql("SELECT click_id, page FROM click_bus.clicks")
    ) == [(1, "/a")]
    assert_same_rows(
        spark.table("click_bus.undecodable_messages"), [(text,) for text in malformed]
    )


def test_decoded_messages_are_scanned_once_and_late_duplicates_are_dropped(spark):
    # The messages are synthetic.
    job = BusClickIngestion(spark)
    timestamps = ["2024-03-10T02:30:00", "2024-03-10T02:30:00.250000"]
    first, second = (
        json.dumps({"click_id": i, "loaded_at": ts}) for i, ts in enumerate(timestamps)
    )

    def ingest(label, *messages):
        batch_df = job.prepare(
            make_df(spark, "value string", [(text,) for text in messages])
        )
        return count_rows_read(spark, lambda: job.apply(batch_df, label))

    assert ingest("sound", first, second, second, None) == 3
    ingest(
        "broken", "not json", json.dumps({"click_id": None, "loaded_at": timestamps[0]})
    )
    ingest("empty")
    ingest("first again", first)
    ingest("second again", second)
    job.publish()
    assert collect_sorted_rows(job.clicks().select("click_id")) == [(0,), (1,)]
    assert spark.table(job.catalog_name("undecodable_messages")).count() == 2


def test_csv_ingestion_needs_no_extra_scan_for_file_ids(spark):
    # The orders are synthetic.
    job = CsvExportIngestion(spark)
    schema = "value string, file_path string, file_name string"
    lines_df = make_df(
        spark, schema, [("1,2,3,4,1,2.50,2.50,held,0", "in/7.csv", "7.csv")] * 1000
    )
    batch_df = lines_df.selectExpr("*", "0L AS split_start").coalesce(1)
    # Three scans: assign line numbers, write the lines and aggregate them for the load history.
    assert 1000 < count_rows_read(spark, lambda: job.apply(batch_df, "first")) < 3100
    job.apply(batch_df, "redelivery")
    assert (job.orders().count(), job.history().count()) == (999, 1)


def test_csv_files_are_ingested_exactly_once_across_crash_and_redelivery(
    spark, tmp_path, stop_at_commit
):
    # The orders and corrupt lines are synthetic.
    header = "order_id,customer_id,and,so,on"
    template = '{},2,3,4,1,2.50,2.50,"held, ""due""",0'
    files = {
        "monday/1.csv": [
            header,
            template.format(2),
            '3,2,"cut',
            "",
            *map(template.format, "x6"),
        ],
        "tuesday/1.csv": [header, template.format(2)],
        "tuesday/2.csv": [header, *map(template.format, range(2, 302))],
        "tuesday/again/2.csv": [header, *map(template.format, range(2, 302))],
        "tuesday/week-9.csv": [header],
    }

    def ingest(day):
        for name in (name for name in files if name.startswith(day)):
            (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "in" / name).write_text(
                "".join(f"{line}\r\n" for line in files[name])
            )
        with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
            job = CsvExportIngestion(spark, str(tmp_path / "out"))
            job.catch_up(read_text_landing(spark, str(tmp_path / "in")))
        return job

    ingest("monday")
    stop_at_commit("load_history")
    with pytest.raises(StreamingQueryException, match="stopped before the commit"):
        ingest("tuesday")
    job = ingest("no new files")
    expected_lines = [(1, 2), (1, 6), *((2, n) for n in range(2, 302))]
    orders_df = job.orders().select("file_id", "line_no", "order_id", "order_status")
    assert collect_sorted_rows(orders_df) == [
        (file, line, line, 'held, "due"') for file, line in expected_lines
    ]
    rejected_df = job.rejected_lines().select("line_no", "reason")
    assert collect_sorted_rows(rejected_df) == [
        (3, "malformed"),
        (4, "blank"),
        (5, "bad_key"),
    ]
    assert collect_sorted_rows(
        spark.sql("SELECT * EXCEPT (file_id) FROM order_exports.load_history")
    ) == [
        (0, 0, 0, 0, 0, None, 0, "loaded", "week-9.csv"),
        (5, 2, 1, 1, 1, 3, 5, "partial", "1.csv"),
        (300, 300, 0, 0, 0, None, 750, "loaded", "2.csv"),
    ]
