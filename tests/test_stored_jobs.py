"""Tests for jobs that persist tables: failure recovery, idempotency and row reconciliation."""

from datetime import date, datetime

import pytest

from orderlens.jobs import JOBS
from orderlens.models.current import CurrentRecordsTable
from orderlens.models.customers import CUSTOMER_SNAPSHOT_SCHEMA, merge_snapshot
from orderlens.models.order_files import BadKeyError
from orderlens.models.shop import Shop
from orderlens.models.views import STG_ORDERS
from orderlens.operators.joins import BROADCAST_LIMIT_SETTING, LookupTable
from orderlens.operators.merging import KeyedTable
from orderlens.operators.rows import union_by_name
from orderlens.plans.incremental import (
    daily_sales_backfill,
    incremental_run,
    orders_upsert,
)
from orderlens.plans.loading import (
    append_order_feeds,
    customer_append_new_keys,
    order_file_rejects,
)
from orderlens.plans.remediation import quarantine_release
from orderlens.sources.loads import find_pending_loads
from orderlens.sources.schemas import SchemaMismatchError
from orderlens.sources.warehouse import Warehouse
from tests.shops import make_messy_tables
from tests.support import (
    assert_same_rows,
    expected,
    make_df,
    collect_sorted_rows,
    count_rows_read,
    count_shuffled_rows,
    temporary_settings,
    write_source_tables,
)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("orders_upsert", "current_orders"),
        ("customer_snapshot_merge", "snapshot_customers"),
        ("incremental_run", "current_sales"),
        ("daily_sales_incremental", "running_daily_sales"),
        ("daily_sales_backfill", "fct_daily_sales"),
        ("quarantine_release", "quality/held"),
    ],
)
def test_job_resumes_after_failure_and_rerun_is_idempotent(
    spark, messy_dir, tmp_path, stop_at_commit, job, table
):
    stop_at_commit(table, nth=2)
    with pytest.raises(OSError):
        JOBS[job](spark, messy_dir, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            JOBS[job](spark, messy_dir, str(tmp_path)), expected(job, messy_dir)
        )


# Predicates for rows that arrive after the first run. Each row ends with change_no and loaded_at.
DELAY_SCENARIOS = {
    "late month": lambda table, row: row[-1].month == 3,
    "half-visible load": lambda table, row: row[-1]
    >= datetime(2024, 3, 10, 2, 1 - row[-2] % 2),
    "lagging orders": lambda table, row: table == "raw_orders"
    and row[-1] > datetime(2024, 3, 10),
    "lagging customers": lambda table, row: table == "raw_customers"
    and row[-1].month > 4,
}


@pytest.mark.parametrize("delay", DELAY_SCENARIOS)
@pytest.mark.parametrize(
    "job", ["orders_upsert", "daily_sales_incremental", "quarantine_release"]
)
def test_rerun_with_late_arriving_data_matches_full_run(
    spark, messy_dir, tmp_path, job, delay
):
    out_dir = str(tmp_path / "out")
    JOBS[job](
        spark,
        write_sources_without_delayed_rows(DELAY_SCENARIOS[delay], tmp_path),
        out_dir,
    )
    assert_same_rows(JOBS[job](spark, messy_dir, out_dir), expected(job, messy_dir))


def write_sources_without_delayed_rows(is_delayed, tmp_path):
    tables = make_messy_tables()
    for name in ("raw_orders", "raw_customers", "raw_products"):
        tables[name] = [row for row in tables[name] if not is_delayed(name, row)]
    return write_source_tables(tmp_path / "early", **tables)


def test_late_arriving_month_restates_published_current_mart(
    spark, messy_dir, tmp_path
):
    for data_dir in (
        write_sources_without_delayed_rows(DELAY_SCENARIOS["late month"], tmp_path),
        messy_dir,
    ):
        JOBS["incremental_run"](spark, data_dir, str(tmp_path / "out"))
    mart_rows = collect_sorted_rows(expected("incremental_run", messy_dir))
    latest_rows = [row for row in mart_rows if row[0] == mart_rows[-1][0]]
    assert_same_rows(spark.sql("SELECT * FROM analytics.current_sales"), latest_rows)
    assert spark.table("quality.held_orders").count() == sum(
        row[4] for row in latest_rows if row[3]
    )


def changes(columns, *rows):
    """Build sequentially numbered change records from ``(month of 2024, *column values)`` tuples."""
    return [
        {
            "change_no": change_no,
            "loaded_at": datetime(2024, month, 9),
            **dict(zip(columns, values)),
        }
        for change_no, (month, *values) in enumerate(rows)
    ]


def write_sources_with_orders(data_dir, orders):
    """Write source tables with every order row duplicated.

    Customer 1 and product 1 are loaded in January; customer 2 and product 2 in March.
    """
    return write_source_tables(
        data_dir,
        raw_orders=changes(["order_id", "customer_id", "product_id"], *orders) * 2,
        raw_customers=changes(["customer_id"], (1, 1), (1, None), (3, 2)),
        raw_products=changes(["product_id"], (1, 1), (1, None), (3, 2)),
    )


@pytest.mark.parametrize(
    ("table", "limit"),
    [("held_orders", "65536"), ("current_sales", "65536"), ("held_orders", "0")],
)
def test_quarantine_reflects_orders_updated_between_failure_and_retry(
    spark, tmp_path, stop_at_commit, table, limit
):
    early = [
        (1, 1, 1, 1),
        (1, 2, 9, 1),
        (1, 3, 2, 2),
        (1, 4, None, 1),
        (1, 5, 1, 9),
        (1, 6, 9, 9),
    ]
    early += [
        (2, 1, 1, None),
        (2, 2, 1, 1),
        (2, 5, 8, 1),
        (2, 7, 9, 1),
        (2, None, 9, 9),
    ]
    late = [(2, 7, 1, 1), (2, 5, 7, 1), (3, 8, 2, 9)]
    out_dir = str(tmp_path / "out")
    stop_at_commit(table, nth=2)
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        with pytest.raises(OSError):
            incremental_run(
                spark, write_sources_with_orders(tmp_path / "early", early), out_dir
            )
        incremental_run(
            spark, write_sources_with_orders(tmp_path / "whole", early + late), out_dir
        )
    held_df = spark.table("quality.held_orders").select(
        "order_id", "customer_id", "product_id"
    )
    assert collect_sorted_rows(held_df) == [
        (1, 1, None),
        (4, None, 1),
        (5, 7, 1),
        (6, 9, 9),
        (8, 2, 9),
    ]
    assert spark.table("quality.keyless_orders").count() == 2


def test_batch_scans_stored_orders_only_for_merge_and_mart(spark, tmp_path):
    orders = [(1, order_id, 1, 1) for order_id in range(2000)]
    out_dir = str(tmp_path / "out")
    incremental_run(
        spark, write_sources_with_orders(tmp_path / "early", orders), out_dir
    )
    full_data_dir = write_sources_with_orders(
        tmp_path / "whole", [*orders, (4, 0, 9, 1)]
    )
    rows_read = count_rows_read(
        spark, lambda: incremental_run(spark, full_data_dir, out_dir)
    )
    # Two scans of the 4,000-row feed to find the new month, plus two of the 2,000 stored orders.
    assert 4000 < rows_read < 2 * 4000 + 2 * 2000 + 200
    assert collect_sorted_rows(
        spark.table("quality.held_orders").select("order_id")
    ) == [(0,)]


def test_null_key_rows_are_found_without_full_batch_scan(spark, tmp_path):
    shop = Shop(
        spark,
        write_sources_with_orders(
            tmp_path, [(1, None), *((1, order_id) for order_id in range(500))]
        ),
    )
    orders = CurrentRecordsTable(shop, Warehouse(spark), STG_ORDERS)
    (batch_df,) = orders.batches(find_pending_loads([], orders.feed))
    assert batch_df.count() == 1002
    assert count_rows_read(spark, batch_df.filter("order_id IS NULL").collect) == 2


def test_only_changed_months_and_their_dependents_are_pending(spark):
    def make_feed(*change_nos):
        rows = [
            (change_no, datetime(2024, month, 9))
            for month, change_no in enumerate(change_nos, 1)
        ]
        return make_df(spark, "change_no bigint, loaded_at timestamp_ntz", rows)

    labels = [load.label for load in find_pending_loads([], make_feed(1, 2, 3))]
    changed_df = make_feed(1, 7, 3)
    (reloaded,) = find_pending_loads(labels, changed_df)
    assert reloaded.month == date(2024, 2, 1) and not find_pending_loads(
        [*labels, reloaded.label], changed_df
    )
    for processed, months in ((labels, [2, 3]), ([*labels, reloaded.label], [3])):
        assert [
            load.month.month
            for load in find_pending_loads(processed, changed_df, cumulative=True)
        ] == months


@pytest.mark.parametrize(
    ("job", "namespace", "tables"),
    [
        ("remediation_run", "remediated", ["accepted", "review", "quarantine"]),
        ("manual_review_split", "review", ["clean", "queue"]),
        ("quarantine_orphans", "screened", ["accepted", "quarantine"]),
    ],
)
def test_outputs_contain_each_fact_row_exactly_once_after_rerun(
    spark, messy_dir, tmp_path, job, namespace, tables
):
    for _ in range(2):
        JOBS[job](spark, messy_dir, str(tmp_path))
    fact_df = Shop(spark, messy_dir).orders()
    outputs_df = union_by_name(spark.table(f"{namespace}.{name}") for name in tables)
    assert_same_rows(outputs_df.select(*fact_df.columns), fact_df)


def test_every_order_is_either_quarantined_or_accepted(spark, messy_dir, tmp_path):
    quarantine_release(spark, messy_dir, str(tmp_path))
    fact_df = Shop(spark, messy_dir).orders()
    held_df, accepted_df = (
        spark.sql(f"SELECT * FROM quality.{name}") for name in ("held", "accepted")
    )
    assert_same_rows(held_df.union(accepted_df).select(*fact_df.columns), fact_df)
    orphans = expected("quarantine_orphans", messy_dir).select(fact_df.columns)
    assert_same_rows(held_df.select(*fact_df.columns), orphans)


def test_current_and_null_key_orders_are_queryable_via_sql(spark, messy_dir, tmp_path):
    orders_upsert(spark, messy_dir, str(tmp_path))
    current_df = spark.sql("SELECT * FROM analytics.current_orders")
    assert_same_rows(current_df, expected("orders_upsert", messy_dir))
    null_key_df = spark.sql("SELECT * FROM quality.keyless_orders")
    assert_same_rows(
        null_key_df,
        Shop(spark, messy_dir).orders("change_no").filter("order_id IS NULL"),
    )


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 1, 0, 1)])
def test_result_is_independent_of_merge_and_compaction_order(spark, order):
    batches = [
        [(1, 1, "old"), (2, 5, "kept"), (None, 9, "keyless")],
        [
            (1, 2, "newer"),
            (1, 3, "newer still"),
            (2, 4, "stale"),
            (3, 6, "new"),
            (3, 6, "new"),
        ],
        [(1, 7, None)],
    ]
    table = KeyedTable(
        Warehouse(spark).table("keyed"), "id", ["version"], merges_per_compaction=2
    )
    for i in order:
        table.merge(make_df(spark, "id int, version int, note string", batches[i]))
    assert collect_sorted_rows(table.read()) == [
        (1, 7, None),
        (2, 5, "kept"),
        (3, 6, "new"),
    ]


def test_unchanged_rows_are_not_shuffled_when_revisions_exceed_broadcast_limit(spark):
    table = KeyedTable(Warehouse(spark).table("keyed"), "id", ["version"])
    base_df = spark.range(5000)
    settings = {
        BROADCAST_LIMIT_SETTING: "4096",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        table.merge(base_df.selectExpr("id", "1 AS version"))
        table.merge(base_df.filter("id % 25 = 0").selectExpr("id", "2 AS version"))
        assert_same_rows(
            table.read(), base_df.selectExpr("id", "if(id % 25 = 0, 2, 1) AS version")
        )
        assert count_shuffled_rows(table.read()) < 1000


def test_keyed_table_is_read_once_and_size_is_estimated_without_scan(spark):
    table = KeyedTable(Warehouse(spark).table("keyed"), "id", ["version"])
    table.merge(spark.range(1000).selectExpr("id", "1 AS version"))
    table.merge(spark.range(990, 2000).selectExpr("id", "2 AS version"))
    assert count_rows_read(spark, lambda: table.read().collect()) == 2010 + 10
    assert (
        count_rows_read(
            spark, lambda: LookupTable(table.read(), "id", table.max_bytes())
        )
        == 0
    )
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: "4096"}):
        assert not LookupTable(table.read(), "id", table.max_bytes()).fits_broadcast


@pytest.mark.parametrize(("limit", "is_shuffled"), [("4096", False), ("64", True)])
def test_keyed_table_view_shuffles_only_when_revisions_exceed_broadcast_limit(
    spark, limit, is_shuffled
):
    warehouse = Warehouse(spark)
    table = KeyedTable(
        backing_table := warehouse.table("keyed.numbers"), "id", ["version"]
    )
    table.merge(spark.range(1000).selectExpr("id", "1 AS version"))
    table.merge(spark.range(10).selectExpr("id", "2 AS version"))
    settings = {
        BROADCAST_LIMIT_SETTING: limit,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, settings):
        warehouse.publish_view(
            "keyed.numbers", backing_table, query=table.current_query()
        )
        assert_same_rows(warehouse.published("keyed.numbers"), table.read())
        assert (
            bool(count_shuffled_rows(warehouse.published("keyed.numbers")))
            == is_shuffled
        )


def test_refresh_handles_missing_size_metadata_and_compaction(spark):
    backing_table = Warehouse(spark).table("keyed")
    schema = "id int, version int"
    backing_table.append(
        make_df(spark, f"{schema}, _revision bigint", [(1, 1, 0), (2, 1, 0), (3, 1, 0)])
    )
    table = KeyedTable(backing_table, "id", ["version"])
    subset_df = table.read().filter("id < 3")
    since_version = backing_table.version()
    table.merge(make_df(spark, schema, [(2, 2), (4, 2)]))
    assert table.max_bytes() is None
    assert collect_sorted_rows(table.refresh(subset_df, since_version)) == [
        (1, 1),
        (2, 2),
        (4, 2),
    ]
    table.compact()
    assert table.max_bytes() > 0
    assert collect_sorted_rows(table.refresh(subset_df, since_version)) == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 2),
    ]


def test_keyed_table_is_compacted_after_configured_number_of_merges(spark):
    backing_table = Warehouse(spark).table("keyed")
    table = KeyedTable(backing_table, "id", ["version"], merges_per_compaction=3)
    compacted = []
    for version in range(4):
        table.merge(make_df(spark, "id int, version int", [(1, version)]))
        compacted.append(bool(backing_table.superseded_paths()))
    assert compacted == [False, False, False, True]


def test_append_assigns_same_keys_on_retry_and_none_on_rerun(
    spark, messy_dir, tmp_path, stop_at_commit
):
    stop_at_commit("keyed_customers", nth=2)
    with pytest.raises(OSError):
        customer_append_new_keys(spark, messy_dir, str(tmp_path))
    appended_df = customer_append_new_keys(spark, messy_dir, str(tmp_path))
    assert_same_rows(appended_df, expected("customer_append_new_keys", messy_dir))
    assert customer_append_new_keys(spark, messy_dir, str(tmp_path)).isEmpty()


def test_out_of_order_snapshot_is_rejected(spark, empty_dir):
    snapshot_df = Shop(spark, empty_dir).source("customer_snapshots")
    table = Warehouse(spark).table("customers", CUSTOMER_SNAPSHOT_SCHEMA)
    merge_snapshot(table, snapshot_df, date(2024, 4, 30))
    with pytest.raises(ValueError, match="older"):
        merge_snapshot(table, snapshot_df, date(2024, 3, 31))


def test_backfill_rebuilds_only_requested_date_range(spark, tidy_dir, tmp_path):
    day = date(2024, 3, 2)
    mart_df = daily_sales_backfill(spark, tidy_dir, str(tmp_path), day, day)
    assert collect_sorted_rows(
        mart_df.select("calendar_date", "order_count", "rebuilt")
    ) == [(day, 2, True)]
    assert_same_rows(spark.table("analytics.fct_daily_sales"), mart_df.drop("rebuilt"))
    with pytest.raises(ValueError, match="after its end"):
        daily_sales_backfill(spark, tidy_dir, first_day=day, last_day=date(2024, 3, 1))


def test_missing_column_uses_default_and_explicit_null_is_preserved(spark):
    feeds = {
        "omitted": make_df(spark, "entry_no bigint", [(1,)]),
        "supplied": make_df(spark, "order_status string, entry_no int", [(None, 2)]),
    }
    stored_df = append_order_feeds(spark, feeds).select(
        "entry_no", "order_status", "quantity"
    )
    assert collect_sorted_rows(stored_df) == [(1, "COMPLETED", None), (2, None, None)]
    with pytest.raises(SchemaMismatchError, match="colour"):
        append_order_feeds(spark, {"wide": make_df(spark, "colour string", [("red",)])})


def test_strict_file_validation_publishes_nothing_on_bad_key(
    spark, messy_dir, tmp_path
):
    with pytest.raises(BadKeyError):
        order_file_rejects(spark, messy_dir, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())
