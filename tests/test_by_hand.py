"""Test reconciliation and monitoring jobs on small synthetic datasets with hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from orderlens.plans.monitoring import null_rate_drift
from orderlens.plans.reconciliation import (
    customer_feed_drift,
    daily_net_sales,
    ticket_link_breaks,
)
from tests.shops import LOADED_AT
from tests.support import collect_sorted_rows, write_source_tables


def order(
    order_id, change_no, total="1", status=None, created_at=None, loaded_at=LOADED_AT
):
    return order_id, 1, 1, 1, "1", "1", total, status, created_at, change_no, loaded_at


def test_gross_sales_split_into_duplicate_superseded_voided_and_net(spark, tmp_path):
    orders = [
        *[order(1, 1, "10")] * 2,
        order(1, 2, "12"),
        order(2, 3, "100", " cancelled "),
        order(None, 4, "1000"),
    ]
    net_sales_df = daily_net_sales(
        spark, write_source_tables(tmp_path, raw_orders=orders)
    )
    assert collect_sorted_rows(net_sales_df) == [(1, 1132, 10, 10, 100, 1012, 2)]


def test_feed_is_compared_with_latest_snapshot_as_of_snapshot_date(spark, tmp_path):
    def make_feed_row(customer_id, city, change_no, day):
        load_metadata = {
            "change_no": change_no,
            "loaded_at": datetime(2024, 6, day, 23),
        }
        return {"customer_id": customer_id, "city": city, **load_metadata}

    def make_snapshot_row(customer_id, city, day=20):
        return {
            "customer_id": customer_id,
            "city": city,
            "snapshot_date": date(2024, 6, day),
        }

    feed = [
        make_feed_row(1, " Vale ", 1, 1),
        make_feed_row(2, "Vale", 2, 1),
        make_feed_row(2, "Arden", 3, 21),
        make_feed_row(3, "", 4, 20),
    ]
    snapshots = [
        make_snapshot_row(1, "Vale"),
        make_snapshot_row(2, "Arden"),
        make_snapshot_row(4, "Vale"),
        make_snapshot_row(3, "Vale", 10),
    ]
    data_dir = write_source_tables(
        tmp_path, raw_customers=feed, customer_snapshots=snapshots
    )
    assert collect_sorted_rows(customer_feed_drift(spark, data_dir)) == [
        (2, "city", "Vale", "Arden"),
        (3, "missing_in_snapshot", None, None),
        (4, "missing_in_feed", None, None),
    ]


def test_reports_only_non_deleted_tickets_with_broken_links(spark, tmp_path):
    links = [(1, 7), (9, None), (1, 8), (2, 7), (None, 7), (9, 8)]
    tickets = [
        {
            "sync_id": n,
            "ticket_id": n,
            "customer_id": customer_id,
            "order_id": order_id,
            "is_deleted": n == 5,
        }
        for n, (customer_id, order_id) in enumerate(links)
    ]
    customers = [{"customer_id": n} for n in (1, 2)]
    tables = {
        "raw_tickets": tickets,
        "raw_customers": customers,
        "raw_orders": [order(7, 1)],
    }
    assert collect_sorted_rows(
        ticket_link_breaks(spark, write_source_tables(tmp_path, **tables))
    ) == [
        ("other_buyer", 3, 2, 7, 1),
        ("unknown_customer", 1, 9, None, None),
        ("unknown_order", 2, 1, 8, None),
    ]


@pytest.mark.parametrize("broken_days", [2, 10])
def test_null_rate_drift_flags_only_days_with_changed_date_format(
    spark, tmp_path, broken_days
):
    def make_created_at(days_ago, n):
        return (
            "24/06/2024"
            if days_ago < broken_days
            else None if n < days_ago % 7 else "2024-06-24"
        )

    orders = [
        order(
            n,
            n,
            created_at=make_created_at(days_ago, n),
            loaded_at=LOADED_AT - timedelta(days_ago),
        )
        for days_ago in range(30)
        for n in range(1 if days_ago == 29 else 200)
    ]
    drift_df = null_rate_drift(
        spark, write_source_tables(tmp_path, raw_orders=orders)
    ).filter("is_drift")
    expected_rows = [
        (LOADED_AT.date() - timedelta(days_ago), "created_at")
        for days_ago in range(broken_days)
    ]
    assert collect_sorted_rows(drift_df.select("load_date", "column_name")) == sorted(
        expected_rows
    )
