"""Support tickets from a change feed that may contain duplicates, out-of-order rows and deletes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.rows import any_of
from orderlens.operators.versions import get_latest_records

TICKET_KEY = "ticket_id"
VERSION_ORDER = ("updated_at", "sync_id")


def drop_deleted_tickets(latest_df: DataFrame) -> DataFrame:
    """Given the latest version of each ticket, drop those marked as deleted."""
    return latest_df.filter(~F.col("is_deleted").eqNullSafe(True))


def get_current_tickets(changes_df: DataFrame, *columns: str) -> DataFrame:
    """Return the key and ``columns`` of the tickets that exist after applying all changes."""
    return drop_deleted_tickets(
        get_latest_records(changes_df, TICKET_KEY, VERSION_ORDER)
    ).select(TICKET_KEY, *columns)


def is_open() -> Column:
    """Return whether the ticket is neither solved nor closed. A null status counts as open."""
    return ~any_of([F.lower("ticket_status").isin("solved", "closed")])
