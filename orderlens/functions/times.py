"""TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal; ``lit`` would interpret a datetime in the local time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact signed seconds from ``start`` to ``end``, including fractions."""
    return (end - start).cast("decimal(18,6)")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    return F.call_function(
        "div", timestamp - timestamp_ntz_literal(datetime.min), F.lit(width)
    )


def month_start(timestamp: Column | str) -> Column:
    """Truncate to the first day of the month."""
    return F.trunc(F.to_date(timestamp), "month")
