"""Date and time arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from accountloom.functions.text import ColumnOrName, as_column


def interval(duration: timedelta) -> Column:
    """Convert a duration to an interval literal, truncated to whole seconds."""
    return F.expr(f"INTERVAL {int(duration.total_seconds())} SECONDS")


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing a ``TIMESTAMP_NTZ`` value."""
    elapsed = as_column(timestamp) - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return F.call_function("div", elapsed, interval(width))


def days_since(start_date: ColumnOrName, as_of: date) -> Column:
    """Return the days from ``start_date`` to ``as_of``, negative if ``start_date`` is later."""
    return F.datediff(F.lit(as_of), start_date)


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a ``TIMESTAMP_NTZ`` value to a date."""
    return as_column(timestamp).cast("date")


def truncate_to_week(timestamp: ColumnOrName) -> Column:
    """Truncate a date or ``TIMESTAMP_NTZ`` value to the Monday of its week."""
    return F.trunc(to_calendar_date(timestamp), "week")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` value to the first day of its month."""
    return F.trunc(to_calendar_date(timestamp), "month")
