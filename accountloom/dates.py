"""Reporting date helpers. Jobs take their date as an argument, not from the system clock."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

AS_OF = date(2025, 3, 31)
"""Default reporting date. When a job is given no date, scores are computed from all rows."""

PERIOD_DAYS = 30
"""Days between feed snapshots, and the length of the trailing window for activity metrics."""


def periods_before(day: date, periods: int = 1) -> date:
    """Return the snapshot date ``periods`` snapshot intervals before ``day``."""
    return day - timedelta(days=PERIOD_DAYS * periods)


def snapshot_dates(end_date: date, count: int) -> list[date]:
    """Return ``count`` snapshot dates ending on ``end_date``, oldest first."""
    return [periods_before(end_date, offset) for offset in reversed(range(count))]


def window_start_date(end_date: date, days: int = PERIOD_DAYS) -> date:
    """Return the start of the window of ``days`` calendar days ending on ``end_date``, inclusive."""
    return end_date - timedelta(days=days - 1)


def weeks_around(dates: Iterable[date], margin_days: int) -> set[date]:
    """Return the Monday of every week within ``margin_days`` days of any of the dates."""
    nearby_dates = {
        day + timedelta(days=offset)
        for day in dates
        for offset in range(-margin_days, margin_days + 1)
    }
    return {day - timedelta(days=day.weekday()) for day in nearby_dates}
