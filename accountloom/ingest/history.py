"""Snapshot history of the engagement feeds, deduplicated by record ID."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountloom.functions.numbers import total
from accountloom.functions.text import blank_to_null
from accountloom.functions.times import to_calendar_date, truncate_to_month
from accountloom.sources.store import Store
from accountloom.sources.tables import HistoryTable

ON_TIME_DAYS = 1
"""A record is late if it arrives more than this many days after its snapshot date."""


def get_feed_history(store: Store, source: str) -> HistoryTable:
    """Return the history table for a feed."""
    return store.history(f"history/{source}", ["record_id"], "snapshot_date")


def build_arrival_month_filters(records: DataFrame) -> list[Column]:
    """Build one filter per arrival month, oldest first, or a match-all filter for empty input."""
    month = truncate_to_month("received_at")
    date_ranges = sorted(records.select(month, F.last_day(month)).distinct().collect())
    return [
        to_calendar_date("received_at").between(*date_range)
        for date_range in date_ranges
    ] or [F.lit(True)]


def summarize_history(history: DataFrame) -> DataFrame:
    """Count records, distinct emails and late-arriving records per snapshot in a history table."""
    delay_days = F.datediff(to_calendar_date("received_at"), "snapshot_date")
    return history.groupBy("snapshot_date").agg(
        F.count("*").alias("records"),
        F.count_distinct(blank_to_null("user_email")).alias("emails"),
        F.count_if(delay_days > ON_TIME_DAYS).alias("late_records"),
    )


def summarize_usage(product: DataFrame) -> DataFrame:
    """Deduplicate the product feed and return record, user and API call totals per snapshot."""
    records = product.select(
        "record_id", "snapshot_date", "user_email", "api_calls_30d"
    ).distinct()
    return records.groupBy("snapshot_date").agg(
        F.count("*").alias("records"),
        F.count_distinct(blank_to_null("user_email")).alias("users"),
        total("api_calls_30d").alias("api_calls"),
    )
