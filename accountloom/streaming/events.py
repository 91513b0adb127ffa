"""Tables updated incrementally from the raw activity event stream."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accountloom.dates import PERIOD_DAYS, weeks_around
from accountloom.functions.events import (
    DEMO_PAGES,
    api_call_count,
    is_page_view,
    is_view_of,
)
from accountloom.functions.numbers import count_true, total, floor_percent
from accountloom.functions.people import is_personal_email
from accountloom.functions.text import blank_to_null, fold, is_filled
from accountloom.functions.times import to_calendar_date, truncate_to_week
from accountloom.operators.groups import first_per_key
from accountloom.operators.joins import stack
from accountloom.sources.scratch import materialize
from accountloom.sources.store import Store
from accountloom.streaming.state import StateTable

DAILY_COUNTERS = ("page_views", "demo_visits", "api_calls")


class EventHistory:
    """Stores deduplicated events in a table partitioned by event date."""

    name = "event_history"

    def __init__(self, store: Store) -> None:
        self.events = store.history(self.name, ["event_id"], "event_date")

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Append a micro-batch of events, skipping those already stored."""
        self.events.append(
            batch_df.withColumn("event_date", to_calendar_date("event_time")), load_id
        )

    def read(self) -> DataFrame:
        """Return all stored events."""
        return self.events.read()


def aggregate_daily_volumes(history_df: DataFrame) -> DataFrame:
    """Count events, distinct users and API calls in :class:`EventHistory` by date and channel."""
    return history_df.groupBy("event_date", "channel").agg(
        F.count("*").alias("event_count"),
        F.count_distinct(blank_to_null("user_email")).alias("people"),
        total("api_calls").alias("api_calls"),
    )


class ActivityCounters:
    """Maintains daily and rolling 30-day counters for each user and active day.

    A late event updates its own day and the rolling sums of subsequent days. Each micro-batch reads
    only the weekly partitions within 29 days of its events and upserts only the affected rows.
    """

    name = "activity_counters"

    def __init__(self, store: Store) -> None:
        self.counted = _DeduplicationStore(store, self.name)
        keys = ["user_email", "activity_date"]
        self.counters = StateTable(
            store, self.name, keys, part=truncate_to_week("activity_date")
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Update the counters from a micro-batch, skipping events already counted."""
        events_df = batch_df.filter(is_filled("user_email")).select(
            "event_id",
            "event_time",
            "user_email",
            count_true(is_page_view()).alias("page_views"),
            count_true(is_view_of(DEMO_PAGES)).alias("demo_visits"),
            api_call_count().alias("api_calls"),
        )
        increments_df = self.counted.admit(events_df, load_id).withColumns(
            {"activity_date": to_calendar_date("event_time"), "new_events": F.lit(1)}
        )
        counter_cols = ("new_events", *DAILY_COUNTERS)

        def aggregate_daily(df: DataFrame) -> DataFrame:
            sum_exprs = (total(name).alias(name) for name in counter_cols)
            return df.groupBy("user_email", "activity_date").agg(*sum_exprs)

        increments_df = materialize(aggregate_daily(increments_df))
        weeks = weeks_around(
            increments_df.agg(F.collect_set("activity_date")).first()[0],
            PERIOD_DAYS - 1,
        )
        daily_df = aggregate_daily(
            _union_with_state(increments_df, self.counters, weeks)
        )
        # With one row per user per day, window partitions stay small even for very active users.
        rolling_window = (
            Window.partitionBy("user_email")
            .orderBy(F.unix_date("activity_date"))
            .rangeBetween(1 - PERIOD_DAYS, 0)
        )
        sum_exprs = {
            f"{name}_30d": F.sum(name).over(rolling_window) for name in counter_cols
        }
        updates_df = daily_df.withColumns(sum_exprs).filter("new_events_30d > 0")
        self.counters.upsert(updates_df.drop("new_events", "new_events_30d"), load_id)

    def read(self) -> DataFrame:
        """Return one row of counters per user and active day."""
        return self.counters.read()


class IdentityLinks:
    """Links personal email addresses in the stream to CRM contacts and tracks their activity."""

    name = "streamed_identity_links"

    def __init__(self, store: Store, contacts: DataFrame) -> None:
        self.store = store
        self.counted = _DeduplicationStore(store, self.name)
        self.links = StateTable(store, self.name, ["email"])
        contact_emails_df = contacts.select(
            fold("email").alias("email"), "contact_id", "account_id"
        )
        self.contacts = StateTable(Store(store.spark), "contacts_by_email", ["email"])
        self.contacts.upsert(
            first_per_key(contact_emails_df, "email", ["contact_id"]), "extract"
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Upsert identity links for a micro-batch and report the CRM match rate."""
        events_df = batch_df.filter(is_personal_email("user_email")).select(
            "event_id", "event_time", fold("user_email").alias("email"), "channel"
        )
        new_events_df = self.counted.admit(events_df, load_id).selectExpr(
            "email",
            "event_time AS first_seen",
            "event_time AS last_seen",
            "bigint(channel = 'web') AS web_events",
            "bigint(channel = 'product') AS product_events",
        )

        def aggregate_by_email(df: DataFrame) -> DataFrame:
            return df.groupBy("email").agg(
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                F.sum("web_events").alias("web_events"),
                F.sum("product_events").alias("product_events"),
            )

        increments_df = materialize(aggregate_by_email(new_events_df))
        activity_df = aggregate_by_email(_union_with_state(increments_df, self.links))
        contacts_df = self.contacts.look_up(increments_df.select("email"))
        upserted_df = self.links.upsert(
            contacts_df.join(activity_df, "email", "right"), load_id
        )
        match_rate_df = upserted_df.agg(
            F.count("*").alias("emails"), F.count("contact_id").alias("matched")
        )
        match_rate_df = match_rate_df.withColumn(
            "match_pct", floor_percent("matched", "emails")
        )
        self.store.report(f"stream_match_rates/{load_id}", match_rate_df)

    def read(self) -> DataFrame:
        """Return one row per email address."""
        return self.links.read()


class _DeduplicationStore:
    """Tracks a consumer's processed events to drop duplicates, however late they arrive."""

    def __init__(self, store: Store, consumer_name: str) -> None:
        self.events = store.history(
            f"ledgers/{consumer_name}", ["event_id"], "event_week"
        )

    def admit(self, events_df: DataFrame, load_id: str) -> DataFrame:
        """Store and return events first seen in this load. A replay returns the same events."""
        return self.events.append(
            events_df.withColumn("event_week", truncate_to_week("event_time")), load_id
        )


def _union_with_state(
    new_df: DataFrame, table: StateTable, partitions: set[date] | None = None
) -> DataFrame:
    """Union new rows with existing state rows that match on the table's first key column.

    If ``new_df`` is materialized, Spark can detect when it is small and avoid shuffling the table.
    """
    return (
        stack([new_df, table.look_up(new_df.select(table.keys[0]), partitions)])
        if table.exists()
        else new_df
    )
