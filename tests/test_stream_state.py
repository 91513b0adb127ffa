"""Tests that micro-batch cost scales with the changed data, not the total state size."""

import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from accountloom.health.signals import AccountBook
from accountloom.sources.files import FileFormat
from accountloom.streaming import state
from accountloom.streaming.events import ActivityCounters, EventHistory, IdentityLinks
from accountloom.streaming.scores import SCORE_STREAMS, LiveScores, tagged_changes
from accountloom.streaming.state import BUCKETS_SETTING, StateTable
from tests.rows import account, contact, usage, view, visits
from tests.support import assert_rows

START = datetime(2024, 1, 1)
EMAILS = [f"{number}@a.example" for number in range(40)]


@pytest.fixture(autouse=True)
def eight_buckets(spark):
    spark.conf.set(BUCKETS_SETTING, "8")
    yield
    spark.conf.unset(BUCKETS_SETTING)


def capture_partitions_read(monkeypatch, action) -> dict[str, set[str]]:
    """Run the action and return the bucket or date partitions it reads, keyed by table name."""
    partitions = defaultdict(set)
    original_read = FileFormat.read

    def spy_read(*args, **kwargs):
        df = original_read(*args, **kwargs)
        for file in df.inputFiles():
            if match := re.search(r"/(\w+)/(?:\d{8}\.[^/]+/)?\w+=([^/]+)/[^/]+$", file):
                partitions[match[1]].add(match[2])
        return df

    with monkeypatch.context() as patch:
        patch.setattr(FileFormat, "read", spy_read)
        action()
    return partitions


def get_week_start_dates(*week_offsets: int) -> set[str]:
    return {str((START + timedelta(weeks=offset)).date()) for offset in week_offsets}


@pytest.fixture
def late_batch(raw_of, monkeypatch):
    """Return a function that reports the partitions a consumer reads for a late batch.

    The function loads 40 weeks of history, then applies a batch with one user's events
    in the first and last weeks.
    """

    def make_events(*rows):
        events = [view(*row, "/", START + timedelta(weeks=week)) for *row, week in rows]
        return raw_of(activity_events=events)["activity_events"]

    def apply_batches(consumer):
        consumer.apply(
            make_events(*((week, EMAILS[week], week) for week in range(40))), "history"
        )
        batch_df = make_events(
            (100, EMAILS[0], 0), (101, EMAILS[0], 39), (0, EMAILS[0], 0)
        )
        return capture_partitions_read(
            monkeypatch, lambda: consumer.apply(batch_df, "late")
        )

    return apply_batches


def test_event_history_reads_only_date_partitions_in_late_batch(store, late_batch):
    history = EventHistory(store)
    assert late_batch(history) == {history.name: get_week_start_dates(0, 39)}
    assert history.read().count() == 42


def test_activity_counters_read_only_partitions_overlapping_rolling_window(
    store, late_batch
):
    counters = ActivityCounters(store)
    assert late_batch(counters) == {
        counters.name: get_week_start_dates(*range(5), *range(34, 40))
    }
    user_df = (
        counters.read()
        .filter(f"user_email = '{EMAILS[0]}'")
        .select("activity_date", "page_views")
    )
    assert_rows(user_df, (START.date(), 2), (date(2024, 9, 30), 1))


def test_identity_links_read_only_affected_email_bucket(store, raw_of, late_batch):
    raw = raw_of(crm_contacts=[contact(email, email=email) for email in EMAILS])
    links = IdentityLinks(store, raw["crm_contacts"])
    partitions_read = late_batch(links)
    assert len(partitions_read["contacts_by_email"]) == 1
    assert (
        partitions_read[links.name]
        == get_week_start_dates(0, 39) | partitions_read["contacts_by_email"]
    )


def test_rescoring_one_account_reads_one_bucket_per_table(store, raw_of, monkeypatch):
    raw = raw_of(
        crm_accounts=map(account, EMAILS),
        crm_contacts=[contact(email, email, email) for email in EMAILS],
        web_analytics=map(visits, EMAILS),
        product_usage=map(usage, EMAILS),
    )
    scores = LiveScores(store)
    scores.set_up(AccountBook.read(raw))
    scores.apply(tagged_changes(raw.several(*SCORE_STREAMS)), "history")
    updates = raw_of(product_usage=[usage(EMAILS[3], 100, record_id=99)]).several(
        *SCORE_STREAMS
    )
    partitions_read = capture_partitions_read(
        monkeypatch, lambda: scores.apply(tagged_changes(updates), "one")
    )
    assert {"contacts_by_email", "accounts", "web"} <= partitions_read.keys()
    assert all(len(partitions) == 1 for partitions in partitions_read.values())
    assert_rows(
        scores.read().filter("health_score <> 20"), (EMAILS[3], 100, 0, 100, 0, 60)
    )


def test_only_hot_bucket_is_compacted_and_replay_is_noop(spark, store, monkeypatch):
    monkeypatch.setattr(state, "MAX_WRITES", 2)
    StateTable(store, "t", ["id"]).upsert(
        spark.range(50).selectExpr("id", "0 AS value"), "all"
    )
    spark.conf.set(BUCKETS_SETTING, "3")
    table = StateTable(store, "t", ["id"])
    key_df = spark.range(7, 8)
    for value in (1, 2, 3):
        table.upsert(key_df.selectExpr("id", f"{value} AS value"), f"batch-{value}")
    assert_rows(table.upsert(key_df.selectExpr("id", "99 AS value"), "batch-3"), (7, 3))
    assert_rows(table.look_up(key_df, before="batch-3"), (7, 2))
    assert_rows(table.read(), *((row_id, 3 * (row_id == 7)) for row_id in range(50)))
    assert (
        len(
            {bucket_dir.name for bucket_dir in Path(table.path).glob("*.full.*/part=*")}
        )
        == 1
    )
    labels = [path.rsplit(".", 1)[1] for path in table.superseded()]
    assert labels == ["batch-1", "write", "batch-2"]
