"""Test the health score against hand-computed results."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F

from accountloom.dates import AS_OF, snapshot_dates
from accountloom.health import jobs
from accountloom.health.score import SCORES, ScoreFormula, score_accounts
from accountloom.health.segments import segment_members
from accountloom.health.signals import AccountBook
from accountloom.health.trend import compute_score_history
from accountloom.operators.groups import FEED_VERSION_COLUMNS
from tests.rows import EARLIER_SNAPSHOT, account, case, contact, usage
from tests.support import assert_rows, to_multiset, physical_plan, read_reports


class Account(NamedTuple):
    contacts: int = 1
    adoption: Sequence[int] = ()
    visits: Sequence[tuple[int, int]] = ()
    statuses: Sequence[str | None] = ()
    deals: Sequence[tuple[str, int]] = ()


class Outcome(NamedTuple):
    scores: tuple[int, ...]
    flat_join_score: int
    segment: str | None


OPEN_STAGE = "Qualification"
ACCOUNTS = {
    "repeated cases": Account(
        3,
        [60, 75],
        [(100, 1), (200, 2), (300, 3)],
        ["New"],
        [(OPEN_STAGE, 80), (OPEN_STAGE, 20)],
    ),
    "no data": Account(0),
    "escalation": Account(1, [50], [(0, 0)], ["Escalated"], [(OPEN_STAGE, 30)]),
    "caps": Account(1, [20], [(1000, 9)], ["Escalated"] * 3),
    "tie": Account(1, [45], [(75, 0)]),
    "mean before cap": Account(2, [80], [(1000, 6), (0, 0)], ["Closed", None]),
    "no open deal": Account(1, [90], [(500, 3)], deals=[("Closed Won", 100)]),
    "ready": Account(1, [90], [(500, 3)], deals=[(OPEN_STAGE, 20)]),
}
CASES = {
    "repeated cases": Outcome((68, 53, 85, 50, 65), 50, "Healthy"),
    "no data": Outcome((0, 0, 100, 0, 20), 40, "At Risk"),
    "escalation": Outcome((50, 0, 60, 30, 38), 38, "At Risk"),
    "caps": Outcome((20, 100, 0, 0, 28), 28, "At Risk"),
    "tie": Outcome((45, 8, 100, 0, 40), 40, "Healthy"),
    "mean before cap": Outcome((80, 100, 100, 0, 72), 72, "Healthy"),
    "no open deal": Outcome((90, 100, 100, 0, 76), 76, None),
    "ready": Outcome((90, 100, 100, 20, 80), 80, "Upsell Ready"),
}


@pytest.fixture
def worked(raw_of):
    """Build raw tables for the scenarios in ACCOUNTS."""
    tables = defaultdict(list)

    def add_row(table, **row):
        tables[table].append(row)

    for name, spec in ACCOUNTS.items():
        emails = [f"{i}@{name}.example" for i in range(spec.contacts)]
        add_row("crm_accounts", account_id=name)
        for email in emails:
            add_row("crm_contacts", account_id=name, email=email)
        for email, score in zip(emails, spec.adoption):
            add_row("product_usage", user_email=email, feature_adoption_score=score)
        for email, (views, demos) in zip(emails, spec.visits):
            add_row(
                "web_analytics",
                user_email=email,
                page_views_30d=views,
                demo_page_visits=demos,
            )
        for status in spec.statuses:
            add_row("crm_cases", account_id=name, status=status)
        for stage, probability in spec.deals:
            add_row(
                "crm_opportunities",
                account_id=name,
                stage_name=stage,
                probability=probability,
            )
    return raw_of(**tables)


def test_computes_component_and_overall_scores(spark, worked):
    scores = jobs.account_health_score(spark, worked.location).select(
        "account_id", *SCORES
    )
    assert to_multiset(scores) == to_multiset(
        (name, *expected.scores) for name, expected in CASES.items()
    )


def test_computes_flat_join_score(spark, worked):
    scores = jobs.health_score_as_written(spark, worked.location)
    assert to_multiset(
        scores.select("account_id", "health_score", "documented_score")
    ) == to_multiset(
        (name, expected.flat_join_score, expected.scores[-1])
        for name, expected in CASES.items()
    )


def test_segments_are_published_and_counted(spark, worked, store):
    jobs.segment_publish(spark, worked.location, store.location)
    members = store.table("segment_members").read().select("account_id", "segment")
    expected_segments = {
        name: expected.segment for name, expected in CASES.items() if expected.segment
    }
    assert to_multiset(members) == to_multiset(expected_segments.items())
    sizes = {
        entry["segment"]: entry["accounts"]
        for entry in read_reports(store, "segment_sizes")
    }
    assert sizes == {"At Risk": 3, "Healthy": 3, "Upsell Ready": 1}


def test_formula_and_segment_rules_are_configurable(worked):
    adoption_only = ScoreFormula(
        adoption_weight=1, web_weight=0, support_weight=0, momentum_weight=0
    )
    scores = score_accounts(AccountBook.read(worked), adoption_only)
    assert scores.filter("health_score <> product_adoption").isEmpty()
    rules = {"Fans": F.col("health_score") >= 90, "Buying": F.col("open_deals") == 1}
    assert to_multiset(
        segment_members(scores, rules).select("account_id", "segment")
    ) == to_multiset(
        [
            ("no open deal", "Fans"),
            ("ready", "Fans"),
            ("ready", "Buying"),
            ("escalation", "Buying"),
        ]
    )


def test_scores_feeds_without_version_columns(worked):
    tables = AccountBook.read(worked)
    web, product = (
        feed.drop(*FEED_VERSION_COLUMNS) for feed in (tables.web, tables.product)
    )
    unversioned_tables = replace(tables, web=web, product=product)
    assert to_multiset(score_accounts(unversioned_tables)) == to_multiset(
        score_accounts(tables)
    )


def test_rerun_overwrites_only_target_snapshot(spark, worked, small_dir, store):
    jobs.account_health_score(
        spark, worked.location, store.location, as_of=date(2025, 3, 1)
    )
    jobs.account_health_score(spark, worked.location, store.location)
    latest = jobs.account_health_score(spark, small_dir, store.location)
    row_counts = (
        store.snapshots("health_scores", "score_date")
        .read()
        .groupBy("score_date")
        .count()
    )
    assert to_multiset(row_counts) == to_multiset(
        [(date(2025, 3, 1), len(CASES)), (date(2025, 3, 31), latest.count())]
    )


def test_contacts_and_feeds_are_not_replicated_per_date_before_shuffle(worked):
    plan = physical_plan(
        compute_score_history(AccountBook.read(worked), snapshot_dates(AS_OF, 4))
    )
    shuffles = [
        line
        for line in plan.splitlines()
        if "Exchange hash" in line and "email" in line
    ]
    assert shuffles and not any("score_date" in line for line in shuffles)


def test_relevant_late_arriving_record_marks_score_stale(spark, raw_of, store):
    usage_received_at = datetime(2025, 4, 2)
    case_created_at = datetime(2025, 4, 3)
    raw = raw_of(
        crm_accounts=map(account, ["corrected", "superseded", "same score"]),
        crm_contacts=[
            contact(name, name, name) for name in ("corrected", "superseded")
        ],
        product_usage=[
            usage("corrected", 10),
            usage("superseded", 10),
            *[usage("corrected", 50, received_at=usage_received_at, record_id=7)] * 2,
            usage("superseded", 90, received_at=usage_received_at, **EARLIER_SNAPSHOT),
        ],
        crm_cases=[case("same score", "Closed", created_at=case_created_at)],
    )
    for _ in range(2):
        assert_rows(
            jobs.score_staleness_alerts(spark, raw.location, store.location),
            ("corrected", True, 1, usage_received_at, 24, 40, True),
            ("superseded", False, 0, None, 24, 24, False),
            ("same score", True, 1, case_created_at, 20, 20, False),
        )
    alerts = spark.read.parquet(store.path("stale_score_alerts"))
    assert_rows(alerts.select("account_id"), ["corrected"], ["same score"])
    assert len(list(Path(store.path("timed_health_scores")).iterdir())) == 1
