"""Streaming jobs that process all available raw data and then stop.

Rerunning a job with the same output location resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from accountloom.health.signals import AccountBook
from accountloom.sources.raw import RawTables
from accountloom.sources.store import Store
from accountloom.streaming.alerts import EscalationAlerts
from accountloom.streaming.events import (
    ActivityCounters,
    EventHistory,
    IdentityLinks,
    aggregate_daily_volumes,
)
from accountloom.streaming.profiles import CompanyProfiles
from accountloom.streaming.runner import catch_up
from accountloom.streaming.scores import SCORE_STREAMS, LiveScores, tagged_changes


def stream_profile_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert company profiles from vendor records; stale versions never replace newer ones."""
    raw = RawTables(spark, input_dir)
    store = Store(spark, output_dir)
    return catch_up(raw, ["firmographic_enrichment"], CompanyProfiles(store), store)


def stream_engagement_append(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append deduplicated activity events to a date-partitioned table and return daily volumes."""
    raw = RawTables(spark, input_dir)
    store = Store(spark, output_dir)
    return aggregate_daily_volumes(
        catch_up(raw, ["activity_events"], EventHistory(store), store)
    )


def stream_activity_30d(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each user's daily and rolling 30-day activity counters."""
    raw = RawTables(spark, input_dir)
    store = Store(spark, output_dir)
    return catch_up(raw, ["activity_events"], ActivityCounters(store), store)


def stream_identity_links(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link users in the event stream to CRM contacts and track when they were active."""
    raw = RawTables(spark, input_dir)
    store = Store(spark, output_dir)
    return catch_up(
        raw, ["activity_events"], IdentityLinks(store, raw["crm_contacts"]), store
    )


def stream_score_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute health scores for accounts affected by streamed changes."""
    raw = RawTables(spark, input_dir)
    store = Store(spark, output_dir)
    scores = LiveScores(store)
    scores.set_up(AccountBook.read(raw))
    return catch_up(raw, SCORE_STREAMS, scores, store, combine=tagged_changes)


def stream_escalation_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when a user at an account views comparison pages within a week of an escalated case."""
    raw = RawTables(spark, input_dir)
    store = Store(spark, output_dir)
    alerts = EscalationAlerts(store, raw["crm_accounts"])
    return catch_up(raw, ["crm_cases", "activity_events"], alerts, store)
