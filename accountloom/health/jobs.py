"""Jobs that score accounts and publish segments."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountloom.dates import AS_OF, snapshot_dates
from accountloom.health import segments
from accountloom.health.score import (
    SCORE_TABLE_COLUMNS,
    SCORES,
    score_accounts,
    score_as_flat_join,
    score_resolved_people,
)
from accountloom.health.signals import AccountBook
from accountloom.health.staleness import check_staleness, compute_scores_at
from accountloom.health.trend import compute_score_history, compute_score_trend
from accountloom.identity.parties import build_all_parties
from accountloom.identity.resolution import resolve_by_rules
from accountloom.sources.files import CSV
from accountloom.sources.raw import RawTables
from accountloom.sources.store import Store

HISTORY_SNAPSHOTS = 4
SCORED_AT = datetime(2025, 4, 2)


def account_health_score(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Score every account from product adoption, web engagement, support cases and open deals.

    If ``as_of`` is set, later snapshots, cases and deals are excluded. Scores are written to the
    snapshot for that date, or for the default date; a rerun overwrites only that snapshot.
    """
    scores = score_accounts(AccountBook.read(RawTables(spark, input_dir), as_of))
    table = Store(spark, output_dir).snapshots("health_scores", "score_date")
    return table.day(as_of or AS_OF).replace(scores.select(*SCORE_TABLE_COLUMNS))


def health_score_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each account's score with its components, their input metrics and the score band."""
    return score_accounts(_read_account_tables(spark, input_dir)).select(
        "account_id",
        "product_users",
        "mean_adoption",
        "product_adoption",
        "web_users",
        "mean_page_views",
        "mean_demo_visits",
        "web_engagement",
        "open_cases",
        "escalated_cases",
        "support_health",
        "open_deals",
        "mean_open_probability",
        "deal_momentum",
        "health_score",
        segments.score_band().alias("segment"),
    )


def health_score_as_written(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare scores from a flat six-table join with the documented score, for a migration."""
    scores = score_as_flat_join(_read_account_tables(spark, input_dir))
    return scores.select(*SCORE_TABLE_COLUMNS, "documented_score")


def health_score_unified(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score accounts using resolved identities, alongside the score from exact email matching."""
    tables = _read_account_tables(spark, input_dir)
    links = resolve_by_rules(
        build_all_parties(tables.contacts, tables.web, tables.product)
    )
    unified_scores = score_resolved_people(tables, links).selectExpr(
        "account_id",
        "users AS people",
        "product_adoption",
        "web_engagement",
        "health_score",
    )
    exact_scores = score_accounts(tables).selectExpr(
        "account_id", "health_score AS exact_score"
    )
    return unified_scores.join(exact_scores, "account_id")


def health_score_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    only: date | None = None,
) -> DataFrame:
    """Backfill the last four score snapshots, with the change between consecutive snapshots.

    Set ``only`` to one of the four dates to overwrite that snapshot and leave the others unchanged.
    """
    score_dates = write_dates = snapshot_dates(as_of, HISTORY_SNAPSHOTS)
    if only is not None:
        if only not in score_dates:
            raise ValueError(f"{only} is not one of {', '.join(map(str, score_dates))}")
        score_dates, write_dates = [day for day in score_dates if day <= only][-2:], [
            only
        ]
    history = (
        compute_score_history(_read_account_tables(spark, input_dir), score_dates)
        .filter(F.col("score_date").isin(write_dates))
        .select("account_id", "score_date", *SCORES, "score_change")
    )
    table = Store(spark, output_dir).snapshots("health_score_history", "score_date")
    return table.replace(history, write_dates)


def score_staleness_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    computed_at: datetime = SCORED_AT,
) -> DataFrame:
    """Check stored scores against the data that arrived after them, and alert on stale ones.

    The snapshot for the ``computed_at`` date is written first if it does not exist. Alerts are
    idempotent: each account appears at most once per snapshot, regardless of reruns.
    """
    tables = _read_account_tables(spark, input_dir)
    store = Store(spark, output_dir)
    score_date = computed_at.date()
    snapshot = store.snapshots("timed_health_scores", "score_date").day(score_date)
    if not snapshot.exists():
        snapshot.replace(compute_scores_at(tables, computed_at))
    staleness = store.publish(
        "score_staleness", check_staleness(tables, snapshot.read())
    )
    alerts = store.history(
        "stale_score_alerts", ["account_id", "score_date"], "score_date"
    )
    alerts.append(staleness.filter("stale").withColumn("score_date", F.lit(score_date)))
    return staleness


def signal_trend(
    spark: SparkSession, input_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the 30-day change in score, adoption, web engagement and user count."""
    return compute_score_trend(_read_account_tables(spark, input_dir), as_of).select(
        "account_id",
        "health_score",
        "score_change",
        "adoption_change",
        "web_change",
        "user_change",
    )


def segment_preview_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the accounts in each score band without publishing any segments."""
    scores = score_accounts(_read_account_tables(spark, input_dir))
    return segments.segment_sizes(scores.withColumn("segment", segments.score_band()))


def segment_publish(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the members of the At Risk, Healthy and Upsell Ready segments and report sizes."""
    store = Store(spark, output_dir)
    scores = score_accounts(_read_account_tables(spark, input_dir))
    members = store.publish("segment_members", segments.segment_members(scores))
    store.report("segment_sizes", segments.segment_sizes(members))
    return members


def segment_transitions(
    spark: SparkSession, input_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count accounts and sum revenue per score band transition between consecutive snapshots."""
    score_dates = snapshot_dates(as_of, HISTORY_SNAPSHOTS)
    return segments.compute_band_transitions(
        compute_score_history(_read_account_tables(spark, input_dir), score_dates)
    )


def segment_audience_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a deduplicated mailing list as CSV, partitioned by segment."""
    tables = _read_account_tables(spark, input_dir)
    members = segments.segment_members(score_accounts(tables))
    audiences = segments.build_segment_audiences(members, tables.contacts)
    export = Store(spark, output_dir).export("audiences", CSV, partition_by=["segment"])
    return export.replace(audiences).select(*audiences.columns)


def _read_account_tables(spark: SparkSession, input_dir: str) -> AccountBook:
    return AccountBook.read(RawTables(spark, input_dir))
