"""Detect stored scores that are stale because data arrived after they were computed."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.health.score import SCORE_TABLE_COLUMNS, score_accounts
from accountloom.health.segments import score_band
from accountloom.health.signals import AccountBook
from accountloom.operators.groups import get_latest_records
from accountloom.operators.joins import skew_join, stack

# Maps each incremental table in AccountBook to its arrival timestamp column.
_ARRIVAL_TIME_COLUMNS = {
    "opportunities": "created_at",
    "cases": "created_at",
    "web": "received_at",
    "product": "received_at",
}


def compute_scores_at(tables: AccountBook, cutoff: datetime) -> DataFrame:
    """Score accounts from rows that arrived before ``cutoff``, recording it as ``computed_at``."""
    computed_at = F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    filtered_tables = {
        name: getattr(tables, name).filter(F.col(arrival_column) < computed_at)
        for name, arrival_column in _ARRIVAL_TIME_COLUMNS.items()
    }
    scores = score_accounts(replace(tables, **filtered_tables))
    return scores.select(*SCORE_TABLE_COLUMNS, computed_at.alias("computed_at"))


def check_staleness(tables: AccountBook, stored_scores: DataFrame) -> DataFrame:
    """Compare each account's stored score and its ``computed_at`` with the current input data.

    A score is ``stale`` if it missed a current input (a case, a deal or a user's latest feed
    record), even if its value would not change. Without a stored score, all inputs count as missed.
    """
    stored_scores = stored_scores.selectExpr(
        "account_id", "health_score AS stored_score", "computed_at"
    )
    missed_counts = (
        skew_join(_get_arrival_times(tables), stored_scores, "account_id", "left")
        .filter("arrived_at < computed_at IS NOT TRUE")
        .groupBy("account_id")
        .agg(F.count("*").alias("missed"), F.min("arrived_at").alias("stale_since"))
    )
    current_scores = score_accounts(tables).selectExpr(
        "account_id", "health_score AS current_score"
    )
    return (
        current_scores.join(stored_scores, "account_id", "left")
        .join(missed_counts, "account_id", "left")
        .select(
            "account_id",
            F.isnotnull("missed").alias("stale"),
            F.coalesce("missed", F.lit(0)).alias("missed_records"),
            "stale_since",
            "stored_score",
            "current_score",
            (score_band("stored_score") != score_band("current_score")).alias(
                "band_changed"
            ),
        )
    )


def _get_arrival_times(tables: AccountBook) -> DataFrame:
    """Return ``(account_id, arrived_at)`` for every record used in the current scores."""
    users = tables.contacts.selectExpr("account_id", "email AS user_email").distinct()
    feed_records = stack(
        get_latest_records(feed).select("user_email", "received_at")
        for feed in (tables.web, tables.product)
    )
    feed_arrivals = skew_join(users, feed_records, "user_email").select(
        "account_id", "received_at"
    )
    crm_arrivals = (
        df.select("account_id", "created_at")
        for df in (tables.opportunities, tables.cases)
    )
    return stack(
        df.toDF("account_id", "arrived_at") for df in (feed_arrivals, *crm_arrivals)
    )
