"""Account-level features from the feed snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.functions.text import is_filled
from accountloom.insights.risk import STALE_LOGIN_DAYS
from accountloom.operators.joins import skew_join

MAX_IDLE_DAYS = 60
"""Cap on idle days, so that one long-inactive user cannot dominate the mean."""


def aggregate_usage_by_snapshot(contacts: DataFrame, product: DataFrame) -> DataFrame:
    """Compute total users, active users and mean usage metrics per account and product snapshot.

    A user is active if any of their rows in the snapshot has a login that is not stale.
    Out-of-range values are excluded from the means.
    """
    is_valid_score = "feature_adoption_score BETWEEN 0 AND 100"
    user_metrics = _aggregate_by_user(
        contacts,
        product,
        "min(datediff(snapshot_date, last_login_date)) AS idle",
        f"avg(feature_adoption_score) FILTER (WHERE {is_valid_score}) AS score",
        "avg(log1p(api_calls_30d)) FILTER (WHERE api_calls_30d >= 0) AS calls",
    )
    clamped_idle = f"least(greatest(idle, 0), {MAX_IDLE_DAYS})"
    return _aggregate_by_account(
        user_metrics,
        "count(*) AS users",
        f"count_if(idle <= {STALE_LOGIN_DAYS}) AS active_users",
        f"avg({clamped_idle}) FILTER (WHERE idle IS NOT NULL) AS idle_days",
        "avg(score) AS adoption",
        "avg(calls) AS log_api_calls",
    )


def aggregate_visits_by_snapshot(contacts: DataFrame, web: DataFrame) -> DataFrame:
    """Compute the mean of visitors' log page views per account and web snapshot."""
    views_sql = "avg(log1p(page_views_30d)) FILTER (WHERE page_views_30d >= 0) AS views"
    return _aggregate_by_account(
        _aggregate_by_user(contacts, web, views_sql), "avg(views) AS log_page_views"
    )


def _aggregate_by_user(
    contacts: DataFrame, feed: DataFrame, *aggregates: str
) -> DataFrame:
    users = contacts.filter(is_filled("email")).selectExpr(
        "account_id", "email AS user_email"
    )
    user_metrics = feed.groupBy("user_email", "snapshot_date").agg(
        *map(F.expr, aggregates)
    )
    return skew_join(users.distinct(), user_metrics, "user_email")


def _aggregate_by_account(user_metrics: DataFrame, *aggregates: str) -> DataFrame:
    return user_metrics.groupBy("account_id", "snapshot_date").agg(
        *map(F.expr, aggregates)
    )
