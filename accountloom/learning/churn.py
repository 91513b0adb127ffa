"""Training examples for predicting which active accounts will stop logging in."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountloom.dates import PERIOD_DAYS
from accountloom.functions.times import to_calendar_date, days_since
from accountloom.learning.usage import (
    aggregate_usage_by_snapshot,
    aggregate_visits_by_snapshot,
)

FEATURES = (
    "log_users",
    "log_active_users",
    "adoption",
    "adoption_change",
    "idle_days",
    "log_api_calls",
    "log_page_views",
    "log_recent_cases",
)


def build_churn_examples(
    accounts: DataFrame,
    contacts: DataFrame,
    cases: DataFrame,
    web: DataFrame,
    product: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build the features and label for each account and snapshot in which it is active.

    The ``lapsed`` label is true if the account is not active in the snapshot 30 days later. The
    features use no data dated after the row's ``snapshot_date``.
    """
    account_window = Window.partitionBy("account_id").orderBy(
        F.unix_date("snapshot_date")
    )

    def get_value_at_offset(col_name: str, offset_periods: int) -> Column:
        offset_days = offset_periods * PERIOD_DAYS
        return F.max(col_name).over(
            account_window.rangeBetween(offset_days, offset_days)
        )

    created_date = to_calendar_date("created_at")
    next_snapshot = F.date_add(
        created_date, F.pmod(days_since(created_date, as_of), F.lit(PERIOD_DAYS))
    )
    recent_cases = cases.groupBy(
        "account_id", next_snapshot.alias("snapshot_date")
    ).count()
    join_keys = ["account_id", "snapshot_date"]
    return (
        aggregate_usage_by_snapshot(contacts, product)
        .join(accounts.select("account_id"), "account_id")
        .withColumns(
            {
                "earlier_adoption": get_value_at_offset("adoption", -1),
                "later_active_users": get_value_at_offset("active_users", 1),
            }
        )
        .filter("active_users > 0")
        .join(aggregate_visits_by_snapshot(contacts, web), join_keys, "left")
        .join(recent_cases, join_keys, "left")
        .selectExpr(
            "*",
            "ln(users) AS log_users",
            "ln(active_users) AS log_active_users",
            "adoption - earlier_adoption AS adoption_change",
            "log1p(coalesce(count, 0)) AS log_recent_cases",
            "coalesce(later_active_users, 0) = 0 AS lapsed",
        )
        .select(*join_keys, *FEATURES, "lapsed")
    )
