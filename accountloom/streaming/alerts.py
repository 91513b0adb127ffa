"""Alerts for competitor research around the time of an escalated case."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.dates import weeks_around
from accountloom.functions.companies import website_host
from accountloom.functions.crm import is_escalated
from accountloom.functions.events import COMPARISON_PAGES, is_view_of
from accountloom.functions.text import fold, is_filled
from accountloom.functions.times import interval, truncate_to_week
from accountloom.operators.flatten import grid_join
from accountloom.operators.joins import skew_join, stack
from accountloom.session import run_concurrently
from accountloom.sources.store import Store
from accountloom.sources.tables import HistoryTable

ALERT_WINDOW = timedelta(weeks=1)
"""Maximum time before or after case creation within which a page view triggers an alert."""


class EscalationAlerts:
    """Joins escalated cases to comparison page views from the same company within a week.

    Each micro-batch is a union of the case and event streams. Both sides are persisted and
    partitioned by calendar week to handle late or out-of-order data. New rows on either side are
    joined only to the other side's partitions for the same and the two adjacent weeks.
    """

    name = "escalation_alerts"

    def __init__(self, store: Store, accounts: DataFrame) -> None:
        self.alerts = store.history(self.name, ["event_id", "case_id"], "week")
        self.cases = store.history("alert_inputs/cases", ["case_id"], "week")
        self.views = store.history("alert_inputs/views", ["event_id"], "week")
        self.hosts = accounts.select(
            "account_id", website_host("website").alias("host")
        ).dropna()

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Store a micro-batch's escalated cases and comparison views, then append new alerts."""
        escalated_df = batch_df.filter(is_escalated()).select(
            "case_id", "account_id", "created_at"
        )
        cases_df = _with_week(
            skew_join(escalated_df, self.hosts, "account_id"), "created_at"
        )
        views_df = batch_df.filter(
            is_view_of(COMPARISON_PAGES) & is_filled("company_domain")
        ).select(
            "event_id", "user_email", "event_time", fold("company_domain").alias("host")
        )
        new_cases_df, new_views_df = run_concurrently(
            batch_df.sparkSession,
            lambda: self.cases.append(cases_df, load_id),
            lambda: self.views.append(_with_week(views_df, "event_time"), load_id),
        )
        is_prior_load = F.col("load_id") != load_id
        alert_dfs = run_concurrently(
            batch_df.sparkSession,
            lambda: build_alert_pairs(
                new_cases_df, _read_adjacent_weeks(self.views, new_cases_df)
            ),
            lambda: build_alert_pairs(
                _read_adjacent_weeks(self.cases, new_views_df).filter(is_prior_load),
                new_views_df,
            ),
        )
        self.alerts.append(_with_week(stack(alert_dfs), "event_time"), load_id)

    def read(self) -> DataFrame:
        """Return one alert per matching case and page view."""
        return self.alerts.read().drop("week", "load_id")


def build_alert_pairs(cases_df: DataFrame, views_df: DataFrame) -> DataFrame:
    """Join cases to views within ``ALERT_WINDOW``. Both need ``host`` and ``week`` join keys."""
    exploded_cases_df = cases_df.withColumn(
        "week", F.expr("explode(array(week - 7, week, week + 7))")
    )
    return (
        grid_join(
            {"case_id": exploded_cases_df, "event_id": views_df}, ["host", "week"]
        )
        .filter(
            F.abs(F.col("event_time") - F.col("created_at")) <= interval(ALERT_WINDOW)
        )
        .select("case_id", "event_id", "account_id", "user_email", "event_time")
    )


def _with_week(df: DataFrame, timestamp_column: str) -> DataFrame:
    return df.withColumn("week", truncate_to_week(timestamp_column))


def _read_adjacent_weeks(table: HistoryTable, new_df: DataFrame) -> DataFrame:
    """Read the weekly partitions that could match new rows from the other side of the join."""
    return table.read(
        weeks_around(new_df.agg(F.collect_set("week")).first()[0], ALERT_WINDOW.days)
    )
