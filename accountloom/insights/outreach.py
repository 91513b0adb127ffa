"""Outreach briefings: each account's quarterly trend and recommended contacts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accountloom.dates import window_start_date, periods_before
from accountloom.functions.crm import is_escalated
from accountloom.functions.events import COMPARISON_PAGES, is_view_of
from accountloom.functions.text import is_filled
from accountloom.functions.times import to_calendar_date, days_since
from accountloom.health.signals import AccountBook, with_activity
from accountloom.health.trend import compute_score_history
from accountloom.insights.people import ACTIVITY_ORDER
from accountloom.insights.risk import COMPETITOR_RESEARCH_DAYS, STALE_LOGIN_DAYS
from accountloom.operators.groups import first_per_key
from accountloom.operators.joins import skew_join
from accountloom.sources.scratch import materialize

QUARTER_PERIODS = 3

# Maps each trend metric to the column name of its previous-quarter value.
_LAST_QUARTER_COLUMNS = {
    "health_score": "score_last_quarter",
    "product_adoption": "adoption_last_quarter",
    "web_engagement": "web_last_quarter",
}


def build_outreach_briefings(
    tables: AccountBook, events: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per account, with its trend and up to four contacts to engage.

    The roles are the most active contact, the longest-idle contact, the contact with the most
    competitor page views, and the contact on the oldest escalated case. Ties are broken by the
    smallest id. A role is null if no contact qualifies.
    """
    contacts = materialize(_compute_contact_signals(tables, events, as_of))
    is_idle = F.col("days_idle") > STALE_LOGIN_DAYS

    def get_top_contacts(df: DataFrame, *metrics: str) -> DataFrame:
        return first_per_key(
            df, "account_id", [*map(F.desc_nulls_last, metrics), "contact_id"]
        )

    most_active = get_top_contacts(contacts, *ACTIVITY_ORDER).filter(~is_idle)
    longest_idle = get_top_contacts(contacts.filter(is_idle), "days_idle")
    top_competitor_viewers = get_top_contacts(
        contacts.filter("competitor_views > 0"), "competitor_views"
    )
    escalated_cases = tables.cases.filter(is_escalated())
    oldest_escalations = first_per_key(
        escalated_cases, "account_id", ["created_at", "case_id"]
    )
    role_dfs = [
        most_active.selectExpr("account_id", "contact_id AS active_contact_id"),
        longest_idle.selectExpr(
            "account_id", "contact_id AS idle_contact_id", "days_idle"
        ),
        top_competitor_viewers.selectExpr(
            "account_id", "contact_id AS comparing_contact_id", "competitor_views"
        ),
        oldest_escalations.select(
            "account_id",
            F.col("case_id").alias("escalated_case_id"),
            days_since(to_calendar_date("created_at"), as_of).alias("case_days"),
            F.col("contact_id").alias("case_contact_id"),
        ),
    ]
    accounts = _compute_quarterly_trend(tables, as_of)
    for role_df in role_dfs:
        accounts = accounts.join(role_df, "account_id", "left")
    return accounts


def _compute_quarterly_trend(tables: AccountBook, as_of: date) -> DataFrame:
    history = compute_score_history(
        tables, [periods_before(as_of, QUARTER_PERIODS), as_of]
    )
    account_window = Window.partitionBy("account_id").orderBy("score_date")
    metric_cols = []
    for current_col, previous_col in _LAST_QUARTER_COLUMNS.items():
        metric_cols += [
            current_col,
            F.lag(current_col).over(account_window).alias(previous_col),
        ]
    trend = history.select("account_id", "score_date", *metric_cols)
    return trend.filter(F.col("score_date") == as_of).drop("score_date")


def _compute_contact_signals(
    tables: AccountBook, events: DataFrame, as_of: date
) -> DataFrame:
    is_recent = to_calendar_date("event_time").between(
        window_start_date(as_of, COMPETITOR_RESEARCH_DAYS), as_of
    )
    competitor_views = (
        events.filter(
            is_view_of(COMPARISON_PAGES) & is_recent & is_filled("user_email")
        )
        .groupBy(F.col("user_email").alias("email"))
        .agg(F.count_distinct("event_id").alias("competitor_views"))
    )
    contact_activity = with_activity(tables.contacts, tables.web, tables.product)
    return skew_join(contact_activity, competitor_views, "email", "left").select(
        "account_id",
        "contact_id",
        *ACTIVITY_ORDER,
        days_since("last_login_date", as_of).alias("days_idle"),
        "competitor_views",
    )
