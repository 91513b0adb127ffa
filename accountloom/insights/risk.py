"""Churn risk analysis: account rankings, pipeline at risk and contacts to follow up with."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountloom.dates import window_start_date
from accountloom.functions.companies import website_host
from accountloom.functions.crm import is_escalated, is_open_deal
from accountloom.functions.events import COMPARISON_PAGES, PRICING_PAGES, is_view_of
from accountloom.functions.numbers import count_true, null_to_false, total
from accountloom.functions.text import ColumnOrName, fold
from accountloom.functions.times import to_calendar_date, days_since
from accountloom.health.segments import is_at_risk
from accountloom.operators.groups import get_latest_records
from accountloom.operators.joins import skew_join
from accountloom.operators.numbering import number_rows

STALE_LOGIN_DAYS = 14
"""A login is stale once more than this many days have passed."""

COMPETITOR_RESEARCH_DAYS = 7
PRICING_QUIET_DAYS = 60


def rank_at_risk(trend: DataFrame, as_of: date, *extra_cols: ColumnOrName) -> DataFrame:
    """Return the At Risk accounts with their ``risk_rank`` and any ``extra_cols``.

    Accounts are ranked by most escalated cases, then most days since login, then lowest score.
    """
    at_risk = (
        trend.filter(is_at_risk())
        .withColumn("days_idle", days_since("last_login_date", as_of))
        .select(
            "account_id", "health_score", "escalated_cases", "days_idle", *extra_cols
        )
    )
    urgency_order = [
        F.desc("escalated_cases"),
        F.desc_nulls_last("days_idle"),
        "health_score",
    ]
    ranked = number_rows(at_risk, [*urgency_order, "account_id"], "risk_rank")
    return ranked.select("account_id", "risk_rank", *at_risk.columns[1:])


def risk_signals() -> list[Column]:
    """Return the four risk flag columns for :func:`rank_at_risk`. Missing data yields false."""
    return [
        null_to_false(F.col("adoption_change") < 0).alias("adoption_falling"),
        null_to_false(F.col("days_idle") > STALE_LOGIN_DAYS).alias("login_stale"),
        (F.col("escalated_cases") > 0).alias("has_escalation"),
        null_to_false(F.col("web_change") < 0).alias("web_falling"),
    ]


def summarize_at_risk_deals(scored: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Aggregate the count and value of At Risk accounts' open deals by stage."""
    deals_by_account = (
        opportunities.filter(is_open_deal())
        .groupBy("account_id", "stage_name")
        .agg(F.count("*").alias("deals"), F.sum("amount").alias("amount"))
    )
    return (
        skew_join(
            deals_by_account,
            scored.filter(is_at_risk()).select("account_id"),
            "account_id",
        )
        .groupBy("stage_name")
        .agg(
            F.sum("deals").alias("deals"),
            F.count("*").alias("accounts"),
            total("amount").alias("total_amount"),
        )
    )


def detect_churn_signals(trend: DataFrame, events: DataFrame, as_of: date) -> DataFrame:
    """Return the accounts with falling adoption, recent competitor research or escalated cases.

    ``imminent`` is true when all three signals are present. Page views are attributed by joining
    their company domain to the account's website host, so anonymous visitors are included.
    """
    event_date = to_calendar_date("event_time")
    is_competitor_view = is_view_of(COMPARISON_PAGES) & (
        event_date >= window_start_date(as_of, COMPETITOR_RESEARCH_DAYS)
    )
    is_pricing_view = is_view_of(PRICING_PAGES) & (
        event_date >= window_start_date(as_of, PRICING_QUIET_DAYS)
    )
    views_by_host = (
        events.filter((is_competitor_view | is_pricing_view) & (event_date <= as_of))
        .groupBy(fold("company_domain").alias("host"))
        .agg(
            F.count_distinct(F.when(is_competitor_view, F.col("event_id"))).alias(
                "competitor_views"
            ),
            (~F.bool_or(is_pricing_view)).alias("pricing_quiet"),
        )
    )
    signal_conditions = [
        "adoption_change < 0",
        "competitor_views > 0",
        "escalated_cases > 0",
    ]
    return (
        skew_join(
            trend.withColumn("host", website_host("website")),
            views_by_host,
            "host",
            "left",
        )
        .fillna({"competitor_views": 0, "pricing_quiet": True})
        .select(
            "account_id",
            "adoption_change",
            "competitor_views",
            "escalated_cases",
            "pricing_quiet",
        )
        .withColumn("signals", count_true(*map(F.expr, signal_conditions)))
        .withColumn("imminent", F.col("signals") == len(signal_conditions))
        .filter("signals > 0")
    )


def find_contacts_to_call(
    scored: DataFrame,
    contacts: DataFrame,
    cases: DataFrame,
    product: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return the contacts of At Risk accounts who have a stale login or an escalated case."""
    at_risk = scored.filter(is_at_risk()).select("account_id", "health_score")
    login_recency = get_latest_records(product).select(
        F.col("user_email").alias("email"),
        days_since("last_login_date", as_of).alias("days_idle"),
    )
    escalations_by_contact = (
        cases.filter(is_escalated())
        .groupBy("contact_id")
        .agg(
            F.count("*").alias("escalated_cases"),
            days_since(to_calendar_date(F.min("created_at")), as_of).alias(
                "oldest_case_days"
            ),
        )
    )
    return (
        skew_join(
            skew_join(contacts, at_risk, "account_id"), login_recency, "email", "left"
        )
        .select("contact_id", "account_id", "health_score", "days_idle")
        .join(escalations_by_contact, "contact_id", "left")
        .fillna({"escalated_cases": 0})
        .filter(f"days_idle > {STALE_LOGIN_DAYS} OR escalated_cases > 0")
    )
