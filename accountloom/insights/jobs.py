"""Jobs that turn scores and signals into briefings, rankings and actions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountloom.companies.vendor import with_vendor_profile
from accountloom.dates import AS_OF
from accountloom.health.score import score_accounts
from accountloom.health.signals import AccountBook, filter_as_of
from accountloom.health.trend import compute_score_trend
from accountloom.insights import actions, briefing, outreach, people, risk
from accountloom.sources.raw import RawTables
from accountloom.sources.store import Store


def account_briefing(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one wide row per account from score, vendor, web, product, support and deal data."""
    briefings = briefing.briefings(_load_enriched_accounts(RawTables(spark, input_dir)))
    return Store(spark, output_dir).publish("account_briefings", briefings)


def account_outreach_briefing(
    spark: SparkSession, input_dir: str, as_of: date | None = None
) -> DataFrame:
    """Build a briefing per account with its quarterly trend and recommended outreach contacts."""
    raw = RawTables(spark, input_dir)
    tables = AccountBook.read(raw, as_of)
    return outreach.build_outreach_briefings(
        tables, raw["activity_events"], as_of or AS_OF
    )


def grounding_context(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Render the assistant's briefing template for every account and record its inputs.

    The audit table keeps the first context written for each account and run date.
    """
    store = Store(spark, output_dir)
    accounts = _load_enriched_accounts(RawTables(spark, input_dir), as_of)
    contexts = store.publish(
        "grounding_contexts", briefing.grounding_contexts(accounts)
    )
    audit = store.history("grounding_audit", ["account_id", "run_date"], "run_date")
    audit.append(contexts.withColumn("run_date", F.lit(as_of or AS_OF)))
    return contexts


def at_risk_ranking(
    spark: SparkSession, input_dir: str, as_of: date | None = None
) -> DataFrame:
    """Rank all At Risk accounts by urgency, with four risk signals as evidence."""
    trend = _load_score_trend(RawTables(spark, input_dir), as_of)
    return risk.rank_at_risk(trend, as_of or AS_OF, *risk.risk_signals())


def at_risk_context(
    spark: SparkSession, input_dir: str, as_of: date | None = None
) -> DataFrame:
    """Build the assistant's context per At Risk account: reason, urgency, next step and contact."""
    tables = AccountBook.read(RawTables(spark, input_dir), as_of)
    contacts = people.get_most_active_contacts(
        tables.accounts, tables.contacts, tables.web, tables.product
    )
    return briefing.build_at_risk_contexts(
        compute_score_trend(tables, as_of), contacts, as_of or AS_OF
    )


def upsell_candidates(
    spark: SparkSession, input_dir: str, as_of: date | None = None
) -> DataFrame:
    """Rank all Upsell Ready accounts, with the supporting signals."""
    return actions.rank_for_upsell(
        _load_score_trend(RawTables(spark, input_dir), as_of)
    )


def next_best_action(
    spark: SparkSession, input_dir: str, as_of: date | None = None
) -> DataFrame:
    """Recommend prioritised actions from each account's trend, cases, segment and engagement."""
    return actions.recommend_actions(
        _load_score_trend(RawTables(spark, input_dir), as_of)
    )


def churn_signal_accounts(
    spark: SparkSession, input_dir: str, as_of: date | None = None
) -> DataFrame:
    """Find accounts with churn signals: falling adoption, competitor research or escalations."""
    raw = RawTables(spark, input_dir)
    return risk.detect_churn_signals(
        _load_score_trend(raw, as_of), raw["activity_events"], as_of or AS_OF
    )


def open_deals_at_risk(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate the open deals of At Risk accounts by stage."""
    tables = AccountBook.read(RawTables(spark, input_dir))
    return risk.summarize_at_risk_deals(score_accounts(tables), tables.opportunities)


def contacts_needing_attention(
    spark: SparkSession, input_dir: str, as_of: date | None = None
) -> DataFrame:
    """List the contacts of At Risk accounts who have a stale login or an escalated case."""
    tables = AccountBook.read(RawTables(spark, input_dir), as_of)
    scored = score_accounts(tables)
    return risk.find_contacts_to_call(
        scored, tables.contacts, tables.cases, tables.product, as_of or AS_OF
    )


def contact_activity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each contact to their current web and product activity."""
    raw = RawTables(spark, input_dir)
    return people.join_contact_activity(
        raw["crm_contacts"], raw["web_analytics"], raw["product_usage"]
    )


def most_active_contact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select the most active contact of each account for outreach."""
    raw = RawTables(spark, input_dir)
    return people.get_most_active_contacts(
        raw["crm_accounts"],
        raw["crm_contacts"],
        raw["web_analytics"],
        raw["product_usage"],
    )


def account_activity_drilldown(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every combination of an account's contacts, cases and deals, with activity metrics."""
    return people.build_drilldown(AccountBook.read(RawTables(spark, input_dir)))


def _load_enriched_accounts(raw: RawTables, as_of: date | None = None) -> DataFrame:
    scored = score_accounts(AccountBook.read(raw, as_of))
    return with_vendor_profile(
        scored, filter_as_of(raw["firmographic_enrichment"], as_of)
    )


def _load_score_trend(raw: RawTables, as_of: date | None) -> DataFrame:
    return compute_score_trend(AccountBook.read(raw, as_of), as_of)
