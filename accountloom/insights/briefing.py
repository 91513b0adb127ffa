"""Account briefings, as wide rows and as grounding text for an AI assistant."""

from __future__ import annotations

from datetime import date
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountloom.functions.companies import split_tags
from accountloom.functions.lookups import (
    first_matching_condition_name,
    matching_condition_names,
)
from accountloom.health.segments import score_band
from accountloom.insights.actions import action_rules
from accountloom.insights.risk import rank_at_risk

CONTEXT_TEMPLATE = """\
Account: {account_name}
Industry: {industry}
Health Score: {health_score}/100
Segment: {segment}
Firmographic: {funding_stage}, {employee_count} employees
Web: {page_views} page views, {demo_visits} demo visits
Product: adoption score {product_adoption}, {api_calls} API calls
Last Login: {last_login_date}
Open Cases: {open_cases} ({escalated_cases} escalated)
Deals: {open_deals} open, total value {open_deal_amount}"""

AT_RISK_TEMPLATE = """\
{risk_rank}. {account_name}: health score {health_score}/100
Adoption: {earlier_adoption} to {product_adoption} in 30 days
Web Engagement: {earlier_web_engagement} to {web_engagement} in 30 days
Urgency: {days_idle} days since the last login, {escalated_cases} escalated cases
Next Step: {next_step}
Contact: {email} ({title})"""

MISSING_VALUE = "unknown"


def briefings(accounts: DataFrame) -> DataFrame:
    """Select the briefing columns from scored accounts already enriched with vendor data."""
    return accounts.select(
        "account_id",
        "account_name",
        "industry",
        "health_score",
        score_band().alias("segment"),
        "funding_stage",
        "employee_count",
        split_tags("tech_stack_tags").alias("tech_tags"),
        "page_views",
        "demo_visits",
        "product_adoption",
        "api_calls",
        "last_login_date",
        "open_cases",
        "escalated_cases",
        "open_deals",
        "open_deal_amount",
    )


def grounding_contexts(
    accounts: DataFrame, template: str = CONTEXT_TEMPLATE
) -> DataFrame:
    """Render the template for each scored, enriched account and list its raw source tables.

    Placeholders may reference ``segment`` or any signal, score or vendor attribute.
    """
    source_conditions = {
        "crm_accounts": "true",
        "crm_cases": "cases > 0",
        "crm_contacts": "contacts > 0",
        "crm_opportunities": "deals > 0",
        "firmographic_enrichment": "linked",
        "product_usage": "product_users > 0",
        "web_analytics": "web_users > 0",
    }
    sources = matching_condition_names(
        {table: F.expr(condition) for table, condition in source_conditions.items()}
    )
    return accounts.withColumn("segment", score_band()).select(
        "account_id",
        fill_template(template).alias("context_text"),
        sources.alias("sources"),
    )


def build_at_risk_contexts(
    trend: DataFrame, contacts: DataFrame, as_of: date, template: str = AT_RISK_TEMPLATE
) -> DataFrame:
    """Render each At Risk account's risk factors, urgency, next step and contact as text.

    ``contacts`` must contain a single outreach contact per account.
    """
    ranked = rank_at_risk(
        trend,
        as_of,
        "account_name",
        "product_adoption",
        "web_engagement",
        F.expr("product_adoption - adoption_change AS earlier_adoption"),
        F.expr("web_engagement - web_change AS earlier_web_engagement"),
        F.coalesce(first_matching_condition_name(action_rules()), F.lit("none")).alias(
            "next_step"
        ),
    )
    enriched = ranked.join(
        contacts.select("account_id", "email", "title"), "account_id", "left"
    )
    return enriched.select(
        "account_id", "risk_rank", fill_template(template).alias("context_text")
    )


def fill_template(template: str) -> Column:
    """Replace each ``{column}`` with its value. Values are never parsed as template syntax."""
    parts = []
    for text, column, _, _ in Formatter().parse(template):
        parts.append(F.lit(text))
        if column:
            parts.append(F.coalesce(F.col(column).cast("string"), F.lit(MISSING_VALUE)))
    return F.concat(*parts)
