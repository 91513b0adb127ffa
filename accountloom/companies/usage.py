"""Company-level aggregates and lookups built from the user-level web and product feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.functions.numbers import null_to_zero
from accountloom.functions.people import email_domain
from accountloom.functions.text import blank_to_null, fold, is_filled
from accountloom.operators.groups import get_latest_records, with_group_totals
from accountloom.operators.joins import skew_join

HEALTHY_ADOPTION_THRESHOLD = 60
"""Minimum mean adoption score for a company to be considered healthy."""

NEW_EXTERNAL_ID_PREFIX = "EXT-NEW-"

_TOTAL_COLUMNS = (
    "web_users",
    "page_views",
    "product_pages",
    "demo_visits",
    "product_users",
    "api_calls",
    "data_volume_gb",
)


def aggregate_by_domain(
    web_analytics: DataFrame, product_usage: DataFrame
) -> DataFrame:
    """Aggregate the latest web and product metrics for every company domain in either feed."""
    web_metrics = (
        _get_latest_per_person(web_analytics)
        .groupBy("domain")
        .agg(
            F.count("*").alias("web_users"),
            F.sum("page_views_30d").alias("page_views"),
            F.sum("product_pages_viewed").alias("product_pages"),
            F.sum("demo_page_visits").alias("demo_visits"),
            F.avg("avg_session_minutes").alias("mean_session_minutes"),
            F.max("last_visit_date").alias("last_visit_date"),
        )
    )
    product_metrics = (
        _get_latest_per_person(product_usage)
        .groupBy("domain")
        .agg(
            F.count("*").alias("product_users"),
            F.avg("feature_adoption_score").alias("mean_adoption"),
            F.sum("api_calls_30d").alias("api_calls"),
            # Use max because the feed repeats this company-level count on every user row.
            F.max("active_users").alias("active_users"),
            F.sum("data_volume_gb").alias("data_volume_gb"),
            F.max("last_login_date").alias("last_login_date"),
        )
    )
    domain_metrics = web_metrics.join(product_metrics, "domain", "full").filter(
        "domain IS NOT NULL"
    )
    return domain_metrics.withColumns(
        {name: null_to_zero(name) for name in _TOTAL_COLUMNS}
    )


def counted_users(product_usage: DataFrame) -> DataFrame:
    """Return each product user with the observed and reported user counts for their company."""
    users = _get_latest_per_person(product_usage)
    return with_group_totals(
        users, "domain", F.count("*").alias("counted_users")
    ).selectExpr(
        "user_email", "domain", "counted_users", "active_users AS reported_users"
    )


def build_id_crosswalk(
    accounts: DataFrame, contacts: DataFrame, product_usage: DataFrame
) -> DataFrame:
    """Map product account IDs to CRM accounts by joining users to contacts on email.

    ``is_primary`` flags the CRM account with the most shared users for each product account ID.
    """
    users = get_latest_records(product_usage).filter(is_filled("account_id_external"))
    users = users.selectExpr("user_email AS email", "account_id_external")
    id_pairs = (
        skew_join(contacts.select("email", "account_id").distinct(), users, "email")
        .groupBy("account_id_external", "account_id")
        .agg(F.count("*").alias("people"))
    )
    valid_pairs = skew_join(id_pairs, accounts.select("account_id"), "account_id")
    primary_account_id = F.expr(
        "min_by(account_id, struct(-people, account_id)) AS strongest"
    )
    return with_group_totals(
        valid_pairs, "account_id_external", primary_account_id
    ).selectExpr(
        "account_id_external",
        "account_id",
        "people",
        "account_id = strongest AS is_primary",
    )


def lookup_contact_companies(
    contacts: DataFrame, product_usage: DataFrame
) -> DataFrame:
    """Look up the product account ID and company health flag for each contact by email domain.

    The most frequent ID among the company's users is selected. Domains missing from the product
    feed get a generated ID and default to healthy.
    """
    id_stats = (
        _get_latest_per_person(product_usage)
        .groupBy("domain", blank_to_null("account_id_external").alias("id"))
        .agg(
            F.count("*").alias("users"),
            F.sum("feature_adoption_score").alias("points"),
            F.count("feature_adoption_score").alias("scores"),
        )
    )
    most_frequent_first = F.when(F.isnotnull("id"), F.struct(F.negative("users"), "id"))
    companies = id_stats.groupBy("domain").agg(
        F.lit(True).alias("known"),
        F.min_by("id", most_frequent_first).alias("external_id"),
        (F.sum("points") >= F.sum("scores") * HEALTHY_ADOPTION_THRESHOLD).alias(
            "healthy"
        ),
    )
    contact_domains = contacts.select(
        "contact_id", email_domain("email").alias("domain")
    ).dropna()
    fallback_id = F.concat(F.lit(NEW_EXTERNAL_ID_PREFIX), "domain")
    return (
        skew_join(contact_domains, companies, "domain", "left")
        .fillna({"known": False, "healthy": True})
        .withColumn("external_id", F.coalesce("external_id", fallback_id))
        .select("contact_id", "domain", "known", "external_id", "healthy")
    )


def _get_latest_per_person(feed: DataFrame) -> DataFrame:
    """Return the latest record for each user, with a normalized company ``domain``."""
    return get_latest_records(feed).withColumn("domain", fold("company_domain"))
