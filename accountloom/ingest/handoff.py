"""Records exported to downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.functions.companies import website_host
from accountloom.operators.groups import get_latest_records
from accountloom.operators.joins import skew_join
from accountloom.sources.schemas import Feed


def build_company_records(accounts: DataFrame) -> DataFrame:
    """Return each account with the domain that downstream systems use to identify it."""
    return accounts.select(
        F.col("account_id").alias("crm_account_id"),
        F.col("account_name").alias("name"),
        website_host("website").alias("domain"),
        "industry",
        F.col("number_of_employees").alias("employees"),
    )


def build_contact_records(contacts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Enrich contacts with account name and domain, using empty strings for unknown accounts."""
    companies = build_company_records(accounts).selectExpr(
        "crm_account_id AS account_id", "name", "domain", "true AS is_known"
    )
    return skew_join(contacts, companies, "account_id", "left").selectExpr(
        "contact_id",
        "email",
        "first_name",
        "last_name",
        "title",
        "department",
        "if(is_known, name, '') AS account_name",
        "if(is_known, domain, '') AS domain",
        "account_id AS crm_account_id",
    )


def get_latest_feed_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest record per key, keeping only the fields in the feed's schema."""
    return get_latest_records(records, feed.key).select(*feed.fields)
