"""Account enrichment with vendor firmographics, joined on domain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountloom.functions.companies import company_name_key, split_tags, website_host
from accountloom.functions.crm import industry_label
from accountloom.functions.text import fold, is_blank
from accountloom.operators.groups import get_latest_records
from accountloom.operators.joins import skew_join
from accountloom.sources.schemas import FIRMOGRAPHIC

VENDOR_FIELDS = tuple(name for name in FIRMOGRAPHIC.fields if name != FIRMOGRAPHIC.key)


def get_latest_vendor_companies(firmographics: DataFrame) -> DataFrame:
    """Return the latest vendor record for each trimmed, lowercased ``domain``."""
    return get_latest_records(
        firmographics.withColumn("domain", fold("domain")), "domain"
    )


def with_vendor_profile(accounts: DataFrame, firmographics: DataFrame) -> DataFrame:
    """Enrich each account with its ``domain``, the vendor fields and a ``linked`` match flag."""
    profiles = get_latest_vendor_companies(firmographics).selectExpr(
        "domain", "true AS linked", *VENDOR_FIELDS
    )
    with_domain = accounts.withColumn("domain", website_host("website"))
    return skew_join(with_domain, profiles, "domain", "left").fillna({"linked": False})


def vendor_links(accounts: DataFrame, firmographics: DataFrame) -> DataFrame:
    """Build the account-to-vendor link table, with one row per account."""
    enriched = with_vendor_profile(accounts, firmographics)
    return enriched.select("account_id", "domain", "linked", *VENDOR_FIELDS)


def reconcile_firmographics(accounts: DataFrame, firmographics: DataFrame) -> DataFrame:
    """Compare each linked account with its vendor record and fill missing CRM values from it.

    Non-positive values are treated as missing. Gap columns are the vendor value minus the CRM's.
    """

    def nullify_non_positive(*column_names: str) -> list[Column]:
        return [F.when(F.col(name) > 0, F.col(name)) for name in column_names]

    name_agreement = (
        F.when(is_blank("account_name") | is_blank("company_name"), "missing")
        .when(F.col("account_name") == F.col("company_name"), "exact")
        .when(
            company_name_key("account_name") == company_name_key("company_name"),
            "normalised",
        )
        .otherwise("different")
    )
    crm_employees, vendor_employees = nullify_non_positive(
        "number_of_employees", "employee_count"
    )
    crm_revenue, vendor_revenue = nullify_non_positive(
        "annual_revenue", "annual_revenue_estimate"
    )
    return (
        with_vendor_profile(accounts, firmographics)
        .filter("linked")
        .select(
            "account_id",
            name_agreement.alias("name_agreement"),
            F.coalesce(crm_employees, vendor_employees).alias("employees"),
            F.coalesce(crm_revenue, vendor_revenue).alias("revenue"),
            (vendor_employees - crm_employees).alias("employee_gap"),
            (vendor_revenue - crm_revenue).alias("revenue_gap"),
        )
    )


def compute_technology_shares(
    accounts: DataFrame, firmographics: DataFrame
) -> DataFrame:
    """Compute the count and share of linked accounts with each technology tag, per industry."""
    tags = F.array_distinct(
        F.transform(split_tags("tech_stack_tags"), lambda tag: F.lower(tag))
    )
    linked_accounts = (
        with_vendor_profile(accounts, firmographics)
        .filter("linked")
        .select(industry_label().alias("industry"), tags.alias("tags"))
    )
    tag_counts = (
        linked_accounts.select("industry", F.explode("tags").alias("tag"))
        .groupBy("industry", "tag")
        .agg(F.count("*").alias("accounts"))
    )
    industry_totals = linked_accounts.groupBy("industry").agg(
        F.count("*").alias("linked_accounts")
    )
    return skew_join(tag_counts, industry_totals, "industry").selectExpr(
        "industry", "tag", "accounts", "accounts / linked_accounts AS account_share"
    )
