"""Jobs that match, deduplicate and enrich company records."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from accountloom.companies import merging, names, usage, vendor
from accountloom.health.score import score_accounts
from accountloom.health.signals import AccountBook
from accountloom.session import parallel_map
from accountloom.sources.raw import RawTables
from accountloom.sources.store import Store


def firmographic_account_link(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each account to the vendor's latest company profile on website domain."""
    links = vendor.vendor_links(*_read_company_tables(spark, input_dir))
    return Store(spark, output_dir).publish("vendor_links", links)


def firmographic_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile CRM and vendor firmographics for linked accounts and fill missing CRM values."""
    return vendor.reconcile_firmographics(*_read_company_tables(spark, input_dir))


def tech_stack_by_industry(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the technologies used by accounts in each industry."""
    return vendor.compute_technology_shares(*_read_company_tables(spark, input_dir))


def company_name_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match accounts to vendor companies by name, ignoring case, spacing and legal suffixes."""
    return names.match_by_name(*_read_company_tables(spark, input_dir))


def company_name_fuzzy_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fuzzy match unmatched accounts to the closest vendor company name within edit distance 2."""
    return names.fuzzy_match_by_name(*_read_company_tables(spark, input_dir))


def duplicate_account_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster accounts that are linked by domain or name, directly or transitively.

    The job fails without a result if the connected components computation does not converge.
    """
    return names.cluster_duplicate_accounts(RawTables(spark, input_dir)["crm_accounts"])


def duplicate_account_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge duplicate accounts, remap their child records and score the merged accounts.

    The ID mapping, merged accounts and remapped child tables are written under ``merged``.
    """
    source_tables = AccountBook.read(RawTables(spark, input_dir))
    store = Store(spark, output_dir)
    clusters = names.cluster_duplicate_accounts(source_tables.accounts)
    merged_ids = clusters.selectExpr("account_id", "cluster_id AS merged_id")
    id_map = store.publish("merged/account_ids", merged_ids)
    tables = {"accounts": merging.merge_accounts(source_tables.accounts, id_map)}
    for name in ("contacts", "opportunities", "cases"):
        tables[name] = merging.remap_account_ids(getattr(source_tables, name), id_map)
    published = parallel_map(
        spark, lambda name: store.publish(f"merged/{name}", tables[name]), tables
    )
    merged_tables = replace(source_tables, **dict(zip(tables, published)))
    return score_accounts(merged_tables).selectExpr(
        *merged_tables.accounts.columns,
        "contacts",
        "deals AS opportunities",
        "cases",
        "health_score",
    )


def external_id_crosswalk(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Map product account IDs to CRM accounts by matching user and contact emails."""
    raw = RawTables(spark, input_dir)
    crosswalk = usage.build_id_crosswalk(
        raw["crm_accounts"], raw["crm_contacts"], raw["product_usage"]
    )
    return Store(spark, output_dir).publish("external_id_crosswalk", crosswalk)


def contact_company_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up the product account ID and company health flag for each contact by email domain."""
    raw = RawTables(spark, input_dir)
    return usage.lookup_contact_companies(raw["crm_contacts"], raw["product_usage"])


def company_active_users(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each company's observed product user count with its reported count."""
    return usage.counted_users(RawTables(spark, input_dir)["product_usage"])


def domain_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate user-level web and product metrics by company domain."""
    raw = RawTables(spark, input_dir)
    return usage.aggregate_by_domain(raw["web_analytics"], raw["product_usage"])


def _read_company_tables(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    return RawTables(spark, input_dir).several(
        "crm_accounts", "firmographic_enrichment"
    )
