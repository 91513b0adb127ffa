"""Company name matching and duplicate account detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.companies.vendor import get_latest_vendor_companies
from accountloom.functions.companies import company_name_key, website_host
from accountloom.operators.components import cluster_by_shared_keys
from accountloom.operators.flatten import grid_join
from accountloom.operators.groups import first_per_key, with_group_totals
from accountloom.operators.joins import skew_join
from accountloom.operators.near_matches import pairs_within_two_errors
from accountloom.sources.scratch import materialize


def match_by_name(accounts: DataFrame, firmographics: DataFrame) -> DataFrame:
    """Join each account to every vendor company with the same normalized name.

    ``same_domain`` distinguishes a confirmed match from a possible name collision.
    """
    join_inputs = {
        "account_id": _build_account_match_keys(accounts),
        "domain": _build_company_match_keys(firmographics),
    }
    matched = grid_join(join_inputs, "name_key")
    return matched.selectExpr(
        "account_id", "domain", "name_key", "domain <=> host AS same_domain"
    )


def fuzzy_match_by_name(accounts: DataFrame, firmographics: DataFrame) -> DataFrame:
    """Find the closest vendor company for each account whose non-null name key has no exact match.

    The maximum edit distance is 2, and ties are broken by ascending domain. ``domain``,
    ``company_name`` and ``distance`` are null if no name is within that distance.
    """
    companies = materialize(
        first_per_key(_build_company_match_keys(firmographics), "name_key", ["domain"])
    )
    account_keys = _build_account_match_keys(accounts).drop("host").dropna()
    unmatched = materialize(skew_join(account_keys, companies, "name_key", "left_anti"))

    similar_pairs = pairs_within_two_errors(
        unmatched.select("name_key").distinct(), companies.select("name_key").dropna()
    )
    candidates = skew_join(
        similar_pairs, companies.withColumnRenamed("name_key", "candidate"), "candidate"
    )
    best_matches = first_per_key(candidates, "probe", ["distance", "domain"])
    matched = skew_join(
        unmatched,
        best_matches.withColumnRenamed("probe", "name_key"),
        "name_key",
        "left",
    )
    return matched.select("account_id", "domain", "company_name", "distance")


def cluster_duplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Cluster accounts linked by website host or normalized name, directly or transitively."""
    account_keys = _build_account_match_keys(accounts)
    clustered = cluster_by_shared_keys(
        account_keys, "account_id", ["host", "name_key"], "cluster_id"
    )
    with_sizes = with_group_totals(
        clustered, "cluster_id", F.count("*").alias("cluster_size")
    )
    return with_sizes.select("account_id", "cluster_id", "cluster_size")


def _build_account_match_keys(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        "account_id",
        website_host("website").alias("host"),
        company_name_key("account_name").alias("name_key"),
    )


def _build_company_match_keys(firmographics: DataFrame) -> DataFrame:
    name_key = company_name_key("company_name").alias("name_key")
    return get_latest_vendor_companies(firmographics).select(
        "domain", "company_name", name_key
    )
