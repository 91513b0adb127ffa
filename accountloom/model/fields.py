"""Standardised and derived fields for CRM records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.functions.companies import website_host
from accountloom.functions.crm import department_for_title, probability_for_stage
from accountloom.functions.people import company_email, mailbox_name
from accountloom.functions.text import is_filled
from accountloom.operators.joins import skew_join
from accountloom.operators.numbering import number_within_groups


def standardize_departments(contacts: DataFrame) -> DataFrame:
    """Derive each contact's department from the job title; flag if the stored one ``differs``."""
    return contacts.withColumn("standard", department_for_title("title")).selectExpr(
        "contact_id",
        "title",
        "standard AS department",
        "department IS DISTINCT FROM standard AS differs",
    )


def standardize_probabilities(opportunities: DataFrame) -> DataFrame:
    """Derive each opportunity's win probability and weighted amount from its stage."""
    return opportunities.withColumn(
        "stage_probability", probability_for_stage("stage_name")
    ).selectExpr(
        "opportunity_id",
        "stage_name",
        "stage_probability",
        "double(amount) * stage_probability / 100 AS weighted_amount",
        "coalesce(probability <> stage_probability, false) AS overridden",
    )


def generate_company_emails(contacts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Generate a ``first.last@host`` address for each named contact whose account has a host.

    Duplicate mailbox names within an account get a numeric suffix from 2, in contact id order.
    """
    hosts = accounts.select(
        "account_id", website_host("website").alias("host")
    ).dropna()
    mailboxes = contacts.filter(
        is_filled("first_name") & is_filled("last_name")
    ).select(
        "contact_id",
        "account_id",
        mailbox_name("first_name", "last_name").alias("mailbox"),
    )
    with_hosts = skew_join(mailboxes, hosts, "account_id")
    numbered = number_within_groups(
        with_hosts, ["mailbox", "account_id"], ["contact_id"], "holder_no"
    )
    address = company_email("mailbox", "holder_no", "host")
    return numbered.select("contact_id", "account_id", address.alias("built_email"))


def collect_contact_ids(accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    """Collect contact ids into one sorted array per account, omitting accounts with no contacts.

    An account's whole list must fit into one row; :func:`paginate_contact_ids` has no such limit.
    """
    return _aggregate_contact_ids(
        _filter_known_accounts(accounts, contacts), "account_id"
    )


def paginate_contact_ids(
    accounts: DataFrame, contacts: DataFrame, page_size: int
) -> DataFrame:
    """Split each account's sorted contact ids into pages of ``page_size``, numbered from 1."""
    matched_contacts = _filter_known_accounts(accounts, contacts)
    numbered = number_within_groups(
        matched_contacts, ["account_id"], ["contact_id"], "place"
    )
    paged = numbered.selectExpr("*", f"(place - 1) div {page_size} + 1 AS page_no")
    return _aggregate_contact_ids(paged, "account_id", "page_no")


def _filter_known_accounts(accounts: DataFrame, contacts: DataFrame) -> DataFrame:
    ids = contacts.select("account_id", "contact_id")
    return skew_join(ids, accounts.select("account_id"), "account_id", "left_semi")


def _aggregate_contact_ids(contacts: DataFrame, *keys: str) -> DataFrame:
    return contacts.groupBy(*keys).agg(
        F.sort_array(F.collect_list("contact_id")).alias("contact_ids"),
        F.count("*").alias("contact_count"),
    )
