"""Email coverage between the CRM and the feeds, in both directions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountloom.functions.companies import website_host
from accountloom.functions.lookups import matching_condition_names
from accountloom.functions.numbers import floor_percent
from accountloom.functions.people import is_personal_email
from accountloom.functions.text import fold, is_filled
from accountloom.identity.parties import FEED_SOURCES, union_feeds
from accountloom.operators.groups import count_where
from accountloom.operators.joins import skew_join, stack, with_match_flag

_SOURCE_FLAG_COLUMNS = {source: f"in_{source}" for source in FEED_SOURCES}


def get_feed_emails(web: DataFrame, product: DataFrame) -> DataFrame:
    """Return each distinct non-blank raw feed ``email`` with source flags and last seen date."""
    source = F.col("source_name")
    return (
        union_feeds(web, product)
        .filter(is_filled("email"))
        .groupBy("email")
        .agg(
            *(
                F.bool_or(source == name).alias(flag)
                for name, flag in _SOURCE_FLAG_COLUMNS.items()
            ),
            F.max(F.coalesce("last_visit_date", "last_login_date")).alias(
                "last_seen_date"
            ),
        )
    )


def with_coverage(contacts: DataFrame, feed_emails: DataFrame) -> DataFrame:
    """Add ``in_web`` and ``in_product``: whether the contact's exact email is in any snapshot."""
    return skew_join(contacts, feed_emails, "email", "left").fillna(
        False, list(_SOURCE_FLAG_COLUMNS.values())
    )


def summarize_coverage(
    contacts: DataFrame, web: DataFrame, product: DataFrame
) -> DataFrame:
    """Count the contacts covered by each feed and the overlap between the feeds."""
    in_web = F.col("in_web")
    in_product = F.col("in_product")
    conditions = {
        "web": in_web,
        "product": in_product,
        "both": in_web & in_product,
        "web_only": in_web & ~in_product,
        "product_only": in_product & ~in_web,
        "neither": ~(in_web | in_product),
    }
    flagged_contacts = with_coverage(contacts, get_feed_emails(web, product))
    counts = count_where(
        flagged_contacts,
        conditions,
        "coverage",
        "contacts",
        F.count("*").alias("everyone"),
    )
    return counts.select(
        "coverage",
        "contacts",
        F.expr("everyone - contacts AS other_contacts"),
        floor_percent("contacts", "everyone").alias("pct"),
    )


def find_coverage_gaps(
    contacts: DataFrame, web: DataFrame, product: DataFrame
) -> DataFrame:
    """Return the contacts missing from each feed and the feed emails that match no contact.

    A gap is ``fixable`` if the emails would match after trimming and lowercasing both sides.
    """
    feed_emails = get_feed_emails(web, product)
    gaps_by_type = {
        "contact_not_in_source": _find_unmatched_contacts(contacts, feed_emails),
        "email_not_in_crm": _find_unmatched_emails(contacts, feed_emails),
    }
    return stack(
        df.select(
            "source_name", F.lit(gap_type).alias("gap_type"), "record_key", "fixable"
        )
        for gap_type, df in gaps_by_type.items()
    )


def find_unknown_people(
    accounts: DataFrame, contacts: DataFrame, web: DataFrame, product: DataFrame
) -> DataFrame:
    """Return personal feed emails that match a known account's domain but no CRM contact."""
    account_domains = accounts.groupBy(website_host("website").alias("host")).agg(
        F.min("account_id").alias("account_id")
    )
    crm_emails = contacts.select(fold("email").alias("email")).distinct()
    unmatched_emails = (
        _merge_by_normalized_email(get_feed_emails(web, product))
        .join(crm_emails, "email", "left_anti")
        .filter(is_personal_email("email"))
        .withColumn("host", F.substring_index("email", "@", -1))
    )
    return skew_join(unmatched_emails, account_domains, "host").select(
        "email", "account_id", *_SOURCE_FLAG_COLUMNS.values(), "last_seen_date"
    )


def _find_unmatched_contacts(contacts: DataFrame, feed_emails: DataFrame) -> DataFrame:
    """Return one row per contact and feed where the contact's email has no exact match."""
    unmatched = with_coverage(contacts, feed_emails).select(
        F.explode(_feed_names(holding=False)).alias("source_name"),
        F.col("contact_id").alias("record_key"),
        fold("email").alias("email"),
    )
    is_fixable = F.array_contains(_feed_names(holding=True), F.col("source_name"))
    return with_coverage(unmatched, _merge_by_normalized_email(feed_emails)).withColumn(
        "fixable", is_fixable
    )


def _find_unmatched_emails(contacts: DataFrame, feed_emails: DataFrame) -> DataFrame:
    """Return one row per feed and email with no exact match among the contacts."""
    unmatched = feed_emails.join(
        contacts.select("email").distinct(), "email", "left_anti"
    ).select(
        F.explode(_feed_names(holding=True)).alias("source_name"),
        F.col("email").alias("record_key"),
        fold("email").alias("email"),
    )
    crm_emails = contacts.select(fold("email").alias("email"))
    return with_match_flag(unmatched, crm_emails, "email", "fixable")


def _feed_names(holding: bool) -> Column:
    """Return the names of feeds that contain the row's email, or lack it if not ``holding``."""
    return matching_condition_names(
        {
            source: F.col(flag) == holding
            for source, flag in _SOURCE_FLAG_COLUMNS.items()
        }
    )


def _merge_by_normalized_email(feed_emails: DataFrame) -> DataFrame:
    """Merge feed emails that differ only in case or surrounding whitespace."""
    return feed_emails.groupBy(fold("email").alias("email")).agg(
        *(
            F.max(name).alias(name)
            for name in (*_SOURCE_FLAG_COLUMNS.values(), "last_seen_date")
        )
    )
