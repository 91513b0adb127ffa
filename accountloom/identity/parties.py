"""Parties and contact points: the common data model for people across all three sources.

A party is one source's record of a person: a CRM contact, or an exact email address in a feed.
A contact point links a party to an address used for matching.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountloom.functions.people import is_shared_mailbox
from accountloom.functions.text import blank_to_null, is_filled
from accountloom.operators.groups import get_latest_records
from accountloom.operators.joins import stack

CRM = "crm"
WEB_SOURCE, PRODUCT_SOURCE = FEED_SOURCES = ("web", "product")


def party_id(source: Column | str, key_column: str) -> Column:
    """Build a party ID from the source name and ``key_column``, separated by a colon."""
    return F.concat(F.lit(source), F.lit(":"), key_column)


def union_feeds(web: DataFrame, product: DataFrame) -> DataFrame:
    """Union both feeds, adding ``source_name`` and renaming ``user_email`` to ``email``."""
    combined = stack(
        feed.withColumn("source_name", F.lit(source))
        for source, feed in zip(FEED_SOURCES, (web, product))
    )
    return combined.withColumnRenamed("user_email", "email")


def build_contact_parties(contacts: DataFrame) -> DataFrame:
    """Add ``party_id`` and ``source_name`` to the contacts."""
    return contacts.withColumns(
        {"party_id": party_id(CRM, "contact_id"), "source_name": F.lit(CRM)}
    )


def build_feed_parties(feed: DataFrame, source: str) -> DataFrame:
    """Return the latest feed record per party, with ``party_id`` and ``source_name`` added."""
    return get_latest_records(feed).withColumns(
        {"party_id": party_id(source, "user_email"), "source_name": F.lit(source)}
    )


def build_all_parties(
    contacts: DataFrame, web: DataFrame, product: DataFrame
) -> DataFrame:
    """Return the parties of all three sources with ``phone`` and ``email`` (null if blank)."""
    feed_emails = (
        union_feeds(web, product)
        .filter(is_filled("email"))
        .select("email", "source_name")
    )
    feed_parties = feed_emails.distinct().withColumn(
        "party_id", party_id(F.col("source_name"), "email")
    )
    email = blank_to_null("email").alias("email")
    crm_parties = build_contact_parties(contacts).select(
        "party_id", "source_name", email, "phone"
    )
    return stack([crm_parties, feed_parties])


def build_email_contact_points(parties: DataFrame) -> DataFrame:
    """Build one contact point per party that has an email, with IDs unique across sources."""
    source = F.col("source_name")
    source_key = F.substr("party_id", F.length(source) + 2)
    suffix = F.when(source == CRM, "email").otherwise(source)
    point_id = F.concat_ws("_", source_key, suffix).alias("contact_point_id")
    return parties.filter(is_filled("email")).select(
        point_id, "party_id", "source_name", "email"
    )


def split_shared_mailboxes(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split contact points into those safe to match on and shared mailboxes."""
    is_shared = is_shared_mailbox("email")
    return points.filter(~is_shared), points.filter(is_shared)
