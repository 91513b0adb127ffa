"""Audit identity resolution for silent failures, false merges and missed matches."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accountloom.functions.lookups import literal_array
from accountloom.functions.numbers import null_to_false, total, floor_percent
from accountloom.functions.text import blank_to_null, fold, is_filled
from accountloom.identity.parties import (
    CRM,
    FEED_SOURCES,
    build_contact_parties,
    union_feeds,
)
from accountloom.operators.joins import skew_join, with_match_flag
from accountloom.operators.near_matches import nearest_earlier
from accountloom.sources.store import Store

log = logging.getLogger(__name__)

RATE_DROP_POINTS = 5
"""Alert threshold for a match rate drop between consecutive snapshots, in percentage points."""


def summarize_resolution(links: DataFrame) -> DataFrame:
    """Count each feed's ``parties`` and those ``matched`` to a contact, plus total ``people``."""
    source = F.col("source_name")
    people = links.groupBy("unified_id").agg(
        *(F.count_if(source == name).alias(name) for name in (CRM, *FEED_SOURCES))
    )
    in_crm = F.col(CRM) > 0
    per_source = F.arrays_zip(
        literal_array(FEED_SOURCES).alias("source_name"),
        F.array(*map(total, FEED_SOURCES)).alias("parties"),
        F.array(*(total(F.when(in_crm, F.col(name))) for name in FEED_SOURCES)).alias(
            "matched"
        ),
    )
    summary = people.agg(per_source.alias("per_source"), F.count("*").alias("people"))
    return summary.select(F.inline("per_source"), "people")


def report_resolution(
    store: Store, links: DataFrame, name: str = "identity_resolution"
) -> None:
    """Report the :func:`summarize_resolution` output, and warn if a source matches no contacts."""
    for source in store.report(name, summarize_resolution(links)):
        if source["matched"] == 0:
            log.warning("No %s record matches a CRM contact", source["source_name"])


def match_rates(
    contacts: DataFrame,
    web: DataFrame,
    product: DataFrame,
    drop_threshold: int = RATE_DROP_POINTS,
) -> DataFrame:
    """Compute the exact email match rate against CRM contacts for each feed snapshot.

    ``zero_matches`` flags snapshots with no matches, including those without emails.
    ``rate_dropped`` flags a drop of at least ``drop_threshold`` points from the previous snapshot.
    """
    feed_emails = (
        union_feeds(web, product)
        .groupBy("source_name", "snapshot_date", blank_to_null("email").alias("email"))
        .agg(F.count_distinct("record_id").alias("records"))
    )
    snapshot_stats = (
        with_match_flag(feed_emails, contacts, "email", "in_crm")
        .groupBy("source_name", "snapshot_date")
        .agg(
            F.sum("records").alias("records"),
            F.count("email").alias("emails"),
            F.count_if("in_crm").alias("matched"),
        )
        .withColumn("match_pct", floor_percent("matched", "emails"))
    )
    previous_pct = F.lag("match_pct").over(
        Window.partitionBy("source_name").orderBy("snapshot_date")
    )
    return snapshot_stats.withColumns(
        {
            "zero_matches": F.col("matched") == 0,
            "rate_dropped": null_to_false(
                previous_pct - F.col("match_pct") >= drop_threshold
            ),
        }
    )


def find_merged_contacts(links: DataFrame, contacts: DataFrame) -> DataFrame:
    """Find identities with multiple contacts; flag ``suspect`` if both first and last names differ.

    One differing name is usually a typo. Two suggest colleagues who share a desk phone.
    """
    cluster_sizes = links.groupBy("unified_id").agg(
        F.count("*").alias("parties"),
        F.count_if(F.col("party_id").startswith(f"{CRM}:")).alias("contacts"),
    )
    merged = skew_join(links, cluster_sizes.filter("contacts > 1"), "unified_id")
    return (
        merged.join(build_contact_parties(contacts), "party_id")
        .groupBy("unified_id", "parties", "contacts")
        .agg(
            F.count_distinct("account_id").alias("accounts"),
            F.count_distinct(fold("first_name")).alias("first_names"),
            F.count_distinct(fold("last_name")).alias("last_names"),
        )
        .withColumn("suspect", F.expr("first_names > 1 AND last_names > 1"))
    )


def find_duplicate_contacts(contacts: DataFrame) -> DataFrame:
    """Find contacts whose full name is within one edit of an earlier one in the same account."""
    named_contacts = contacts.filter(
        is_filled("first_name") & is_filled("last_name")
    ).select(
        "contact_id",
        "account_id",
        fold("email").alias("email"),
        F.concat_ws(" ", fold("first_name"), fold("last_name")).alias("full_name"),
    )
    matches = nearest_earlier(
        named_contacts, "contact_id", "full_name", within=["account_id"]
    )
    originals = named_contacts.selectExpr(
        "contact_id AS match_id", "email AS match_email"
    )
    return skew_join(matches, originals, "match_id").select(
        "contact_id",
        "account_id",
        F.col("match_id").alias("duplicate_of"),
        "distance",
        null_to_false(F.expr("email = match_email")).alias("same_email"),
    )
