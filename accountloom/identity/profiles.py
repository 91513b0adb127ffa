"""Unified profiles, one per resolved identity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountloom.functions.lookups import matching_condition_names
from accountloom.functions.text import is_filled
from accountloom.identity.parties import (
    CRM,
    FEED_SOURCES,
    PRODUCT_SOURCE,
    WEB_SOURCE,
    build_contact_parties,
    build_feed_parties,
)
from accountloom.operators.groups import FEED_VERSION_COLUMNS
from accountloom.operators.joins import stack
from accountloom.sources.schemas import PRODUCT_ACTIVITY_COLUMNS, WEB_ACTIVITY_COLUMNS

CONTACT_DETAILS = ("first_name", "last_name", "title", "account_id")


def unified_profiles(
    links: DataFrame, contacts: DataFrame, web: DataFrame, product: DataFrame
) -> DataFrame:
    """Merge the records of each identity in ``links`` using field-level survivorship rules.

    Contact fields take the latest non-blank value by ``modified_at``, with ties broken by smallest
    ID. The email falls back to that of the feed party with the smallest ID. Activity metrics take
    the latest non-null feed value. ``sources`` lists the sources in which the identity appears.
    """
    records = stack(
        [
            build_contact_parties(contacts),
            build_feed_parties(web, WEB_SOURCE),
            build_feed_parties(product, PRODUCT_SOURCE),
        ]
    )
    record_age = F.expr("TIMESTAMP_NTZ '1970-01-01' - modified_at")

    def get_latest_contact_value(name: str) -> Column:
        return F.min(F.when(is_filled(name), F.struct(record_age, "party_id", name)))[
            name
        ]

    def get_latest_feed_value(name: str) -> Column:
        return F.max(F.when(F.isnotnull(name), F.struct(*FEED_VERSION_COLUMNS, name)))[
            name
        ]

    source = F.col("source_name")
    feed_email = F.min_by("user_email", F.when(source != CRM, F.col("party_id")))
    source_flags = {
        name: F.bool_or(source == name) for name in sorted([CRM, *FEED_SOURCES])
    }
    return (
        records.join(links.select("party_id", "unified_id"), "party_id")
        .groupBy("unified_id")
        .agg(
            *(get_latest_contact_value(name).alias(name) for name in CONTACT_DETAILS),
            F.coalesce(get_latest_contact_value("email"), feed_email).alias("email"),
            *(
                get_latest_feed_value(name).alias(name)
                for name in (*WEB_ACTIVITY_COLUMNS, *PRODUCT_ACTIVITY_COLUMNS)
            ),
            matching_condition_names(source_flags).alias("sources"),
        )
    )
