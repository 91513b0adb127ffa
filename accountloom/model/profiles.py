"""Contact profiles: the latest full record for each contact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.sources.schemas import CONTACT_FIELDS
from accountloom.sources.store import Store
from accountloom.sources.tables import UpsertTable

CONTACT_VERSION_COLUMNS = ("modified_at", "update_id")
"""Version ordering columns. Extract rows have a null update id, so ties resolve to the update."""


def contact_profiles(store: Store, name: str = "contact_profiles") -> UpsertTable:
    """Return the upsert table that stores contact profiles."""
    return store.upserts(name, ["contact_id"], CONTACT_VERSION_COLUMNS)


def versions_from_extract(contacts: DataFrame) -> DataFrame:
    """Convert the contacts in a CRM extract to profile versions."""
    return contacts.selectExpr(*CONTACT_FIELDS, "bigint(NULL) AS update_id")


def versions_from_change_feed(updates: DataFrame) -> DataFrame:
    """Convert change feed rows to profile versions."""
    return updates.select(*CONTACT_FIELDS, "update_id")


def merge_contacts(
    table: UpsertTable,
    contacts: DataFrame,
    updates: DataFrame,
    label: str | None = None,
) -> DataFrame:
    """Upsert an extract and a change feed into the stored profiles, and return the full table."""
    table.offer(versions_from_extract(contacts))
    table.upsert(versions_from_change_feed(updates), label)
    return table.read()


def with_merge_outcome(profiles: DataFrame, contacts: DataFrame) -> DataFrame:
    """Label each profile with its change feed outcome: ``inserted``, ``updated`` or ``kept``."""
    outcome = (
        F.when(F.isnull("in_extract"), "inserted")
        .when(F.isnotnull("update_id"), "updated")
        .otherwise("kept")
    )
    extract = contacts.selectExpr("contact_id", "true AS in_extract")
    joined = profiles.join(extract, "contact_id", "left")
    return joined.select(*CONTACT_FIELDS, outcome.alias("outcome"))
