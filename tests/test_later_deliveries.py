"""Tests that loading two batches incrementally matches a single run over both."""

from datetime import datetime

from accountloom.identity.jobs import identity_incremental_update
from accountloom.model.jobs import contact_profile_upsert
from accountloom.model.profiles import contact_profiles
from accountloom.plans.jobs import full_refresh
from tests.rows import EARLIER_SNAPSHOT, account, contact, vendor, visits
from tests.support import assert_rows

LATER_MODIFICATION = {"modified_at": datetime(2025, 2, 1)}
FIRST_BATCH = {
    "crm_accounts": [account("a")],
    "crm_contacts": [contact("c0", "a", "old@a.example")],
    "crm_contact_updates": [
        contact("c1", "a", "one@a.example", update_id=1, **LATER_MODIFICATION)
    ],
    "web_analytics": [visits("old@a.example")],
    "firmographic_enrichment": [vendor("a.example", "A"), vendor("b.example", "B")],
}
SECOND_BATCH = {
    "crm_accounts": [account("a")],
    "crm_contacts": [
        contact("c0", "a", "new@a.example", **LATER_MODIFICATION),
        contact("c1", "a", "outdated@a.example"),
        contact("c3", "a", "one@a.example"),
    ],
    "crm_contact_updates": [contact("c2", "a", update_id=2)],
    "web_analytics": [visits("NEW@a.example", record_id=5)],
    "firmographic_enrichment": [
        vendor("a.example", "Corrected", record_id=7),
        vendor("b.example", "Late", record_id=8, **EARLIER_SNAPSHOT),
        vendor("c.example", "C", record_id=9),
    ],
}
EXPECTED_PROFILES = [
    ("c0", "new@a.example"),
    ("c1", "one@a.example"),
    ("c2", None),
    ("c3", "one@a.example"),
]


def run_both_batches(job, raw_of, store):
    *_, result = (
        job(store.spark, raw_of(**batch).location, store.location)
        for batch in (FIRST_BATCH, SECOND_BATCH)
    )
    return result


def test_contact_profile_upsert_keeps_latest_version_across_batches(raw_of, store):
    profiles_df = run_both_batches(contact_profile_upsert, raw_of, store)
    assert_rows(profiles_df.select("contact_id", "email"), *EXPECTED_PROFILES)


def test_full_refresh_preserves_existing_contacts(raw_of, store):
    assert_rows(
        run_both_batches(full_refresh, raw_of, store).select("contacts", "people"),
        (4, 3),
    )
    assert_rows(
        contact_profiles(store).read().select("contact_id", "email"), *EXPECTED_PROFILES
    )


def test_identity_links_are_updated_incrementally(raw_of, store):
    run_both_batches(identity_incremental_update, raw_of, store)
    links_df = store.upserts("maintained_identity_links", ["party_id"]).read()
    assert dict(links_df.select("party_id", "unified_id").collect()) == {
        "crm:c0": "crm:c0",
        "web:NEW@a.example": "crm:c0",
        "web:old@a.example": "web:old@a.example",
        "crm:c1": "crm:c1",
        "crm:c3": "crm:c1",
        "crm:c2": "crm:c2",
    }
