"""Test identity resolution. All email addresses and phone numbers are synthetic."""

from datetime import date, datetime

import pytest

from accountloom.identity import jobs
from accountloom.model.jobs import contact_profile_upsert
from tests.support import to_multiset, read_reports

LATER_TIMESTAMP = datetime(2025, 2, 1)


def contact(contact_id, email=None, phone=None, **overrides):
    return {"contact_id": contact_id, "email": email, "phone": phone, **overrides}


def test_transitive_email_and_phone_matches_resolve_to_one_identity(spark, raw_of):
    chained_contacts = [
        contact(f"c{n:03}", f"{n // 2}@a.example", f"555-{(n + 1) // 2:04}")
        for n in range(200)
    ]
    raw = raw_of(
        crm_contacts=chained_contacts, web_analytics=[{"user_email": " 99@A.example"}]
    )
    links = jobs.identity_resolution_ruleset(spark, raw.location)
    assert to_multiset(
        links.select("unified_id", "party_count").distinct()
    ) == to_multiset([("crm:c000", 201)])


def test_reports_feed_without_matches(spark, raw_of, store, caplog):
    raw = raw_of(
        crm_contacts=[contact("a", "a@a.example"), contact("b")],
        web_analytics=[{"company_domain": "a.example"}],
        product_usage=[{"user_email": "a@a.example"}, {"user_email": "A@a.example"}],
    )
    jobs.identity_resolution_exact(spark, raw.location, store.location)
    assert read_reports(store, "identity_resolution") == [
        {"source_name": "web", "parties": 0, "matched": 0, "people": 3},
        {"source_name": "product", "parties": 2, "matched": 1, "people": 3},
    ]
    assert "No web record matches" in caplog.text
    assert "No product record matches" not in caplog.text

    jobs.identity_match_report(spark, raw.location, store.location)
    alerts = store.table("match_rate_alerts").read()
    assert to_multiset(alerts.select("source_name", "snapshot_date")) == to_multiset(
        [("web", date(2025, 3, 31))]
    )


def test_incremental_update_handles_merges_splits_and_shared_identifier_limit(
    spark, raw_of
):
    raw = raw_of(
        crm_contacts=[
            *(contact(f"full{n}", phone="555-0110") for n in range(10)),
            *(contact(f"over{n:02}", phone="555-0111") for n in range(11)),
            *(
                contact("left", "l@a.example"),
                contact("mid", "l@a.example", "555-0112"),
            ),
            *(
                contact("right", phone="555-0112"),
                contact("x", "x@a.example"),
                contact("y"),
            ),
        ],
        crm_contact_updates=[
            contact("joiner", phone="555 0110"),
            contact("over10", modified_at=LATER_TIMESTAMP),
            contact("mid", "l@a.example", modified_at=LATER_TIMESTAMP),
            contact("y", "X@a.example", modified_at=LATER_TIMESTAMP),
            contact("x", "stale@a.example", modified_at=datetime(2024, 1, 1)),
        ],
    )
    assert to_multiset(
        jobs.identity_incremental_update(spark, raw.location)
    ) == to_multiset(
        [
            ("crm:joiner", None, "crm:joiner"),
            *((f"crm:full{n}", "crm:full0", f"crm:full{n}") for n in range(1, 10)),
            *(
                (f"crm:over{n:02}", f"crm:over{n:02}", "crm:over00")
                for n in range(1, 10)
            ),
            ("crm:right", "crm:left", "crm:right"),
            ("crm:y", "crm:y", "crm:x"),
        ]
    )
