"""Tests for identity resolution profiles, audits and coverage, using hand-computed results."""

from datetime import date, datetime

import pytest

from accountloom.health.jobs import health_score_unified
from accountloom.identity import jobs
from accountloom.identity.points import RULESETS, MatchRule, Ruleset
from tests.rows import EARLIER_SNAPSHOT, account, contact, usage, visits
from tests.support import assert_rows, read_reports, write_tables

SEEN_DATE = date(2025, 2, 2)


@pytest.fixture(scope="module")
def people(tmp_path_factory):
    later_modification = {"modified_at": datetime(2025, 2, 1)}
    return write_tables(
        tmp_path_factory.mktemp("people"),
        crm_accounts=[
            account("b", website="a.example"),
            account("a", website="www.a.example"),
        ],
        crm_contacts=[
            contact("1", "a", "ann@a.example", "Ann/Lee", title="CTO"),
            contact(
                "2", "a", " ANN@a.example", "Anne/Lee", title=" ", **later_modification
            ),
            contact("3", "b", None, "Bob/Ray", phone="555-0100"),
            contact("4", "gone", "cy@a.example", "Cy/Fox", phone="(555) 0100"),
        ],
        web_analytics=[
            visits("ann@a.example", 500, 3, **EARLIER_SNAPSHOT),
            visits("Ann@a.example", 250),
            *[visits("New@a.example", last_visit_date=SEEN_DATE, record_id=9)] * 2,
        ],
        product_usage=[usage("ann@a.example", 50), usage("info@a.example")],
    )


def test_unified_profile_applies_survivorship_per_field(spark, people):
    profiles_df = jobs.unified_profile(spark, people).drop(
        "api_calls_30d", "last_login_date"
    )
    all_sources = ["crm", "product", "web"]
    assert_rows(
        profiles_df,
        (
            "crm:1",
            "Anne",
            "Lee",
            "CTO",
            "a",
            " ANN@a.example",
            250,
            3,
            None,
            50,
            all_sources,
        ),
        ("crm:3", "Bob", "Ray", None, "b", "cy@a.example", *[None] * 4, ["crm"]),
        (
            "web:New@a.example",
            *[None] * 4,
            "New@a.example",
            None,
            None,
            SEEN_DATE,
            None,
            ["web"],
        ),
        (
            "product:info@a.example",
            *[None] * 4,
            "info@a.example",
            *[None] * 4,
            ["product"],
        ),
    )


def test_overmerge_is_flagged_only_when_first_and_last_names_both_differ(spark, people):
    audit_df = jobs.identity_overmerge_audit(spark, people)
    assert_rows(
        audit_df, ("crm:1", 5, 2, 1, 2, 1, False), ("crm:3", 2, 2, 2, 2, 2, True)
    )


def test_unified_health_score_uses_latest_record_across_linked_emails(spark, people):
    scores_df = health_score_unified(spark, people)
    assert_rows(scores_df, ("a", 1, 50, 25, 45, 60), ("b", 1, 0, 0, 20, 20))


def test_duplicate_candidates_match_names_at_edit_distance_one_in_same_account(
    spark, people
):
    assert_rows(
        jobs.duplicate_contact_candidates(spark, people), ("2", "a", "1", 1, True)
    )


def test_source_coverage_reports_all_six_groups(spark, people):
    assert_rows(
        jobs.source_coverage(spark, people),
        *((group, 1, 3, 25) for group in ("web", "product", "both")),
        *((group, 0, 4, 0) for group in ("web_only", "product_only")),
        ("neither", 3, 1, 75),
    )


def test_coverage_gaps_caused_by_case_or_whitespace_are_fixable(spark, people):
    assert_rows(
        jobs.coverage_gaps(spark, people),
        *(
            (source, "contact_not_in_source", contact_id, contact_id == "2")
            for source in ("web", "product")
            for contact_id in "234"
        ),
        ("web", "email_not_in_crm", "Ann@a.example", True),
        ("web", "email_not_in_crm", "New@a.example", False),
        ("product", "email_not_in_crm", "info@a.example", False),
    )


def test_unknown_people_map_to_lowest_account_id_with_matching_domain(spark, people):
    unknown_df = jobs.unknown_people_at_accounts(spark, people)
    assert_rows(unknown_df, ("new@a.example", "a", True, False, SEEN_DATE))


def test_party_with_two_emails_links_identities_according_to_each_ruleset(
    spark, raw_of, store
):
    raw = raw_of(
        crm_contacts=[
            contact("1", email="old@a.example", phone="555-0100"),
            contact("2", email=" "),
        ],
        crm_contact_updates=[
            *[contact("1", email="new@a.example", phone="555-0100", update_id=1)] * 2,
            contact("3", phone="555 0100"),
        ],
        web_analytics=[visits("old@a.example"), visits("NEW@a.example")],
        product_usage=[usage("new@a.example")],
    )
    rare_ruleset = Ruleset("rare", [MatchRule("email", "folded", max_holders=2)])
    links_df = jobs.contact_point_resolution(
        spark, raw.location, store.location, [*RULESETS, rare_ruleset]
    )
    old_id = "web:old@a.example"
    new_id = "product:new@a.example"
    uppercase_id = "web:NEW@a.example"
    point_counts = {
        "crm:1": 3,
        "crm:2": 0,
        "crm:3": 1,
        old_id: 1,
        new_id: 1,
        uppercase_id: 1,
    }
    cluster_by_ruleset = {
        "exact_email": {"crm:1", old_id, new_id},
        "email_phone": {"crm:1", "crm:3", old_id, new_id, uppercase_id},
        "rare": {"crm:1", old_id},
    }
    assert_rows(
        links_df,
        *(
            (
                ruleset,
                party,
                *(("crm:1", len(cluster)) if party in cluster else (party, 1)),
                count,
            )
            for ruleset, cluster in cluster_by_ruleset.items()
            for party, count in point_counts.items()
        ),
    )
    point_ids_df = store.table("party_contact_points").read().select("contact_point_id")
    assert point_ids_df.distinct().count() == sum(point_counts.values())
    web_report, _ = read_reports(store, "point_resolution/exact_email")
    assert web_report == {"source_name": "web", "parties": 2, "matched": 1, "people": 4}
