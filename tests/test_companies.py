"""Test company linking, merging and profiling against hand-computed results."""

import pytest

from accountloom.companies import jobs
from tests.rows import (
    EARLIER_SNAPSHOT,
    account,
    case,
    contact,
    deal,
    usage,
    vendor,
    visits,
)
from tests.support import assert_rows, write_tables


@pytest.fixture(scope="module")
def profiled(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("profiled"),
        crm_accounts=[
            account(
                "a",
                "Acme, Inc.",
                " HTTPS://www.Acme.example:8/x",
                number_of_employees=10,
            ),
            account(
                "b", "Amce", "acme.example", number_of_employees=-1, annual_revenue=5
            ),
            account("c", "Bolts", "shop.acme.example"),
            account("d", " ", "bolt.example"),
            account("e", "Unheard of", "n/a"),
        ],
        firmographic_enrichment=[
            vendor(
                "ACME.example ",
                "ACME",
                employee_count=12,
                tech_stack_tags="Go, go,,SQL",
            ),
            vendor(
                "acme.example", "Old", annual_revenue_estimate=7, **EARLIER_SNAPSHOT
            ),
            vendor("colt.example", "Colts"),
            vendor("bolt.example", "Bolt"),
        ],
    )


@pytest.fixture(scope="module")
def used(tmp_path_factory):
    def make_usage_row(name, adoption, external_id, domain="a.example", **overrides):
        company_fields = {
            "account_id_external": external_id,
            "company_domain": domain,
            "active_users": 7,
        }
        return usage(
            f"{name}@a.example",
            adoption,
            api_calls_30d=1,
            **company_fields,
            **overrides,
        )

    return write_tables(
        tmp_path_factory.mktemp("used"),
        crm_accounts=[account("a"), account("b")],
        crm_contacts=[
            *(contact(contact_id, "b", "x@a.example") for contact_id in ("1", "2")),
            contact("3", "a", "y@a.example"),
            contact("4", "a", "odd@name@ New.example"),
            contact("5", "a", "nobody@ "),
        ],
        product_usage=[
            make_usage_row("x", 60, "EXT-2"),
            make_usage_row("x", 0, "EXT-0", **EARLIER_SNAPSHOT),
            make_usage_row("y", 59, "EXT-2", " A.example"),
            make_usage_row("X", None, "EXT-1"),
            make_usage_row("z", 99, "EXT-9", " "),
        ],
        web_analytics=[visits("w@b.example", -1, company_domain="b.example")],
    )


def test_accounts_link_to_latest_vendor_record_by_host(spark, profiled):
    assert_rows(
        jobs.firmographic_account_link(spark, profiled).drop(
            "funding_stage", "tech_stack_tags"
        ),
        *((account_id, "acme.example", True, "ACME", 12, None) for account_id in "ab"),
        ("c", "shop.acme.example", False, None, None, None),
        ("d", "bolt.example", True, "Bolt", None, None),
        ("e", None, False, None, None, None),
    )


def test_vendor_data_replaces_only_missing_or_invalid_values(spark, profiled):
    assert_rows(
        jobs.firmographic_reconciliation(spark, profiled),
        ("a", "normalised", 10, None, 2, None),
        ("b", "different", 12, 5, None, None),
        ("d", "missing", None, None, None, None),
    )


def test_tag_share_denominator_includes_untagged_linked_accounts(spark, profiled):
    shares = jobs.tech_stack_by_industry(spark, profiled)
    assert_rows(shares, ("Unknown", "go", 2, 2 / 3), ("Unknown", "sql", 2, 2 / 3))


def test_fuzzy_match_counts_transposition_as_two_edits_and_breaks_ties_by_domain(
    spark, profiled
):
    assert_rows(
        jobs.company_name_fuzzy_match(spark, profiled),
        ("b", "acme.example", "ACME", 2),
        ("c", "bolt.example", "Bolt", 1),
        ("e", None, None, None),
    )


def test_primary_account_selection_ignores_duplicate_contacts(spark, used):
    crosswalk = jobs.external_id_crosswalk(spark, used)
    assert_rows(crosswalk, ("EXT-2", "a", 1, True), ("EXT-2", "b", 1, False))


def test_unknown_domain_defaults_to_new_and_healthy(spark, used):
    assert_rows(
        jobs.contact_company_lookup(spark, used),
        *((contact_id, "a.example", True, "EXT-2", False) for contact_id in "123"),
        ("4", "new.example", False, "EXT-NEW-new.example", True),
    )


def test_users_are_counted_by_exact_email_and_normalized_domain(spark, used):
    assert_rows(
        jobs.company_active_users(spark, used),
        *((f"{name}@a.example", "a.example", 3, 7) for name in "xyX"),
        ("z@a.example", None, None, 7),
    )


def test_domain_rollup_takes_max_reported_users_and_sums_counters(spark, used):
    assert_rows(
        jobs.domain_rollup(spark, used),
        ("a.example", 0, 0, 0, 0, None, None, 3, 59.5, 3, 7, 0.0, None),
        ("b.example", 1, -1, 0, 0, None, None, 0, None, 0, None, 0.0, None),
    )


def test_merges_transitive_duplicates_and_reassigns_child_records(spark, raw_of, store):
    raw = raw_of(
        crm_accounts=[
            account("a", " ", "one.example", number_of_employees=0),
            account("b", "Acme LLC", "www.ONE.example", number_of_employees=5),
            account(
                "c",
                "acme, inc.",
                "two.example",
                number_of_employees=9,
                industry="Retail",
            ),
            account("d", "Inc", "n/a"),
            account("e", "LLC", "n/a"),
        ],
        crm_contacts=[
            *(
                contact(f"at {account_id}", account_id, "x@one.example")
                for account_id in ("a", "c", "gone", None)
            ),
            contact("other", "b", "y@one.example"),
        ],
        product_usage=[usage("x@one.example", 100), usage("y@one.example", 0)],
        crm_cases=[case("c", "New")],
        crm_opportunities=[deal("b", probability=50), deal("d", "Closed Won")],
    )
    clusters = jobs.duplicate_account_clusters(spark, raw.location)
    assert_rows(
        clusters,
        *((account_id, "a", 3) for account_id in "abc"),
        ("d", "d", 1),
        ("e", "e", 1),
    )
    assert_rows(
        jobs.duplicate_account_merge(spark, raw.location, store.location),
        (
            "a",
            3,
            "Acme LLC",
            "one.example",
            "Retail",
            None,
            5,
            None,
            3,
            1,
            1,
            20 + 17 + 10,
        ),
        ("d", 1, "Inc", "n/a", None, None, None, None, 0, 1, 0, 20),
        ("e", 1, "LLC", "n/a", None, None, None, None, 0, 0, 0, 20),
    )
    merged_contacts = store.table("merged/contacts").read()
    assert_rows(
        merged_contacts.drop("account_id"),
        *raw["crm_contacts"].drop("account_id").collect(),
    )
    assert_rows(
        merged_contacts.select("account_id"), ["a"], ["a"], ["a"], ["gone"], [None]
    )
