"""Test standard CRM fields, export files and activity counters against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from accountloom.activity import jobs as activity
from accountloom.model import jobs as model
from tests.rows import account, contact, deal, view, visits
from tests.support import assert_rows, write_tables

LATE_NIGHT_TIME = datetime(2025, 3, 1, 23, 50)
AFTER_GAP = LATE_NIGHT_TIME + timedelta(minutes=30)
AFTER_PAUSE = LATE_NIGHT_TIME + timedelta(minutes=60, seconds=1)
LAST_EVENT_TIME = AFTER_PAUSE + timedelta(minutes=5)


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    def make_product_event(event_id, email, event_type, event_time, **overrides):
        return view(
            event_id,
            email,
            None,
            event_time,
            event_type=event_type,
            channel="product",
            **overrides,
        )

    return write_tables(
        tmp_path_factory.mktemp("fields"),
        crm_accounts=[
            account("a", ' "Ä" ', "www.A.example/x", industry=""),
            account("b"),
        ],
        crm_contacts=[
            contact(
                "c2", "a", name=" ANN /O'Neil", title="CTO", department="Engineering"
            ),
            contact(
                "c10", "a", name="Ann/O'Neil", title="cto", department="Engineering"
            ),
            contact("c3", "a", name="Ann/ "),
            contact("c4", "b", name="Ann/O'Neil", title="IT Director"),
            contact("c5", "gone", department="General"),
        ],
        crm_opportunities=[
            deal("a", "Proposal/Price Quote", 65, 1),
            deal("a", "closed won", 100),
        ],
        web_analytics=[visits("x@a.example"), visits("x@a.example"), visits(" ")],
        activity_events=[
            view(1, "x", None, LATE_NIGHT_TIME, company_domain="old.example"),
            *[view(2, "x", "/demo", AFTER_GAP, company_domain=" A.example")] * 2,
            view(3, "x", "/product", AFTER_PAUSE),
            view(4, "x", "/Demo", LAST_EVENT_TIME),
            view(5, " ", "/demo", LAST_EVENT_TIME),
            make_product_event(
                6, "x", "login", LAST_EVENT_TIME, company_domain=" A.example"
            ),
            *[
                make_product_event(
                    7,
                    "x",
                    "api_call",
                    LAST_EVENT_TIME,
                    api_calls=5,
                    feature="f",
                    company_domain=" ",
                )
            ]
            * 2,
            make_product_event(
                8, "x", "feature_use", LAST_EVENT_TIME, api_calls=9, feature="f"
            ),
            make_product_event(9, "x", "login", datetime(2025, 4, 1)),
            make_product_event(
                10, "idle", "login", LATE_NIGHT_TIME, company_domain="a.example"
            ),
        ],
    )


def test_department_mapping_requires_exact_title_match(spark, tables):
    assert_rows(
        model.contact_department(spark, tables).drop("title"),
        ("c2", "Engineering", False),
        ("c10", "General", True),
        ("c3", "General", True),
        ("c4", "IT", True),
        ("c5", "General", False),
    )


def test_unknown_stage_probability_defaults_to_50_percent(spark, tables):
    assert_rows(
        model.opportunity_stage_probability(spark, tables).drop("opportunity_id"),
        ("Proposal/Price Quote", 65, 0.65, False),
        ("closed won", 50, None, True),
    )


def test_duplicate_names_get_email_suffixes_in_contact_id_order(spark, tables):
    assert_rows(
        model.contact_unique_emails(spark, tables),
        ("c10", "a", "ann.o'neil@a.example"),
        ("c2", "a", "ann.o'neil2@a.example"),
    )


def test_lists_contacts_with_and_without_pagination(spark, tables):
    contact_lists = model.contacts_by_account(spark, tables)
    assert_rows(contact_lists, ("a", ["c10", "c2", "c3"], 3), ("b", ["c4"], 1))
    pages = model.contacts_by_account_paged(spark, tables, page_size=2)
    assert_rows(
        pages, ("a", 1, ["c10", "c2"], 2), ("a", 2, ["c3"], 1), ("b", 1, ["c4"], 1)
    )


def test_custom_model_deployment_is_idempotent(spark, tables, store):
    for status in ("created", "already_exists"):
        assert_rows(
            model.custom_models_deploy(spark, tables, store.location),
            ("web_engagement", status, [], 1, True),
            *(
                (name, status, [], 0, True)
                for name in ("product_telemetry", "firmographic_data")
            ),
        )


def test_sessions_span_midnight_and_split_on_gaps_over_30_minutes(spark, tables):
    assert_rows(
        activity.web_sessions(spark, tables),
        ("x", LATE_NIGHT_TIME, AFTER_GAP, 2, None, True),
        ("x", AFTER_PAUSE, LAST_EVENT_TIME, 2, "/product", False),
    )


def test_web_counters_and_sessions_use_30_day_lookback(spark, tables):
    counters = activity.web_activity_30d(spark, tables)
    assert_rows(counters, ("x", " A.example", 3, 1, 1, 2.5, date(2025, 3, 2)))


def test_product_activity_includes_inactive_users(spark, tables):
    assert_rows(
        activity.product_activity_30d(spark, tables),
        ("x", "a.example", date(2025, 3, 2), 1, 5, 1, 1),
        ("idle", "a.example", date(2025, 3, 1), 0, 0, 0, 1),
    )
