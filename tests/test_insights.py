"""Tests for rankings, actions and briefings, using hand-computed results for seven accounts."""

from datetime import date, datetime

import pytest

from accountloom.health import jobs as health
from accountloom.insights import jobs
from accountloom.plans.jobs import mapped_scores_publish
from tests.rows import (
    EARLIER_SNAPSHOT,
    account,
    case,
    contact,
    deal,
    usage,
    view,
    visits,
)
from tests.support import assert_rows, write_tables

IDLE_15 = date(2025, 3, 16)
IDLE_14 = date(2025, 3, 17)


@pytest.fixture(scope="module")
def book(tmp_path_factory):
    """Write the raw tables for seven accounts and return their directory.

    Health score changes: "falling" 36 to 16, "idle" 20 to 24, "keen" 40 to 90, "no deal" 20 to 80.
    """
    falling_domain = {"company_domain": " Falling.example"}
    return write_tables(
        tmp_path_factory.mktemp("book"),
        crm_accounts=[
            account(
                "falling", "Falling", "https://www.falling.example", annual_revenue=1000
            ),
            *map(account, ["idle", "empty b", "empty a", "ready", "keen", "no deal"]),
        ],
        crm_contacts=[
            contact("f1", "falling", "f1@x.example", title="CTO"),
            contact("f0", "falling", "f0@x.example"),
            contact("i2", "idle", "i@x.example"),
            contact("i1", "idle", "i@x.example"),
            contact("i0", "idle", " I@x.example"),
            contact("r", "ready", "r@x.example"),
            contact("k", "keen", "info@x.example"),
            contact("n", "no deal", "n@x.example"),
        ],
        product_usage=[
            usage("f1@x.example", 20, IDLE_15),
            usage("f1@x.example", 50, api_calls_30d=9, **EARLIER_SNAPSHOT),
            usage("i@x.example", 10, IDLE_14),
            usage("r@x.example", 75, active_users=4),
            usage("r@x.example", 75, active_users=3, **EARLIER_SNAPSHOT),
            usage("info@x.example", 74),
            usage("n@x.example", 100),
        ],
        web_analytics=[
            visits("f1@x.example", 100, 0),
            visits("f1@x.example", 500, 0, **EARLIER_SNAPSHOT),
            visits("r@x.example", 500, 3, **EARLIER_SNAPSHOT),
            *(visits(f"{name}@x.example", 500, 3) for name in ("r", "info", "n")),
        ],
        crm_cases=[
            case(
                "falling",
                case_id="later",
                contact_id="f0",
                created_at=datetime(2025, 2, 1),
            ),
            case("falling", case_id="oldest", contact_id="f0"),
        ],
        crm_opportunities=[
            deal("falling", probability=10, amount=100, opportunity_id="d1"),
            deal("falling", "closed won", opportunity_id="d2"),
            deal("ready", "Negotiation/Review", 80, 7),
            deal("keen", probability=100),
            deal("unknown", amount=5),
        ],
        activity_events=[
            *[
                view(
                    1,
                    "f0@x.example",
                    "/compare/a",
                    datetime(2025, 3, 25),
                    **falling_domain,
                )
            ]
            * 2,
            view(
                2,
                "f0@x.example",
                "/compare",
                datetime(2025, 3, 24, 23, 59),
                **falling_domain,
            ),
            view(3, None, "/compare", datetime(2025, 3, 31, 23, 59), **falling_domain),
            view(4, None, "/pricing", datetime(2025, 1, 30), **falling_domain),
        ],
    )


def test_at_risk_ranking_orders_by_escalations_then_inactivity_then_id(spark, book):
    assert_rows(
        jobs.at_risk_ranking(spark, book),
        ("falling", 1, 16, 2, 15, True, True, True, True),
        ("idle", 2, 24, 0, 14, False, False, False, False),
        ("empty a", 3, 20, 0, None, False, False, False, False),
        ("empty b", 4, 20, 0, None, False, False, False, False),
    )


def test_at_risk_context_summarizes_top_ranked_account(spark, book):
    assert jobs.at_risk_context(spark, book).filter(
        "risk_rank = 1"
    ).first().context_text == (
        "1. Falling: health score 16/100\nAdoption: 50 to 20 in 30 days\n"
        "Web Engagement: 50 to 10 in 30 days\n"
        "Urgency: 15 days since the last login, 2 escalated cases\n"
        "Next Step: escalate\nContact: f1@x.example (CTO)"
    )


def test_upsell_candidates_rank_by_signals_before_health_score(spark, book):
    assert_rows(
        jobs.upsell_candidates(spark, book),
        ("ready", 1, 86, 3, True, True, True),
        ("keen", 2, 90, 3, False, False, False),
    )


def test_next_best_action_returns_all_applicable_actions(spark, book):
    assert_rows(
        jobs.next_best_action(spark, book),
        ("falling", "escalate", 1, 16),
        ("falling", "business_review", 2, 16),
        ("ready", "propose_expansion", 3, 86),
        ("keen", "propose_expansion", 3, 90),
        ("no deal", "send_case_study", 4, 80),
    )


def test_churn_signals_count_distinct_views_in_past_week_including_anonymous(
    spark, book
):
    assert_rows(
        jobs.churn_signal_accounts(spark, book), ("falling", -30, 2, 2, True, 3, True)
    )


def test_open_deals_at_risk_are_grouped_by_exact_stage_name(spark, book):
    assert_rows(
        jobs.open_deals_at_risk(spark, book),
        ("Qualification", 1, 1, 100),
        ("closed won", 1, 1, 0),
    )


def test_contacts_inactive_for_exactly_14_days_are_not_flagged(spark, book):
    assert_rows(
        jobs.contacts_needing_attention(spark, book),
        ("f1", "falling", 16, 15, 0, None),
        ("f0", "falling", 16, None, 2, 89),
    )


def test_outreach_briefing_lists_contacts_and_reasons(spark, book):
    assert_rows(
        jobs.account_outreach_briefing(spark, book).filter("health_score <= 24"),
        ("falling", 16, 20, 20, 0, 10, 0, None, "f1", 15, "f0", 1, "oldest", 89, "f0"),
        ("idle", 24, 20, 10, 0, 0, 0, "i1", *[None] * 7),
        *((name, 20, 20, 0, 0, 0, 0, *[None] * 8) for name in ("empty a", "empty b")),
    )


def test_contact_activity_joins_on_exact_email_and_uses_only_latest_snapshot(
    spark, book
):
    assert_rows(
        jobs.contact_activity(spark, book)
        .filter("contact_id IN ('f1', 'i0')")
        .drop("account_id"),
        ("f1", "f1@x.example", True, True, 100, 0, None, 20, None, IDLE_15),
        ("i0", " I@x.example", False, False, *[None] * 6),
    )


def test_most_active_contact_sorts_nulls_last_and_breaks_ties_by_id(spark, book):
    most_active_df = jobs.most_active_contact(spark, book).select("contact_id")
    assert_rows(most_active_df, ["f1"], ["i1"], ["r"], ["k"], ["n"])


def test_drilldown_cross_joins_child_rows_per_known_account(spark, book):
    counts_df = (
        jobs.account_activity_drilldown(spark, book)
        .distinct()
        .groupBy("account_id")
        .count()
    )
    single_row_ids = ["empty a", "empty b", "ready", "keen", "no deal"]
    assert dict(counts_df.collect()) == {
        "falling": 8,
        "idle": 3,
        **dict.fromkeys(single_row_ids, 1),
    }


def test_segment_preview_reports_zero_for_empty_segment(spark, book):
    counts_df = health.segment_preview_counts(spark, book)
    assert_rows(counts_df, ("At Risk", 4), ("Healthy", 0), ("Upsell Ready", 3))


def test_segment_transitions_aggregate_by_previous_and_current_segment(spark, book):
    assert_rows(
        health.segment_transitions(spark, book)
        .filter("score_date = '2025-03-31'")
        .drop("score_date"),
        ("At Risk", "At Risk", 4, 1000),
        *(
            (segment, "Upsell Ready", 1, 0)
            for segment in ("At Risk", "Healthy", "Upsell Ready")
        ),
    )


def test_audience_export_deduplicates_emails_and_excludes_role_addresses(spark, book):
    assert_rows(
        health.segment_audience_export(spark, book),
        ("At Risk", "f0@x.example", "f0", "falling"),
        ("At Risk", "f1@x.example", "f1", "falling"),
        ("At Risk", "i@x.example", "i0", "idle"),
        ("Upsell Ready", "r@x.example", "r", "ready"),
    )


def test_health_score_breakdown_reports_inputs_and_components(spark, book):
    assert_rows(
        health.health_score_breakdown(spark, book).filter("account_id = 'falling'"),
        (
            "falling",
            1,
            20.0,
            20,
            1,
            100.0,
            0.0,
            10,
            2,
            2,
            20,
            2,
            10.0,
            10,
            16,
            "At Risk",
        ),
    )


def test_high_scoring_account_without_deal_is_published_with_null_segment(spark, book):
    assert_rows(
        mapped_scores_publish(spark, book).filter("health_score BETWEEN 24 AND 86"),
        ("idle", 24, "At Risk"),
        ("no deal", 80, None),
        ("ready", 86, "Upsell Ready"),
    )
