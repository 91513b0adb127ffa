"""Test access grants and audits of the assistant's claims against hand-computed results."""

from datetime import date, datetime

from accountloom.governance import jobs
from accountloom.governance.score_claims import audit_score_claims
from tests.rows import account, case, deal
from tests.support import assert_rows


def test_grants_are_unioned_per_reader_and_account(job_on):
    grants = [
        (1, "a", ["industry"]),
        (1, "a", ["open_deal_amount", None, "Phone"]),
        (1, "b", None),
        (2, "a", []),
        (2, "b", ["open_deal_amount", "phone", "annual_revenue"]),
        (2, "unknown", ["phone"]),
    ]
    attributes = {"industry": "Retail", "annual_revenue": 9, "phone": "555-0100"}
    visible_accounts = job_on(
        jobs.reader_access_filter,
        crm_accounts=[account("a", "A", **attributes), account("b", "B", **attributes)],
        crm_opportunities=[
            deal("a", stage, amount=5) for stage in ("New", "Closed Won", None)
        ],
        account_grants=[
            {
                "reader_id": reader_id,
                "account_id": account_id,
                "readable_fields": fields,
            }
            for reader_id, account_id, fields in grants
        ],
    )
    assert_rows(
        visible_accounts,
        (1, "a", "A", "Retail", None, None, 5),
        (1, "b", "B", None, None, None, None),
        (2, "a", "A", None, None, None, None),
        (2, "b", "B", None, 9, "555-0100", 0),
    )


def test_grounding_check_assigns_expected_citation_verdicts(job_on):
    expected_by_citation = {
        ("a", "annual_revenue", "1200"): ("grounded", "1200"),
        ("a", "annual_revenue", "1,200"): ("mismatch", "1200"),
        ("a", "industry", None): ("grounded", None),
        ("c", "status", "escalated"): ("mismatch", "Escalated"),
        ("a", "status", "Escalated"): ("unknown_record", None),
        ("nowhere", "website", "x"): ("unknown_field", None),
        None: ("unknown_field", None),
    }
    verdicts = job_on(
        jobs.agent_grounding_check,
        crm_accounts=[account("a", annual_revenue=1200)],
        crm_cases=[case("a", case_id="c")],
        agent_responses=[
            {"citations": list(expected_by_citation)},
            {"citations": []},
            {},
        ],
    )
    assert_rows(
        verdicts,
        *(
            (0, position, *expected)
            for position, expected in enumerate(expected_by_citation.values(), start=1)
        ),
        *((response_id, 0, "uncited", None) for response_id in (1, 2)),
    )


def test_claim_audit_uses_scores_as_of_response_time(spark, store):
    score_dates = jan_1, feb_1, _ = [date(2025, month, 1) for month in (1, 2, 3)]
    history = spark.createDataFrame(
        zip("aaa", score_dates, (30, 40, 50)),
        "account_id string, score_date date, health_score int",
    )
    store.snapshots("health_score_history", "score_date").replace(history, score_dates)
    expected_by_claim = {
        ("a", datetime(2025, 2, 1), 40): (feb_1, 40, "grounded"),
        ("a", datetime(2025, 2, 1), 30): (feb_1, 40, "outdated"),
        ("a", datetime(2025, 1, 31, 23, 59), 40): (jan_1, 30, "mismatch"),
        ("a", datetime(2025, 1, 1), None): (jan_1, 30, "mismatch"),
        ("a", datetime(2024, 12, 31), 30): (None, None, "no_score"),
        ("A", datetime(2025, 2, 1), 40): (None, None, "no_score"),
    }
    claims = spark.createDataFrame(
        [(response_id, *claim) for response_id, claim in enumerate(expected_by_claim)],
        "response_id long, account_id string, responded_at timestamp_ntz, cited_score int",
    )
    audit_score_claims(store, claims.limit(2))
    assert_rows(
        audit_score_claims(store, claims),
        *(
            (response_id, *claim, *expected_by_claim[claim])
            for response_id, claim in enumerate(expected_by_claim)
        ),
    )
    assert spark.read.parquet(store.path("score_claim_audit")).count() == len(
        expected_by_claim
    )
