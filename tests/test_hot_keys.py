"""Test that many-to-many joins spread a hot key across partitions, even with AQE coalescing."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from accountloom.companies.jobs import company_name_match
from accountloom.insights.jobs import account_activity_drilldown
from accountloom.sources.scratch import materialize
from accountloom.streaming.alerts import build_alert_pairs
from tests.rows import account, case, deal, vendor
from tests.support import settings


@pytest.fixture(autouse=True)
def without_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def assert_no_partition_skew(df, expected_count):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == expected_count
        and max(partition_sizes) <= expected_count / 4
    )


def test_name_match_avoids_skew_for_duplicate_names(job_on):
    matches = job_on(
        company_name_match,
        crm_accounts=[account(str(i), "Acme") for i in range(1500)],
        firmographic_enrichment=[
            vendor(f"{i}.example", "Acme LLC") for i in range(1500)
        ],
    )
    assert_no_partition_skew(matches, 1500**2)


def test_drilldown_avoids_skew_for_single_account(job_on):
    drilldown = job_on(
        account_activity_drilldown,
        crm_accounts=[account("a")],
        crm_contacts=[{"account_id": "a"}] * 250,
        crm_cases=[case("a")] * 250,
        crm_opportunities=[deal("a")] * 250,
    )
    assert_no_partition_skew(drilldown, 250**3)


def test_alert_pairs_avoid_skew_for_single_company_and_week(spark):
    join_keys = {"host": F.lit("a.example"), "week": F.lit(date(2025, 3, 3))}
    ts_literal = f"TIMESTAMP_NTZ '{datetime(2025, 3, 4)}'"
    cases = spark.range(1000).selectExpr(
        "id AS case_id", "'a' AS account_id", f"{ts_literal} created_at"
    )
    views = spark.range(2000).selectExpr(
        "id AS event_id", "'' AS user_email", f"{ts_literal} event_time"
    )
    materialized_dfs = (materialize(df.withColumns(join_keys)) for df in (cases, views))
    assert_no_partition_skew(build_alert_pairs(*materialized_dfs), 2_000_000)
