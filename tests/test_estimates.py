"""Test that approximate results stay within their error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from accountloom.activity import reach
from accountloom.activity.product import QUANTILES, compute_industry_percentiles


def test_stored_monthly_sketches_estimate_multi_month_reach(spark, store):
    events = spark.range(300_000).selectExpr(
        "'a.example' AS company_domain",
        "(id div 3 + id % 3 * 50000) || '@a.example' AS user_email",
        "make_timestamp_ntz(2025, int(id % 3) + 1, 1, 0, 0, 0) AS event_time",
    )
    sketches = store.publish("sketches", reach.build_monthly_sketches(events))
    two_month_reach = (
        reach.estimate_reach(sketches.filter(F.month("month") <= 2))
        .filter("period = 'all'")
        .first()
    )
    assert abs(two_month_reach.people_estimate - 150_000) <= 0.05 * 150_000


def assert_within_rank_error(row, values):
    assert row.value_count == len(values)
    for name, quantile in QUANTILES.items():
        min_rank = bisect_left(values, row[name]) + 1
        max_rank = bisect_right(values, row[name])
        tolerance = 0.005 * len(values) + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def test_large_industry_percentiles_are_within_rank_error(spark):
    users = spark.range(50_000).selectExpr(
        *("'a' AS account_id", "string(id) AS email", "string(id) AS user_email"),
        *(
            "id AS record_id",
            "current_date() AS snapshot_date",
            "id * id AS api_calls_30d",
        ),
        *("NULL AS feature_adoption_score", "double('NaN') AS data_volume_gb"),
    )
    accounts = spark.sql("SELECT 'a' AS account_id, 'Retail' AS industry")
    (row,) = compute_industry_percentiles(accounts, users, users).collect()
    assert_within_rank_error(row, [i * i for i in range(50_000)])
