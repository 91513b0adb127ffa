"""30-day product usage metrics from raw events, and usage benchmarks per industry."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.dates import window_start_date
from accountloom.functions.crm import industry_label
from accountloom.functions.events import api_call_count, is_login
from accountloom.functions.numbers import total
from accountloom.functions.text import fold, is_filled
from accountloom.functions.times import to_calendar_date
from accountloom.operators.groups import (
    first_per_key,
    get_latest_records,
    with_group_totals,
)
from accountloom.operators.joins import skew_join
from accountloom.sources.scratch import materialize

BENCHMARK_METRICS = ("feature_adoption_score", "api_calls_30d", "data_volume_gb")
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

QUANTILE_ACCURACY = 2_000
"""Accuracy for ``percentile_approx``. The rank error is at most the value count divided by this."""


def build_product_usage(events: DataFrame, as_of: date) -> DataFrame:
    """Compute usage metrics for every user with product activity on or before ``as_of``.

    ``active_users`` is the number of users at the user's latest domain who logged in during the
    last 30 days.
    """
    event_date = to_calendar_date("event_time")
    is_recent = event_date >= window_start_date(as_of)
    product_events = events.filter(
        (F.col("channel") == "product")
        & is_filled("user_email")
        & (event_date <= as_of)
    )

    latest_first = [F.isnull("domain"), F.desc("event_time"), F.desc("event_id")]
    with_domain = product_events.withColumn("domain", fold("company_domain"))
    users = first_per_key(with_domain, "user_email", latest_first).select(
        "user_email", "domain"
    )

    deduplicated_events = (
        product_events.filter(is_recent | is_login())
        .select(
            "event_id",
            "user_email",
            F.when(is_login(), event_date).alias("login_date"),
            api_call_count().alias("api_calls"),
            F.when(is_recent, F.col("feature")).alias("feature"),
        )
        .distinct()
    )
    user_metrics = deduplicated_events.groupBy("user_email").agg(
        F.max("login_date").alias("last_login_date"),
        F.count_if(F.col("login_date") >= window_start_date(as_of)).alias("logins_30d"),
        total("api_calls").alias("api_calls_30d"),
        F.count_distinct("feature").alias("features_used_30d"),
    )
    usage = materialize(users.join(user_metrics, "user_email", "left").fillna(0))
    return with_group_totals(
        usage, "domain", F.expr("count_if(logins_30d > 0) AS active_users")
    )


def compute_industry_percentiles(
    accounts: DataFrame, contacts: DataFrame, product_usage: DataFrame
) -> DataFrame:
    """Compute approximate percentiles per industry and metric from each user's latest usage."""
    industries = accounts.select("account_id", industry_label().alias("industry"))
    latest_usage = get_latest_records(product_usage).selectExpr(
        "user_email AS email",
        *(f"double({metric}) AS {metric}" for metric in BENCHMARK_METRICS),
    )
    users = skew_join(
        contacts.select("account_id", "email").distinct(), latest_usage, "email"
    )
    percentiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        skew_join(users, industries, "account_id")
        .unpivot("industry", list(BENCHMARK_METRICS), "metric", "value")
        .dropna(subset="value")
        .groupBy("industry", "metric")
        .agg(F.count("*").alias("value_count"), percentiles.alias("estimates"))
        .withColumns(
            {name: F.get("estimates", index) for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )
