"""Approximate distinct counts of active users per company, using HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.functions.text import fold, is_filled
from accountloom.functions.times import to_calendar_date, truncate_to_month

SKETCH_BITS = 14
"""HyperLogLog sketches use 2^14 buckets: at most 16 KB per sketch, with standard error below 1%."""

ALL_MONTHS = "all"


def build_monthly_sketches(events: DataFrame) -> DataFrame:
    """Return a sketch of distinct users and the last event date for each domain and month."""
    return (
        events.filter(is_filled("user_email") & is_filled("company_domain"))
        .groupBy(
            fold("company_domain").alias("domain"),
            truncate_to_month("event_time").alias("month"),
        )
        .agg(
            F.hll_sketch_agg(fold("user_email"), SKETCH_BITS).alias("people"),
            F.max(to_calendar_date("event_time")).alias("last_event_date"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per domain, for each month and across all months in ``sketches``.

    Filter the sketches by ``month`` first to estimate a quarter or year without rescanning events.
    """
    monthly = sketches.withColumn("period", F.date_format("month", "yyyy-MM")).drop(
        "month"
    )
    overall = sketches.groupBy("domain").agg(
        F.lit(ALL_MONTHS).alias("period"),
        F.hll_union_agg("people").alias("people"),
        F.max("last_event_date").alias("last_event_date"),
    )
    return monthly.unionByName(overall).selectExpr(
        "domain",
        "period",
        "hll_sketch_estimate(people) AS people_estimate",
        "last_event_date",
    )
