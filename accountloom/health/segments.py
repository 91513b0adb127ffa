"""Score bands and segments.

Bands depend only on the score, so every account has one. A published segment may have additional
criteria: Upsell Ready also requires a demo visit and an open deal.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountloom.functions.lookups import matching_condition_names
from accountloom.functions.numbers import total
from accountloom.functions.people import email_key, is_personal_email
from accountloom.functions.text import ColumnOrName, as_column
from accountloom.operators.groups import count_where, first_per_key
from accountloom.operators.joins import skew_join

AT_RISK, HEALTHY, UPSELL_READY = SEGMENTS = ("At Risk", "Healthy", "Upsell Ready")

# Inclusive lower bounds of the two upper bands.
HEALTHY_MIN_SCORE = 40
UPSELL_READY_MIN_SCORE = 75


def score_band(score: ColumnOrName = "health_score") -> Column:
    """Map a rounded score to its band."""
    score = as_column(score)
    return (
        F.when(score < HEALTHY_MIN_SCORE, AT_RISK)
        .when(score < UPSELL_READY_MIN_SCORE, HEALTHY)
        .when(score >= UPSELL_READY_MIN_SCORE, UPSELL_READY)
    )


def is_at_risk() -> Column:
    """Return whether a scored account is in the At Risk segment."""
    return F.col("health_score") < HEALTHY_MIN_SCORE


def is_upsell_ready() -> Column:
    """Return whether a scored account is in the Upsell Ready segment."""
    return F.expr(
        f"health_score >= {UPSELL_READY_MIN_SCORE} AND demo_visitors > 0 AND open_deals > 0"
    )


def segment_members(
    scores: DataFrame, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row per scored account and matching segment.

    ``rules`` overrides the standard segments with named conditions on the scores and signals.
    """
    rules = rules or {
        AT_RISK: is_at_risk(),
        HEALTHY: score_band() == HEALTHY,
        UPSELL_READY: is_upsell_ready(),
    }
    segment = F.explode(matching_condition_names(rules)).alias("segment")
    return scores.select("account_id", segment, "health_score")


def segment_sizes(members: DataFrame) -> DataFrame:
    """Count the ``accounts`` in each standard ``segment``, including empty segments."""
    segment = F.col("segment")
    return count_where(
        members, {name: segment == name for name in SEGMENTS}, "segment", "accounts"
    )


def compute_band_transitions(history: DataFrame) -> DataFrame:
    """Count accounts and sum revenue by score date, previous band and current band."""
    previous_score = F.col("health_score") - F.col("score_change")
    return (
        history.filter("score_change IS NOT NULL")
        .groupBy(
            "score_date",
            score_band(previous_score).alias("from_segment"),
            score_band().alias("to_segment"),
        )
        .agg(
            F.count("*").alias("accounts"),
            total("annual_revenue").alias("annual_revenue"),
        )
    )


def build_segment_audiences(members: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return deduplicated personal emails per segment, keeping the lowest ``contact_id`` of each."""
    recipients = contacts.filter(is_personal_email("email")).withColumn(
        "email", email_key("email")
    )
    segment_recipients = skew_join(recipients, members, "account_id")
    deduplicated = first_per_key(
        segment_recipients, ["email", "segment"], ["contact_id"]
    )
    return deduplicated.select("segment", "email", "contact_id", "account_id")
