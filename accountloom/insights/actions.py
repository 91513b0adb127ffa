"""Upsell ranking and next-best-action recommendations for accounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountloom.functions.lookups import literal_array, matching_condition_names
from accountloom.functions.numbers import count_true, null_to_false
from accountloom.health.segments import is_upsell_ready
from accountloom.operators.numbering import number_rows

HIGH_ADOPTION_THRESHOLD = 75
HIGH_WEB_ENGAGEMENT_THRESHOLD = 60
ESCALATION_THRESHOLD = 2


def rank_for_upsell(trend: DataFrame) -> DataFrame:
    """Rank Upsell Ready accounts by readiness signal count, then health score, highest first."""
    candidates = trend.filter(is_upsell_ready()).select(
        "account_id",
        "health_score",
        "demo_visits",
        (F.col("product_adoption") >= HIGH_ADOPTION_THRESHOLD).alias("high_adoption"),
        (F.col("late_stage_deals") > 0).alias("late_stage"),
        null_to_false(F.col("user_change") > 0).alias("users_growing"),
    )
    signal_count = count_true("high_adoption", "late_stage", "users_growing")
    sort_order = [signal_count.desc(), F.desc("health_score"), "account_id"]
    ranked = number_rows(candidates, sort_order, "upsell_rank")
    return ranked.select("account_id", "upsell_rank", *candidates.columns[1:])


def action_rules() -> dict[str, Column]:
    """Map each action to its trigger condition on an account's trend row, in priority order."""
    return {
        "escalate": F.col("escalated_cases") >= ESCALATION_THRESHOLD,
        "business_review": F.col("score_change") < 0,
        "propose_expansion": is_upsell_ready(),
        "send_case_study": F.expr(
            f"web_engagement >= {HIGH_WEB_ENGAGEMENT_THRESHOLD} AND open_deals = 0"
        ),
    }


def recommend_actions(trend: DataFrame) -> DataFrame:
    """Return one row per account and applicable action; priority 1 is the most urgent."""
    rules = action_rules()
    actions = trend.withColumn(
        "action_name", F.explode(matching_condition_names(rules))
    )
    priority = F.array_position(literal_array(rules), F.col("action_name")).cast("int")
    return actions.select(
        "account_id", "action_name", priority.alias("priority"), "health_score"
    )
