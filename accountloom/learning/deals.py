"""Training examples for predicting which deals will be won."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.functions.crm import CLOSED_STAGES, INDUSTRIES, WON_STAGE
from accountloom.functions.numbers import null_to_false
from accountloom.learning.usage import aggregate_usage_by_snapshot
from accountloom.operators.joins import skew_join

_INDUSTRY_FLAGS = {f"in_{name.lower().replace(' ', '_')}": name for name in INDUSTRIES}

FEATURES = ("adoption", "log_amount", *_INDUSTRY_FLAGS)


def build_deal_examples(
    opportunities: DataFrame,
    accounts: DataFrame,
    contacts: DataFrame,
    product: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Return every deal with its features, ``won`` label and ``is_history`` flag.

    ``is_history`` marks deals closed before ``cutoff``. To avoid target leakage, the features
    exclude the stage, probability, close date and all product snapshots on or after the cutoff.
    """
    adoption = (
        aggregate_usage_by_snapshot(
            contacts, product.filter(F.col("snapshot_date") < cutoff)
        )
        .groupBy("account_id")
        .agg(F.avg("adoption").alias("adoption"))
    )
    account_features = accounts.select("account_id", "industry").join(
        adoption, "account_id", "left"
    )
    stage = F.col("stage_name")
    industry = F.col("industry")
    is_closed = stage.isin(*CLOSED_STAGES)
    return skew_join(opportunities, account_features, "account_id", "left").select(
        "opportunity_id",
        "adoption",
        F.ln("amount").alias("log_amount"),
        *((industry == name).alias(flag) for flag, name in _INDUSTRY_FLAGS.items()),
        F.when(is_closed, stage == WON_STAGE).alias("won"),
        null_to_false(is_closed & (F.col("close_date") < cutoff)).alias("is_history"),
    )
