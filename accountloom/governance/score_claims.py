"""Validate health scores cited by the assistant against the stored scores as of response time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.functions.times import to_calendar_date, truncate_to_month
from accountloom.operators.joins import skew_join
from accountloom.sources.scratch import materialize
from accountloom.sources.store import Store

CLAIM_COLUMNS = ("response_id", "account_id", "responded_at", "cited_score")


def check_score_claims(claims: DataFrame, history: DataFrame) -> DataFrame:
    """Return each claim with its as-of ``score_date`` and ``actual_score``, and a ``verdict``.

    ``claims`` has the :data:`CLAIM_COLUMNS`; ``history`` has one score per account and date. A claim
    is ``grounded`` if it cites the score in effect on the response date, ``outdated`` if it cites
    an earlier one, and a ``mismatch`` otherwise. If no score existed yet, the verdict is
    ``no_score``. Scores dated after the response are ignored.
    """
    # An account has one score per date, so the array size is bounded by the number of dates.
    sorted_scores = F.sort_array(
        F.collect_list(F.struct("score_date", "health_score")), asc=False
    )
    scores = history.groupBy("account_id").agg(sorted_scores.alias("scores"))
    scores_as_of = F.filter(
        "scores", lambda score: score.score_date <= to_calendar_date("responded_at")
    )
    effective_score = F.get("known", 0)
    verdict = (
        F.when(effective_score.isNull(), "no_score")
        .when(effective_score.health_score == F.col("cited_score"), "grounded")
        .when(F.array_contains("known.health_score", F.col("cited_score")), "outdated")
        .otherwise("mismatch")
    )
    return (
        skew_join(claims.select(*CLAIM_COLUMNS), scores, "account_id", "left")
        .withColumn("known", scores_as_of)
        .select(
            *CLAIM_COLUMNS,
            effective_score.score_date.alias("score_date"),
            effective_score.health_score.alias("actual_score"),
            verdict.alias("verdict"),
        )
    )


def audit_score_claims(store: Store, claims: DataFrame) -> DataFrame:
    """Check claims against the stored score history, and store each response's first verdict."""
    history = store.snapshots("health_score_history", "score_date").read()
    verdicts = materialize(check_score_claims(claims, history))
    audit_table = store.history("score_claim_audit", ["response_id"], "response_month")
    audit_table.append(
        verdicts.withColumn("response_month", truncate_to_month("responded_at"))
    )
    return verdicts
