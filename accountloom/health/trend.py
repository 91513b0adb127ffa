"""Health score history and trends."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountloom.dates import AS_OF, periods_before
from accountloom.health.score import STANDARD_FORMULA, ScoreFormula
from accountloom.health.signals import AccountBook, compute_signals_by_date


def compute_score_history(
    tables: AccountBook,
    score_dates: Sequence[date],
    formula: ScoreFormula = STANDARD_FORMULA,
) -> DataFrame:
    """Score every account on each ``score_date``, with the ``score_change`` from the previous date.

    All dates are computed in one pass over the inputs.
    """
    scores = compute_signals_by_date(tables, score_dates).withColumns(formula.scores())
    return scores.withColumn(
        "score_change", _change_from_previous(F.col("health_score"))
    )


def compute_score_trend(
    tables: AccountBook,
    as_of: date | None = None,
    formula: ScoreFormula = STANDARD_FORMULA,
) -> DataFrame:
    """Score every account as of a date, with the change in its signals over the preceding 30 days.

    Without ``as_of``, all rows are included and the baseline is 30 days before the default date.
    ``adoption_change``, ``web_change`` and ``user_change`` are null if either date has no data,
    so that an account's initial data load does not look like growth.
    """
    adoption = F.when(F.isnotnull("mean_adoption"), F.col("product_adoption"))
    web = F.when(F.col("web_users") > 0, F.col("web_engagement"))
    changes = {
        "adoption_change": _change_from_previous(adoption),
        "web_change": _change_from_previous(web),
        "user_change": _change_from_previous(F.col("reported_users").cast("bigint")),
    }
    baseline_date = periods_before(as_of or AS_OF)
    history = compute_score_history(
        tables, [baseline_date, as_of or date.max], formula
    ).withColumns(changes)
    return history.filter(F.col("score_date") > baseline_date).drop("score_date")


def _change_from_previous(value: Column) -> Column:
    """Return the change in ``value`` since the account's previous score date."""
    return value - F.lag(value).over(
        Window.partitionBy("account_id").orderBy("score_date")
    )
