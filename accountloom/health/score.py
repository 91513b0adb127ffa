"""The health score: four components from 0 to 100 and their weighted sum."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountloom.functions.numbers import null_to_zero, round_half_up
from accountloom.health.signals import (
    AccountBook,
    account_signals,
    build_account_users,
    compute_crm_signals,
    with_activity,
    with_user_signals,
)
from accountloom.identity.parties import (
    CRM,
    PRODUCT_SOURCE,
    WEB_SOURCE,
    build_feed_parties,
    party_id,
)

COMPONENTS = ("product_adoption", "web_engagement", "support_health", "deal_momentum")
SCORES = (*COMPONENTS, "health_score")
SCORE_TABLE_COLUMNS = ("account_id", "account_name", "industry", *SCORES)

_AVERAGED_METRICS = {
    "mean_adoption": "feature_adoption_score",
    "mean_page_views": "page_views_30d",
    "mean_demo_visits": "demo_page_visits",
}


@dataclass(frozen=True)
class ScoreFormula:
    """Weights and thresholds for the health score.

    * Product adoption is the users' mean feature adoption score.
    * Web engagement gives up to 50 points each for mean page views and mean demo visits.
    * Support health is 100 minus a penalty per open case; an escalated case incurs both penalties.
    * Deal momentum is the mean win probability of the open deals.
    """

    adoption_weight: float = 0.4
    web_weight: float = 0.2
    support_weight: float = 0.2
    momentum_weight: float = 0.2
    page_views_for_full_points: int = 500
    demo_visits_for_full_points: int = 3
    open_case_penalty: int = 15
    escalation_penalty: int = 25

    def scores(self, penalty_factor: Column | int = 1) -> dict[str, Column]:
        """Build component and total score columns from signals, rounding only the final values."""

        def web_subscore(mean_column: str, target: int) -> Column:
            return F.least(null_to_zero(mean_column) / target, F.lit(1.0)) * 50

        penalty = (
            F.col("open_cases") * self.open_case_penalty
            + F.col("escalated_cases") * self.escalation_penalty
        )
        adoption = null_to_zero("mean_adoption")
        page_view_points = web_subscore(
            "mean_page_views", self.page_views_for_full_points
        )
        web = page_view_points + web_subscore(
            "mean_demo_visits", self.demo_visits_for_full_points
        )
        support = F.greatest(100.0 - penalty * penalty_factor, F.lit(0.0))
        momentum = null_to_zero("mean_open_probability")
        score = (
            adoption * self.adoption_weight
            + web * self.web_weight
            + support * self.support_weight
            + momentum * self.momentum_weight
        )
        return dict(
            zip(SCORES, map(round_half_up, (adoption, web, support, momentum, score)))
        )


STANDARD_FORMULA = ScoreFormula()


def score_accounts(
    tables: AccountBook, formula: ScoreFormula = STANDARD_FORMULA
) -> DataFrame:
    """Return every account with its signals, score components and ``health_score``."""
    return account_signals(tables).withColumns(formula.scores())


def score_as_flat_join(
    tables: AccountBook, formula: ScoreFormula = STANDARD_FORMULA
) -> DataFrame:
    """Reproduce the scores of a flat six-table join, alongside the ``documented_score``.

    Joining before aggregating is a common first implementation, and it differs from the formula in
    three ways. It averages over contacts, so a shared email counts more than once. Join fan-out
    counts each case once per contact and deal. And since ``LEAST`` skips nulls, an account without
    web rows gets full web points. These effects are reproduced arithmetically, without the join.
    """
    contact_weighted_means = {
        f"{mean_column}_per_contact": f"sum(double({metric}) * contacts)"
        f" / sum(contacts) FILTER (WHERE {metric} IS NOT NULL)"
        for mean_column, metric in _AVERAGED_METRICS.items()
    }
    fanout_factor = F.expr("double(greatest(contacts, 1)) * greatest(deals, 1)")
    users = build_account_users(tables.contacts, tables.web, tables.product)
    return (
        with_user_signals(compute_crm_signals(tables), users, **contact_weighted_means)
        .withColumn("documented_score", formula.scores()["health_score"])
        .withColumns({name: F.col(f"{name}_per_contact") for name in _AVERAGED_METRICS})
        .fillna(formula.page_views_for_full_points, "mean_page_views")
        .fillna(formula.demo_visits_for_full_points, "mean_demo_visits")
        .withColumns(formula.scores(penalty_factor=fanout_factor))
    )


def score_resolved_people(
    tables: AccountBook, links: DataFrame, formula: ScoreFormula = STANDARD_FORMULA
) -> DataFrame:
    """Like :func:`score_accounts`, but match users by resolved identity instead of exact email.

    ``links`` maps each ``party_id`` to its ``unified_id``. Each person's metrics come from the
    latest record in each feed across all their email addresses.
    """
    links = links.select("party_id", "unified_id")
    people = (
        tables.contacts.withColumn("party_id", party_id(CRM, "contact_id"))
        .join(links, "party_id")
        .groupBy("account_id", "unified_id")
        .agg(F.count("*").alias("contacts"))
    )
    web = build_feed_parties(tables.web, WEB_SOURCE).join(links, "party_id")
    product = build_feed_parties(tables.product, PRODUCT_SOURCE).join(links, "party_id")
    users = with_activity(people, web, product, key="unified_id", feed_key="unified_id")
    return with_user_signals(compute_crm_signals(tables), users).withColumns(
        formula.scores()
    )
