"""Identity resolution over a table of contact points, with configurable match rules.

A party may have any number of emails and phones here, including historical values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountloom.functions.people import email_key, phone_key
from accountloom.functions.text import fold, is_filled
from accountloom.identity.resolution import MAX_KEY_HOLDERS, with_party_count
from accountloom.operators.components import connected_components
from accountloom.operators.groups import with_group_totals
from accountloom.sources.scratch import materialize

KINDS = ("email", "phone")

# Functions that normalize a contact point's value into a match key. Null keys never match.
NORMAL_FORMS = {
    "exact": F.col,
    "folded": fold,
    "personal_email": email_key,
    "digits": phone_key,
}


@dataclass(frozen=True)
class MatchRule:
    """Matches contact points of one ``kind`` whose values are equal once normalized by ``form``.

    Keys shared by more than ``max_holders`` parties are ignored.
    """

    kind: str
    form: str = "exact"
    max_holders: int | None = None

    def __post_init__(self) -> None:
        if self.form not in NORMAL_FORMS:
            raise ValueError(f"form must be one of {', '.join(NORMAL_FORMS)}")

    def key(self) -> Column:
        """Return the contact point's match key, or null if the rule does not apply to it."""
        return F.when(F.col("kind") == self.kind, NORMAL_FORMS[self.form]("value"))


@dataclass(frozen=True)
class Ruleset:
    """A named set of rules. Parties linked by any rule, even transitively, share an identity."""

    name: str
    rules: Sequence[MatchRule]

    def __post_init__(self) -> None:
        if not (self.name.isidentifier() and self.rules):
            raise ValueError("A ruleset needs a rule, and a name that is one word")


RULESETS = (
    Ruleset("exact_email", [MatchRule("email")]),
    Ruleset(
        "email_phone",
        [
            MatchRule("email", "personal_email", MAX_KEY_HOLDERS),
            MatchRule("phone", "digits", MAX_KEY_HOLDERS),
        ],
    ),
)


def build_contact_points(parties: DataFrame) -> DataFrame:
    """Unpivot each party's distinct, non-blank emails and phones into rows with a surrogate key."""
    stack_args = ", ".join(f"'{kind}', {kind}" for kind in KINDS)
    points = parties.selectExpr(
        "party_id", f"stack({len(KINDS)}, {stack_args}) AS (kind, value)"
    )
    point_id = F.sha2(F.to_json(F.struct(*points.columns)), 256).alias(
        "contact_point_id"
    )
    return points.filter(is_filled("value")).distinct().select(point_id, "*")


def resolve_contact_points(
    parties: DataFrame, points: DataFrame, ruleset: Ruleset
) -> DataFrame:
    """Return each party's ``point_count`` and its identity's ``unified_id`` and ``party_count``.

    Parties that share a key are linked only to the smallest party ID among them, so the edge count
    stays linear in the number of parties even for heavily skewed keys.
    """
    key_structs = (
        F.struct(
            rule.key().alias("key"), F.lit(rule.max_holders).cast("long").alias("most")
        )
        for rule in ruleset.rules
    )
    party_keys = (
        points.select(
            "party_id", F.posexplode(F.array(*key_structs)).alias("rule_no", "held")
        )
        .select("party_id", "rule_no", "held.*")
        .filter("key IS NOT NULL")
        .distinct()
    )
    aggregations = F.min("party_id").alias("first_holder"), F.count("*").alias(
        "holders"
    )
    keys_with_counts = with_group_totals(party_keys, ["rule_no", "key"], *aggregations)
    eligible_keys = keys_with_counts.filter("most IS NULL OR holders <= most")
    components = connected_components(
        eligible_keys.selectExpr("party_id AS a", "first_holder AS b")
    )
    links = (
        parties.select("party_id", "source_name")
        .dropDuplicates(["party_id"])
        .join(components.toDF("party_id", "person"), "party_id", "left")
        .join(points.groupBy("party_id").count(), "party_id", "left")
        .selectExpr(
            "party_id",
            "source_name",
            "coalesce(person, party_id) AS unified_id",
            "coalesce(count, 0) AS point_count",
        )
    )
    return with_party_count(materialize(links))
