"""Incremental identity resolution that recomputes only the identities affected by a change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.identity.resolution import MATCH_KEYS, MAX_KEY_HOLDERS, match_keys
from accountloom.operators.components import connected_components
from accountloom.operators.joins import skew_join, stack
from accountloom.sources.scratch import materialize


def relink(
    links: DataFrame, parties: DataFrame, max_parties_per_key: int = MAX_KEY_HOLDERS
) -> DataFrame:
    """Return the links that change when ``parties`` are upserted into the stored ``links``.

    Each row is an updated link with its ``old_unified_id``, which is null for a new party.
    Upserting these rows gives the same links as a full recompute.

    An identity can change only if one of its parties changed, or if it has a match key that a
    changed party gained or lost. The latter also covers keys that cross ``max_parties_per_key``.
    All other identities keep the same keys, shared by the same parties, and are not recomputed.
    """
    stored_links = links.withColumnRenamed("unified_id", "old_unified_id")
    changed = materialize(_find_changed_parties(stored_links, match_keys(parties)))
    unchanged = stored_links.join(changed, "party_id", "left_anti")

    affected_keys = _explode_match_keys(
        changed, *MATCH_KEYS, *(f"old_{key}" for key in MATCH_KEYS)
    )
    neighbors = _find_parties_by_key(unchanged, affected_keys, max_parties_per_key)
    affected_ids = stack(
        df.select("old_unified_id") for df in (changed, neighbors)
    ).distinct()
    indirectly_affected = skew_join(
        unchanged, affected_ids, "old_unified_id", "left_semi"
    )
    affected = materialize(stack([changed, indirectly_affected]))

    # Count key frequency over all parties: those sharing an ignored key are outside the affected set.
    party_keys = _find_parties_by_key(
        stack([changed, unchanged]),
        _explode_match_keys(affected, *MATCH_KEYS),
        max_parties_per_key,
    )
    components = connected_components(
        party_keys.selectExpr("party_id AS a", "first_holder AS b")
    )
    return (
        affected.join(components.toDF("party_id", "component"), "party_id", "left")
        .withColumn("unified_id", F.coalesce("component", "party_id"))
        .filter("has_changed OR unified_id <> old_unified_id")
        .select(*links.columns, "old_unified_id")
    )


def get_id_changes(updated_links: DataFrame) -> DataFrame:
    """Return the parties in the :func:`relink` output that are new or changed ``unified_id``."""
    id_changes = updated_links.filter("unified_id IS DISTINCT FROM old_unified_id")
    return id_changes.selectExpr(
        "party_id", "old_unified_id", "unified_id AS new_unified_id"
    )


def _find_changed_parties(
    stored_links: DataFrame, keyed_parties: DataFrame
) -> DataFrame:
    """Return new parties and those with changed match keys, with their old keys and unified ID."""
    old_links = stored_links.withColumnsRenamed(
        {key: f"old_{key}" for key in MATCH_KEYS}
    )
    change_conditions = [f"{key} IS DISTINCT FROM old_{key}" for key in MATCH_KEYS]
    return (
        keyed_parties.join(old_links, "party_id", "left")
        .filter(" OR ".join(["old_unified_id IS NULL", *change_conditions]))
        .withColumn("has_changed", F.lit(True))
    )


def _explode_match_keys(parties: DataFrame, *columns: str) -> DataFrame:
    """Return one row per party and key. Only emails contain ``@``, so key types cannot collide."""
    keys = F.explode(F.array(*columns)).alias("key")
    return parties.select("party_id", "old_unified_id", keys).filter("key IS NOT NULL")


def _find_parties_by_key(
    parties: DataFrame, keys: DataFrame, max_parties_per_key: int
) -> DataFrame:
    """Return the parties for each key, skipping keys that exceed ``max_parties_per_key``."""
    distinct_keys = keys.select("key").distinct()
    party_keys = skew_join(
        _explode_match_keys(parties, *MATCH_KEYS), distinct_keys, "key"
    )
    eligible_keys = (
        party_keys.groupBy("key")
        .agg(F.min("party_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders") <= max_parties_per_key)
    )
    return skew_join(party_keys, eligible_keys, "key")
