"""Delivery scoring via the model tables, so that a schema change affects only the mapping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from accountloom.dates import AS_OF
from accountloom.health.score import SCORE_TABLE_COLUMNS, score_accounts
from accountloom.health.segments import segment_members, segment_sizes
from accountloom.health.signals import ACCOUNT_TABLE_MODELS, AccountBook
from accountloom.model.mapping import SourceMapping, read_sources
from accountloom.session import parallel_map
from accountloom.sources.raw import InputSchemaError, RawTables
from accountloom.sources.scratch import materialize
from accountloom.sources.store import Store
from accountloom.sources.tables import Snapshot


def publish_delivery(
    raw: RawTables, store: Store, mappings: Sequence[SourceMapping]
) -> None:
    """Publish the six model tables needed for scoring, then the resulting scores and segments.

    All sources are validated first. If any mapped columns are missing, each one is recorded under
    ``refused_deliveries``, :class:`InputSchemaError` is raised, and no table changes.
    """
    mappings = [
        mapping
        for mapping in mappings
        if mapping.spec.name in ACCOUNT_TABLE_MODELS.values()
    ]
    try:
        sources = read_sources(raw, mappings)
    except InputSchemaError as error:
        entries = (
            {"input": raw.location, "problem": problem} for problem in error.problems
        )
        store.record("refused_deliveries", *entries)
        raise

    def publish_model_table(mapping: SourceMapping) -> None:
        store.publish(
            f"model/{mapping.spec.name}", mapping.apply(sources[mapping.source_object])
        )

    parallel_map(store.spark, publish_model_table, mappings)
    scores_df = materialize(score_accounts(AccountBook.of_model(store)))
    _get_scores_snapshot(store).replace(scores_df.select(*SCORE_TABLE_COLUMNS))
    members_df = store.publish("segment_members", segment_members(scores_df))
    store.report("segment_sizes", segment_sizes(members_df))


def read_published_scores(store: Store) -> DataFrame:
    """Read each account's published ``health_score`` and ``segment`` (null if it has none)."""
    members_df = store.table("segment_members").read().select("account_id", "segment")
    scores_df = _get_scores_snapshot(store).read().select("account_id", "health_score")
    return scores_df.join(members_df, "account_id", "left")


def _get_scores_snapshot(store: Store) -> Snapshot:
    return store.snapshots("health_scores", "score_date").day(AS_OF)
