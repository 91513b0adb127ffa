"""Jobs that run or validate the end-to-end pipeline."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from accountloom.dates import AS_OF
from accountloom.health.signals import AccountBook
from accountloom.model.mapping import MAPPINGS, SourceMapping
from accountloom.plans.deliveries import publish_delivery, read_published_scores
from accountloom.plans.readiness import readiness
from accountloom.plans.refresh import Refresh
from accountloom.sources.files import JSON_LINES
from accountloom.sources.raw import RawTables
from accountloom.sources.store import Store


def full_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date | None = None,
    mappings: Sequence[SourceMapping] = MAPPINGS,
) -> DataFrame:
    """Run the full pipeline from raw tables to identities, scores, segments and briefings.

    Rerunning with the same locations resumes the run and skips completed work.
    """
    return Refresh(
        RawTables(spark, input_dir), Store(spark, output_dir), as_of, mappings
    ).run()


def mapped_scores_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    mappings: Sequence[SourceMapping] = MAPPINGS,
) -> DataFrame:
    """Publish a delivery's model tables, scores and segments if its schema matches the mapping."""
    store = Store(spark, output_dir)
    publish_delivery(RawTables(spark, input_dir), store, mappings)
    return read_published_scores(store)


def readiness_gate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Check that the tables are populated, scorable and fresh, and save the report as JSON.

    The report row is returned on pass or fail; the CLI exits with 1 unless ``passed`` is true.
    """
    report_df = readiness(AccountBook.read(RawTables(spark, input_dir)), as_of)
    return Store(spark, output_dir).table("readiness", JSON_LINES).replace(report_df)
