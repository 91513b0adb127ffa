"""Storage for a job's output tables and run reports."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from time import time_ns
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from accountloom.session import parallel_map
from accountloom.sources import filesystem
from accountloom.sources.files import PARQUET, FileFormat
from accountloom.sources.scratch import cached, scratch_path
from accountloom.sources.tables import (
    Export,
    HistoryTable,
    SnapshotTable,
    Table,
    UpsertTable,
)

log = logging.getLogger(__name__)


class LoadResult(NamedTuple):
    """The accepted and rejected rows of a load, read back from storage."""

    accepted: DataFrame
    rejected: DataFrame


class Store:
    """An output directory containing named tables and run reports.

    The location defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.location = str(location or scratch_path(spark, "output")).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named table or directory."""
        return f"{self.location}/{name}"

    def table(self, name: str, file_format: FileFormat = PARQUET) -> Table:
        """Return a table that is fully replaced on each write."""
        return Table(self.spark, self.path(name), file_format=file_format)

    def export(
        self, name: str, file_format: FileFormat, partition_by: Sequence[str] = ()
    ) -> Export:
        """Return an export that external systems locate through ``exports/<name>/CURRENT``."""
        path = self.path(f"exports/{name}")
        return Export(
            self.spark, path, file_format=file_format, partition_by=partition_by
        )

    def upserts(
        self, name: str, keys: Sequence[str], version_cols: Sequence[str] = ()
    ) -> UpsertTable:
        """Return an upsert table that keeps the latest version of each key."""
        return UpsertTable(self.spark, self.path(name), keys=keys, version=version_cols)

    def snapshots(self, name: str, date_column: str = "snapshot_date") -> SnapshotTable:
        """Return a snapshot table partitioned by date."""
        return SnapshotTable(self.spark, self.path(name), date_column=date_column)

    def history(
        self, name: str, id_cols: Sequence[str], date_column: str
    ) -> HistoryTable:
        """Return an append-only, deduplicated history table."""
        return HistoryTable(self.spark, self.path(name), id_cols, date_column)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the contents of a Parquet table and return the written rows."""
        return self.table(name).replace(df)

    def load(
        self,
        name: str,
        validated_df: DataFrame,
        columns: Sequence[str],
        evidence: Sequence[str],
    ) -> LoadResult:
        """Replace a table with the valid rows and its quarantine table with the rejected rows.

        Valid rows have a null ``reason`` and are written with ``columns``. Rejected rows are
        written with the ``evidence`` columns and ``reason``.
        """
        validated_df = validated_df.select(
            *dict.fromkeys([*columns, *evidence]), "reason"
        )
        writes = [
            (name, validated_df.filter("reason IS NULL").select(*columns)),
            (
                f"quarantine/{name}",
                validated_df.filter("reason IS NOT NULL").select(*evidence, "reason"),
            ),
        ]
        with cached(validated_df):
            return LoadResult(
                *parallel_map(self.spark, lambda write: self.publish(*write), writes)
            )

    def record(self, name: str, *entries: Mapping[str, object]) -> None:
        """Log run report entries and write them as JSON Lines under ``reports/<name>``."""
        text = "".join(json.dumps(entry, default=str) + "\n" for entry in entries)
        log.info("%s:\n%s", name, text.rstrip())
        filesystem.write_text(
            self.spark, self.path(f"reports/{name}/{time_ns()}.json"), text
        )

    def report(self, name: str, summary_df: DataFrame) -> list[dict[str, object]]:
        """Collect a summary to the driver, write it as a run report and return its rows.

        The summary must have a bounded row count, such as one row per source.
        """
        entries = [row.asDict() for row in summary_df.collect()]
        self.record(name, *entries)
        return entries
