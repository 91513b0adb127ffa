"""Table types for the four write modes: replace, upsert, daily snapshot and append.

Plain Parquet has no transactions. To keep an interrupted job from corrupting existing data, each
replace or upsert writes to a new subdirectory, which readers ignore until Spark adds its
``_SUCCESS`` marker. Data is never overwritten or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from accountloom.operators.groups import latest_per_key
from accountloom.sources import filesystem
from accountloom.sources.files import PARQUET, FileFormat
from accountloom.sources.scratch import cached

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Version(NamedTuple):
    """A table version, stored in a directory named ``<number>.<full|changes>.<token>.<label>``."""

    path: str
    number: int
    is_full: bool
    label: str

    @classmethod
    def at(cls, path: str) -> Version:
        """Parse a version from its directory path."""
        number, kind, _, label = path.rsplit("/", 1)[1].split(".", 3)
        return cls(path, int(number), kind == "full", label)


@dataclass
class VersionedFolder:
    """A directory with one versioned subdirectory per write."""

    spark: SparkSession
    path: str
    schema: StructType | str | None = None

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._versions())

    def was_written_by(self, label: str) -> bool:
        """Return whether the latest committed version has the given label."""
        return [version.label for version in self._versions()[-1:]] == [label]

    def _versions(self) -> list[Version]:
        markers = filesystem.glob_paths(self.spark, f"{self.path}/*.*.*.*/_SUCCESS")
        return [Version.at(marker.removesuffix("/_SUCCESS")) for marker in markers]

    def _next_version(self, is_full: bool, label: str | None) -> Version:
        number = max((version.number for version in self._versions()), default=0) + 1
        kind = "full" if is_full else "changes"
        return Version.at(
            f"{self.path}/{number:08d}.{kind}.{uuid4().hex[:8]}.{label or 'write'}"
        )


@dataclass
class Table(VersionedFolder):
    """A table that is fully replaced on each write."""

    file_format: FileFormat = PARQUET
    partition_by: Sequence[str] = ()

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Replace the table contents and return the written rows."""
        self._write(rows, self._next_version(True, label))
        return self.read()

    def read(self) -> DataFrame:
        """Read the current table contents."""
        return self._read(self._current())

    def locations(self) -> list[str]:
        """Return the current data directories, for use by external readers."""
        return [version.path for version in self._current()]

    def superseded(self) -> list[str]:
        """Return directories that new readers no longer use, for retention cleanup."""
        versions = self._versions()
        return [
            version.path for version in versions[: _last_full_version_index(versions)]
        ]

    def _current(self) -> list[Version]:
        versions = self._versions()
        return versions[_last_full_version_index(versions) :]

    def _write(self, rows: DataFrame, version: Version) -> None:
        self.file_format.write(rows, version.path, self.partition_by)
        self.schema = rows.schema

    def _read(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        paths = [version.path for version in versions]
        return self.file_format.read(self.spark, *paths, schema=self.schema)


@dataclass
class Export(Table):
    """A file export for external systems. The ``CURRENT`` file names the latest subdirectory."""

    def _write(self, rows: DataFrame, version: Version) -> None:
        super()._write(rows, version)
        filesystem.write_text_atomic(
            self.spark, f"{self.path}/CURRENT", version.path.rsplit("/", 1)[1]
        )


@dataclass(kw_only=True)
class UpsertTable(Table):
    """A merge-on-read table that keeps the latest row per key.

    Rows are ordered by the ``version`` columns, with ties resolved by the most recent write.
    An upsert writes only the changed rows, so its cost scales with the change set rather than
    the table. Changes are merged at read time and compacted into a new full version once
    ``max_changes`` upserts have accumulated.
    """

    keys: Sequence[str]
    version: Sequence[str] = ()
    max_changes: int = 8

    def upsert(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Upsert the rows and return the written changes, one row per key.

        If the table has no version columns, input keys must be unique. Retrying the last upsert
        with the same label writes nothing, so a stream can safely replay its last micro-batch.
        """
        if not (label and self.was_written_by(label)):
            if len(self._current()) > self.max_changes:
                self.replace(self.read())
            changes_df = (
                latest_per_key(rows, self.keys, self.version) if self.version else rows
            )
            self._write(changes_df, self._next_version(False, label))
        return self._read(self._versions()[-1:]).drop("_write_no")

    def offer(self, extract_df: DataFrame) -> None:
        """Upsert only new keys and newer versions from a full extract with one row per key."""
        if not self.exists():
            self.replace(extract_df)
            return
        version = F.struct(*self.version)
        existing_df = self.read().select(*self.keys, version.alias("_stored"))
        joined_df = extract_df.join(existing_df, list(self.keys), "left")
        is_new_or_updated = F.isnull("_stored") | (version > F.col("_stored"))
        self.upsert(joined_df.filter(is_new_or_updated).drop("_stored"))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        versions, keys = self._current(), list(self.keys)

        def deduplicate(rows: DataFrame) -> DataFrame:
            return latest_per_key(rows, keys, [*self.version, "_write_no"])

        if len(versions) <= 1:
            merged_df = self._read(versions)
        elif not versions[0].is_full:
            merged_df = deduplicate(self._read(versions))
        else:
            # Deduplicate only the changed keys to avoid shuffling unchanged base rows.
            base_df = self._read(versions[:1])
            changes_df = self._read(versions[1:])
            affected_df = base_df.join(changes_df, keys, "left_semi").unionByName(
                changes_df
            )
            merged_df = base_df.join(changes_df, keys, "left_anti").unionByName(
                deduplicate(affected_df)
            )
        return merged_df.drop("_write_no")

    def _write(self, rows: DataFrame, version: Version) -> None:
        keys_first_df = rows.select(*dict.fromkeys([*self.keys, *rows.columns]))
        super()._write(
            keys_first_df.withColumn("_write_no", F.lit(version.number)), version
        )


@dataclass(kw_only=True)
class SnapshotTable(VersionedFolder):
    """A date-partitioned snapshot table whose partitions can be replaced independently."""

    date_column: str

    def replace(
        self, rows: DataFrame, days: Sequence[date], label: str | None = None
    ) -> DataFrame:
        """Replace the snapshots for the given days and return the written rows."""
        version_path = self._next_version(False, label).path
        for day in days:
            # Create the partition even if it is empty, so it supersedes the previous snapshot.
            filesystem.make_folder(self.spark, f"{version_path}/snapshot={day}")
        _write_schema(rows, version_path)
        PARQUET.write(
            rows.withColumn("snapshot", F.col(self.date_column)),
            version_path,
            ["snapshot"],
        )
        return self.read(days)

    def day(self, day: date) -> Snapshot:
        """Return a handle to the snapshot for the given day."""
        return Snapshot(self, day)

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the snapshots for the given days (all days by default)."""
        if not (paths := self.locations(days)):
            raise FileNotFoundError(f"No such snapshot has been written to {self.path}")
        version_path = paths[-1].rsplit("/", 1)[0]
        return PARQUET.read(
            self.spark, *paths, schema=_read_schema(self.spark, version_path)
        )

    def locations(self, days: Sequence[date] | None = None) -> list[str]:
        """Return the latest committed partition path for each given day (all days by default)."""
        committed_paths = {version.path for version in self._versions()}
        latest_path_by_day = {}
        for partition_path in filesystem.glob_paths(
            self.spark, f"{self.path}/*/snapshot=*"
        ):
            version, day = partition_path.rsplit("/snapshot=", 1)
            if version in committed_paths and (
                days is None or date.fromisoformat(day) in days
            ):
                latest_path_by_day[day] = partition_path
        return sorted(latest_path_by_day.values())


@dataclass(frozen=True)
class Snapshot:
    """One partition of a :class:`SnapshotTable`, exposed as a table without the date column."""

    table: SnapshotTable
    day: date

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Replace this snapshot and return the written rows."""
        snapshot_df = rows.withColumn(self.table.date_column, F.lit(self.day))
        return self.table.replace(snapshot_df, [self.day], label).drop(
            self.table.date_column
        )

    def exists(self) -> bool:
        """Return whether a snapshot exists for this day."""
        return bool(self.table.locations([self.day]))

    def read(self) -> DataFrame:
        """Read this snapshot without the date column."""
        return self.table.read([self.day]).drop(self.table.date_column)

    def was_written_by(self, label: str) -> bool:
        """Return whether the parent table's latest committed version has the given label."""
        return self.table.was_written_by(label)


@dataclass
class HistoryTable:
    """An append-only, deduplicated Parquet table partitioned by date.

    Duplicates must share the same ``ids`` and date. They are detected against the IDs stored in
    that date's partition, so records and their duplicates may arrive arbitrarily late.
    """

    spark: SparkSession
    path: str
    ids: Sequence[str]
    date_column: str

    def append(self, rows: DataFrame, load_id: str | None = None) -> DataFrame:
        """Append records not already in the table and return all rows added by this load.

        If an interrupted load is retried with the same ``load_id``, the result includes rows
        written by the earlier attempt, so downstream steps do not miss them.
        """
        id_cols = list(self.ids)
        load_id = load_id or uuid4().hex
        batch_df = rows.dropDuplicates(id_cols).withColumn("load_id", F.lit(load_id))
        _write_schema(batch_df, self.path)
        with cached(batch_df):
            partition = F.coalesce(
                F.col(self.date_column).cast("string"), F.lit(_NULL_PARTITION)
            )
            dates, min_id, max_id = batch_df.agg(
                F.collect_set(partition), F.min(id_cols[0]), F.max(id_cols[0])
            ).first()
            is_in_range = F.col(id_cols[0]).between(F.lit(min_id), F.lit(max_id))
            # Semi-join on the batch IDs first so Spark can scan the history without shuffling it.
            existing_df = (
                self.read(dates)
                .filter(is_in_range)
                .join(batch_df, id_cols, "left_semi")
            )
            new_df = batch_df.join(existing_df, id_cols, "left_anti").select(
                *batch_df.columns
            )
            if dates:
                rebalanced_df = new_df.hint("rebalance", self.date_column)
                PARQUET.write(rebalanced_df, self.path, [self.date_column])
        appended_df = self.read(dates).filter(
            is_in_range & (F.col("load_id") == load_id)
        )
        return appended_df.select(*rows.columns)

    def read(self, dates: Collection[date | str] | None = None) -> DataFrame:
        """Read records for the given dates (all dates by default), including their ``load_id``.

        Other partitions are pruned without listing their files.
        """
        schema = _read_schema(self.spark, self.path)
        if dates is None:
            return PARQUET.read(self.spark, self.path, schema=schema)
        pattern = f"{self.path}/{self.date_column}={filesystem.glob_alternation(dates)}"
        file_format = FileFormat("parquet", {"basePath": self.path})
        return file_format.read_any(
            self.spark, filesystem.glob_paths(self.spark, pattern), schema
        )


def _write_schema(rows: DataFrame, directory: str) -> None:
    """Write a schema sidecar file if missing, so the table is readable without data files."""
    if not filesystem.exists(rows.sparkSession, path := f"{directory}/_schema.json"):
        filesystem.write_text(rows.sparkSession, path, rows.schema.json())


def _read_schema(spark: SparkSession, directory: str) -> StructType | None:
    if not filesystem.exists(spark, path := f"{directory}/_schema.json"):
        return None
    return StructType.fromJson(json.loads(filesystem.read_text(spark, path)))


def _last_full_version_index(versions: Sequence[Version]) -> int:
    """Return the index of the latest full version, or 0 if there is none."""
    return max(
        (index for index, version in enumerate(versions) if version.is_full), default=0
    )
