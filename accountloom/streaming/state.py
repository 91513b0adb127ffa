"""Streaming state tables, partitioned so that a micro-batch reads only the partitions it needs."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from accountloom.operators.groups import latest_per_key
from accountloom.operators.joins import skew_join
from accountloom.sources import filesystem
from accountloom.sources.files import PARQUET
from accountloom.sources.store import Store
from accountloom.sources.tables import VersionedFolder

BUCKETS_SETTING = "spark.accountloom.stateBuckets"
"""Config key for the bucket count, which is fixed at table creation. Defaults to one per core."""

MAX_WRITES = 8


class StateTable(VersionedFolder):
    """A table with one row per key, partitioned by ``part`` or by hash bucket of the first key.

    The row with the highest ``version`` is kept, with ties broken by the latest write. An upsert
    writes only its own rows, as a delta. A partition that accumulates :data:`MAX_WRITES` writes is
    compacted into one new directory, without reading or rewriting other partitions.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        keys: Sequence[str],
        version: Sequence[str] = (),
        part: Column | None = None,
    ) -> None:
        super().__init__(store.spark, store.path(name))
        self.keys = list(keys)
        self.version = list(version)
        self._layout_path = f"{self.path}/_layout.json"
        if filesystem.exists(self.spark, self._layout_path):
            layout = json.loads(filesystem.read_text(self.spark, self._layout_path))
            self.buckets = layout["buckets"]
            self.schema = StructType.fromJson(layout["schema"])
        else:
            num_cores = self.spark.sparkContext.defaultParallelism
            self.buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(num_cores)))
        self.part = (
            F.pmod(F.xxhash64(keys[0]), F.lit(self.buckets)) if part is None else part
        )

    def upsert(self, rows: DataFrame, label: str) -> DataFrame:
        """Upsert the rows and return them as stored, one per key.

        If the table has no version columns, the rows must have unique keys. Repeating the last
        upsert with the same label writes nothing, so a stream can safely replay its last batch.
        """
        if not self.was_written_by(label):
            partitions_to_compact = [
                paths for paths in self._parts() if len(paths) >= MAX_WRITES
            ]
            if partitions_to_compact:
                self._write(self._winners(partitions_to_compact), is_full=True)
            changes = (
                latest_per_key(rows, self.keys, self.version) if self.version else rows
            )
            self._write(changes, is_full=False, label=label)
        written_paths = filesystem.glob_paths(
            self.spark, f"{self._versions()[-1].path}/part=*"
        )
        return self._winners([[path] for path in written_paths])

    def read(self) -> DataFrame:
        """Return the current row for every key."""
        return self._winners(self._parts())

    def look_up(
        self,
        keys: DataFrame,
        partitions: Collection[object] | None = None,
        before: str | None = None,
    ) -> DataFrame:
        """Return the rows matching ``keys``, which may contain a subset of the key columns.

        Only ``partitions`` are read, by default those containing the keys. If ``before`` is the
        label of the last upsert, rows are returned as they were before that upsert.
        """
        if partitions is None:
            partitions = keys.agg(F.collect_set(self.part)).first()[0]
        return self._winners(
            self._parts(filesystem.glob_alternation(partitions), before), keys
        )

    def superseded(self) -> list[str]:
        """List the directories that new readers no longer use, for a retention job to delete."""
        active_paths = {
            path.rsplit("/", 1)[0] for partition in self._parts() for path in partition
        }
        return [
            version.path
            for version in self._versions()[:-1]
            if version.path not in active_paths
        ]

    def _parts(self, pattern: str = "*", before: str | None = None) -> list[list[str]]:
        """List each partition's directories, starting from its latest full snapshot."""
        versions = {version.path: version for version in self._versions()}
        partitions = defaultdict(list)
        for path in filesystem.glob_paths(self.spark, f"{self.path}/*/part={pattern}"):
            version_dir, partition = path.rsplit("/", 1)
            if version_dir in versions and versions[version_dir].label != before:
                partitions[partition] = (
                    [path]
                    if versions[version_dir].is_full
                    else [*partitions[partition], path]
                )
        return list(partitions.values())

    def _winners(
        self, partitions: Sequence[Sequence[str]], keys: DataFrame | None = None
    ) -> DataFrame:
        paths = [path for partition in partitions for path in partition]
        df = PARQUET.read_any(self.spark, paths, self.schema)
        if keys is not None:
            df = skew_join(df, keys, keys.columns, "left_semi")
        if len(paths) > len(partitions):
            df = latest_per_key(df, self.keys, [*self.version, "_write_no"])
        return df.drop("_write_no")

    def _write(self, rows: DataFrame, is_full: bool, label: str | None = None) -> None:
        version = self._next_version(is_full, label)
        rows = rows.select(*dict.fromkeys([*self.keys, *rows.columns]))
        rows = rows.withColumn("_write_no", F.lit(version.number))
        if self.schema is None:
            self.schema = rows.schema
            layout = {"buckets": self.buckets, "schema": self.schema.jsonValue()}
            filesystem.write_text(self.spark, self._layout_path, json.dumps(layout))
        partitioned_df = rows.withColumn("part", self.part).hint("rebalance", "part")
        PARQUET.write(partitioned_df, version.path, ["part"])
