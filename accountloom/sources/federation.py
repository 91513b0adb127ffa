"""Federated queries on tables owned by other systems, in place or through a cache."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from accountloom.sources.files import PARQUET, FileFormat
from accountloom.sources.tables import Table


@dataclass(frozen=True)
class FederatedTable:
    """A read-only table in an external system.

    ``live`` reads the current source data. It can use any Spark reader, such as ``spark.table`` or
    a partitioned ``spark.read.jdbc``; filters and projections are pushed down to it.

    The cache is a copy written to storage. ``persist`` is not sufficient: Spark recomputes lost
    blocks from the source, which would expose source changes without a refresh.
    """

    live: Callable[[], DataFrame]
    cache: Table

    @classmethod
    def at(
        cls,
        location: str,
        cache: Table,
        schema: str | None = None,
        file_format: FileFormat = PARQUET,
    ) -> FederatedTable:
        """Create a federated table backed by the files at ``location``."""
        return cls(
            lambda: file_format.read(cache.spark, location, schema=schema), cache
        )

    def cached(self) -> DataFrame:
        """Return the table as of the last refresh, populating the cache on first use."""
        return self.cache.read() if self.cache.exists() else self.refresh()

    def refresh(self) -> DataFrame:
        """Refresh the cache and return it. Running queries keep reading their existing copy."""
        return self.cache.replace(self.live())
