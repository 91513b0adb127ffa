"""Parquet, CSV and JSON readers and writers that preserve values on a round trip."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from secrets import randbits

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format and its read and write options."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, *paths: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read files or directories. If ``schema`` is omitted, inferring it costs an extra pass."""
        try:
            return spark.read.load(list(paths), self.name, schema, **self.options)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise FileNotFoundError(
                f"Input location is missing: {', '.join(paths)}"
            ) from error

    def read_any(
        self, spark: SparkSession, paths: Sequence[str], schema: StructType
    ) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if ``paths`` is empty."""
        if paths:
            return self.read(spark, *paths, schema=schema)
        null_cols = (
            F.lit(None).cast(column.dataType).alias(column.name) for column in schema
        )
        return spark.range(1).select(*null_cols).limit(0)

    def write(self, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
        """Append ``df`` to a directory as new files, and write a ``_SUCCESS`` marker on commit."""
        # A killed write leaves orphaned task files. With the default attempt id, the next write
        # to the directory would commit them along with its own.
        committer_options = {
            "mapreduce.job.application.attempt.id": str(randbits(30)),
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        writer = df.write.options(**self.options, **committer_options)
        writer.save(path, self.name, "append", list(partition_by) or None)


PARQUET = FileFormat("parquet")

CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "inferSchema": "true",
        "dateFormat": "yyyy-MM-dd",
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)
"""CSV with a header, quotes escaped by doubling, and whitespace and line breaks preserved."""

JSON_LINES = FileFormat("json", {"ignoreNullFields": "false"})
"""One JSON record per line, which can be written and read in parallel."""

JSON_ARRAY = FileFormat("json", {"multiLine": "true", "mode": "FAILFAST"})
"""One JSON array of records per file; for reading only."""
