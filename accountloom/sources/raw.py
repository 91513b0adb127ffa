"""Readers and schema validation for the raw input tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from accountloom.session import parallel_map
from accountloom.sources.files import PARQUET, FileFormat
from accountloom.sources.filesystem import is_folder
from accountloom.sources.schemas import RAW_TABLES

# Maps a declared type to a narrower type that can be safely upcast to it.
_NARROWER_TYPES = {"bigint": "int", "double": "float"}

_RECURSIVE_BINARY_FORMAT = FileFormat("binaryFile", {"recursiveFileLookup": "true"})


class InputSchemaError(ValueError):
    """Raised when a required input column is missing or has an incompatible type."""

    def __init__(self, problems: Sequence[str]) -> None:
        super().__init__("; ".join(problems))
        self.problems = list(problems)


@dataclass(frozen=True)
class RawTables:
    """An input directory with one Parquet file or directory per table: ``<table>.parquet``."""

    spark: SparkSession
    location: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{str(self.location).rstrip('/')}/{name}.parquet"

    def stored(self, name: str) -> DataFrame:
        """Read a table with its source schema, without validation or casting.

        For a directory, keep only columns present in both the oldest and newest files. A column
        renamed or dropped upstream is then treated as missing rather than partially null.
        """
        path = self.path(name)
        df = PARQUET.read(self.spark, path)
        if is_folder(self.spark, path):
            for file in _find_oldest_and_newest_files(self.spark, path):
                file_df = FileFormat("parquet", {"basePath": path}).read(
                    self.spark, file
                )
                file_cols = {column.lower() for column in file_df.columns}
                df = df.drop(
                    *(
                        column
                        for column in df.columns
                        if column.lower() not in file_cols
                    )
                )
        return df

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its declared schema, raising :class:`InputSchemaError` on mismatch."""
        return enforce_schema(self.stored(name), name)

    def several(self, *names: str) -> list[DataFrame]:
        """Read multiple tables concurrently, enforcing their declared schemas."""
        return parallel_map(self.spark, self.__getitem__, names)


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a directory without enforcing a schema."""
    return PARQUET.read(spark, RawTables(spark, directory).path(name))


def enforce_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a raw table's declared columns, or raise one error listing all mismatches.

    Spark would otherwise read a missing column as null, silently corrupting downstream metrics.
    """
    actual_types = dict(df.dtypes)
    expected_types = RAW_TABLES[name]
    problems = [
        f"{name}.{column} should be {expected} but is {actual_types.get(column, 'missing')}"
        for column, expected in expected_types.items()
        if actual_types.get(column)
        not in (expected, _NARROWER_TYPES.get(expected, expected))
    ]
    if problems:
        raise InputSchemaError(problems)
    if list(actual_types.items()) == list(expected_types.items()):
        return df
    return df.selectExpr(
        *(f"cast({column} AS {dtype})" for column, dtype in expected_types.items())
    )


def read_upload_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read UTF-8 files into a DataFrame with the ``upload_files`` schema.

    ``file_id`` is a hash of the file path, and ``uploaded_at`` is its modification time.
    """
    return _RECURSIVE_BINARY_FORMAT.read(spark, directory).selectExpr(
        "xxhash64(path) AS file_id",
        "substring_index(path, '/', -1) AS file_name",
        "TIMESTAMP_NTZ '1970-01-01' + unix_micros(modificationTime) * INTERVAL 1 MICROSECOND"
        " AS uploaded_at",
        "string(content) AS file_text",
    )


def _find_oldest_and_newest_files(spark: SparkSession, directory: str) -> set[str]:
    """Return the oldest and newest file paths by modification time, reading only metadata."""
    files_df = _RECURSIVE_BINARY_FORMAT.read(spark, directory).coalesce(
        spark.sparkContext.defaultParallelism
    )
    path_exprs = (
        f"{agg_func}((modificationTime, path)).path" for agg_func in ("min", "max")
    )
    return set(files_df.selectExpr(*path_exprs).first())
