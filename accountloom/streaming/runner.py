"""Utilities for streaming raw tables to micro-batch consumers."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from accountloom.operators.joins import stack
from accountloom.session import parallel_map
from accountloom.sources import filesystem
from accountloom.sources.files import PARQUET, FileFormat
from accountloom.sources.raw import RawTables
from accountloom.sources.schemas import RAW_TABLES, to_ddl
from accountloom.sources.scratch import materialize
from accountloom.sources.store import Store

CATCH_UP_BATCHES = 3
"""Target number of micro-batches for processing the backlog when a stream starts."""

MAX_FILES_PER_BATCH = 5_000
MIN_ROWS_PER_TASK = 20_000


class Consumer(Protocol):
    """Updates output tables from a stream's micro-batches."""

    name: str

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Process a micro-batch. The last batch may be replayed with the same ``load_id``."""

    def read(self) -> DataFrame:
        """Return the current contents of the main output table."""


def stream_folder(
    spark: SparkSession,
    path: str,
    name: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet directory as a stream, using the named raw table's declared schema."""
    reader = spark.readStream.schema(to_ddl(RAW_TABLES[name]))
    # The default maxFileAge skips files more than a week older than the newest file.
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    ).parquet(path)


def stage_file_for_replay(raw: RawTables, name: str, store: Store) -> str:
    """Split a single-file table into a staging directory in the store and return its path.

    The file stream source reads directories and cannot split a file across micro-batches. If the
    source file is later replaced, only rows that are not already staged are appended.
    """
    df = raw[name]
    staging_dir = store.path(f"replays/{name}")
    marker_path = (
        f"{staging_dir}/_dealt-{filesystem.fingerprint(raw.spark, raw.path(name))}"
    )
    if not filesystem.exists(raw.spark, marker_path):
        if filesystem.exists(raw.spark, staging_dir):
            df = materialize(
                df.exceptAll(PARQUET.read(raw.spark, staging_dir, schema=df.schema))
            )
        _split_into_files(df, staging_dir)
        filesystem.write_text(raw.spark, marker_path, raw.path(name))
    return staging_dir


def start(
    stream_df: DataFrame,
    consumer: Consumer,
    store: Store,
    checkpoint_suffix: str = "",
    **trigger: object,
) -> StreamingQuery:
    """Start a streaming query for the consumer, resuming from its checkpoint in the store.

    A checkpoint is tied to its source paths, so use a distinct ``checkpoint_suffix`` for different
    sources. ``trigger`` arguments are passed to ``DataStreamWriter.trigger``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID keeps load IDs unique if the tables are later written with a new checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        consumer.apply(batch_df, f"{query_id}-{batch_id}")

    checkpoint = store.path(f"checkpoints/{consumer.name}{checkpoint_suffix}")
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).start()


def catch_up(
    raw: RawTables,
    table_names: Sequence[str],
    consumer: Consumer,
    store: Store,
    combine: Callable[[list[DataFrame]], DataFrame] = stack,
) -> DataFrame:
    """Process all available data in the given raw tables and return the consumer's output table.

    Directory tables are streamed in place, regardless of file count. Single-file tables are
    staged with :func:`stage_file_for_replay` and use a separate checkpoint.
    """
    single_file_tables = [
        name
        for name in table_names
        if not filesystem.is_folder(raw.spark, raw.path(name))
    ]

    def read_stream(name: str) -> DataFrame:
        if name in single_file_tables:
            source_dir = stage_file_for_replay(raw, name, store)
            file_count = len(
                filesystem.glob_paths(raw.spark, f"{source_dir}/*.parquet")
            )
        else:
            source_dir = raw.path(name)
            file_count = len(raw[name].inputFiles())
        files_per_batch = (
            math.ceil(file_count / CATCH_UP_BATCHES)
            if file_count >= 2 * CATCH_UP_BATCHES
            else 1
        )
        return stream_folder(
            raw.spark, source_dir, name, min(files_per_batch, MAX_FILES_PER_BATCH)
        )

    stream_df = combine(parallel_map(raw.spark, read_stream, table_names))
    checkpoint_suffix = "".join(f".replay-{name}" for name in single_file_tables)
    start(
        stream_df, consumer, store, checkpoint_suffix, availableNow=True
    ).awaitTermination()
    return consumer.read()


def _split_into_files(df: DataFrame, path: str) -> None:
    """Write a DataFrame to enough files for each micro-batch to use all cores."""
    batch_size = df.count() / CATCH_UP_BATCHES
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    rows_per_file = math.ceil(
        min(batch_size, max(batch_size / parallelism, MIN_ROWS_PER_TASK))
    )
    FileFormat("parquet", {"maxRecordsPerFile": str(rows_per_file)}).write(df, path)
