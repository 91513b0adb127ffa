"""Utilities for processing Arrow batches in size-limited chunks, and related array helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_SIZE = 1 << 20
"""Bytes of text that a task processes at once. A longer text gets its own chunk."""

_ROW_SIZE = 64
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid column name collisions."""
    return docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *extra_cols
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    The JVM and the Python worker each hold several copies of a batch, outside the executor's heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to the batches of every partition, after :func:`limit_arrow_batch_size`."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_SIZE, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``size`` bytes, or list elements, in ``column``."""
    for batch in batches:
        values = batch[column]
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        offsets = sizes_to_offsets(
            length_func(values).fill_null(0).to_numpy() + _ROW_SIZE
        )
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    size: int = CHUNK_SIZE,
    column: str = "text",
) -> DataFrame:
    """Split every partition with :func:`iter_chunks` and apply ``func`` to each chunk."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, size, column)), schema
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert the sizes of consecutive runs to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_run_lengths(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within its run."""
    run_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        run_indices,
        np.arange(len(run_indices)) - sizes_to_offsets(sizes)[run_indices],
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows across equal-length columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input already sorted by integer keys so that no key is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            combined = pa.concat_batches([*pending, batch])
            last_key_start = int(
                find_run_starts(*(combined[key].to_numpy() for key in keys))[-1]
            )
            if last_key_start:
                yield combined.slice(0, last_key_start)
            pending = [combined.slice(last_key_start)]
    yield from pending


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
