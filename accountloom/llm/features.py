"""Count features, such as words or byte n-grams, over a corpus and sum their weights per document.

The feature table grows with the corpus, so it cannot be broadcast. Joining every occurrence to it
would shuffle many times the corpus size, with heavy skew on frequent features. The join is
therefore split by frequency. The most frequent rows (the head) are bounded in number and sent to
every task for a map-side lookup that covers most occurrences. Only the infrequent tail goes through
a shuffle join. The result does not depend on the split threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.llm.batches import (
    as_bytes,
    iter_chunks,
    select_id_and_text,
    map_batches,
    find_run_starts,
)

FeatureExtractor = Callable[[Sequence[bytes]], tuple[np.ndarray, np.ndarray]]
"""Maps texts to a flat array of signed 64-bit feature keys and the feature count per text."""

HEAD_SIZE = 250_000
"""Maximum number of feature table rows to collect and send to the tasks."""

DOCUMENT_KEY = ("doc_id", "text_hash")
"""Columns that identify a document after its text is dropped."""

_COUNT_BUFFER_SIZE = 1_000_000


def collect_frequent_rows(table: DataFrame, limit: int) -> pa.Table:
    """Collect rows whose ``count`` exceeds a threshold chosen to return at most ``limit`` rows."""
    level = F.floor(F.log2(F.col("count") + 1) * 8)
    histogram = (
        table.groupBy(level.alias("level")).agg(F.count("*").alias("rows")).collect()
    )
    remaining = limit
    for row in sorted(histogram, reverse=True):
        remaining -= row.rows
        if remaining < 0:
            return table.where(level > row.level).toArrow()
    return table.toArrow()


def count_features(texts: DataFrame, extract_features: FeatureExtractor) -> DataFrame:
    """Return ``(key, count)`` for every feature in ``text``.

    Only rows where ``counted`` is true contribute; features seen only in other rows get zero.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in iter_chunks(batches):
            keys, n_features = extract_features(as_bytes(chunk["text"]))
            is_counted = np.repeat(
                chunk["counted"].to_numpy(zero_copy_only=False), n_features
            )
            uncounted_keys, counts = np.unique(keys[~is_counted], return_counts=True)
            buffer += [
                np.unique(keys[is_counted], return_counts=True),
                (uncounted_keys, counts * 0),
            ]
            if sum(len(keys) for keys, _ in buffer) > 2 * _COUNT_BUFFER_SIZE:
                buffer = [_merge_partial_counts(buffer)]
                if len(buffer[0][0]) > _COUNT_BUFFER_SIZE:
                    yield pa.record_batch(list(buffer.pop()), ["key", "count"])
        if buffer:
            yield pa.record_batch(list(_merge_partial_counts(buffer)), ["key", "count"])

    partial_counts = map_batches(
        texts.select("text", "counted"), count_partition, "key long, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def sum_weights(
    docs: DataFrame,
    extract_features: FeatureExtractor,
    feature_table: DataFrame,
    head_size: int = HEAD_SIZE,
) -> DataFrame:
    """Compute ``n_features``, ``n_counted`` and the total feature ``weight`` for each document.

    ``feature_table`` holds ``(key, count, weight)`` for every feature in the documents. It is read
    three times, so it should be materialized. ``n_counted`` is the number of features with a count
    above zero. The result has one row per :data:`DOCUMENT_KEY`, even if the input has duplicates.
    """
    head = collect_frequent_rows(feature_table, head_size)
    head_keys = head["key"].to_numpy()
    head_weights = head["weight"].to_numpy()
    head_counted = head["count"].to_numpy() > 0

    def look_up_weights(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(head_keys)
        # Keys missing from the head get index -1, so append a sentinel that contributes nothing.
        weights = np.append(head_weights, 0.0)
        is_counted = np.append(head_counted, False)
        for chunk in iter_chunks(batches):
            keys, n_features = extract_features(as_bytes(chunk["text"]))
            rows = np.arange(chunk.num_rows)
            doc_indices = np.repeat(rows, n_features)
            head_indices = index.get_indexer(keys)
            sum_columns = {
                "n_features": n_features,
                "n_counted": np.bincount(
                    doc_indices[is_counted[head_indices]], minlength=len(rows)
                ),
                "weight": np.bincount(doc_indices, weights[head_indices], len(rows)),
            }
            head_sums = pa.record_batch(sum_columns).to_struct_array()
            # These rows have times = 0, so their join key is arbitrary and cannot affect the sums.
            yield _build_join_batch(
                chunk, rows, chunk["text_hash"].cast(pa.int64()), rows * 0, head_sums
            )

            doc_indices = doc_indices[head_indices < 0]
            keys = keys[head_indices < 0]
            order = np.lexsort((keys, doc_indices))
            run_starts = find_run_starts(doc_indices[order], keys[order])
            counts = np.diff(run_starts, append=len(order))
            order = order[run_starts]
            null_sums = pa.nulls(len(order), head_sums.type)
            yield _build_join_batch(
                chunk, doc_indices[order], keys[order], counts, null_sums
            )

    partial_aggregates = map_batches(
        select_id_and_text(docs, F.hash("text").alias("text_hash")),
        look_up_weights,
        "doc_id long, text_hash int, key long, times long,"
        " head struct<n_features: long, n_counted: long, weight: double>",
    )
    return (
        partial_aggregates.join(feature_table, "key", "left")
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.max("head.n_features").alias("n_features"),
            F.expr(
                "sum(nvl(head.n_counted, if(count > 0, times, 0))) div count(head) n_counted"
            ),
            F.expr("sum(nvl(head.weight, times * weight)) / count(head) AS weight"),
        )
    )


def _build_join_batch(
    chunk: pa.RecordBatch,
    rows: np.ndarray,
    keys: np.ndarray,
    counts: np.ndarray,
    head_sums: pa.Array,
) -> pa.RecordBatch:
    doc_columns = {name: chunk[name].take(rows) for name in DOCUMENT_KEY}
    return pa.record_batch(
        {**doc_columns, "key": keys, "times": counts, "head": head_sums}
    )


def _merge_partial_counts(
    partial_counts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(column) for column in zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    run_starts = find_run_starts(keys)
    return keys[run_starts], np.add.reduceat(counts[order], run_starts)
