"""Match every short word k-mer to its first occurrence, to seed the detection of edited passages.

An edited passage may share only a few short runs of words with its source, so no k-mer can be
skipped. One row per k-mer would be many times larger than the text, so k-mers are shuffled as
packed binary records instead, bucketed first by hash and then by document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from accountloom.llm.batches import (
    as_bytes,
    map_batches,
    map_chunks,
    find_run_starts,
    expand_run_lengths,
)
from accountloom.llm.words import mix64, shingle_hashes, split_words
from accountloom.sources.scratch import materialize_with_shuffle_cleanup

_KMER_DTYPE = np.dtype([("seed", "<u8"), ("doc_id", "<i8"), ("position", "<i4")])
_MATCH_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("position", "<i4"),
        ("source_id", "<i8"),
        ("source_position", "<i4"),
    ]
)
_MATCH_SCHEMA = pa.schema(
    {name: pa.from_numpy_dtype(_MATCH_DTYPE[name]) for name in _MATCH_DTYPE.names}
)
_PACKET_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "is_repeat": pa.bool_(), "records": pa.binary()}
)
_TEXT_BYTES_PER_BUCKET = 1 << 23
_PACKETS_PER_BATCH = 256

_Groups = Iterator[tuple[bool, Iterator[bytes]]]


def find_dense_matches(texts: DataFrame, kmer_size: int, max_gap: int) -> DataFrame:
    """Match each k-mer in a ``doc_id`` to its first occurrence in an earlier ``source_id``.

    A k-mer is ``kmer_size`` words long. A contiguous run of matches is downsampled to its endpoints
    and enough interior matches to chain them. A repeated passage always shares several k-mers, so
    a match is kept only if another with the same source lies within ``max_gap`` words.
    """
    texts = texts.where("doc_id IS NOT NULL")
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(text_bytes // _TEXT_BYTES_PER_BUCKET, parallelism)

    def bucket_kmers(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(as_bytes(chunk["text"]))
        doc_indices, positions = expand_run_lengths(
            np.maximum(words.counts - kmer_size + 1, 0)
        )
        seeds = shingle_hashes(words, kmer_size)[words.bounds[doc_indices] + positions]
        kmers = _to_structured_array(
            _KMER_DTYPE, seeds, chunk["doc_id"].to_numpy()[doc_indices], positions
        )
        parts = zip(_split_first_occurrences(kmers), (False, True))
        return pa.concat_batches(
            [
                _pack(part, part["seed"], n_buckets, is_repeat)
                for part, is_repeat in parts
            ]
        )

    # Only each chunk's first occurrence of a k-mer is held in memory. Repeats are unbounded, so
    # they are streamed in batches.
    def match_kmers(groups: _Groups) -> Iterator[pa.RecordBatch]:
        for is_repeat, packets in groups:
            if not is_repeat:
                first_occurrences, repeats = _split_first_occurrences(
                    _unpack(packets, _KMER_DTYPE)
                )
                yield _match_repeats(repeats, first_occurrences, n_buckets)
            while batch := list(islice(packets, _PACKETS_PER_BATCH)):
                yield _match_repeats(
                    _unpack(batch, _KMER_DTYPE), first_occurrences, n_buckets
                )

    def downsample(groups: _Groups) -> Iterator[pa.RecordBatch]:
        return (
            _downsample_matches(_unpack(packets, _MATCH_DTYPE), max_gap)
            for _, packets in groups
        )

    kmer_packets = map_chunks(texts, bucket_kmers, from_arrow_schema(_PACKET_SCHEMA))
    match_packets = _map_buckets(kmer_packets, n_buckets, match_kmers, _PACKET_SCHEMA)
    return materialize_with_shuffle_cleanup(
        _map_buckets(match_packets, n_buckets, downsample, _MATCH_SCHEMA)
    )


def _split_first_occurrences(kmers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split k-mers into each seed's first occurrence and its repeats, both sorted by seed."""
    kmers = kmers.take(np.argsort(kmers["seed"]))
    starts = find_run_starts(kmers["seed"])
    run_lengths = np.diff(starts, append=len(kmers))
    is_first = np.ones(len(kmers), bool)
    for name in ("doc_id", "position"):
        values = np.where(is_first, kmers[name], np.iinfo(_KMER_DTYPE[name]).max)
        is_first &= values == np.repeat(
            np.minimum.reduceat(values, starts), run_lengths
        )
    return kmers.compress(is_first), kmers.compress(~is_first)


def _match_repeats(
    repeats: np.ndarray, first_occurrences: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    sources = first_occurrences.take(
        np.searchsorted(first_occurrences["seed"], repeats["seed"])
    )
    columns = (
        side[name] for side in (repeats, sources) for name in ("doc_id", "position")
    )
    matches = _to_structured_array(_MATCH_DTYPE, *columns).compress(
        sources["doc_id"] < repeats["doc_id"]
    )
    return _pack(matches, mix64(matches["doc_id"].astype(np.uint64)), n_buckets)


def _downsample_matches(matches: np.ndarray, max_gap: int) -> pa.RecordBatch:
    order = np.lexsort([matches[name] for name in ("position", "source_id", "doc_id")])
    matches = matches.take(order)
    doc_ids, positions, source_ids, source_positions = (
        matches[name] for name in _MATCH_DTYPE.names
    )
    is_near = (
        (np.diff(doc_ids) == 0)
        & (np.diff(source_ids) == 0)
        & (np.diff(positions) <= max_gap)
    )
    is_contiguous = np.pad(
        is_near & (np.diff(positions) == 1) & (np.diff(source_positions) == 1), 1
    )
    is_near = np.pad(is_near, 1)
    is_redundant = (
        is_contiguous[:-1] & is_contiguous[1:] & (positions % max(max_gap // 2, 1) > 0)
    )
    sampled = matches.compress((is_near[:-1] | is_near[1:]) & ~is_redundant)
    return pa.record_batch(
        [sampled[name].copy() for name in _MATCH_DTYPE.names], schema=_MATCH_SCHEMA
    )


def _map_buckets(
    packets: DataFrame,
    n_buckets: int,
    func: Callable[[_Groups], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Repartition by bucket and apply ``func`` to packets grouped by ``(bucket, is_repeat)``."""

    def iter_groups(batches: Iterable[pa.RecordBatch]) -> _Groups:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (_, is_repeat), group in groupby(rows, lambda row: row[:2]):
            yield is_repeat, (row[2] for row in group)

    sorted_packets = packets.repartition(n_buckets, "bucket").sortWithinPartitions(
        "bucket", "is_repeat"
    )
    return map_batches(
        sorted_packets,
        lambda batches: func(iter_groups(batches)),
        from_arrow_schema(schema),
    )


def _to_structured_array(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns):
        records[name] = column
    return records


def _pack(
    records: np.ndarray, hashes: np.ndarray, n_buckets: int, is_repeat: bool = False
) -> pa.RecordBatch:
    """Serialize records into one packet per bucket, byte-transposed for better compression."""
    bucket_ids = (hashes % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = find_run_starts(bucket_ids[order])
    byte_matrix = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    packets = [part.T.tobytes() for part in np.split(byte_matrix, starts)[1:]]
    columns = [bucket_ids[order[starts]].tolist(), [is_repeat] * len(packets), packets]
    return pa.record_batch(columns, schema=_PACKET_SCHEMA)


def _unpack(packets: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    matrices = (
        np.frombuffer(packet, np.uint8).reshape(dtype.itemsize, -1)
        for packet in packets
    )
    return np.frombuffer(b"".join(matrix.T.tobytes() for matrix in matrices), dtype)
