"""Find seed matches with earlier documents, keeping the match count linear in the corpus size.

The seeds of a text are the minimisers of its word k-mers (Schleimer, Wilkerson and Aiken, SIGMOD
2003). A seed is matched only with its first occurrence, however many documents share it. That
document may contain just a fragment of a passage, so two more joins make the search exact:

- Every span of ``min_words`` has a seed near its center. A seed's *context* covers all spans it can
  be the central seed of. If an earlier document has the whole context, the seed is matched with it.
- The *core* of a context is the intersection of those spans. When a core occurs in several
  contexts, the first occurrence of each is expanded into spans, which are matched individually.

Every span of ``min_words`` that occurs in an earlier document is therefore matched with a document
containing it. These seeds can miss near-duplicate passages, which ``dense_seeds`` handles.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.llm.batches import (
    as_bytes,
    map_chunks,
    find_run_starts,
    expand_run_lengths,
)
from accountloom.llm.words import SpanHasher, shingle_hashes, split_words
from accountloom.operators.groups import first_per_key
from accountloom.operators.joins import skew_join, stack
from accountloom.sources.scratch import materialize_with_shuffle_cleanup

# A seed's word position, and the range of the surrounding excerpt that an alignment may need.
_OCCURRENCE_COLUMNS = ("doc_id", "position", "first_word", "first_byte", "n_bytes")
_SOURCE_COLUMNS = ("source_id", "source_position")
_MATCH_COLUMNS = ("doc_id", "position", *_SOURCE_COLUMNS)
_CONTEXT_BITS = 40
"""Number of low bits of ``context`` used for the context hash; the rest hold the core hash."""
_WINDOW_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class SeedConfig:
    """Minimiser settings: one seed per window of ``spacing`` k-mers, each ``seed_words`` long."""

    min_words: int = 50
    seed_words: int = 8
    spacing: int = 18

    def __post_init__(self) -> None:
        if self.seed_words + self.spacing - 1 > self.min_words:
            raise ValueError(
                "The shortest passage must span as many k-mers as seeds lie apart"
            )

    @property
    def leads(self) -> range:
        """Possible word offsets from the start of a ``min_words`` span to its central seed."""
        min_lead = (self.min_words - self.seed_words - self.spacing + 1) // 2
        return range(min_lead, min_lead + self.spacing)


def with_join_key(texts: DataFrame) -> DataFrame:
    """Add a non-null join ``key`` and rename ``doc_id`` to ``holder_id``.

    Spark adds no null filter for this key, so all joins in a plan reuse one shuffle of the texts.
    """
    keyed = texts.selectExpr("*", "coalesce(doc_id, xxhash64('no id', text)) AS key")
    return keyed.withColumnRenamed("doc_id", "holder_id").hint("merge")


def with_excerpts(df: DataFrame, id_column: str, texts: DataFrame) -> DataFrame:
    """Look up each text by id and add a binary ``excerpt`` of ``n_bytes`` from ``first_byte``."""
    text_expr = f"binary(if(holder_id = {id_column}, nvl(text, ''), ''))"
    return df.join(with_join_key(texts), F.col(id_column) == F.col("key")).selectExpr(
        *df.columns, f"substring({text_expr}, first_byte + 1, n_bytes) AS excerpt"
    )


def find_seed_matches(texts: DataFrame, config: SeedConfig) -> DataFrame:
    """Return matches from a ``doc_id`` and ``position`` to the same words in an earlier source."""
    seeds = _extract_seeds(texts.filter("doc_id IS NOT NULL"), config)
    # Materializing gives the repeated seeds their own shuffle, so Spark can split skewed keys.
    repeated = materialize_with_shuffle_cleanup(
        seeds.groupBy("seed").count().filter("count > 1").select("seed")
    )
    shared = materialize_with_shuffle_cleanup(seeds.join(repeated, "seed", "left_semi"))
    shared = shared.selectExpr(
        "*", f"greatest(position - {config.min_words}, 0) AS first_word"
    )

    context_matches = materialize_with_shuffle_cleanup(
        _join_first_occurrence(shared, "seed", "context")
    )
    originals = context_matches.filter("source_id = doc_id").drop(*_SOURCE_COLUMNS)
    cores = originals.withColumn(
        "core", F.xxhash64("seed", F.shiftright("context", _CONTEXT_BITS))
    )
    core_flags = cores.groupBy("core").agg(
        F.expr("min(doc_id) < max(doc_id) AS varies")
    )
    unresolved = skew_join(
        cores, core_flags.filter("varies"), "core", "left_semi"
    ).select(*_OCCURRENCE_COLUMNS)
    spans = _expand_seed_spans(
        with_excerpts(materialize_with_shuffle_cleanup(unresolved), "doc_id", texts),
        config,
    )
    # Keep only the first and last matched span per position bucket; they cover all the others.
    span_matches = (
        _filter_earlier_sources(_join_first_occurrence(spans, "seed"))
        .groupBy("doc_id", F.expr(f"position div {config.min_words}"))
        .agg(
            F.array(
                F.min(F.struct(*_MATCH_COLUMNS)), F.max(F.struct(*_MATCH_COLUMNS))
            ).alias("ends")
        )
        .select(F.inline("ends"))
    )
    seed_matches = materialize_with_shuffle_cleanup(
        _filter_earlier_sources(_join_first_occurrence(originals, "seed"))
    )
    return stack([seed_matches, _filter_earlier_sources(context_matches), span_matches])


def _filter_earlier_sources(matches: DataFrame) -> DataFrame:
    return matches.filter("source_id < doc_id").select(*_MATCH_COLUMNS)


def _join_first_occurrence(occurrences: DataFrame, *keys: str) -> DataFrame:
    first_occurrences = first_per_key(occurrences, keys, ["doc_id", "position"])
    sources = first_occurrences.select(*keys, "doc_id", "position").toDF(
        *keys, *_SOURCE_COLUMNS
    )
    return skew_join(occurrences, sources, keys)


def _extract_seeds(texts: DataFrame, config: SeedConfig) -> DataFrame:
    min_words = config.min_words
    k = config.seed_words
    spacing = config.spacing
    min_lead = config.leads[0]
    max_lead = config.leads[-1]

    def extract_chunk_seeds(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(as_bytes(chunk["text"]))
        hashes = shingle_hashes(words, k)
        row_indices, offsets = expand_run_lengths(
            (words.counts - k - spacing + 2) * (words.counts >= min_words)
        )
        positions = _find_minimisers(
            hashes, words.bounds[row_indices] + offsets, spacing
        )
        unique_indices = find_run_starts(positions)
        row_indices, positions = row_indices[unique_indices], positions[unique_indices]
        text_starts = words.bounds[row_indices]
        text_stops = words.bounds[row_indices + 1]

        def get_span_bounds(before: int, after: int) -> tuple[np.ndarray, np.ndarray]:
            return np.maximum(positions - before, text_starts), np.minimum(
                positions + after, text_stops
            )

        hasher = SpanHasher(words.hashes)
        contexts = hasher.hashes(
            *get_span_bounds(max_lead, min_words - min_lead), positions
        )
        cores = hasher.hashes(
            *get_span_bounds(min_lead, min_words - max_lead), positions
        )
        starts, stops = get_span_bounds(min_words, k + min_words)
        columns = {
            "seed": hashes[positions].view(np.int64),
            "context": (cores << _CONTEXT_BITS | contexts >> 64 - _CONTEXT_BITS).view(
                np.int64
            ),
            "doc_id": chunk["doc_id"].take(row_indices),
            "position": (positions - text_starts).astype(np.int32),
            "first_byte": words.starts[starts].astype(np.int32),
            "n_bytes": (words.ends[stops - 1] - words.starts[starts]).astype(np.int32),
        }
        # In highly repetitive text, only the first and last seed of each run are needed.
        run_starts = find_run_starts(
            row_indices, contexts, (positions - text_starts) // spacing
        )
        keep_mask = np.zeros(len(positions), bool)
        keep_mask[run_starts] = keep_mask[run_starts - 1] = True
        return pa.record_batch(columns).filter(pa.array(keep_mask))

    location_schema = "doc_id long, position int, first_byte int, n_bytes int"
    return map_chunks(
        texts, extract_chunk_seeds, f"seed long, context long, {location_schema}"
    )


def _find_minimisers(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each window of size ``width``."""
    windows = sliding_window_view(np.append(hashes, np.zeros(width, np.uint64)), width)
    batches = np.array_split(starts, len(starts) // _WINDOW_BATCH_SIZE + 1)
    return starts + np.concatenate([windows[batch].argmin(axis=1) for batch in batches])


def _expand_seed_spans(seeds: DataFrame, config: SeedConfig) -> DataFrame:
    """Expand each seed into the ``min_words`` spans it is the central seed of, and hash each."""

    def extract_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(as_bytes(chunk["excerpt"]))
        position, first_word, first_byte = (
            chunk[name].to_numpy() for name in _OCCURRENCE_COLUMNS[1:4]
        )
        seed_positions = words.bounds[:-1] + position - first_word
        starts = seed_positions[:, None] - np.array(config.leads)
        last_starts = words.bounds[1:, None] - config.min_words
        in_bounds = (starts >= words.bounds[:-1, None]) & (starts <= last_starts)
        row_indices = np.nonzero(in_bounds)[0]
        starts = starts[in_bounds]
        k_mers = shingle_hashes(words, config.seed_words)
        is_central = (
            _find_minimisers(k_mers, starts + config.leads[0], config.spacing)
            == seed_positions[row_indices]
        )
        row_indices = row_indices[is_central]
        starts = starts[is_central]
        stops = starts + config.min_words
        positions = (
            first_word[row_indices] + starts - words.bounds[row_indices]
        ).astype(np.int32)
        return pa.record_batch(
            {
                "seed": SpanHasher(words.hashes)
                .hashes(starts, stops, starts)
                .view(np.int64),
                "doc_id": chunk["doc_id"].take(row_indices),
                "position": positions,
            }
        )

    return map_chunks(
        seeds, extract_spans, "seed long, doc_id long, position int", column="excerpt"
    )
