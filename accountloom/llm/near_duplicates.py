"""Near-duplicate detection by Jaccard similarity of word shingles.

Documents with identical shingle sets are deduplicated first. An LSH forest then generates
candidates: first the neighbours by longest common prefix, then all remaining pairs that share a
region and are not yet connected. Between these passes, regions that are still oversized at maximum
depth are partitioned; see ``crowds``. Every edge is verified against both full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.llm.batches import (
    as_bytes,
    sizes_to_offsets,
    iter_chunks,
    select_id_and_text,
    list_array,
    map_batches,
    map_chunks,
    find_run_starts,
    rebatch_by_key,
)
from accountloom.llm.crowds import partition_candidate_group
from accountloom.llm.lsh_forest import (
    ForestConfig,
    find_multi_label_regions,
    compute_signatures,
)
from accountloom.llm.words import shingle_hashes, split_words
from accountloom.operators.components import connected_components
from accountloom.operators.groups import first_per_key
from accountloom.operators.joins import skew_join, stack
from accountloom.sources.scratch import materialize, materialize_with_shuffle_cleanup

_COLUMN_BATCH_SIZE = 4096
_MIN_SURROGATE_ID = 1 << 62


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and the minimum Jaccard similarity, in percent, for two documents to match."""

    shingle_words: int = 5
    min_percent: int = 80

    def sets(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than ``shingle_words`` forms a single shingle.
        """
        words = split_words(texts)
        hashes = shingle_hashes(words, self.shingle_words)
        sizes = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        sorted_hashes = (
            np.sort(hashes[i : i + size]) for i, size in zip(words.bounds, sizes)
        )
        return [shingles[find_run_starts(shingles)] for shingles in sorted_hashes]

    def links(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return the adjacency matrix of matching sets. The number of sets must be bounded."""
        sizes = np.array([len(hashes) for hashes in sets])
        shingles = np.concatenate(sets)
        _, inverse, doc_freqs = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[inverse] > 1
        rows = np.repeat(np.arange(len(sets)), sizes)[is_shared]
        columns = (np.cumsum(doc_freqs > 1) - 1)[inverse[is_shared]]
        num_cols = int((doc_freqs > 1).sum())

        overlap = np.zeros((len(sets), len(sets)))
        for start in range(0, num_cols, _COLUMN_BATCH_SIZE):
            incidence = np.zeros(
                (len(sets), min(_COLUMN_BATCH_SIZE, num_cols - start)), np.float32
            )
            in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
            incidence[rows[in_batch], columns[in_batch] - start] = 1
            overlap += incidence @ incidence.T
        return (overlap > 0) & (
            100 * overlap >= self.min_percent * (sizes[:, None] + sizes - overlap)
        )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    Texts are split on ASCII whitespace, with A-Z lowercased. ``component_id`` is the smallest id
    in a document's connected component, and ``kept`` flags the document with that id. Texts that
    are null or have no words match nothing. Duplicate rows count as one document, rows with a null
    id are dropped, other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    sketches = materialize(_compute_sketches(texts, similarity, forest.trees))
    unique_sketches = first_per_key(
        sketches.filter("digest IS NOT NULL"), "digest", ["doc_id"]
    )
    regions = materialize_with_shuffle_cleanup(forest.regions(unique_sketches))
    candidate_ids = regions.select("doc_id").distinct()
    candidates = materialize_with_shuffle_cleanup(
        texts.join(candidate_ids, "doc_id", "left_semi")
    )

    def find_components(cells: DataFrame) -> DataFrame:
        edges = _find_verified_edges(cells.join(candidates, "doc_id"), similarity)
        return materialize(connected_components(edges))

    neighbour_cc = find_components(forest.neighbour_cells(regions))
    unresolved = materialize_with_shuffle_cleanup(
        find_multi_label_regions(_assign_labels(regions, neighbour_cc))
    )

    is_oversized = F.col("size") > forest.region_size
    oversized_region_doc_ids = (
        unresolved.filter(is_oversized).select("doc_id").distinct()
    )
    oversized_region_docs = materialize_with_shuffle_cleanup(
        candidates.join(oversized_region_doc_ids, "doc_id", "left_semi").distinct()
    )
    subregions = partition_candidate_group(
        _explode_shingles(oversized_region_docs, similarity), similarity.min_percent
    )
    pivot_cc = find_components(
        _assign_labels(
            forest.pivot_cells(subregions.filter(is_oversized)), neighbour_cc
        )
    )

    remaining = stack([unresolved.filter(~is_oversized).drop("area"), subregions])
    remaining_cc = find_components(
        forest.remaining_cells(_assign_labels(remaining, neighbour_cc, pivot_cc))
    )

    # Label each distinct shingle set first, so that its exact duplicates go through only one join.
    labelled = _assign_labels(
        candidates.select("doc_id").distinct(), neighbour_cc, pivot_cc, remaining_cc
    )
    digest_labels = (
        sketches.groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
        .join(labelled.filter("label <> doc_id"), "doc_id", "left")
        .selectExpr("digest", "coalesce(label, doc_id) AS label")
    )
    doc_digests = sketches.select("doc_id", "n_shingles", "digest").distinct()
    return (
        skew_join(doc_digests, digest_labels, "digest", "left")
        .selectExpr("doc_id", "n_shingles", "coalesce(label, doc_id) AS component_id")
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, from each of the :func:`near_duplicate_groups`.

    A text whose id is null or already taken by a different text is treated as a separate document,
    and a duplicate with its own id takes precedence over it. Ties between rows with the same id and
    text are broken deterministically.
    """
    keyed_docs = _assign_surrogate_ids(
        select_id_and_text(docs, F.struct("*").alias("row"))
    )
    representatives = near_duplicate_groups(keyed_docs, similarity).filter("kept")
    retained = keyed_docs.select("doc_id", "row").join(
        representatives, "doc_id", "left_semi"
    )
    tiebreaker = F.xxhash64(F.col("row").dropFields("text").cast("string"))
    return first_per_key(retained, "doc_id", [tiebreaker]).select("row.*")


def _assign_surrogate_ids(rows: DataFrame) -> DataFrame:
    """Assign a large surrogate ``doc_id`` to texts whose id is null or taken by another text."""
    hashed = rows.withColumn("text_hash", F.xxhash64("text"))
    conflicting_ids = (
        hashed.groupBy("doc_id")
        .agg(F.min("text_hash").alias("owner"), F.max("text_hash").alias("other"))
        .filter("owner < other")
    )
    keeps_id = "doc_id IS NOT NULL AND nvl(owner, text_hash) = text_hash"
    surrogate_id = (
        f"{_MIN_SURROGATE_ID} + shiftrightunsigned(xxhash64(doc_id, text_hash), 2)"
    )
    return skew_join(hashed, materialize(conflicting_ids), "doc_id", "left").withColumn(
        "doc_id", F.expr(f"if({keeps_id}, doc_id, {surrogate_id})")
    )


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, num_trees: int
) -> DataFrame:
    def sketch_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        sets = similarity.sets(as_bytes(chunk["text"]))
        roots, paths = compute_signatures(sets, num_trees)
        offsets = np.arange(len(sets) + 1) * num_trees
        digests = [
            blake2b(hashes, digest_size=16).digest() if len(hashes) else None
            for hashes in sets
        ]
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "roots": list_array(roots.ravel(), offsets),
                "paths": list_array(paths.ravel(), offsets),
            }
        )

    schema = "doc_id long, n_shingles long, digest binary, roots array<long>, paths array<int>"
    return map_chunks(texts, sketch_chunk, schema, size=1 << 19)


def _explode_shingles(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def shingle_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        sets = similarity.sets(as_bytes(chunk["text"]))
        offsets = sizes_to_offsets([len(hashes) for hashes in sets])
        shingles = list_array(np.concatenate(sets).view(np.int64), offsets)
        return pa.record_batch({"doc_id": chunk["doc_id"], "shingles": shingles})

    return map_chunks(
        texts, shingle_chunk, "doc_id long, shingles array<long>"
    ).selectExpr(
        "doc_id", "bigint(size(shingles)) AS n_shingles", "explode(shingles) AS shingle"
    )


def _find_verified_edges(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return edges ``(a, b)`` from each label to the smallest connected label in the same cell."""

    def verify_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(iter_chunks(batches), "cell"):
            sets = similarity.sets(as_bytes(batch["text"]))
            labels = batch["label"].to_numpy()
            min_labels = labels.copy()
            for start, stop in pairwise(
                [*find_run_starts(batch["cell"].to_numpy()), len(labels)]
            ):
                adjacency = similarity.links(sets[start:stop])
                min_labels[start:stop] = _propagate_min_labels(
                    adjacency, labels[start:stop]
                )
            yield pa.record_batch({"a": labels, "b": min_labels}).filter(
                pa.array(labels != min_labels)
            )

    partitioned = members.select("cell", "label", "text").repartition("cell")
    return map_batches(
        partitioned.sortWithinPartitions("cell"), verify_cells, "a long, b long"
    )


def _propagate_min_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    adjacency = adjacency | (labels[:, None] == labels)
    while (
        (min_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = min_labels
    return labels


def _assign_labels(rows: DataFrame, *label_mappings: DataFrame) -> DataFrame:
    """Add a ``label`` column by applying each label mapping in turn, starting from ``doc_id``."""
    return reduce(
        _update_labels, label_mappings, rows.withColumn("label", F.col("doc_id"))
    )


def _update_labels(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = skew_join(rows, components.toDF("label", "merged"), "label", "left")
    return joined.withColumn("label", F.coalesce("merged", "label")).drop("merged")
