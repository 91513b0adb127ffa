"""Candidate generation with an LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each tree orders the documents by a MinHash signature. The first :data:`ROOT_DEPTH` values are
combined into one hash, the ``root``, and the rest are packed into the bytes of a ``path``. A
*region* is a bucket of documents that share a signature prefix: the root if that bucket is small,
or a longer prefix if it is oversized. Candidates are returned as *cells*, bounded-size comparison
groups, so candidate pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountloom.llm.batches import sizes_to_offsets
from accountloom.llm.words import mix64
from accountloom.operators.groups import first_per_key, with_group_totals
from accountloom.operators.joins import skew_join
from accountloom.sources.scratch import materialize_with_shuffle_cleanup

ROOT_DEPTH = 6
PATH_DEPTH = 4

_SORTED_RUN = 4096
_ROWS_PER_SALT = 128
_MAX_SALTS = 1 << 20
_DOCUMENT_WEIGHT = 800


def compute_signatures(
    sets: Sequence[np.ndarray], trees: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the roots and paths, each of shape (sets, trees), for sets of shingle hashes."""
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    non_empty = np.flatnonzero(sizes)
    starts = sizes_to_offsets(sizes)[non_empty]
    values = np.concatenate(sets).astype(np.uint32)
    depth = ROOT_DEPTH + PATH_DEPTH
    factors = (
        mix64(np.arange(1, depth * trees + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    min_hashes = np.zeros((len(factors), len(sets)), np.uint64)
    permuted = np.empty_like(values)
    for row, factor in zip(min_hashes, factors):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(values, factor, out=permuted), starts
        )
    levels = min_hashes.reshape(depth, trees, len(sets))

    roots = mix64(np.arange(trees, dtype=np.uint64))[:, None]
    for level in levels[:ROOT_DEPTH]:
        roots = mix64(roots + level)
    paths = np.zeros_like(roots)
    for level in levels[ROOT_DEPTH:]:
        paths = paths << np.uint64(8) | mix64(level) >> np.uint64(56)
    return roots.T.astype(np.int64), paths.T.astype(np.int32)


def find_multi_label_regions(regions: DataFrame) -> DataFrame:
    """Return the rows of regions with multiple labels, adding the minimum ``doc_id`` as ``area``.

    Each region is salted in proportion to its ``size`` to spread large regions over many tasks.
    """
    salted = _add_salt(regions)
    multi_label_regions = (
        salted.groupBy("region")
        .agg(
            F.min("doc_id").alias("area"),
            F.max("salt").alias("last_salt"),
            (F.min("label") < F.max("label")).alias("is_mixed"),
        )
        .filter("is_mixed")
        .selectExpr("region", "area", "explode(sequence(0, last_salt)) AS salt")
    )
    return salted.join(multi_label_regions, ["region", "salt"]).drop("salt")


def _add_salt(df: DataFrame) -> DataFrame:
    """Add a ``salt`` column that splits each group into small buckets based on its ``size``."""
    num_salts = f"least(size div {_ROWS_PER_SALT} + 1, {_MAX_SALTS})"
    return df.selectExpr("*", f"pmod(xxhash64(doc_id), {num_salts}) AS salt")


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest parameters.

    Two sets with Jaccard similarity ``s`` share no region with probability
    ``(1 - s**depth)**trees``. At 0.8 the defaults give 5e-6 for root-level regions and 6e-4 if all
    regions are at maximum depth; at 0.9 both are below 1e-9.
    """

    trees: int = 40
    max_depth: int = 8
    region_size: int = 128
    """Larger regions are split on a longer prefix, up to ``max_depth``, and are never dropped."""
    neighbours: int = 3
    block_weight: int = 200_000
    """Large regions are compared in blocks of about this many shingles."""

    def __post_init__(self) -> None:
        if not ROOT_DEPTH < self.max_depth <= ROOT_DEPTH + PATH_DEPTH:
            raise ValueError(f"max_depth must exceed {ROOT_DEPTH} by 1 to {PATH_DEPTH}")

    def regions(self, sketches: DataFrame) -> DataFrame:
        """Return ``(doc_id, n_shingles, path, region, size)`` for all non-singleton regions."""
        entries = sketches.selectExpr(
            "doc_id", "n_shingles", "inline(arrays_zip(roots, paths)) AS (root, path)"
        )
        root_sizes = (
            entries.groupBy("root").agg(F.count("*").alias("size")).filter("size > 1")
        )
        collisions = materialize_with_shuffle_cleanup(
            skew_join(entries, root_sizes, "root")
        )

        is_oversized = F.col("size") > self.region_size
        extra_depth = self.max_depth - ROOT_DEPTH
        prefixes = (
            _add_salt(collisions.filter(is_oversized))
            .drop("size")
            .selectExpr("*", f"explode(sequence(1, {extra_depth})) AS depth")
            .selectExpr(
                "*",
                f"xxhash64(root, depth, path >> 8 * ({PATH_DEPTH} - depth)) AS region",
            )
        )
        total = F.sum("count").over(Window.partitionBy("region")).alias("size")
        region_sizes = (
            prefixes.groupBy("region", "salt").count().select("region", "salt", total)
        )
        sized_prefixes = prefixes.join(region_sizes, ["region", "salt"]).drop("salt")
        eligible = sized_prefixes.filter(
            ~is_oversized | (F.col("depth") == extra_depth)
        )
        split_regions = first_per_key(eligible, ["doc_id", "root"], ["depth"]).filter(
            "size > 1"
        )
        root_regions = collisions.filter(~is_oversized).withColumnRenamed(
            "root", "region"
        )
        return root_regions.unionByName(split_regions.drop("root", "depth"))

    def neighbour_cells(self, regions: DataFrame) -> DataFrame:
        """Group each document with its closest neighbours in signature order.

        Returns ``(cell, doc_id, label)``. These few comparisons per document connect nearly all
        members of a duplicate cluster, regardless of its size.
        """
        row_hash = F.xxhash64("region", "doc_id")
        salt = F.pmod(row_hash, F.ceil(F.col("size") / _SORTED_RUN))
        window = Window.partitionBy("region", salt).orderBy("path", row_hash)
        # The longer the common prefix of two paths, the smaller their XOR.
        distance = (
            F.col("path").bitwiseXOR(F.lag("path").over(window)).bitwiseAND(0xFFFFFFFF)
        )
        adjacent = regions.select(
            "doc_id",
            F.lag("doc_id").over(window).alias("other"),
            distance.alias("distance"),
            row_hash.alias("draw"),
        ).filter("other IS NOT NULL")
        closest = first_per_key(
            adjacent, "doc_id", ["distance", "draw"], self.neighbours
        )
        members = closest.selectExpr(
            "least(doc_id, other) AS cell", "explode(array(doc_id, other)) AS member"
        )
        return members.distinct().selectExpr(
            "cell", "member AS doc_id", "member AS label"
        )

    def pivot_cells(self, regions: DataFrame) -> DataFrame:
        """Group each document with the ``pivot`` of each of its few largest regions.

        Returns ``(cell, doc_id)``. This connects documents that are similar to one member of a
        large group but not to each other, such as many edited copies of the same original.
        """
        pivots = regions.groupBy("doc_id", "n_shingles", "pivot").agg(
            F.max("size").alias("size")
        )
        top_pivots = first_per_key(
            pivots, "doc_id", [F.desc("size"), "pivot"], self.neighbours
        )
        members = with_group_totals(top_pivots, "pivot", self._load()).selectExpr(
            "xxhash64(pivot, pmod(xxhash64(doc_id), ceil(load))) AS cell",
            "explode(array(doc_id, pivot)) AS member",
        )
        return members.distinct().toDF("cell", "doc_id")

    def remaining_cells(self, regions: DataFrame) -> DataFrame:
        """Return ``(cell, doc_id, label)`` covering every pair in a region whose labels differ.

        Regions with the same minimum ``doc_id`` are merged, since the trees mostly agree. Within a
        merged region, documents with the highest-load label need no comparison with each other, so
        they get separate blocks. Each cell pairs a block of the remaining documents with any other
        block.
        """
        members = find_multi_label_regions(regions).select(
            "area", "doc_id", "label", "n_shingles"
        )
        members = materialize_with_shuffle_cleanup(members.distinct())
        block_counts = (
            members.groupBy("area", "label")
            .agg(self._load())
            .groupBy("area")
            .agg(
                F.expr("max((load, label)).label AS heaviest"),
                F.expr("ceil(max(load)) AS settled"),
                F.expr("ceil(sum(load) - max(load)) AS open"),
            )
        )
        block = "if(label = heaviest, open + pmod(draw, settled), pmod(draw, open))"
        return (
            skew_join(members, block_counts, "area")
            .withColumn("draw", F.xxhash64("doc_id"))
            .selectExpr("*", f"{block} AS block")
            .selectExpr(
                "*",
                "explode(sequence(0, open - 1 + if(block < open, settled, 0))) AS met",
            )
            .filter("met <> block")
            .selectExpr(
                "xxhash64(area, least(block, met), greatest(block, met)) AS cell",
                "doc_id",
                "label",
            )
        )

    def _load(self) -> Column:
        """Return an aggregate for the fractional number of blocks a group of documents needs."""
        return (
            F.sum(F.col("n_shingles") + _DOCUMENT_WEIGHT) / self.block_weight
        ).alias("load")
