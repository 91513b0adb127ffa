"""Nearest neighbour search by inner product, using one vantage-point tree per vector shard."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from accountloom.llm.vantage_tree import VantageTree
from accountloom.sources.scratch import materialize

FACTOR = 1.25
SHARD_SIZE = 8192
BLOCK_SIZE = 4096

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    factor: float = FACTOR,
    shard_size: int = SHARD_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the top ``k`` inner products found per query.

    Both inputs have ``vec_id`` and ``embedding`` columns. Vectors are partitioned into shards and
    queries into blocks by a hash of their id, so duplicate vectors cause no skew. Every block is
    searched against every shard. ``factor`` controls pruning: 1 gives exact results, and higher
    values skip more of each tree.

    Scores are computed in double precision on the original vectors, ties go to the smaller
    ``vec_id``, and a query never matches its own id. Rows are dropped if the id is null or the
    vector is null, all zeros, or contains a null or non-finite value. Vectors with different
    dimensions are not compared. Duplicate ids keep the lexicographically greatest vector. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or factor < 1:
        raise ValueError("k and factor must be at least 1")
    vectors, queries = (materialize(_clean_vectors(df)) for df in (vectors, queries))
    num_shards = math.ceil(vectors.count() / shard_size) or 1
    num_blocks = math.ceil(queries.count() / block_size) or 1

    def assign_bucket(num_buckets: int) -> Column:
        return F.pmod(F.hash("vec_id"), F.lit(num_buckets))

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not (shard.num_rows and block.num_rows):
            return _RESULT_SCHEMA.empty_table()
        (ids, points), (query_ids, query_points) = _to_numpy(shard), _to_numpy(block)
        self_indices = np.where(
            np.isin(query_ids, ids), np.searchsorted(ids, query_ids), -1
        )
        indices, scores, _ = VantageTree(points).search(
            query_points, k, factor, self_indices
        )
        hits = np.nonzero(indices >= 0)
        return pa.table(
            [query_ids[hits[0]], ids[indices[hits]], scores[hits]],
            schema=_RESULT_SCHEMA,
        )

    # Each group is compute-heavy for its size in bytes, so Spark must not coalesce the partitions.
    num_tasks = min(
        num_shards * num_blocks,
        16 * vectors.sparkSession.sparkContext.defaultParallelism,
    )
    group_keys = ("shard", "block", "dimensions")
    vector_shards, query_blocks = (
        df.withColumn("shard", shard)
        .withColumn("block", block)
        .repartition(num_tasks, *group_keys)
        for df, shard, block in (
            (vectors, assign_bucket(num_shards), explode_buckets(num_blocks)),
            (queries, explode_buckets(num_shards), assign_bucket(num_blocks)),
        )
    )
    cogrouped = vector_shards.groupBy(*group_keys).cogroup(
        query_blocks.groupBy(*group_keys)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    matches = cogrouped.applyInArrow(search, from_arrow_schema(_RESULT_SCHEMA))
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        f"rank <= {k}"
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours that were retrieved, or 1 if there are none."""
    hits = exact.join(retrieved, ["query_id", "vec_id"], "left_semi").count()
    total = exact.count()
    return hits / total if total else 1.0


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> abs(x) < double('infinity'))"
    return (
        df.where(
            f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("dimensions", F.size("embedding"))
    )


def _to_numpy(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(
        table.num_rows, -1
    )
