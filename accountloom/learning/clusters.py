"""Deterministic k-means over points with integer coordinates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountloom.sources.scratch import materialize

Centroid = tuple[float, ...]

POINTS_PER_TASK = 100_000

CONVERGENCE_TOLERANCE = 0.05
"""Fitting stops once no centroid moves farther than this, a small fraction of the grid spacing."""


def fit_centroids(
    df: DataFrame, columns: Sequence[str], k: int, seed: int
) -> list[Centroid]:
    """Fit the centroids of ``k`` non-empty clusters, or fewer if there are fewer distinct points.

    Duplicate points are aggregated into one weighted point, so k-means iterates over distinct
    points instead of all rows. The points are partitioned and sorted by value, which makes the
    result independent of the order and partitioning of the input.
    """
    points = materialize(df.groupBy(*columns).agg(F.count("*").alias("weight")))
    num_points = points.count()
    if num_points <= k:
        return sorted(
            tuple(map(float, point)) for point in points.select(*columns).collect()
        )

    num_partitions = 1 + num_points // POINTS_PER_TASK
    partitioned = points.repartition(num_partitions, *columns).sortWithinPartitions(
        *columns
    )
    vectors = VectorAssembler(inputCols=list(columns), outputCol="features").transform(
        partitioned
    )
    kmeans = KMeans(
        k=k, seed=seed, weightCol="weight", maxIter=100, tol=CONVERGENCE_TOLERANCE
    )
    centroids = [
        tuple(map(float, centroid)) for centroid in kmeans.fit(vectors).clusterCenters()
    ]
    return sorted(_reseed_empty_clusters(points, columns, centroids, k))


def with_nearest_centroid(
    df: DataFrame, columns: Sequence[str], centroids: Sequence[Centroid]
) -> DataFrame:
    """Add ``cluster_id`` (the index of the nearest centroid) and the ``squared_distance`` to it."""
    distances_sql = ", ".join(
        " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(columns, centroid)
        )
        for centroid in centroids
    )
    return (
        df.selectExpr(
            "*", f"cast(array({distances_sql}) AS array<double>) AS distances"
        )
        .selectExpr("*", "array_min(distances) AS squared_distance")
        .selectExpr(
            "*", "int(array_position(distances, squared_distance)) - 1 AS cluster_id"
        )
        .drop("distances")
    )


def _reseed_empty_clusters(
    points: DataFrame, columns: Sequence[str], centroids: list[Centroid], k: int
) -> list[Centroid]:
    """Drop empty clusters and reseed at the point farthest from its centroid until ``k`` exist."""
    while True:
        farthest_per_cluster = (
            with_nearest_centroid(points, columns, centroids)
            .groupBy("cluster_id")
            .agg(F.max(F.struct("squared_distance", *columns)).alias("point"))
            .collect()
        )
        centroids = sorted(centroids[row.cluster_id] for row in farthest_per_cluster)
        if len(centroids) == k:
            return centroids
        _, *farthest_point = max(row.point for row in farthest_per_cluster)
        centroids.append(tuple(map(float, farthest_point)))
