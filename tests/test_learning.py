"""Tests for ML models: holdout accuracy, data leakage and degenerate input."""

from datetime import date

import numpy as np
import pytest
from accountloom.learning import clusters
from accountloom.synthetic import words


def area_under_roc(pairs):
    """Compute ROC AUC from (probability, label) pairs, giving ties half credit."""
    pairs = list(pairs)
    positives = np.array([p for p, label in pairs if label is True])[:, None]
    negatives = np.array([p for p, label in pairs if label is False])[None, :]
    return ((positives > negatives) + (positives == negatives) / 2).mean()


def probabilities(predictions_df):
    return {row[0]: row[1] for row in predictions_df.collect()}


@pytest.mark.parametrize("points", [0, 1, 5, 6, 9])
def test_no_cluster_is_empty_given_enough_distinct_points(spark, points):
    values = [0] * 5_000 * min(points, 1) + [10**power for power in range(points - 1)]
    df = spark.createDataFrame([(value,) for value in values], "x int")
    clustered_df = clusters.with_nearest_centroid(
        df, ["x"], clusters.fit_centroids(df, ["x"], 5, 1)
    )
    assert {row.cluster_id for row in clustered_df.collect()} == set(
        range(min(points, 5))
    )
