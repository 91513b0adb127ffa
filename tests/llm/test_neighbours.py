"""Test nearest-neighbour search against brute-force inner product search."""

import numpy as np
import pytest

from accountloom.llm import jobs
from accountloom.llm.neighbours import FACTOR, nearest_neighbours, recall
from accountloom.llm.vantage_tree import VantageTree
from tests.llm.corpus import add_duplicates_and_conflicting_columns
from tests.support import to_multiset, read_rows

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        candidate_ids = vectors.keys() - {query_id}
        ranked = sorted(
            (-float(np.dot(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in candidate_ids
        )
        rows += [
            (query_id, i + 1, vec_id, -neg_score)
            for i, (neg_score, vec_id) in enumerate(ranked[:k])
        ]
    return rows


def test_recall_on_sample_embeddings(spark, medium_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(medium_dir, "embeddings")
    }
    neighbours_df = jobs.embedding_neighbours(spark, medium_dir)
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert (
        recall(neighbours_df, spark.createDataFrame(expected, neighbours_df.schema))
        >= 0.99
    )
    rows = neighbours_df.collect()
    assert len(rows) == len(expected)
    for row in rows:
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )


def test_factor_one_is_exact_with_ties_duplicates_and_unequal_norms(spark):
    grid = np.random.default_rng(0).integers(-4, 5, (1500, 3)).astype(float)
    grid[::3] = [4, 4, -4]
    vectors = {
        vec_id: vector.tolist() for vec_id, vector in enumerate(grid) if vector.any()
    }
    embeddings_df = spark.createDataFrame(vectors.items(), SCHEMA)
    neighbours_df = nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id % 50 = 0"),
        7,
        1.0,
        600,
        block_size=16,
    )
    assert to_multiset(neighbours_df) == to_multiset(
        brute_force_top_k(
            vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 7
        )
    )


def test_larger_factor_compares_fewer_vectors():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 12))
    vectors = centres[rng.integers(30, size=6000)] + rng.normal(0, 0.2, (6000, 12))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    tree = VantageTree(vectors, leaf_size=32)
    queries = vectors[:100]
    exact, default, relaxed = (
        tree.search(queries, 10, factor) for factor in (1, FACTOR, 8)
    )
    assert np.array_equal(exact.rows, np.argsort(-queries @ vectors.T)[:, :10])
    assert relaxed.compared < default.compared < exact.compared < 0.3 * 100 * 6000
    assert (
        np.mean([np.isin(*rows).mean() for rows in zip(exact.rows, default.rows)])
        >= 0.95
    )


@pytest.mark.parametrize("spread", [0.2, 100])
@pytest.mark.parametrize("lengths", [[5], [10], [5, 7, 10]])
def test_high_norm_outliers_do_not_degrade_recall(lengths, spread):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 64))
    vectors = centres[rng.integers(30, size=8192)] + rng.normal(0, spread, (8192, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[-len(lengths) :] *= np.array(lengths)[:, None]
    result = VantageTree(vectors).search(vectors[:100], 20, FACTOR)
    expected = np.argsort(-vectors[:100] @ vectors.T)[:, :20]
    assert (
        np.mean([np.isin(*rows).mean() for rows in zip(expected, result.rows)]) >= 0.99
    )


def test_handles_edge_cases_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate([[1.0, 2.0], [-3.0, 0.5], [1.0, 2.0, 3.0], *invalid_vectors]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = add_duplicates_and_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA)
    )
    assert to_multiset(nearest_neighbours(embeddings_df, embeddings_df)) == to_multiset(
        [(0, 1, 1, -2.0), (1, 1, 0, -2.0)]
    )


def test_handles_empty_tables(spark):
    embeddings_df = spark.createDataFrame([(1, [1.0])], SCHEMA)
    assert nearest_neighbours(embeddings_df, embeddings_df.limit(0)).isEmpty()
    assert nearest_neighbours(embeddings_df.limit(0), embeddings_df).isEmpty()
