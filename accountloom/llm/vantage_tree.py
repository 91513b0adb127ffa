"""A vantage-point tree (Yianilos, SODA 1993) for batched maximum inner product search.

The inner product is not a metric, so vectors are scaled into the unit ball and lifted onto the
unit sphere with an extra coordinate, which is zero for queries. After this transform, a larger
inner product means a smaller Euclidean distance (Bachrach et al., RecSys 2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_ROUNDING_TOLERANCE = 1e-7


class _SplitNode(NamedTuple):
    vantage: np.ndarray
    radius: float
    inner: _SplitNode | np.ndarray
    outer: _SplitNode | np.ndarray


class Neighbours(NamedTuple):
    """Row indices and scores per query, best first. Missing results have row index -1."""

    rows: np.ndarray
    scores: np.ndarray
    compared: int
    """Number of (query, vector) pairs compared."""


class VantageTree:
    """An index of non-zero vectors."""

    def __init__(self, vectors: np.ndarray, leaf_size: int = 256) -> None:
        self.columns = np.ascontiguousarray(vectors.T)
        norms = np.linalg.norm(vectors, axis=1)
        self.scale = norms.max()
        self.shortest = norms.min() / self.scale
        extra_coordinate = np.sqrt(1 - (norms / self.scale) ** 2)
        self.points = np.column_stack([vectors / self.scale, extra_coordinate])
        self.root = self._grow(np.arange(len(vectors)), leaf_size)

    def search(
        self,
        queries: np.ndarray,
        k: int,
        factor: float = 1.0,
        excluded_rows: np.ndarray | None = None,
    ) -> Neighbours:
        """Return the top ``k`` rows by inner product per query, breaking ties by lowest row index.

        A subtree is pruned if the triangle inequality shows that it cannot beat the current
        ``k``-th score by a margin. The margin is ``1 - 1 / factor**2`` of the largest improvement
        possible for the shortest vector, so ``factor=1`` is exact and long vectors never widen it.
        For vectors of equal norm, a returned neighbour is at most ``factor`` times as far from the
        query's direction as the true one. Each query skips its entry in ``excluded_rows``.
        """
        n_queries = len(queries)
        norms = np.linalg.norm(queries, axis=1)
        excluded_rows = (
            np.full(n_queries, -1) if excluded_rows is None else excluded_rows
        )
        query_points = np.column_stack([queries / norms[:, None], np.zeros(n_queries)])
        columns = np.ascontiguousarray(queries.T)
        rows = np.full((n_queries, k), -1)
        scores = np.full((n_queries, k), -np.inf)
        kth_cosines = np.full(n_queries, -np.inf)
        search_radii = np.full(n_queries, np.inf)
        compared = 0

        # Search each query's primary leaf (the one containing it) first to get a pruning bound.
        for is_first_pass in (True, False):
            pass_radii = np.full(n_queries, -np.inf) if is_first_pass else search_radii
            root_state = np.arange(n_queries), np.ones(n_queries, bool)
            for leaf, query_ids, is_primary in _traverse_leaves(
                self.root, query_points, pass_radii, *root_state
            ):
                query_ids = query_ids[is_primary == is_first_pass]
                compared += len(query_ids) * len(leaf)
                cosines = query_points[query_ids] @ self.points[leaf].T
                thresholds = kth_cosines[query_ids]
                if is_first_pass and len(leaf) > k:
                    thresholds = np.partition(cosines, -k - 1, axis=1)[:, -k - 1]
                hit_queries, hit_rows = np.nonzero(
                    cosines >= thresholds[:, None] - _ROUNDING_TOLERANCE
                )
                is_allowed = excluded_rows[query_ids[hit_queries]] != leaf[hit_rows]
                hit_queries, hit_rows = (
                    query_ids[hit_queries[is_allowed]],
                    leaf[hit_rows[is_allowed]],
                )
                # Sum in a fixed order so that equal vectors get bit-identical scores.
                exact_scores = sum(
                    q[hit_queries] * v[hit_rows] for q, v in zip(columns, self.columns)
                )
                updated = _merge_top_k(
                    rows, scores, hit_queries, hit_rows, exact_scores
                )
                kth_cosines[updated] = scores[updated, -1] / (
                    norms[updated] * self.scale
                )
                relaxed = (
                    self.shortest - (self.shortest - kth_cosines[updated]) / factor**2
                )
                search_radii[updated] = (
                    _cosine_to_euclidean(np.maximum(kth_cosines[updated], relaxed))
                    + _ROUNDING_TOLERANCE
                )
        return Neighbours(rows, scores, compared)

    def _grow(self, rows: np.ndarray, leaf_size: int) -> _SplitNode | np.ndarray:
        if len(rows) <= leaf_size:
            return rows
        points = self.points[rows]
        # A vantage point far from the centroid gives the widest spread of distances.
        vantage = points[np.argmin(points @ points.mean(axis=0))].copy()
        distances = _cosine_to_euclidean(points @ vantage)
        mid = len(rows) // 2
        order = np.argpartition(distances, mid)
        children = (
            self._grow(rows[indices], leaf_size)
            for indices in (order[:mid], order[mid:])
        )
        return _SplitNode(vantage, distances[order[mid]], *children)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _traverse_leaves(
    node: _SplitNode | np.ndarray,
    query_points: np.ndarray,
    search_radii: np.ndarray,
    query_ids: np.ndarray,
    is_primary: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each leaf with the queries in range. ``search_radii`` may shrink between yields."""
    if not len(query_ids):
        return
    if isinstance(node, np.ndarray):
        yield node, query_ids, is_primary
        return
    signed_distances = (
        _cosine_to_euclidean((query_points[query_ids] * node.vantage).sum(axis=1))
        - node.radius
    )
    for child, is_near in (
        (node.inner, signed_distances < 0),
        (node.outer, signed_distances >= 0),
    ):
        in_range = is_near | (np.abs(signed_distances) <= search_radii[query_ids])
        yield from _traverse_leaves(
            child,
            query_points,
            search_radii,
            query_ids[in_range],
            (is_primary & is_near)[in_range],
        )


def _merge_top_k(
    rows: np.ndarray,
    scores: np.ndarray,
    hit_queries: np.ndarray,
    hit_rows: np.ndarray,
    hit_scores: np.ndarray,
) -> np.ndarray:
    """Merge hits into their queries' top-k lists in place, and return those query indices."""
    updated, k = np.unique(hit_queries), rows.shape[1]
    hit_queries = np.append(np.repeat(updated, k), hit_queries)
    hit_rows = np.append(rows[updated], hit_rows)
    hit_scores = np.append(scores[updated], hit_scores)
    order = np.lexsort((hit_rows, -hit_scores, hit_queries))
    top_k = order[np.searchsorted(hit_queries[order], updated)[:, None] + np.arange(k)]
    rows[updated], scores[updated] = hit_rows[top_k], hit_scores[top_k]
    return updated
