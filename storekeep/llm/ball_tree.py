"""Ball tree for branch-and-bound maximum inner product search over one shard's integer vectors.

A vector's score is bounded above by the score of its ball's centre plus the radius times the query norm (Ram and
Gray, 2012). Bounds are computed in floating point and rounded up. Scores are exact.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

NO_SCORE = np.iinfo(np.int64).min
NO_ID = np.iinfo(np.int64).max

_ROOT = 1
_ROUNDING_MARGIN = 1e-9


class BallTreeNode(NamedTuple):
    """A node with children ``2 * node`` and ``2 * node + 1``. Only leaves store ``ids`` and flattened ``points``."""

    node: int
    centre: np.ndarray
    radius: float
    least_id: int
    ids: np.ndarray
    points: np.ndarray


def build_ball_tree(
    ids: np.ndarray, points: np.ndarray, leaf_size: int, node: int = _ROOT
) -> Iterator[BallTreeNode]:
    """Yield tree nodes, splitting at the median along the axis between two distant points and breaking ties by id."""
    float_points = points.astype(float)
    centre = float_points.mean(axis=0)
    distances = np.linalg.norm(float_points - centre, axis=1)
    radius = distances.max() + _ROUNDING_MARGIN * (
        distances.max() + np.linalg.norm(centre)
    )
    num_stored = len(ids) if len(ids) <= leaf_size else 0
    yield BallTreeNode(
        node, centre, radius, ids.min(), ids[:num_stored], points[:num_stored].ravel()
    )
    if not num_stored:
        pivot = float_points[distances.argmax()]
        axis = (
            float_points[np.linalg.norm(float_points - pivot, axis=1).argmax()] - pivot
        )
        for child, indices in enumerate(
            np.array_split(np.lexsort((ids, float_points @ axis)), 2), 2 * node
        ):
            yield from build_ball_tree(ids[indices], points[indices], leaf_size, child)


class BallTreeSearch:
    """Top-k search of one tree for a batch of queries.

    Each query's top ``k`` is initialized with its floor, the ``k``-th best score and id from other shards. A row
    must beat the current ``k``-th result to be included, so pruning starts at the root. ``scored`` counts the
    query-row pairs that could not be pruned.
    """

    def __init__(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        floor_scores: np.ndarray,
        floor_ids: np.ndarray,
    ):
        self._own_ids = ids
        self._queries = queries
        self._real = queries.astype(float)
        self._lengths = np.linalg.norm(self._real, axis=1)
        # For each query and rank: the score, the id, and a flag set to 1 if this search found the result.
        self._places = np.column_stack([floor_scores, floor_ids, np.zeros_like(ids)])[
            :, None
        ].repeat(k, axis=1)
        self.scored = 0

    def run(
        self, nodes: dict[int, BallTreeNode]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, row ids and scores of the top-k results found in this tree."""
        all_queries = np.arange(len(self._queries))
        self._visit(
            nodes, nodes[_ROOT], all_queries, self._bounds(nodes[_ROOT], all_queries)
        )
        query_idx, ranks = np.nonzero(self._places[:, :, 2])
        return (
            query_idx,
            self._places[query_idx, ranks, 1],
            self._places[query_idx, ranks, 0],
        )

    def _bounds(self, node: BallTreeNode, query_idx: np.ndarray) -> np.ndarray:
        return np.floor(
            self._real[query_idx] @ node.centre + self._lengths[query_idx] * node.radius
        ).clip(min=NO_SCORE)

    def _visit(
        self,
        nodes: dict[int, BallTreeNode],
        node: BallTreeNode,
        query_idx: np.ndarray,
        bounds: np.ndarray,
    ) -> None:
        kth_scores, kth_ids, _ = self._places[query_idx, -1].T
        query_idx = query_idx[
            (bounds > kth_scores)
            | ((bounds == kth_scores) & (node.least_id <= kth_ids))
        ]
        if not len(query_idx):
            return
        if len(node.ids):
            self._score(node, query_idx)
            return
        # Each query visits the child with the higher bound first, raising the pruning threshold for the other.
        left = nodes[2 * node.node]
        right = nodes[2 * node.node + 1]
        left_bounds = self._bounds(left, query_idx)
        right_bounds = self._bounds(right, query_idx)
        left_first = left_bounds >= right_bounds
        self._visit(nodes, left, query_idx[left_first], left_bounds[left_first])
        self._visit(nodes, right, query_idx, right_bounds)
        self._visit(nodes, left, query_idx[~left_first], left_bounds[~left_first])

    def _score(self, leaf: BallTreeNode, query_idx: np.ndarray) -> None:
        scores = self._inner_products(leaf, query_idx)
        k = self._places.shape[1]
        self.scored += scores.size
        rows, columns = np.nonzero(scores >= self._places[query_idx, -1, :1])
        not_self_match = leaf.ids[columns] != self._own_ids[query_idx[rows]]
        rows = rows[not_self_match]
        columns = columns[not_self_match]
        updated = np.unique(query_idx[rows])
        candidates = np.column_stack(
            [scores[rows, columns], leaf.ids[columns], np.ones_like(rows)]
        )
        merged = np.vstack([self._places[updated].reshape(-1, 3), candidates])
        merged_query_idx = np.concatenate([updated.repeat(k), query_idx[rows]])
        order = np.lexsort((merged[:, 1], ~merged[:, 0], merged_query_idx))
        self._places[updated] = merged[
            order[
                np.searchsorted(merged_query_idx[order], updated)[:, None]
                + np.arange(k)
            ]
        ]

    def _inner_products(self, leaf: BallTreeNode, query_idx: np.ndarray) -> np.ndarray:
        """Compute inner products using the fastest dtype that represents every partial sum exactly."""
        points = leaf.points.reshape(len(leaf.ids), -1)
        max_magnitude = self._lengths[query_idx].max() * (
            np.linalg.norm(leaf.centre) + leaf.radius
        )
        if max_magnitude < 2**53:
            return (self._real[query_idx] @ points.T.astype(float)).astype(np.int64)
        if max_magnitude < 2**63:
            return self._queries[query_idx] @ points.T
        exact_scores = self._queries[query_idx].astype(object) @ points.T.astype(object)
        return exact_scores.clip(NO_SCORE + 1, -(NO_SCORE + 1)).astype(np.int64)
