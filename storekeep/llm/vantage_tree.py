"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming distance.

A node assigns points within ``bound`` of its vantage point to its inner branch and the rest to its outer branch. By
the triangle inequality, an outer point can be within ``radius`` of an inner one only if it is within
``bound + radius`` of the vantage point. Those points are replicated to the inner branch; for all others it is pruned.

Each point has a replica mask of the levels at which it was replicated. Two points replicated at the same level are
also compared in the outer branch, so skipping that pair in the inner branch yields every pair exactly once.

A node is not split if its distances barely vary. Its points then differ in only a few bits and, because they are
distinct, their number is bounded no matter how many documents share them.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# A replica mask has 64 bits, one per level: half for the shard tree and half for the tree within a shard.
_LEVELS = 32
_LEAF_POINTS = 256
_VANTAGE_TRIALS = 6
_MIN_SAVING = 0.03
_COMPARISON_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class ShardTree:
    """The upper levels of a tree, with shards as leaves. A node's outer child is stored right after its inner child."""

    radius: int
    vantage: np.ndarray
    bound: np.ndarray
    inner_child: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, radius: int, leaf_size: int) -> "ShardTree":
        """Split until each leaf has at most ``leaf_size`` sample points, or splitting it would save no work."""
        nodes = [(sample, 0)]
        vantages = []
        bounds = []
        children = []
        for points, level in nodes:
            split = (
                _find_best_split(points, radius)
                if len(points) > leaf_size and level < _LEVELS
                else None
            )
            vantage, bound, distances = split or (0, 0, None)
            vantages.append(vantage)
            bounds.append(bound)
            children.append(len(nodes) if split else 0)
            if split:
                nodes += [
                    (points[distances <= bound + radius], level + 1),
                    (points[distances > bound], level + 1),
                ]
        return cls(
            radius, np.array(vantages, np.uint64), np.array(bounds), np.array(children)
        )

    def route(
        self, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield arrays of shards, points and replica masks, with one entry per shard that a point is routed to."""
        nodes = np.zeros(len(points), np.int64)
        masks = np.zeros(len(points), np.uint64)
        level = 0
        while len(points):
            is_leaf = self.inner_child[nodes] == 0
            yield nodes[is_leaf], points[is_leaf], masks[is_leaf]
            excess_distance = (
                np.bitwise_count(points ^ self.vantage[nodes]) - self.bound[nodes]
            )
            is_inner = ~is_leaf & (excess_distance <= self.radius)
            is_outer = ~is_leaf & (excess_distance > 0)
            masks = np.concatenate(
                [
                    (masks | (is_outer.astype(np.uint64) << level))[is_inner],
                    masks[is_outer],
                ]
            )
            nodes = np.concatenate(
                [
                    self.inner_child[nodes[is_inner]],
                    self.inner_child[nodes[is_outer]] + 1,
                ]
            )
            points = np.concatenate([points[is_inner], points[is_outer]])
            level = level + 1


def close_pairs(
    points: np.ndarray, masks: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (left, right) arrays of the pairs within ``radius`` assigned to the shard with these distinct points."""
    stack = [(points, masks, _LEVELS)]
    while stack:
        points, masks, level = stack.pop()
        split = (
            _find_best_split(points, radius)
            if len(points) > _LEAF_POINTS and level < 2 * _LEVELS
            else None
        )
        if split is None:
            yield from _compare(points, masks, radius)
            continue
        _, bound, distances = split
        is_inner = distances <= bound + radius
        is_outer = distances > bound
        stack.append(
            (
                points[is_inner],
                (masks | (is_outer.astype(np.uint64) << level))[is_inner],
                level + 1,
            )
        )
        stack.append((points[is_outer], masks[is_outer], level + 1))


def _find_best_split(
    points: np.ndarray, radius: int
) -> tuple[np.uint64, int, np.ndarray] | None:
    """Return the sampled vantage point and bound that leave the fewest pairs, and all distances to that point."""
    best_split = None
    min_pair_fraction = 1 - _MIN_SAVING
    for vantage in points[:: -(-len(points) // _VANTAGE_TRIALS)]:
        distances = np.bitwise_count(points ^ vantage)
        distance_cdf = np.cumsum(np.bincount(distances, minlength=65 + radius)) / len(
            points
        )
        pair_fractions = distance_cdf[radius:] ** 2 + (1 - distance_cdf[:65]) ** 2
        if pair_fractions.min() < min_pair_fraction:
            best_split = (vantage, int(pair_fractions.argmin()), distances)
            min_pair_fraction = pair_fractions.min()
    return best_split


def _compare(
    points: np.ndarray, masks: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    step = 1 + _COMPARISON_BATCH_SIZE // (1 + len(points))
    for start in range(0, len(points), step):
        is_close = (
            np.bitwise_count(points[start : start + step, None] ^ points[start:])
            <= radius
        )
        left, right = (
            index + start
            for index in np.divmod(np.flatnonzero(is_close), is_close.shape[1])
        )
        should_emit = (left < right) & (masks[left] & masks[right] == 0)
        if should_emit.any():
            yield points[left[should_emit]], points[right[should_emit]]
