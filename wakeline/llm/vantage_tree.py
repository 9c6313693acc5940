"""Vantage-point trees (Yianilos, 1993) over 64-bit fingerprints, with branches that overlap at their boundary.

Each node partitions its fingerprints by Hamming distance from one of them, the vantage point. By the triangle
inequality, two fingerprints within `radius` of each other have distances that differ by at most `radius`. The inner
branch overlaps the outer branch by that margin, so every such pair shares at least one branch and no cross-branch
comparisons are needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LEAF_SIZE = 192
_VANTAGE_CANDIDATES = 6
_MAX_BRANCH_SHARE = 0.7
_COMPARISON_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class HammingSubspace:
    """A Hamming space restricted to the bits in `mask`, with a search `radius`."""

    mask: int
    radius: int

    def distances(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & np.uint64(self.mask))


def split_into_subspaces(max_distance: int) -> list[HammingSubspace]:
    """Return two 32-bit subspaces such that any pair within `max_distance` is within the radius in at least one.

    Halving the radius reduces overlap: a branch retains 65% of its node's points at radius 3 over 64 bits, but only
    57% at radius 1 over 32 bits.
    """
    return [
        HammingSubspace(0xFFFFFFFF << shift, max_distance // 2) for shift in (0, 32)
    ]


@dataclass(frozen=True)
class Boundary:
    """A node split. The outer branch is beyond `distance` from the vantage point; the inner overlaps it by the radius."""

    view: HammingSubspace
    vantage: np.uint64
    distance: int

    def divide(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = self.view.distances(points, self.vantage)
        return (
            points[distances <= self.distance + self.view.radius],
            points[distances > self.distance],
        )


def _choose_boundary(points: np.ndarray, subspace: HammingSubspace) -> Boundary | None:
    """Return the candidate split that minimizes the larger branch, or None if the points are too close to split."""
    best_boundary = None
    best_size = _MAX_BRANCH_SHARE * len(points)
    for vantage in points[
        np.linspace(0, len(points) - 1, _VANTAGE_CANDIDATES, dtype=int)
    ]:
        cum_counts = np.bincount(
            subspace.distances(points, vantage), minlength=65 + subspace.radius
        ).cumsum()
        max_branch_sizes = np.maximum(
            cum_counts[subspace.radius :], len(points) - cum_counts[:65]
        )
        if max_branch_sizes.min() <= best_size:
            best_boundary = Boundary(subspace, vantage, int(max_branch_sizes.argmin()))
            best_size = max_branch_sizes.min()
    return best_boundary


@dataclass(frozen=True)
class Tree:
    """A vantage-point tree stored as boundaries by node id. The root is 1; node `n` has children `2n` and `2n + 1`."""

    boundaries: dict[int, Boundary]

    @classmethod
    def grow(
        cls, points: np.ndarray, subspaces: list[HammingSubspace], leaf_size: float
    ) -> "Tree":
        """Build a tree by splitting each node larger than `leaf_size` in the first subspace that has a valid split."""
        boundaries, stack = {}, [(1, points)]
        while stack:
            node_id, node_points = stack.pop()
            candidates = (
                _choose_boundary(node_points, subspace)
                for subspace in subspaces
                if len(node_points) > leaf_size
            )
            if boundary := next(filter(None, candidates), None):
                boundaries[node_id] = boundary
                stack += enumerate(boundary.divide(node_points), 2 * node_id)
        return cls(boundaries)

    def leaves(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Route points through the tree and yield the id and points of each non-empty leaf."""
        stack = [(1, points)]
        while stack:
            node_id, node_points = stack.pop()
            if len(node_points) and node_id in self.boundaries:
                stack += enumerate(
                    self.boundaries[node_id].divide(node_points), 2 * node_id
                )
            elif len(node_points):
                yield node_id, node_points


def find_near_pairs(
    points: np.ndarray, subspace: HammingSubspace, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of distinct points within `max_distance`, in bounded batches.

    Only pairs that are also within the subspace's radius are guaranteed to be found.
    """
    tree = Tree.grow(
        points, [subspace, HammingSubspace((1 << 64) - 1, max_distance)], _LEAF_SIZE
    )
    for _, leaf_points in tree.leaves(points):
        batch_size = max(_COMPARISON_BATCH_SIZE // len(leaf_points), 1)
        for start in range(0, len(leaf_points), batch_size):
            remaining = leaf_points[start:]
            left, right = np.nonzero(
                np.bitwise_count(remaining[:batch_size, None] ^ remaining)
                <= max_distance
            )
            if (is_ordered := left < right).any():
                yield remaining[left[is_ordered]], remaining[right[is_ordered]]
