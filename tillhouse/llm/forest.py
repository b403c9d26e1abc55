"""A forest of random-projection trees for maximum inner product search (MIPS).

Each node splits its vectors at their median projection onto the line through two of them. The trees are complete, so
each is stored as an array in which node ``n`` has children ``2n`` and ``2n + 1``.

Trees partition by distance, not inner product, so each vector is augmented with a component that raises its norm to
the maximum norm, and queries with a 0. This reduces MIPS to nearest-neighbour search (Bachrach et al., 2014).
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.vectors import rowwise_dot, normalize_rows


@dataclass(frozen=True)
class Forest:
    """Split hyperplanes by tree and node, and sample counts per leaf. Leaf IDs are unique across all trees."""

    normals: np.ndarray
    offsets: np.ndarray
    longest: float
    leaf_counts: np.ndarray | None = None

    @classmethod
    def grow(
        cls, sample: np.ndarray, longest: float, trees: int, leaf_rows: int, seed: int
    ) -> "Forest":
        """Build the deepest trees that still average at least ``leaf_rows`` sample vectors per leaf."""
        leaves = 1 << max((len(sample) // leaf_rows).bit_length() - 1, 0)
        forest = cls(
            np.zeros((trees, leaves, sample.shape[1] + 1), np.float32),
            np.zeros((trees, leaves)),
            longest,
        )
        points = forest._lifted(sample)
        rng = np.random.default_rng(seed)
        for normals, offsets in zip(forest.normals, forest.offsets):
            subsets = {1: points}
            for node in range(1, leaves):
                subset = subsets.pop(node)
                normals[node] = _sample_split_direction(subset, rng)
                proj = subset @ normals[node]
                offsets[node] = np.median(proj) if len(subset) else 0
                subsets[2 * node], subsets[2 * node + 1] = (
                    subset[proj <= offsets[node]],
                    subset[proj > offsets[node]],
                )
        leaf_counts = np.bincount(
            forest.leaves_of(sample).ravel(), minlength=trees * leaves
        )
        return cls(forest.normals, forest.offsets, longest, leaf_counts)

    @property
    def leaves_per_tree(self) -> int:
        return self.offsets.shape[1]

    @property
    def length(self) -> int:
        return self.normals.shape[2] - 1

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf ID in each tree."""
        points, leaf_ids = self._lifted(vectors), []
        for tree, (normals, offsets) in enumerate(zip(self.normals, self.offsets)):
            nodes = np.ones(len(points), np.int32)
            for _ in range(self.leaves_per_tree.bit_length() - 1):
                nodes = 2 * nodes + (
                    rowwise_dot(points, normals[nodes]) > offsets[nodes]
                )
            leaf_ids.append(nodes + (tree - 1) * self.leaves_per_tree)
        return np.stack(leaf_ids, axis=1)

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf IDs in best-first order.

        One priority queue holds the unexplored branches of all trees, ordered by the query's total distance to the
        hyperplanes crossed to reach them. This focuses the search on the trees that best fit the query.
        """
        direction = np.append(normalize_rows(query[None])[0], 0).astype(np.float32)
        margins = (
            np.einsum("tnd,d->tn", self.normals, direction) - self.offsets
        ).tolist()
        leaves = self.leaves_per_tree
        queue = [(0.0, tree, 1) for tree in range(len(margins))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < leaves:
                margin = margins[tree][node]
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + abs(margin), tree, node ^ 1))
            yield node + (tree - 1) * leaves

    def best_leaves(self, query: np.ndarray, leaves: int, least_rows: int) -> list[int]:
        """Return the top ``leaves`` leaf IDs, adding more until one tree's leaves cover ``least_rows`` sample vectors."""
        leaf_ids = []
        rows_per_tree = [0] * len(self.offsets)
        has_min_rows = False
        for leaf in self.search(query):
            leaf_ids.append(leaf)
            if not has_min_rows:
                tree = leaf // self.leaves_per_tree
                rows_per_tree[tree] += self.leaf_counts[leaf]
                has_min_rows = rows_per_tree[tree] >= least_rows
            if has_min_rows and len(leaf_ids) >= leaves:
                break
        return leaf_ids

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - rowwise_dot(scaled, scaled), 0))]
        ).astype(np.float32)


def _sample_split_direction(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Return the unit direction between two randomly chosen points, or a random direction if they coincide."""
    direction = (
        np.subtract(*points[rng.integers(len(points), size=2)])
        if len(points)
        else np.zeros(1)
    )
    return normalize_rows(
        (direction if direction.any() else rng.normal(size=points.shape[1]))[None]
    )[0]
