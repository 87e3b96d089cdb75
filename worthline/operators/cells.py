"""Balanced spatial partitioning (k-d tree) for the nearest neighbour search."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PartitionTree:
    """An array-backed k-d tree. Node ``i`` has the children ``2i`` and ``2i + 1``."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def around(cls, points: np.ndarray, min_cells: float) -> PartitionTree:
        """Build at least ``min_cells`` cells by median splits on the highest-variance axis."""
        num_cells = 2 ** math.ceil(math.log2(max(min_cells, 1)))
        axes = np.zeros(num_cells, int)
        cuts = np.full(num_cells, np.inf)
        points_by_node = {1: points}
        for node in range(1, num_cells):
            subset = points_by_node.pop(node)
            if len(subset):
                axes[node] = subset.var(axis=0).argmax()
                values = subset[:, axes[node]]
                second_smallest = values[values > values.min()].min(initial=np.inf)
                cuts[node] = max(np.median(values), second_smallest)
            is_right = subset[:, axes[node]] >= cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                subset[~is_right],
                subset[is_right],
            )
        return cls(axes, cuts)

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point."""
        return self._descend(points, np.full(len(points), -1.0))[1]

    def nearby(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point's index with every cell within its radius, excluding its own cell."""
        point_idx, cell_ids = self._descend(points, radii)
        return point_idx[len(points) :], cell_ids[len(points) :]

    def _descend(
        self, points: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the tree for each point, taking both branches where its radius crosses a split."""
        point_idx = np.arange(len(points))
        nodes = np.ones(len(points), int)
        cell_offsets = np.zeros_like(points)
        for _ in range(len(self.axes).bit_length() - 1):
            offset = points[point_idx, self.axes[nodes]] - self.cuts[nodes]
            far_offsets = cell_offsets.copy()
            far_offsets[np.arange(len(point_idx)), self.axes[nodes]] = offset
            crosses = np.isfinite(offset) & (
                np.linalg.norm(far_offsets, axis=1) <= radii[point_idx]
            )
            near_children = 2 * nodes + (offset >= 0)
            point_idx = np.concatenate([point_idx, point_idx[crosses]])
            nodes = np.concatenate([near_children, near_children[crosses] ^ 1])
            cell_offsets = np.concatenate([cell_offsets, far_offsets[crosses]])
        return point_idx, nodes
