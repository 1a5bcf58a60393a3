"""A k-d tree that stores the bounding box of each node's points."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

# Approximate number of points sampled from a node to choose its split.
_SPLIT_SAMPLE = 256


@dataclass(frozen=True)
class BoxTree:
    """Node 0 is the root. A node's children are ``child`` and ``child + 1``; a leaf has ``child`` 0."""

    child: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, leaf_size: int) -> BoxTree:
        """Build a tree, splitting until each leaf has at most ``leaf_size`` points or only identical points."""
        queue, nodes = [points], []
        for node, node_points in enumerate(queue):
            queue[node] = None
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            child, axis, split_value = 0, 0, 0.0
            if len(node_points) > leaf_size and (low < high).any():
                child, (axis, split_value) = len(queue), _choose_split(
                    node_points, low, high
                )
                is_above = node_points[:, axis] > split_value
                queue += [node_points[~is_above], node_points[is_above]]
            nodes.append((child, axis, split_value, low, high))
        return cls(*map(np.array, zip(*nodes)))

    def with_leaf_boxes(
        self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> BoxTree:
        """Return a copy with the same splits and new bounding boxes, so a tree built on a sample covers all points."""
        tree = replace(self, low=self.low.copy(), high=self.high.copy())
        tree.low[leaves], tree.high[leaves] = low, high
        for node in np.flatnonzero(self.child)[::-1]:
            children = slice(self.child[node], self.child[node] + 2)
            tree.low[node], tree.high[node] = tree.low[children].min(axis=0), tree.high[
                children
            ].max(axis=0)
        return tree

    def home_leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf each point is assigned to by following the splits."""
        nodes = np.zeros(len(points), np.int32)
        while (active_rows := np.flatnonzero(self.child[nodes])).size:
            current = nodes[active_rows]
            nodes[active_rows] = self.child[current] + (
                points[active_rows, self.axis[current]] > self.cut[current]
            )
        return nodes

    def leaves_near(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf with the indices of points within radius of its box. Radii may shrink during iteration."""
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            deltas = points[rows]
            deltas -= deltas.clip(self.low[node], self.high[node])
            rows = rows[np.einsum("ij,ij->i", deltas, deltas) <= squared_radii[rows]]
            if rows.size and self.child[node]:
                stack += [(self.child[node] + 1, rows), (self.child[node], rows)]
            elif rows.size:
                yield node, rows


def _choose_split(
    points: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[int, float]:
    """Return the axis with the largest spread and a split value near the median that leaves neither side empty."""
    sample = points[:: max(1, len(points) // _SPLIT_SAMPLE)]
    medians = np.median(sample, axis=0)
    axis = int(np.where(low < high, np.abs(sample - medians).mean(axis=0), -1).argmax())
    return axis, min(medians[axis], np.nextafter(high[axis], -np.inf))
