"""Multidimensional range partitioning of vectors using a k-d tree."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Relative tolerance for rounding error in rotated coordinates.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Cells:
    """A k-d tree split ``depth`` times along principal axes. Node i has children 2i and 2i + 1."""

    depth: int
    centre: np.ndarray
    rotation: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def from_sample(cls, sample: np.ndarray, depth: int) -> "Cells":
        """Build the tree, splitting each node at the sample median of the axis with most spread."""
        centre = np.median(sample, axis=0)
        clipped = np.clip(sample, *np.quantile(sample, [0.02, 0.98], axis=0)) - centre
        rotation = np.linalg.eigh(clipped.T @ clipped)[1]
        axes = np.zeros(2**depth, dtype=np.int32)
        thresholds = np.zeros(2**depth)
        points_by_node = {1: (sample - centre) @ rotation}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            if len(points):
                lower, median, upper = np.quantile(points, [0.2, 0.5, 0.8], axis=0)
                axes[node] = np.argmax(upper - lower)
                thresholds[node] = median[axes[node]]
            is_right = points[:, axes[node]] > thresholds[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[~is_right],
                points[is_right],
            )
        return cls(depth, centre, rotation, axes, thresholds)

    @property
    def count(self) -> int:
        return 2**self.depth

    def locate(self, vectors: np.ndarray) -> np.ndarray:
        """Return the 0-based index of the cell containing each vector."""
        rotated = (vectors - self.centre) @ self.rotation
        rows = np.arange(len(vectors))
        nodes = np.ones(len(vectors), dtype=np.int32)
        for _ in range(self.depth):
            nodes = 2 * nodes + (rotated[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - self.count

    def within_reach(
        self, vectors: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each cell that overlaps a query's search radius, with the matching query indices."""
        rotated = (vectors - self.centre) @ self.rotation
        sq_radii = (
            radii + ROUNDING_TOLERANCE * (radii + np.abs(rotated).sum(axis=1))
        ) ** 2
        # ``sq_dists`` holds the per-axis squared distance from each query to the node's region.
        stack = [(1, np.arange(len(vectors)), np.zeros_like(rotated))]
        while stack:
            node, query_indices, sq_dists = stack.pop()
            if node >= self.count:
                yield node - self.count, query_indices
                continue
            axis = self.axes[node]
            split_offset = rotated[query_indices, axis] - self.cuts[node]
            for child, signed_dist in (
                (2 * node, split_offset),
                (2 * node + 1, -split_offset),
            ):
                child_sq_dists = sq_dists.copy()
                child_sq_dists[:, axis] = np.maximum(
                    sq_dists[:, axis], np.maximum(signed_dist, 0) ** 2
                )
                overlaps = child_sq_dists.sum(axis=1) <= sq_radii[query_indices]
                if overlaps.any():
                    stack.append(
                        (child, query_indices[overlaps], child_sq_dists[overlaps])
                    )
