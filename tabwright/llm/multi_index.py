"""The inverted multi-index of Babenko and Lempitsky (2012), for unit vectors.

Each half of a vector is quantized with its own codebook, and a pair of codes identifies a cell of
the product grid. Two small codebooks therefore partition the space into many cells.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_KMEANS_STEPS = 12
_TRIAL_PAIRS = 4_000


class MultiIndex(NamedTuple):
    """Codebooks for the first and second halves of a vector."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> "MultiIndex":
        """Fit up to ``n_centroids`` centroids for each half using k-means."""
        return cls(
            *(_kmeans(half, n_centroids) for half in np.array_split(sample, 2, axis=1))
        )

    def traverse(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield each vector's cell ids by increasing distance, starting with its assigned cell.

        This is the multi-sequence algorithm, vectorized over all inputs. With both codebooks sorted
        by distance, the next cell is the nearest among the first unvisited cells of the active rows.
        """
        halves = np.array_split(vectors, 2, axis=1)
        distances = [
            _distances(half, codebook)
            for half, codebook in zip(halves, self, strict=True)
        ]
        row_codes, column_codes = (
            np.argsort(dist, axis=1, kind="stable") for dist in distances
        )
        row_dists, column_dists = (np.sort(dist, axis=1) for dist in distances)
        column_dists = np.pad(column_dists, ((0, 0), (0, 1)), constant_values=np.inf)

        vec_idx = np.arange(len(vectors))
        n_visited = np.zeros(row_dists.shape, np.int64)
        frontier = row_dists + column_dists[:, :1]
        n_active_rows = 0
        for _ in range(len(self.first) * len(self.second)):
            row = frontier[:, : n_active_rows + 1].argmin(axis=1)
            column = n_visited[vec_idx, row]
            yield row_codes[vec_idx, row] * len(self.second) + column_codes[
                vec_idx, column
            ]
            n_visited[vec_idx, row] = column + 1
            frontier[vec_idx, row] = (
                row_dists[vec_idx, row] + column_dists[vec_idx, column + 1]
            )
            n_active_rows = max(n_active_rows, row.max() + 1)

    def cells_for_recall(self, sample: np.ndarray, cosine: float, recall: float) -> int:
        """Estimate how many cells to probe to reach ``recall`` for pairs at the cosine threshold.

        Each trial pair is a sample vector and a copy rotated to a similarity of exactly ``cosine``,
        in a direction along which the sample varies. A pair is found when the vector with the lower
        cell id probes the other's cell.
        """
        rng = np.random.default_rng(0)
        base, sample_a, sample_b = (rng.choice(sample, _TRIAL_PAIRS) for _ in range(3))
        direction = sample_a - sample_b + rng.normal(scale=1e-6, size=base.shape)
        direction -= base * np.sum(direction * base, axis=1, keepdims=True)
        direction /= np.maximum(
            np.linalg.norm(direction, axis=1, keepdims=True), 1e-300
        )
        rotated = cosine * base + math.sqrt(1 - cosine**2) * direction

        assigned_cells = next(self.traverse(base)), next(self.traverse(rotated))
        queries = np.where(
            (assigned_cells[0] < assigned_cells[1])[:, None], base, rotated
        )
        target_cells = np.maximum(*assigned_cells)
        n_found = 0
        for n_probes, cells in enumerate(self.traverse(queries), start=1):
            n_found += np.count_nonzero(cells == target_cells)
            if n_found >= recall * _TRIAL_PAIRS:
                return n_probes
        raise ValueError("recall must be at most 1")


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances without the point norm term, which is the same for all centroids."""
    return np.sum(centroids**2, axis=1) - 2 * points @ centroids.T


def _kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm, seeded with k-means++ so near-duplicates don't take every centroid."""
    rng = np.random.default_rng(0)
    seeds = [points[0]]
    min_sq_dists = np.full(len(points), np.inf)
    while len(seeds) < n_centroids:
        min_sq_dists = np.minimum(
            min_sq_dists, np.sum((points - seeds[-1]) ** 2, axis=1)
        )
        if not min_sq_dists.any():
            break
        seeds.append(rng.choice(points, p=min_sq_dists / min_sq_dists.sum()))
    centroids = np.array(seeds)
    for _ in range(_KMEANS_STEPS):
        chunks = np.array_split(points, len(points) // 2048 + 1)
        nearest = np.concatenate(
            [_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        for code in np.unique(nearest):
            centroids[code] = points[nearest == code].mean(axis=0)
    return centroids
