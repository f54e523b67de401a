"""Pairwise distances between two blocks of points, computed within a single task."""

from collections.abc import Iterator

import numpy as np

# Distances per batch, chosen so that a batch fits in the CPU cache.
BATCH_ENTRIES = 100_000
# With fewer queries per batch, reading the corpus dominates the cost of the matrix product.
MIN_BATCH_QUERIES = 16
# Up to this many distances per radius, sorting is cheaper than a linear scan for each radius.
SORT_THRESHOLD_PER_RADIUS = 512
# The matrix product loses precision for squared distances below this fraction of the squared norm.
CANCELLATION_THRESHOLD = 1e-4
# Relative error bound for the squared distances that are not recomputed exactly.
RELATIVE_ERROR = 1e-9


def _iter_approx_distance_batches(
    queries: np.ndarray, corpus: np.ndarray
) -> Iterator[tuple]:
    """Yield each batch's slice, approximate squared distances and per-query cancellation bounds."""
    origin = np.median(corpus[:: max(len(corpus) // 32, 1)], axis=0)
    left, right = queries - origin, corpus - origin
    sq_norms = (left**2).sum(axis=1, keepdims=True)
    left = np.hstack([left, sq_norms, np.ones_like(sq_norms)])
    right = np.vstack([-2 * right.T, np.ones(len(right)), (right**2).sum(axis=1)])
    batch_size = max(BATCH_ENTRIES // len(corpus), MIN_BATCH_QUERIES)
    for start in range(0, len(queries), batch_size):
        batch = slice(start, start + batch_size)
        yield batch, left[batch] @ right, CANCELLATION_THRESHOLD * sq_norms[batch, 0]


def squared_strips(
    queries: np.ndarray, corpus: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each query batch's slice and its squared distances to every corpus point."""
    for batch, sq_dists, cancellation_bounds in _iter_approx_distance_batches(
        queries, corpus
    ):
        rows, columns = _where(sq_dists <= cancellation_bounds[:, None])
        sq_dists[rows, columns] = _compute_exact_squared_distances(
            queries[batch], corpus, rows, columns
        )
        yield batch, sq_dists


def _compute_exact_squared_distances(
    queries: np.ndarray, corpus: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    return ((queries.take(rows, axis=0) - corpus.take(columns, axis=0)) ** 2).sum(
        axis=1
    )


def _where(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _compute_kth_radius(sq_dists: np.ndarray, k: int) -> np.ndarray:
    return np.sqrt(
        np.partition(sq_dists, k - 1, axis=1)[:, k - 1] * (1 + RELATIVE_ERROR)
    )


def compute_kth_distance(queries: np.ndarray, corpus: np.ndarray, k: int) -> np.ndarray:
    """Return a radius per query containing ``k`` corpus points, or infinity if there are fewer."""
    if len(corpus) < k:
        return np.full(len(queries), np.inf)
    return np.concatenate(
        [_compute_kth_radius(s, k) for _, s in squared_strips(queries, corpus)]
    )


def find_nearest(
    queries: np.ndarray, corpus: np.ndarray, radii: np.ndarray, k: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the ``k`` nearest corpus points within each query's radius.

    Returns query indices, corpus indices and exact distances. Points that tie with the ``k``-th
    neighbour, to within ``tolerance``, are included.
    """
    matches = []
    for batch, sq_dists, cancellation_bounds in _iter_approx_distance_batches(
        queries, corpus
    ):
        batch_queries = queries[batch]
        batch_radii = radii[batch].copy()
        # Select all candidate pairs in one scan, so later filters only check the candidates.
        candidate_bounds = np.maximum(
            (batch_radii + tolerance) ** 2 * (1 + 3 * RELATIVE_ERROR),
            cancellation_bounds,
        )
        rows, columns = _where(sq_dists <= candidate_bounds[:, None])
        pair_sq_dists = sq_dists[rows, columns]
        if len(
            imprecise := np.flatnonzero(pair_sq_dists <= cancellation_bounds.take(rows))
        ):
            pairs = rows[imprecise], columns[imprecise]
            pair_sq_dists[imprecise] = sq_dists[pairs] = (
                _compute_exact_squared_distances(batch_queries, corpus, *pairs)
            )
        exceeds_k = (
            np.bincount(
                rows[pair_sq_dists <= (batch_radii**2).take(rows)],
                minlength=len(batch_radii),
            )
            > k
        )
        if exceeds_k.any():
            batch_radii[exceeds_k] = _compute_kth_radius(sq_dists[exceeds_k], k)
        in_radius = pair_sq_dists <= (
            (batch_radii + tolerance) ** 2 * (1 + RELATIVE_ERROR)
        ).take(rows)
        rows = rows[in_radius]
        columns = columns[in_radius]
        distances = np.sqrt(
            _compute_exact_squared_distances(batch_queries, corpus, rows, columns)
        )
        matches.append((rows + batch.start, columns, distances))
    return tuple(map(np.concatenate, zip(*matches, strict=True)))


def sum_weights_within_radii(
    queries: np.ndarray, corpus: np.ndarray, weights: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Sum the weights of the corpus points strictly within each radius of each query."""
    totals = np.zeros(radii.shape, dtype=np.int64)
    sq_radii = np.maximum(radii, 0) ** 2
    non_unit_indices = np.flatnonzero(weights != 1)
    for batch, sq_dists in squared_strips(queries, corpus):
        non_unit_in_radius = (
            sq_dists[:, None, non_unit_indices] < sq_radii[batch, :, None]
        )
        totals[batch] = non_unit_in_radius @ (weights[non_unit_indices] - 1)
        totals[batch] += _count_below(sq_dists, sq_radii[batch])
    return totals


def _count_below(sq_dists: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Count each row's values below each of its thresholds. May sort ``sq_dists`` in place."""
    if sq_dists.shape[1] <= SORT_THRESHOLD_PER_RADIUS * thresholds.shape[1]:
        sq_dists.sort(axis=1)
        return np.array(list(map(np.searchsorted, sq_dists, thresholds)))
    counts = np.zeros(thresholds.shape, np.int64)
    for row, col in np.argwhere(
        thresholds > sq_dists.min(axis=1, keepdims=True)
    ).tolist():
        counts[row, col] = np.count_nonzero(sq_dists[row] < thresholds[row, col])
    return counts
