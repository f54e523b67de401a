"""Level-wise tree training: build class histograms, find the best splits and route rows.

``binned`` is always a matrix of bin indices with shape ``(n_features, n_rows)``.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabwright.operators.classifiers.growing.piles import Piles

NO_SPLIT = -1
NODE_DTYPE = np.dtype(
    [("feature", "<i4"), ("cut", "u1"), ("rows", "<i8"), ("positives", "<i8")]
)
# Number of traversal steps after which rows that have reached a leaf leave the active set.
_STRIDE = 4
# Maximum number of bins, across all open nodes, whose counts are cached between levels.
_MAX_CACHED_BINS = 1_000_000


class SplitRule(NamedTuple):
    """Parameters for splitting nodes. ``sizes`` holds the number of bins of each feature."""

    sizes: np.ndarray
    max_depth: int
    min_leaf_rows: int
    split_features: int


class Trees:
    """One or more trees stored as a flat node array, roots first and by default in level order.

    The children of split node ``i`` are ``left[i]`` and ``left[i] + 1``.
    """

    def __init__(
        self, nodes: np.ndarray, n_roots: int = 1, left: np.ndarray | None = None
    ):
        self.nodes, self.n_roots = nodes, n_roots
        self.is_split = nodes["feature"] != NO_SPLIT
        if left is None:
            left = n_roots + 2 * (np.cumsum(self.is_split) - 1)
        self.left = np.where(self.is_split, left, np.arange(len(nodes)))
        self._features = np.maximum(nodes["feature"], 0).astype(np.intp)
        self._cuts = np.where(self.is_split, nodes["cut"], np.uint8(255))

    @classmethod
    def from_row(cls, row: Mapping) -> "Trees":
        raw = pa.decompress(row["nodes"], row["n_nodes"] * NODE_DTYPE.itemsize, "zstd")
        return cls(np.frombuffer(raw, NODE_DTYPE), row["n_roots"])

    def as_row(self) -> dict:
        nodes = pa.compress(self.nodes.tobytes(), "zstd", asbytes=True)
        return {"n_roots": self.n_roots, "n_nodes": len(self.nodes), "nodes": nodes}

    def grafted(self, subtrees: Mapping[int, "Trees"]) -> "Trees":
        """Return a copy with leaves replaced by ``subtrees``, which is keyed by node index."""
        parts = [self, *subtrees.values()]
        starts = np.cumsum([0, *(len(part.nodes) for part in parts[:-1])])
        nodes = np.concatenate([part.nodes for part in parts])
        left = np.concatenate(
            [part.left + start for part, start in zip(parts, starts, strict=True)]
        )
        nodes[list(subtrees)], left[list(subtrees)] = (
            nodes[starts[1:]],
            left[starts[1:]],
        )
        return Trees(nodes, self.n_roots, left)

    def descend(
        self,
        binned: np.ndarray,
        rows: np.ndarray,
        node_ids: np.ndarray | int = 0,
        steps=math.inf,
    ) -> np.ndarray:
        """Return the node each row reaches from ``node_ids`` after at most ``steps`` levels."""
        node_ids = result = np.full(len(rows), node_ids)
        active = np.arange(len(rows))
        flat_bins = binned.ravel()
        while steps > 0 and len(
            active := active.compress(self.is_split.take(node_ids))
        ):
            node_ids = result.take(active)
            active_rows = rows.take(active)
            for _ in range(min(steps, _STRIDE)):
                bins = flat_bins.take(
                    self._features.take(node_ids) * binned.shape[1] + active_rows
                )
                node_ids = self.left.take(node_ids) + (bins > self._cuts.take(node_ids))
            result[active] = node_ids
            steps -= _STRIDE
        return result

    def leaves_before(self, subtree_leaf_counts: Mapping[int, int]) -> np.ndarray:
        """Count the leaves to the left of each node.

        ``subtree_leaf_counts`` maps each placeholder leaf to the number of leaves in its subtree.
        """
        levels, level = [], np.arange(self.n_roots)
        while len(level := level[self.is_split[level]]):
            levels.append((level, self.left[level]))
            level = np.concatenate([self.left[level], self.left[level] + 1])
        n_leaves = np.ones(len(self.nodes), np.int64)
        offsets = np.zeros(len(self.nodes), np.int64)
        n_leaves[list(subtree_leaf_counts)] = list(subtree_leaf_counts.values())
        for parents, left in reversed(levels):
            n_leaves[parents] = n_leaves[left] + n_leaves[left + 1]
        for parents, left in levels:
            offsets[left], offsets[left + 1] = (
                offsets[parents],
                offsets[parents] + n_leaves[left],
            )
        return offsets


class Sample(NamedTuple):
    """The weighted ``rows`` of one or more trees, each assigned to one of the open ``nodes``."""

    rows: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    nodes: np.ndarray

    @classmethod
    def of(cls, labels: np.ndarray, weights: np.ndarray) -> "Sample":
        """Assign the sampled rows to the roots. ``weights`` has shape ``(n_trees, n_rows)``."""
        nodes, rows = np.divmod(np.flatnonzero(weights > 0), weights.shape[1])
        return cls(
            rows,
            labels[rows].astype(np.intp),
            weights[nodes, rows].astype(float),
            nodes,
        )

    def moved_to(self, nodes: np.ndarray) -> "Sample":
        """Reassign the rows to ``nodes``, dropping those whose node index is negative."""
        valid = np.flatnonzero(nodes >= 0)
        sample = self._replace(nodes=nodes)
        return (
            sample
            if len(valid) == len(nodes)
            else Sample(*(arr.take(valid) for arr in sample))
        )

    def class_counts(self, n_nodes: int) -> np.ndarray:
        classes = self.nodes + self.labels * n_nodes
        return np.bincount(classes, self.weights, 2 * n_nodes).reshape(2, -1)

    def histograms(
        self, binned: np.ndarray, sizes: np.ndarray, candidates: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each row of ``candidates``, yield weighted class histograms of each node's feature."""
        classes = self.nodes + self.labels * candidates.shape[1]
        for features in candidates:
            n_bins = np.tile(sizes[features], 2)
            if (features == features[0]).all():
                bins = binned[features[0]].take(self.rows)
            else:
                flat_idx = (features * binned.shape[1]).take(self.nodes)
                flat_idx += self.rows
                bins = binned.ravel().take(flat_idx)
            hist_idx = (np.cumsum(n_bins) - n_bins).take(classes)
            hist_idx += bins
            yield np.bincount(hist_idx, self.weights, n_bins.sum()).reshape(2, -1)


class TreeBuilder:
    """Builds trees level by level. ``open`` lists the nodes of the last level that may be split.

    A node's key is a hash of its path and seeds its feature sampling, so a tree is the same
    regardless of which tasks train its subtrees.
    """

    def __init__(
        self,
        rule: SplitRule,
        keys: np.ndarray,
        class_counts: np.ndarray,
        depth: int = 0,
    ):
        self.rule = rule
        self.keys = keys
        self.depth = depth
        self.gains = np.zeros((len(keys), len(rule.sizes)))
        self.levels = []
        self._roots = np.arange(len(keys))
        self._add_level(class_counts.sum(axis=0), class_counts[1])

    @property
    def deepest(self) -> int:
        """The depth of the last non-empty level."""
        return self.depth if len(self.keys) else self.depth - 1

    def trees(self) -> Trees:
        return Trees(np.concatenate(self.levels), len(self.gains))

    def open_nodes(self) -> np.ndarray:
        """Return the indices of the open nodes in ``trees()``."""
        return sum(map(len, self.levels[:-1])) + self.open

    def candidates(self) -> np.ndarray:
        """Return the candidate split features, with one column per open node."""
        features = np.arange(len(self.rule.sizes))
        if self.rule.split_features >= len(features):
            return np.broadcast_to(features[:, None], (len(features), len(self.open)))
        hashes = splitmix64(
            self.keys[self.open, None] ^ splitmix64(features.astype(np.uint64))
        )
        return np.ascontiguousarray(np.argsort(hashes)[:, : self.rule.split_features].T)

    def split(
        self, candidates: np.ndarray, histograms: Iterable[np.ndarray]
    ) -> np.ndarray:
        """Add a level and return the indices of the split nodes among the previously open nodes."""
        level = self.levels[-1]
        rows, positives = (
            level[name][self.open].astype(float) for name in ("rows", "positives")
        )
        best = np.zeros((5, len(rows)))
        for features, counts in zip(candidates, histograms, strict=True):
            splits = _find_best_splits(self.rule, features, counts, rows, positives)
            best = np.where(splits[0] > best[0], splits, best)
        split_idx = np.flatnonzero(best[0] > 0)
        parents, (gains, features, cuts, left, left_positives) = (
            self.open[split_idx],
            best[:, split_idx],
        )
        level["feature"][parents], level["cut"][parents] = features, cuts
        np.add.at(
            self.gains,
            (self._roots[parents], features.astype(int)),
            gains * rows[split_idx],
        )
        self.keys = splitmix64(self.keys[parents, None] + np.uint64([1, 2])).ravel()
        self._roots, self.depth = np.repeat(self._roots[parents], 2), self.depth + 1
        self._add_level(
            np.column_stack([left, rows[split_idx] - left]).ravel(),
            np.column_stack(
                [left_positives, positives[split_idx] - left_positives]
            ).ravel(),
        )
        return split_idx

    def finish(self, partitions: Piles) -> None:
        """Build all remaining levels, starting from one partition of rows per root."""
        part_ids = self.open
        if self._has_large_nodes(partitions, part_ids):
            partitions, part_ids = self._split_large_nodes(partitions, part_ids)
        while len(self.open):
            candidates = self.candidates()
            histograms = partitions.histograms(part_ids, candidates)
            partitions, part_ids, _ = self._advance(
                partitions, part_ids, candidates, histograms
            )

    def _has_large_nodes(self, partitions: Piles, part_ids: np.ndarray) -> bool:
        n_bins = len(part_ids) * partitions.packing.n_bins
        n_updates = partitions.sizes[part_ids].sum() * self.rule.split_features
        return 0 < n_bins <= min(n_updates / 2, _MAX_CACHED_BINS)

    def _split_large_nodes(
        self, partitions: Piles, part_ids: np.ndarray
    ) -> tuple[Piles, np.ndarray]:
        """Split large nodes using histogram subtraction.

        Only the smaller child is counted. Subtracting it from the parent gives its sibling.
        """
        counts = np.empty((len(partitions.sizes), 2, partitions.packing.n_bins))
        partitions.count(counts)

        def get_histogram(features: np.ndarray) -> np.ndarray:
            sizes = self.rule.sizes[features]
            starts = part_ids * counts[0].size + partitions.packing.starts[features]
            hist_idx = np.repeat(
                starts - (np.cumsum(sizes) - sizes), sizes
            ) + np.arange(sizes.sum())
            return counts.ravel().take([hist_idx, hist_idx + counts.shape[2]])

        while True:
            candidates = self.candidates()
            histograms = map(get_histogram, candidates)
            partitions, part_ids, parents = self._advance(
                partitions, part_ids, candidates, histograms
            )
            if not self._has_large_nodes(partitions, part_ids):
                return partitions, part_ids
            parent_counts, counts = counts, np.empty(
                (len(partitions.sizes), *counts.shape[1:])
            )
            smaller = counts[: len(parents)]
            larger = counts[len(parents) :]
            partitions.count(smaller)
            parent_counts.take(parents, axis=0, out=larger, mode="clip")
            larger -= smaller

    def _advance(
        self,
        partitions: Piles,
        part_ids: np.ndarray,
        candidates: np.ndarray,
        histograms: Iterable,
    ) -> tuple[Piles, np.ndarray, np.ndarray]:
        """Split the open nodes, whose rows are in the partitions ``part_ids``.

        Returns the new partitions (smaller children first), the partition IDs of the new open
        nodes, and the IDs of the parent partitions that were split.
        """
        level, prev_open = self.levels[-1], self.open
        split_idx = self.split(candidates, histograms)
        if not len(self.open):
            return partitions, self.open, self.open
        order = np.argsort(part_ids[split_idx])
        parents = part_ids[split_idx[order]]
        nodes = level.take(prev_open[split_idx[order]])
        smaller_sides = self.levels[-1]["rows"].reshape(-1, 2).argmin(axis=1)[order]
        children = np.concatenate(
            [2 * order + smaller_sides, 2 * order + 1 - smaller_sides]
        )
        partitions = partitions.divided(
            parents, nodes["feature"], nodes["cut"], smaller_sides
        )
        return partitions, inverse_indices(children, len(children))[self.open], parents

    def _add_level(self, rows: np.ndarray, positives: np.ndarray) -> None:
        level = np.zeros(len(rows), NODE_DTYPE)
        level["feature"], level["rows"], level["positives"] = NO_SPLIT, rows, positives
        self.levels.append(level)
        can_split = (
            (0 < positives) & (positives < rows) & (rows >= 2 * self.rule.min_leaf_rows)
        )
        self.open = np.flatnonzero(can_split & (self.depth < self.rule.max_depth))


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of unsigned 64-bit integers."""
    keys = keys + np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def inverse_indices(indices: np.ndarray, size: int) -> np.ndarray:
    """Map each integer in ``range(size)`` to its position in ``indices``, or -1 if absent."""
    positions = np.full(size, -1)
    positions[indices] = np.arange(len(indices))
    return positions


def _impurity(rows: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Return the variance of a 0/1 label, which is half its Gini impurity."""
    return (positives - positives * positives / rows) / rows


def _find_best_splits(
    rule: SplitRule,
    features: np.ndarray,
    counts: np.ndarray,
    rows: np.ndarray,
    positives: np.ndarray,
) -> np.ndarray:
    """Find each node's best split, breaking ties by the lowest bin.

    Returns the gain, feature, threshold bin, and the left child's row and positive counts.
    """
    sizes = rule.sizes[features]
    totals = counts[0] + counts[1]
    starts = np.cumsum(sizes) - sizes
    nonempty = np.flatnonzero(totals > 0)
    node_starts = np.searchsorted(nonempty, starts)
    node_ids = np.repeat(
        np.arange(len(rows)), np.diff(node_starts, append=len(nonempty))
    )
    left = np.cumsum(totals[nonempty]) - (np.cumsum(rows) - rows)[node_ids]
    left_positives = (
        np.cumsum(counts[1][nonempty]) - (np.cumsum(positives) - positives)[node_ids]
    )
    parent = rows[node_ids]
    right = parent - left
    gains = _impurity(rows, positives)[node_ids] - left / parent * _impurity(
        left, left_positives
    )
    gains -= (
        right
        / parent
        * _impurity(np.maximum(right, 1), positives[node_ids] - left_positives)
    )
    gains = np.where(np.minimum(left, right) < max(rule.min_leaf_rows, 1), -1, gains)
    ties = np.flatnonzero(gains == np.maximum.reduceat(gains, node_starts)[node_ids])
    best = ties[np.searchsorted(ties, node_starts)]
    return np.array(
        [
            gains[best],
            features,
            nonempty[best] - starts,
            left[best],
            left_positives[best],
        ]
    )
