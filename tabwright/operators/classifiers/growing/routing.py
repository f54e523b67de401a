"""Vectorized traversal of a tree's top levels, using one row bitmap per node.

A level costs a few bits per row for each of its nodes. Up to a few hundred nodes, that is cheaper
than looking up every row's node, feature, bin and threshold.
"""

import numpy as np

from tabwright.operators.classifiers.growing.bins import MAX_SUPPORTED_BINS, as_binary
from tabwright.operators.classifiers.growing.levels import Trees

_TOP_LEVELS = 12
_TOP_SPLITS = 256


def deduplicate_binned_rows(binned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct binned rows and each input row's index among them."""
    encoded = as_binary(binned.T).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    unique_idx = np.empty(len(encoded.dictionary), np.intp)
    unique_idx[inverse] = np.arange(len(inverse))
    return binned.take(unique_idx, axis=1), inverse


class BinnedBatch:
    """A batch of binned rows that caches a bitmap of the rows above each requested threshold."""

    def __init__(self, binned: np.ndarray):
        self.binned = np.ascontiguousarray(binned)
        self.rows = np.arange(binned.shape[1])
        self.all_rows = np.packbits(np.ones((1, len(self.rows)), bool), axis=1)
        self._places, self._above = (
            np.zeros(len(binned) * MAX_SUPPORTED_BINS, np.intp),
            self.all_rows,
        )

    def above(self, split_keys: np.ndarray) -> np.ndarray:
        """Return a bitmap of the rows above the threshold for each split.

        A split key is ``feature * MAX_SUPPORTED_BINS + cut``.
        """
        if not (cache_idx := self._places.take(split_keys)).all():
            missing_keys = np.unique(split_keys[cache_idx == 0])
            features, cuts = np.divmod(missing_keys, MAX_SUPPORTED_BINS)
            bitmaps = np.packbits(
                self.binned[features] > cuts.astype(np.uint8)[:, None], axis=1
            )
            self._places[missing_keys] = len(self._above) + np.arange(len(missing_keys))
            self._above, cache_idx = np.concatenate(
                [self._above, bitmaps]
            ), self._places.take(split_keys)
        return self._above.take(cache_idx, axis=0)


class TreeTraversal:
    """Routes rows through the first ``steps`` levels below ``root``."""

    def __init__(self, trees: Trees, root: int, steps: int):
        self._trees = trees
        self.steps = steps
        self._levels = []
        level = self._ends = np.array([root])
        for _ in range(min(steps, _TOP_LEVELS)):
            split_idx = np.flatnonzero(trees.is_split[level])
            if not 0 < len(split_idx) <= _TOP_SPLITS:
                break
            nodes = trees.nodes.take(level[split_idx])
            left = trees.left[level[split_idx]]
            split_keys = (
                nodes["feature"].astype(np.intp) * MAX_SUPPORTED_BINS + nodes["cut"]
            )
            self._levels.append((split_idx, split_keys))
            level = np.concatenate([left, left + 1])
            ends = trees.left[self._ends]
            self._ends = np.column_stack(
                [ends, ends + trees.is_split[self._ends]]
            ).ravel()

    def reached(self, batch: BinnedBatch) -> np.ndarray:
        """Return the final node of each row.

        A row's path is encoded as one bit per level, padded with 0 (left) after reaching a leaf.
        """
        node_bitmaps = batch.all_rows
        paths = np.zeros(len(batch.rows), np.uint16)
        for depth, (split_idx, split_keys) in enumerate(self._levels, start=1):
            parents = node_bitmaps.take(split_idx, axis=0)
            right = batch.above(split_keys)
            right &= parents
            paths += paths
            paths += np.unpackbits(np.bitwise_or.reduce(right), count=len(paths))
            if depth < len(self._levels):
                parents ^= right
                node_bitmaps = np.concatenate([parents, right])
        node_ids = self._ends.take(paths)
        remaining = self.steps - len(self._levels)
        return (
            self._trees.descend(batch.binned, batch.rows, node_ids, remaining)
            if remaining
            else node_ids
        )
