"""Rows bit-packed into machine words and stored in one contiguous in-memory partition per node.

Per-node values are repeated across the node's partition, and per-row values are packed into the
row's own words. Building a level therefore reads memory sequentially, with no per-row lookups.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_WORD_BITS = 63
# Adjacent features are counted jointly as one bit field, which is wider for larger partitions.
_MIN_FIELD_BITS = 5
_MAX_FIELD_BITS = 12
_ROWS_PER_VALUE = 8


class _FeatureGroup(NamedTuple):
    """Adjacent features that share a bit field.

    ``margins`` maps their joint counts to the per-feature counts in the histogram's ``columns``.
    """

    word: int
    shift: int
    margins: np.ndarray
    columns: slice


class PackedRows:
    """Rows packed into ``words``: the label in the lowest bit, then each feature's bin index."""

    def __init__(self, binned: np.ndarray, sizes: np.ndarray, labels: np.ndarray):
        self.sizes = sizes
        self._order = np.argsort(sizes, kind="stable")
        self._fields = {}
        self._bits = np.array([(size - 1).bit_length() for size in sizes.tolist()])
        self.masks = ((1 << self._bits) - 1).astype(np.uint8)
        self.word, self.shifts, self.starts = np.zeros((3, len(sizes)), int)
        self.words = [labels.astype(np.int64)]
        self.used_bits = 1
        self.n_bins = 0
        for feature in self._order:
            if self.used_bits + self._bits[feature] > _WORD_BITS:
                self.words.append(np.zeros(len(labels), np.int64))
                self.used_bits = 0
            self.word[feature], self.shifts[feature] = (
                len(self.words) - 1,
                self.used_bits,
            )
            self.starts[feature] = self.n_bins
            self.words[-1] |= np.left_shift(
                binned[feature], self.used_bits, dtype=np.int64
            )
            self.used_bits += int(self._bits[feature])
            self.n_bins += int(sizes[feature])

    def fields(self, max_bits: int) -> list[_FeatureGroup]:
        """Group adjacent features into bit fields, merging them while they fit in ``max_bits``."""
        if max_bits not in self._fields:
            groups = []
            for feature in self._order:
                in_same_word = groups and self.word[groups[-1][0]] == self.word[feature]
                if (
                    not in_same_word
                    or self._bits[[*groups[-1], feature]].sum() > max_bits
                ):
                    groups.append([])
                groups[-1].append(feature)
            self._fields[max_bits] = list(map(self._field, groups))
        return self._fields[max_bits]

    def _field(self, group: list[int]) -> _FeatureGroup:
        shift = self.shifts[group[0]]
        start = self.starts[group[0]]
        values = np.arange(1 << self._bits[group].sum())[:, None] << shift
        bins = {i: (values >> self.shifts[i]) & self.masks[i] for i in group}
        margins = np.hstack([bins[i] == np.arange(self.sizes[i]) for i in group])
        columns = slice(start, start + margins.shape[1])
        return _FeatureGroup(self.word[group[0]], shift, margins.astype(float), columns)


class Piles(NamedTuple):
    """Weighted rows partitioned by node, with each partition's row count in ``sizes``.

    A row's weight is stored in the high bits of its last word.
    """

    packing: PackedRows
    words: list[np.ndarray]
    weight_shift: int
    sizes: np.ndarray

    @classmethod
    def of(cls, packing: PackedRows, weights: np.ndarray) -> "Piles":
        """Create one partition per tree in ``weights``, holding its rows with positive weight."""
        sampled_rows = [np.flatnonzero(tree_weights > 0) for tree_weights in weights]
        rows = np.concatenate(sampled_rows)
        shift = packing.used_bits
        words = [word.take(rows) for word in packing.words]
        if shift + int(weights.max()).bit_length() > _WORD_BITS:
            words = [*words, np.zeros(len(rows), np.int64)]
            shift = 0
        words[-1] |= np.concatenate(list(map(np.take, weights, sampled_rows))) << shift
        return cls(packing, words, shift, np.array(list(map(len, sampled_rows))))

    def class_counts(self) -> np.ndarray:
        """Return the total weight by class and partition."""
        classes, weights = self._classes(len(self.sizes))
        return np.bincount(classes, weights, 2 * len(self.sizes)).reshape(-1, 2).T

    def count(self, out: np.ndarray) -> None:
        """Fill ``out`` with weighted counts by class and bin for the first ``len(out)`` partitions."""
        classes, weights = self._classes(len(out))
        histograms = out.reshape(2 * len(out), -1)
        hist_idx = np.empty_like(classes)
        bits = (len(classes) // (_ROWS_PER_VALUE * len(out))).bit_length()
        fields = self.packing.fields(min(max(bits, _MIN_FIELD_BITS), _MAX_FIELD_BITS))
        offsets = {
            width: classes * width for width in {len(field.margins) for field in fields}
        }
        for word, shift, margins, columns in fields:
            np.right_shift(self.words[word][: len(hist_idx)], shift, out=hist_idx)
            hist_idx &= len(margins) - 1
            hist_idx += offsets[len(margins)]
            joint_counts = np.bincount(
                hist_idx, weights, len(histograms) * len(margins)
            )
            np.matmul(
                joint_counts.reshape(len(histograms), -1),
                margins,
                out=histograms[:, columns],
            )

    def histograms(
        self, part_ids: np.ndarray, candidates: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each row of ``candidates``, yield weighted class histograms of the given partitions."""
        labels = self.words[0] & 1
        weights = (self.words[-1] >> self.weight_shift).astype(float)
        for features in candidates:
            n_bins = self.packing.sizes[features]
            # Rows of all other partitions go to an extra bin, which is discarded.
            hist_idx = self._per_row(
                part_ids, 2 * (np.cumsum(n_bins) - n_bins), 2 * n_bins.sum()
            )
            hist_idx += np.left_shift(self._bins(part_ids, features), 1, dtype=np.int16)
            hist_idx += labels
            yield np.bincount(hist_idx, weights, 2 * n_bins.sum() + 2)[:-2].reshape(
                -1, 2
            ).T

    def divided(
        self,
        part_ids: np.ndarray,
        features: np.ndarray,
        cuts: np.ndarray,
        first_sides: np.ndarray,
    ) -> "Piles":
        """Split the partitions ``part_ids``, which must be in ascending order.

        Returns the children selected by ``first_sides`` (0 is left), followed by their siblings.
        """
        sides = self._per_row(part_ids, first_sides.astype(np.uint8), 2)
        sides ^= (self._bins(part_ids, features) > self._per_row(part_ids, cuts)).view(
            np.uint8
        )
        rows_by_side = [np.flatnonzero(sides == side) for side in (0, 1)]
        bounds = np.append(0, np.cumsum(self.sizes)[part_ids])
        sizes = np.diff(
            [np.searchsorted(rows, bounds) for rows in rows_by_side]
        ).ravel()
        words = [np.empty(sizes.sum(), np.int64) for _ in self.words]
        for src, dst in zip(self.words, words, strict=True):
            src.take(rows_by_side[0], out=dst[: len(rows_by_side[0])], mode="clip")
            src.take(rows_by_side[1], out=dst[len(rows_by_side[0]) :], mode="clip")
        return self._replace(words=words, sizes=sizes)

    def _classes(self, n_partitions: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``2 * partition + label`` and the weight per row of the first ``n_partitions``."""
        classes = np.repeat(2 * np.arange(n_partitions), self.sizes[:n_partitions])
        classes += self.words[0][: len(classes)] & 1
        return classes, (self.words[-1][: len(classes)] >> self.weight_shift).astype(
            float
        )

    def _bins(self, part_ids: np.ndarray, features: np.ndarray) -> np.ndarray:
        """Return each row's bin for its partition's feature, or 0 for rows outside ``part_ids``."""
        packing = self.packing
        shifts = self._per_row(part_ids, packing.shifts[features].astype(np.uint8))
        bins = np.zeros_like(shifts)
        shifted = np.empty_like(shifts)
        for word in range(len(packing.words)):
            np.right_shift(self.words[word], shifts, out=shifted, casting="unsafe")
            masks = packing.masks[features] * (packing.word[features] == word)
            bins |= shifted & self._per_row(part_ids, masks)
        return bins

    def _per_row(
        self, part_ids: np.ndarray, values: np.ndarray, fill_value: int = 0
    ) -> np.ndarray:
        partition_values = np.full(len(self.sizes), fill_value, values.dtype)
        partition_values[part_ids] = values
        return np.repeat(partition_values, self.sizes)
