"""Shingling and MinHash LSH banding using one-permutation hashing.

All shingles are hashed with a single function whose range is split into bins. A set's signature is
the minimum hash in each bin (Li, Owen and Zhang, 2012). An empty bin copies the first non-empty bin
in its own random probe sequence, which is the optimal densification of Shrivastava (2017).
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tabwright.llm import arrays
from tabwright.llm.arrays import ArrowColumn
from tabwright.llm.words import LOWER_WORDS, Words, sequence_hashes

_MAX_BANDS = 48
_MAX_ROWS = 8


def shingle_sets(texts: ArrowColumn, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A shorter text forms one shingle."""
    words = Words(texts, LOWER_WORDS)
    hashes = words.hashes()
    shingles = sequence_hashes(hashes, width)
    return [
        (
            arrays.distinct(shingles[start : end - width + 1])
            if end - start >= width
            else sequence_hashes(hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.offsets.tolist())
    ]


class Banding(NamedTuple):
    """LSH banding of ``bands`` x ``rows`` bins. Sets that match in a band share a bucket."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, similarity: float, miss_rate: float) -> "Banding":
        """Choose the longest bands with a false negative rate <= ``miss_rate`` at ``similarity``."""
        for rows in range(_MAX_ROWS, 0, -1):
            mismatch_prob = 1 - similarity**rows
            bands = (
                math.ceil(math.log(miss_rate, mismatch_prob)) if mismatch_prob else 1
            )
            if bands <= _MAX_BANDS:
                break
        return cls(bands, rows)

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one MinHash signature row per sorted set, with zeros for an empty set."""
        n_bins = self.bands * self.rows
        sizes = np.array([len(shingles) for shingles in sets])
        hashes = np.concatenate(sets)
        bins = ((hashes >> 32) * np.uint64(n_bins) >> 32).view(np.int64)
        cells = np.repeat(np.arange(len(sets)) * n_bins, sizes) + bins
        is_min = arrays.run_start_mask(cells)
        minima = np.zeros(len(sets) * n_bins, np.uint64)
        filled = np.zeros(len(sets) * n_bins, bool)
        minima[cells[is_min]], filled[cells[is_min]] = hashes[is_min], True

        empty_cells = np.flatnonzero(~filled & np.repeat(sizes > 0, n_bins))
        empty_bins = empty_cells % n_bins
        for probe_bins in _probe_sequences(n_bins).T:
            if not len(empty_cells):
                break
            probe_cells = empty_cells - empty_bins + probe_bins[empty_bins]
            is_hit = filled[probe_cells]
            minima[empty_cells[is_hit]] = minima[probe_cells[is_hit]]
            empty_cells = empty_cells[~is_hit]
            empty_bins = empty_bins[~is_hit]
        return minima.reshape(len(sets), n_bins)

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set, with a 64-bit LSH bucket id for each band."""
        banded = self.signatures(sets).reshape(len(sets), self.bands, self.rows)
        buckets = arrays.mix64(np.arange(self.bands, dtype=np.uint64))
        for row in range(self.rows):
            buckets = arrays.mix64(buckets + banded[:, :, row])
        return buckets.view(np.int64)


def _probe_sequences(n_bins: int) -> np.ndarray:
    """Return a deterministic pseudorandom permutation of all bins for each bin."""
    draws = arrays.mix64(
        np.arange(1, n_bins * n_bins + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
    )
    return np.argsort(draws.reshape(n_bins, n_bins), axis=1)
