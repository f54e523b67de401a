"""Tests that bitset-based tree traversal reaches the same nodes as row-by-row traversal."""

import numpy as np
import pytest

from tabwright.operators.classifiers.growing.levels import TreeBuilder, SplitRule
from tabwright.operators.classifiers.growing.piles import PackedRows, Piles
from tabwright.operators.classifiers.growing.routing import (
    TreeTraversal,
    BinnedBatch,
    deduplicate_binned_rows,
)

BIN_COUNTS = np.array([2] * 14 + [256])


def generate_random_bins(n_rows):
    bin_indices = np.random.default_rng(n_rows).integers(
        BIN_COUNTS[:, None], size=(len(BIN_COUNTS), n_rows)
    )
    return bin_indices.astype(np.uint8)


@pytest.fixture(scope="module")
def trees():
    """Build three trees: the first and last are wide and deep, and the second is a single leaf."""
    packed_rows = PackedRows(
        generate_random_bins(30_000), BIN_COUNTS, np.arange(30_000) % 2
    )
    row_partitions = Piles.of(packed_rows, np.repeat([[1], [0], [2]], 30_000, axis=1))
    builder = TreeBuilder(
        SplitRule(BIN_COUNTS, 30, 1, 6),
        np.uint64([1, 2, 3]),
        row_partitions.class_counts(),
    )
    builder.finish(row_partitions)
    return builder.trees()


@pytest.mark.parametrize("n_rows", [0, 1, 1_003])
@pytest.mark.parametrize("steps", [0, 1, 9, 13, 30])
def test_bitset_traversal_matches_row_wise_traversal(trees, n_rows, steps):
    batch = BinnedBatch(generate_random_bins(n_rows))
    for root in range(3):
        expected = trees.descend(batch.binned, batch.rows, root, steps)
        np.testing.assert_array_equal(
            TreeTraversal(trees, root, steps).reached(batch), expected
        )


def test_top_levels_avoid_row_wise_traversal(trees, monkeypatch):
    batch = BinnedBatch(generate_random_bins(50))
    expected = trees.descend(batch.binned, batch.rows, 0, 9)
    monkeypatch.setattr(trees, "descend", None)
    np.testing.assert_array_equal(TreeTraversal(trees, 0, 9).reached(batch), expected)


def test_deduplicate_binned_rows_returns_distinct_rows_and_inverse_indices():
    binned = np.tile(generate_random_bins(20), 7)
    distinct, inverse_indices = deduplicate_binned_rows(binned)
    assert distinct.shape == (len(BIN_COUNTS), 20)
    np.testing.assert_array_equal(distinct[:, inverse_indices], binned)
