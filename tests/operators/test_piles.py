"""Tests that training on packed rows matches recomputing each node's histograms from scratch."""

import numpy as np
import pytest

from tabwright.operators.classifiers.growing.levels import (
    TreeBuilder,
    SplitRule,
    Sample,
    inverse_indices,
)
from tabwright.operators.classifiers.growing.piles import PackedRows, Piles

BIN_COUNT_CASES = [1, 2, 2, 3, 12, 32], [256] * 9 + [2] * 70, [128] * 8 + [64], [1]


@pytest.mark.parametrize("sizes", BIN_COUNT_CASES)
@pytest.mark.parametrize("heaviest", [3, 10**9])
def test_packed_rows_build_same_trees_as_naive_histograms(sizes, heaviest):
    rng = np.random.default_rng(5)
    sizes = np.array(sizes)
    keys = np.uint64([7, 8, 9])
    binned = rng.integers(sizes[:, None], size=(len(sizes), 4_000)).astype(np.uint8)
    labels = (binned[-1] / sizes[-1] + rng.random(4_000) > 0.8).astype(np.uint8)
    weights = rng.poisson(1, (3, 4_000))
    weights[0, 0], weights[1] = heaviest, 0
    rule = SplitRule(sizes, 14, 1, 4)
    sample = Sample.of(labels, weights)

    naive_builder = TreeBuilder(rule, keys, sample.class_counts(3))
    while len(naive_builder.open):
        partial_trees = naive_builder.trees()
        candidates = naive_builder.candidates()
        node_ids = partial_trees.descend(binned, sample.rows, sample.nodes)
        routed_sample = sample.moved_to(
            inverse_indices(naive_builder.open_nodes(), len(partial_trees.nodes))[
                node_ids
            ]
        )
        naive_builder.split(
            candidates, routed_sample.histograms(binned, sizes, candidates)
        )

    row_partitions = Piles.of(PackedRows(binned, sizes, labels), weights)
    packed_builder = TreeBuilder(rule, keys, row_partitions.class_counts())
    packed_builder.finish(row_partitions)
    np.testing.assert_array_equal(
        packed_builder.trees().nodes, naive_builder.trees().nodes
    )
    np.testing.assert_array_equal(packed_builder.gains, naive_builder.gains)
