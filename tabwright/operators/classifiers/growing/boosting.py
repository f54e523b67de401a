"""Gradient boosting on blocks of aggregated rows, using the algorithm of MLlib's ``GBTClassifier``.

The first tree fits the labels as -1 and 1, and each later tree fits the negative gradient of the
log loss. At each level, Spark aggregates per-node histograms of weights and residuals across all
blocks to choose the splits. Each cached row holds its code, label, count, margin and current weight.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import arrow_udf, col, exp

from tabwright.execution import freeze_gc
from tabwright.operators.arrow import as_matrix
from tabwright.operators.classifiers.growing.bins import (
    MAX_SUPPORTED_BINS,
    Bins,
    fold_rows,
)
from tabwright.operators.classifiers.growing.levels import (
    NO_SPLIT,
    SplitRule,
    Trees,
    inverse_indices,
)
from tabwright.operators.classifiers.growing.routing import TreeTraversal, BinnedBatch
from tabwright.operators.classifiers.outputs import with_prediction
from tabwright.operators.stage import FEATURES_COL, DataclassTransformer

CHECKPOINT_ROUNDS = 10
# Below this row count, starting a task takes longer than the pass itself.
MIN_PASS_ROWS = 524_288
MAX_TASK_BLOCKS = 16
# Above this partition count, histograms are pre-aggregated on the executors with treeReduce.
COLLECTED_SUMS = 64

_NODE_DTYPE = np.dtype([("feature", "<i4"), ("cut", "u1"), ("value", "<f8")])
# Residuals are summed in fixed point so that the result is independent of summation order.
_FIXED_POINT_UNIT = 2.0**-24
_CHUNK_ROWS = 65_536


class _Block(NamedTuple):
    """A block of aggregated training rows.

    ``codes`` has shape (n_bytes, n_records). ``weights`` holds the next tree's sampled row counts.
    """

    number: int
    codes: np.ndarray
    signs: np.ndarray
    counts: np.ndarray
    margins: np.ndarray
    weights: np.ndarray


@dataclass
class BoostedEnsemble(DataclassTransformer):
    """Gradient-boosted trees, each stored as a list of (feature, cut, value) nodes.

    A row's leaf values sum to half its log-odds.
    """

    thresholds: list[list[float]]
    trees: list[list[Sequence]]
    depth: int
    importances: list[float]

    def _transform(self, df: DataFrame) -> DataFrame:
        bins, depth = Bins(self.thresholds), self.depth
        trees = [np.array(list(map(tuple, nodes)), _NODE_DTYPE) for nodes in self.trees]

        @arrow_udf("double")
        def predict_margin(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorers = [
                (TreeTraversal(Trees(nodes), 0, depth), nodes["value"].copy())
                for nodes in trees
            ]
            for features in batches:
                batch = BinnedBatch(bins.locate(as_matrix(features)))
                yield pa.array(
                    sum(
                        values.take(traversal.reached(batch))
                        for traversal, values in scorers
                    )
                )

        return with_prediction(df, 1 / (1 + exp(-2 * predict_margin(FEATURES_COL))))


@dataclass(frozen=True)
class Booster:
    """Trains ``trees`` trees sequentially, subsampling a ``row_share`` fraction of rows for each."""

    bins: Bins
    rule: SplitRule
    trees: int
    learning_rate: float
    row_share: float
    seed: int

    def read(self, row: Row) -> _Block:
        records = np.frombuffer(row.rows, self.bins.record)
        counts = records["n"].astype(np.min_scalar_type(-1 - records["n"].max()))
        codes = records["code"].T.copy()
        signs = 2 * records["label"].astype(np.int8) - 1
        margins = np.zeros(len(records), np.float32)
        return _Block(
            row.block, codes, signs, counts, margins, self._draw(0, row.block, counts)
        )

    def advance(self, number: int, prev_tree: np.ndarray, block: _Block) -> _Block:
        """Return the block with ``prev_tree`` added to its margins, resampled for tree ``number``."""
        traversal = TreeTraversal(Trees(prev_tree), 0, self.rule.max_depth)
        deltas = (
            prev_tree["value"]
            .astype(np.float32)
            .take(self._reached(traversal, block.codes))
        )
        weights = self._draw(number, block.number, block.counts)
        return block._replace(margins=block.margins + deltas, weights=weights)

    def _draw(self, number: int, block: int, counts: np.ndarray) -> np.ndarray:
        """Sample how many of each record's rows are used to train tree ``number``."""
        if self.row_share >= 1:
            return counts
        rng = np.random.default_rng([self.seed % 2**64, number, block + 1])
        sampled_counts = (rng.random(len(counts)) < self.row_share).astype(counts.dtype)
        sampled_counts[counts > 1] = rng.binomial(counts[counts > 1], self.row_share)
        return sampled_counts

    def _reached(self, traversal: TreeTraversal, codes: np.ndarray) -> np.ndarray:
        return traversal.reached(BinnedBatch(self.bins.decode(codes)))

    def sums(
        self, number: int, traversal: TreeTraversal, places: np.ndarray, block: _Block
    ) -> np.ndarray:
        """Compute weight and residual histograms for nodes with an output index in ``places``."""
        freeze_gc()
        n_nodes = places.max() + 1
        by_byte = np.zeros((len(block.codes), 2, n_nodes * MAX_SUPPORTED_BINS))
        for start in range(0, len(block.signs), _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            offsets = (places * MAX_SUPPORTED_BINS).take(
                self._reached(traversal, block.codes[:, chunk])
            )
            rows = np.flatnonzero((offsets >= 0) & (block.weights[chunk] > 0))
            offsets = offsets.take(rows)
            residuals = block.signs[chunk].take(rows).astype(np.float32)
            if number:
                residuals = 2 * (residuals - np.tanh(block.margins[chunk].take(rows)))
            weights = block.weights[chunk].take(rows).astype(float)
            stats = weights, np.rint(residuals / _FIXED_POINT_UNIT) * weights
            for byte_values, histograms in zip(
                block.codes[:, chunk], by_byte, strict=True
            ):
                flat_indices = offsets + byte_values.take(rows)
                for stat, histogram in zip(stats, histograms, strict=True):
                    histogram += np.bincount(flat_indices, stat, len(histogram))
        by_bin = self.bins.per_bin(
            by_byte.reshape(len(block.codes), 2 * n_nodes, MAX_SUPPORTED_BINS)
        )
        return by_bin.astype(np.int64).reshape(2, n_nodes, -1).swapaxes(0, 1)


def boost_trees(
    booster: Booster, df: DataFrame, label: str, n_rows: int
) -> BoostedEnsemble:
    """Train a gradient-boosted ensemble on a non-empty DataFrame of ``n_rows`` rows."""
    code = booster.bins.code(finite_only=True).alias("code")
    encoded_df = df.select(code, col(label).cast("double").alias("label"))
    aggregated = fold_rows(booster.bins, encoded_df, n_rows)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        min(aggregated.n_distinct // MIN_PASS_ROWS, n_cores),
        aggregated.count // MAX_TASK_BLOCKS,
    )
    blocks = aggregated.table.coalesce(max(n_tasks, 2)).rdd.map(booster.read)
    trees = []
    gains = np.zeros(len(booster.bins.sizes))
    cached_rdds = []
    try:
        for tree_idx in range(booster.trees):
            cached_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if tree_idx % CHECKPOINT_ROUNDS == 0:
                blocks.checkpoint()
            trees.append(_grow(booster, blocks, tree_idx, gains))
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            blocks = blocks.map(partial(booster.advance, tree_idx + 1, trees[-1]))
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()
    node_lists = [nodes.tolist() for nodes in trees]
    importances = (gains / (gains.sum() or 1.0)).tolist()
    return BoostedEnsemble(
        booster.bins.thresholds, node_lists, booster.rule.max_depth, importances
    )


def _grow(booster: Booster, blocks: RDD, number: int, gains: np.ndarray) -> np.ndarray:
    """Train one tree and return its nodes.

    Only the smaller child of each split is aggregated; its sibling uses histogram subtraction.
    """
    rng = np.random.default_rng([booster.seed % 2**64, number, 0])

    def aggregate_histograms(node_indices: np.ndarray) -> np.ndarray:
        nodes = np.concatenate(levels)
        output_indices = inverse_indices(
            len(nodes) - len(levels[-1]) + node_indices, len(nodes)
        )
        traversal = TreeTraversal(Trees(nodes), 0, len(levels) - 1)
        histograms_rdd = blocks.map(
            partial(booster.sums, number, traversal, output_indices)
        )
        return (
            histograms_rdd.treeReduce(add)
            if n_partitions > COLLECTED_SUMS
            else histograms_rdd.reduce(add)
        )

    levels = [np.array([(NO_SPLIT, 0, 0.0)], _NODE_DTYPE)]
    n_partitions = blocks.getNumPartitions()
    histograms = aggregate_histograms(np.array([0]))
    levels[0]["value"] = _mean_residuals(
        histograms[:, :, : booster.bins.sizes[0]].sum(axis=2)
    )
    for depth in range(1, booster.rule.max_depth + 1):
        split_nodes, features, cuts, split_gains, child_sums = _find_best_splits(
            booster.rule, histograms, rng
        )
        if not len(split_nodes):
            break
        levels[-1]["feature"][split_nodes], levels[-1]["cut"][split_nodes] = (
            features,
            cuts,
        )
        np.add.at(gains, features, split_gains)
        means = _mean_residuals(child_sums.reshape(-1, 2))
        levels.append(np.array([(NO_SPLIT, 0, mean) for mean in means], _NODE_DTYPE))
        if depth < booster.rule.max_depth:
            smaller_children = 2 * np.arange(len(split_nodes)) + child_sums[
                :, :, 0
            ].argmin(axis=1)
            histograms = np.repeat(histograms[split_nodes], 2, axis=0)
            histograms[smaller_children] = aggregate_histograms(smaller_children)
            histograms[smaller_children ^ 1] -= histograms[smaller_children]
    nodes = np.concatenate(levels)
    nodes["value"] *= booster.learning_rate if number else 1.0
    return nodes


def _find_best_splits(
    rule: SplitRule, histograms: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Return the nodes to split, with their features, cuts, gains and child sums."""
    sizes = rule.sizes
    offsets = np.cumsum(sizes) - sizes
    bin_features = np.repeat(np.arange(len(sizes)), sizes)
    left = np.dstack(
        [histogram.cumsum(axis=2) for histogram in np.dsplit(histograms, offsets[1:])]
    )
    right = left[:, :, -1:] - left
    left_fraction = left[:, 0] / np.maximum(left[:, 0, -1:], 1)
    gains = (
        left_fraction
        * right[:, 0]
        * (_mean_residuals(left) - _mean_residuals(right)) ** 2
    )
    gains *= np.minimum(left[:, 0], right[:, 0]) >= rule.min_leaf_rows
    random_ranks = rng.random((len(histograms), len(sizes))).argsort(axis=1)
    gains *= (random_ranks < rule.split_features)[:, bin_features]
    split_nodes = np.flatnonzero(gains.max(axis=1) > 0)
    best = gains[split_nodes].argmax(axis=1)
    child_sums = np.stack(
        [left[split_nodes, :, best], right[split_nodes, :, best]], axis=1
    )
    return (
        split_nodes,
        bin_features[best],
        best - offsets[bin_features[best]],
        gains[split_nodes, best],
        child_sums,
    )


def _mean_residuals(sums: np.ndarray) -> np.ndarray:
    """Compute mean residuals from the (weight, residual) sums along the second axis."""
    return sums[:, 1] / np.maximum(sums[:, 0], 1) * _FIXED_POINT_UNIT
