"""Distributed tree training in a few passes and one shuffle, regardless of the number of nodes.

While a node has too many distinct rows for one task, Spark aggregates its class counts over all
blocks and the node is split from those totals. These nodes form the top of a tree (``crowns``),
which ends in subtree roots (``stubs``). The rows of each subtree root are then shuffled to a task,
which trains the subtree locally. If the tree roots are already small enough, the distributed phase
is skipped and several trees share one copy of the rows. Subtrees that share their rows form a
group, identified by the ``grove`` column.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from tabwright.execution import materialize, get_num_partitions
from tabwright.operators.arrow import as_matrix
from tabwright.operators.classifiers.growing.bins import Bins, Blocks, fold_rows
from tabwright.operators.classifiers.growing.ensemble import (
    ROUTED_ROWS_SCHEMA,
    Ensemble,
    route_rows_to_subtrees,
    build_routed_batch,
)
from tabwright.operators.classifiers.growing.levels import (
    TreeBuilder,
    SplitRule,
    Sample,
    inverse_indices,
    splitmix64,
)
from tabwright.operators.classifiers.growing.piles import PackedRows, Piles

# Maximum number of distinct rows on which one task trains a subtree.
TASK_ROWS = 1_048_576
# Small trees are trained in batches of about this many rows in total.
BATCH_ROWS = 393_216
MIN_TASK_DRAWS = 600_000
MAX_TASK_DRAWS = 8_000_000

_SUBTREE_SCHEMA = (
    "grove long, tree long, depth long, deepest long, voters long, gains array<double>, "
    "n_roots long, n_nodes long, nodes binary"
)


class _SubtreeRoot(NamedTuple):
    tree: int
    node: int
    depth: int
    key: int


@dataclass(frozen=True)
class ForestTrainer:
    """Trains ``trees`` trees, each on all rows or on its own Poisson ``bootstrap`` sample."""

    bins: Bins
    rule: SplitRule
    trees: int
    bootstrap: bool
    seed: int

    def _root_keys(self, trees: Sequence[int]) -> np.ndarray:
        return splitmix64(
            splitmix64(np.uint64([self.seed % 2**64])) + np.array(trees, np.uint64)
        )

    def _weights(self, tree: int, block: int, records: np.ndarray) -> np.ndarray:
        """Return each record's sample weight for a tree.

        One draw per deduplicated record is enough, as a sum of Poisson draws is itself Poisson.
        """
        if not self.bootstrap:
            return records["n"]
        return np.random.default_rng([self.seed % 2**64, tree, block]).poisson(
            records["n"]
        )

    def _sum_over_blocks(
        self, blocks: Blocks, trees: Sequence[int], count: Callable
    ) -> dict[int, np.ndarray]:
        """Sum ``count(tree, binned, sample)`` over all blocks for each tree."""

        def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block, records in self.bins.each_block(batches):
                binned = self.bins.unpack(records)
                for tree in trees:
                    sample = Sample.of(
                        records["label"], self._weights(tree, block, records)[None]
                    )
                    counts = count(tree, binned, sample).ravel().astype(np.int64)
                    yield pa.record_batch({"tree": [tree], "counts": [counts]})

        def sum_counts(group: pa.Table) -> pa.Table:
            counts = as_matrix(group["counts"]).sum(axis=0)
            return pa.table({"tree": group["tree"][:1], "counts": [counts]})

        schema = "tree long, counts array<long>"
        partial_counts_df = blocks.table.mapInArrow(count_blocks, schema)
        totals = (
            partial_counts_df.groupBy("tree").applyInArrow(sum_counts, schema).toArrow()
        )
        tree_counts = zip(totals["tree"].to_pylist(), totals["counts"], strict=True)
        return {
            tree: counts.values.to_numpy().astype(float) for tree, counts in tree_counts
        }

    def grow_crowns(
        self, blocks: Blocks
    ) -> tuple[list[TreeBuilder], list[_SubtreeRoot]]:
        """Train the top levels of every tree, with one pass over the blocks per level."""
        trees, stubs = range(self.trees), []
        counts = self._sum_over_blocks(
            blocks, trees, lambda _, __, sample: sample.class_counts(1)
        )
        crowns = [
            TreeBuilder(self.rule, self._root_keys([i]), counts[i][:, None])
            for i in trees
        ]
        while active := {
            tree: builder for tree, builder in enumerate(crowns) if len(builder.open)
        }:
            stubs += self._extend_crowns(blocks, active)
        return crowns, stubs

    def _extend_crowns(
        self, blocks: Blocks, crowns: dict[int, TreeBuilder]
    ) -> Iterator[_SubtreeRoot]:
        """Add a level to each tree, then close and yield the new nodes that fit in one task."""
        sizes = self.bins.sizes
        plans = {
            tree: (builder.trees(), builder.open_nodes(), builder.candidates())
            for tree, builder in crowns.items()
        }

        def compute_node_stats(
            tree: int, binned: np.ndarray, sample: Sample
        ) -> np.ndarray:
            top_tree, open_nodes, candidates = plans[tree]
            nodes = top_tree.descend(binned, sample.rows)
            sample = sample.moved_to(
                inverse_indices(open_nodes, len(top_tree.nodes)).take(nodes)
            )
            histograms = map(np.ravel, sample.histograms(binned, sizes, candidates))
            return np.concatenate(
                [np.bincount(sample.nodes, None, len(open_nodes)), *histograms]
            )

        totals = self._sum_over_blocks(blocks, list(plans), compute_node_stats)
        for tree, builder in crowns.items():
            candidates = builder.candidates()
            ends = np.cumsum([len(builder.open), *(2 * sizes[candidates].sum(axis=1))])
            n_distinct, *histograms = np.split(totals[tree], ends[:-1])
            split_idx = builder.split(
                candidates, (hist.reshape(2, -1) for hist in histograms)
            )
            max_rows = np.minimum(
                np.repeat(n_distinct[split_idx], 2), builder.levels[-1]["rows"]
            )
            fits_task = max_rows[builder.open] <= TASK_ROWS
            nodes, keys = (
                builder.open_nodes()[fits_task],
                builder.keys[builder.open[fits_task]],
            )
            builder.open = builder.open[~fits_task]
            for node, key in zip(nodes.tolist(), keys.tolist(), strict=True):
                yield _SubtreeRoot(tree, node, builder.depth, key)

    def visit_stubs(
        self, blocks: Blocks, crowns: list[TreeBuilder], stubs: list[_SubtreeRoot]
    ) -> DataFrame:
        """Route each tree's sampled rows to the subtree roots they reach."""
        top_trees = [builder.trees() for builder in crowns]
        group_ids = {
            (root.tree, root.node): group_id for group_id, root in enumerate(stubs)
        }

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, records in self.bins.each_block(batches):
                binned = self.bins.unpack(records)
                sampled = records.copy()
                for tree, top_tree in enumerate(top_trees):
                    sampled["n"] = self._weights(tree, block, records)
                    rows = np.flatnonzero(sampled["n"] > 0)
                    yield build_routed_batch(
                        block,
                        sampled,
                        route_rows_to_subtrees(tree, top_tree, group_ids, binned, rows),
                    )

        return blocks.table.mapInArrow(route_batches, ROUTED_ROWS_SCHEMA)

    def grow_grove(
        self, routed_rows: pa.Table, stubs: list[_SubtreeRoot], n_groves: int
    ) -> pa.Table:
        """Train this group's subtree or, if ``stubs`` is empty, the whole trees assigned to it."""
        group_id = routed_rows["grove"][0].as_py()
        blocks = list(self.bins.each_block([routed_rows]))
        records = self.bins.joined(routed_rows)
        packing = PackedRows(
            self.bins.unpack(records), self.bins.sizes, records["label"]
        )

        def train_subtrees(
            tree: int, depth: int, keys: np.ndarray, weights: np.ndarray
        ) -> dict:
            partitions = Piles.of(packing, weights)
            builder = TreeBuilder(self.rule, keys, partitions.class_counts(), depth)
            builder.finish(partitions)
            metadata = {
                "grove": group_id,
                "tree": tree,
                "depth": depth,
                "deepest": builder.deepest,
            }
            stats = {
                "voters": weights.any(axis=1).sum(),
                "gains": builder.gains.ravel(),
            }
            return metadata | stats | builder.trees().as_row()

        if stubs:
            tree, _, depth, key = stubs[group_id]
            return pa.Table.from_pylist(
                [train_subtrees(tree, depth, np.uint64([key]), records["n"][None])]
            )
        tree_ids = range(
            group_id * self.trees // n_groves, (group_id + 1) * self.trees // n_groves
        )
        batch_size = max(BATCH_ROWS // len(records), 1)
        results = []
        for trees in (
            tree_ids[i : i + batch_size] for i in range(0, len(tree_ids), batch_size)
        ):
            weights = [
                [self._weights(tree, *block) for block in blocks] for tree in trees
            ]
            results.append(
                train_subtrees(trees[0], 0, self._root_keys(trees), np.block(weights))
            )
        return pa.Table.from_pylist(results)


def grow_trees(
    trainer: ForestTrainer, df: DataFrame, label: str, n_rows: int
) -> Ensemble:
    """Train the trees on a non-empty DataFrame of ``n_rows`` rows."""
    code = trainer.bins.code(finite_only=True).alias("code")
    encoded_df = df.select(code, col(label).cast("double").alias("label"))
    blocks = fold_rows(trainer.bins, encoded_df, n_rows)
    if blocks.n_distinct > TASK_ROWS:
        crowns, stubs = trainer.grow_crowns(blocks)
        n_groves, routed_df = len(stubs), trainer.visit_stubs(blocks, crowns, stubs)
    else:
        n_tasks = get_num_partitions(
            blocks.n_distinct * trainer.trees, MIN_TASK_DRAWS, MAX_TASK_DRAWS
        )
        crowns, stubs, n_groves = [], [], min(n_tasks, trainer.trees)
        group_ids = explode(sequence(lit(0), lit(n_groves - 1)))
        routed_df = blocks.table.withColumn("grove", group_ids)
    # Use one partition per group so that no task reads more than ``TASK_ROWS`` records.
    subtrees_df = materialize(
        routed_df.repartitionById(max(n_groves, 2), "grove")
        .groupBy("grove")
        .applyInArrow(
            lambda rows: trainer.grow_grove(rows, stubs, n_groves), _SUBTREE_SCHEMA
        )
    )

    subtree_stats = sorted(subtrees_df.drop("nodes").collect())
    gains = np.zeros((trainer.trees, len(trainer.bins.sizes)))
    for tree, builder in enumerate(crowns):
        gains[tree] = builder.gains[0]
    for row in subtree_stats:
        gains[row.tree : row.tree + row.n_roots] += np.reshape(
            row.gains, (row.n_roots, -1)
        )
    has_rows = [int(builder.levels[0]["rows"][0] > 0) for builder in crowns]
    return Ensemble(
        thresholds=trainer.bins.thresholds,
        crowns=[builder.trees().nodes.tolist() for builder in crowns],
        stubs=[
            (s.tree, s.node, subtree_stats[i].n_nodes // 2 + 1)
            for i, s in enumerate(stubs)
        ],
        groves=subtrees_df.select("grove", "depth", "n_roots", "n_nodes", "nodes"),
        n_groves=n_groves,
        n_nodes=sum(row.n_nodes for row in subtree_stats),
        rows_per_copy=max(blocks.n_distinct, TASK_ROWS),
        voters=max(sum(has_rows or [row.voters for row in subtree_stats]), 1),
        depth=max(part.deepest for part in [*crowns, *subtree_stats]),
        importances=_normalize_gains(sum(map(_normalize_gains, gains))).tolist(),
        numbers_leaves=not trainer.bootstrap,
    )


def _normalize_gains(gains: np.ndarray) -> np.ndarray:
    return gains / (gains.sum() or 1.0)
