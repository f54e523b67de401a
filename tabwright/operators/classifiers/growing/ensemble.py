"""Tree ensembles stored as a table. Small models are broadcast; large ones are scored by a join.

For the join, adjacent subtrees are packed into size-bounded *tree groups* (the ``stand`` column).
Each row is shuffled once to every group it reaches and gets one partial score per group,
regardless of how many of the group's trees vote on it.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    explode,
    lit,
    sequence,
)

from tabwright.execution import materialize, get_num_partitions, create_small_df
from tabwright.operators.arrow import as_matrix
from tabwright.operators.classifiers.growing.bins import (
    MAX_BLOCK_ROWS,
    Bins,
    Blocks,
    as_binary,
    fold_rows,
)
from tabwright.operators.classifiers.growing.levels import NODE_DTYPE, Trees
from tabwright.operators.classifiers.growing.routing import (
    TreeTraversal,
    BinnedBatch,
    deduplicate_binned_rows,
)
from tabwright.operators.classifiers.outputs import with_prediction
from tabwright.operators.joins import salted_join
from tabwright.operators.stage import FEATURES_COL, DataclassTransformer

LEAF_COL = "leaf"
PROBABILITIES_COL = "_probabilities"
BROADCAST_NODES = 2_000_000
# A tree group has fewer nodes than this, excluding those of its last ``grove`` ID.
STAND_NODES = 1_000_000
MIN_TASK_VOTES = 200_000
MAX_TASK_VOTES = 64_000_000
# Approximate per-task limit on rows scored against a tree group, and on partial scores summed.
MAX_TASK_VISITS = 1_048_576
ROUTED_ROWS_SCHEMA = "grove int, block int, rows binary"

# Traverse trees in chunks of this many rows so that each chunk stays in the CPU cache.
_CHUNK_ROWS = 10_000
_CODE_COL = "_code"
_TALLY_COL = "_tally"
_ROUTED_ROWS_ARROW_SCHEMA = pa.schema(
    {"grove": pa.int32(), "block": pa.int32(), "rows": pa.binary()}
)
_TREE_GROUP_ROWS_SCHEMA = "stand int, block int, rows binary"

Groups = Iterable[tuple[int, np.ndarray]]


def route_rows_to_subtrees(
    tree: int,
    top_tree: Trees,
    groves: Mapping[tuple, int],
    binned: np.ndarray,
    rows: np.ndarray,
) -> Groups:
    """Yield the ID of each subtree reached below ``top_tree`` and the rows routed to it."""
    node_ids = top_tree.descend(binned, rows).astype(
        np.min_scalar_type(len(top_tree.nodes))
    )
    sorted_rows = rows[np.argsort(node_ids, kind="stable")]
    for node, node_rows in enumerate(
        np.split(sorted_rows, np.cumsum(np.bincount(node_ids)))
    ):
        if len(node_rows) and (tree, node) in groves:
            yield groves[tree, node], node_rows


def build_routed_batch(
    block: int, records: np.ndarray, groups: Groups
) -> pa.RecordBatch:
    """Build one ``ROUTED_ROWS_SCHEMA`` row per destination that receives records from a block."""
    routed_rows = [
        {"grove": destination_id, "block": block, "rows": records.take(rows).tobytes()}
        for destination_id, rows in groups
    ]
    return pa.RecordBatch.from_pylist(routed_rows, _ROUTED_ROWS_ARROW_SCHEMA)


class _TreeScorer(NamedTuple):
    """Trees with per-node votes and leaf indices, evaluated at each depth in ``steps``.

    ``routes`` holds the traversals from the roots to the first of those depths.
    """

    trees: Trees
    routes: list[TreeTraversal]
    steps: Sequence[int]
    votes: np.ndarray
    leaves: np.ndarray | None

    def add_votes(self, batch: BinnedBatch, totals: np.ndarray) -> None:
        for traversal in self.routes:
            node_ids = traversal.reached(batch)
            depth = traversal.steps
            for i, target_depth in enumerate(self.steps):
                if target_depth > depth:
                    node_ids = self.trees.descend(
                        batch.binned, batch.rows, node_ids, target_depth - depth
                    )
                    depth = target_depth
                totals[i] += self.votes.take(node_ids)
            if self.leaves is not None:
                totals[-1] += self.leaves.take(node_ids)


class _VoteLayout(NamedTuple):
    """Layout of a row's scores: a vote total for each of the ascending ``depths``, then a leaf index.

    Votes are integers up to ``full_vote``, so totals are independent of summation order.
    """

    depths: Sequence[int]
    full_vote: int
    numbers_leaves: bool

    def voter(
        self, trees: Trees, stubs: Mapping[int, int] | None = None
    ) -> _TreeScorer:
        """Build a scorer for ``trees``.

        ``stubs`` maps placeholder nodes to leaf counts. Their subtrees vote instead of these nodes.
        """
        positive_rates = trees.nodes["positives"] / np.maximum(trees.nodes["rows"], 1)
        positive_rates[list(stubs or {})] = 0
        leaves = trees.leaves_before(stubs or {}) if self.numbers_leaves else None
        votes = np.rint(positive_rates * self.full_vote).astype(np.int64)
        traversals = [
            TreeTraversal(trees, root, self.depths[0]) for root in range(trees.n_roots)
        ]
        return _TreeScorer(trees, traversals, self.depths, votes, leaves)

    def voter_under(
        self, top_tree: Trees, subtrees: Mapping[int, Trees]
    ) -> _TreeScorer:
        """Build a scorer that takes votes and leaf indices from ``subtrees`` only.

        ``top_tree`` is used only to route rows to them.
        """
        scorer = self._replace(numbers_leaves=False).voter(top_tree.grafted(subtrees))
        scorer.votes[np.setdiff1d(np.arange(len(top_tree.nodes)), list(subtrees))] = 0
        if not self.numbers_leaves:
            return scorer
        leaves = np.concatenate(
            [subtree.leaves_before({}) for subtree in subtrees.values()]
        )
        return scorer._replace(leaves=np.pad(leaves, (len(top_tree.nodes), 0)))

    def tally(self, voters: Iterable[_TreeScorer], binned: np.ndarray) -> np.ndarray:
        totals = np.zeros((len(self.depths) + 1, binned.shape[1]), np.int64)
        ends = range(_CHUNK_ROWS, binned.shape[1], _CHUNK_ROWS)
        batches = list(map(BinnedBatch, np.hsplit(binned, ends)))
        for scorer in voters:
            for batch, batch_totals in zip(
                batches, np.hsplit(totals, ends), strict=True
            ):
                scorer.add_votes(batch, batch_totals)
        return totals.T


def _load_subtrees(
    stubs: list[Sequence[int]], parts: Iterable[Mapping]
) -> dict[int, dict[int, Trees]]:
    """Deserialize rows of the subtree table, keyed by tree and placeholder node."""
    subtrees = defaultdict(dict)
    for row in parts:
        tree, node, _ = stubs[row["grove"]]
        subtrees[tree][node] = Trees.from_row(row)
    return subtrees


def _as_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


@dataclass
class Ensemble(DataclassTransformer):
    """A tree ensemble stored as top levels (``crowns``) and a table of their subtrees (``groves``).

    Subtree i attaches at ``stubs[i]``, a (tree, node, leaf count). If ``crowns`` is empty,
    ``groves`` holds whole trees. ``voters`` is the number of trees that sampled at least one row,
    and ``depth`` is the maximum leaf depth.
    """

    thresholds: list[list[float]]
    crowns: list[list[Sequence[int]]]
    stubs: list[Sequence[int]]
    groves: DataFrame
    n_groves: int
    n_nodes: int
    rows_per_copy: int
    voters: int
    depth: int
    importances: list[float]
    numbers_leaves: bool

    def crown_trees(self) -> list[Trees]:
        return [
            Trees(np.array(list(map(tuple, nodes)), NODE_DTYPE))
            for nodes in self.crowns
        ]

    def at_depths(self, df: DataFrame, depths: Sequence[int]) -> DataFrame:
        """Add ``PROBABILITIES_COL``, truncating the trees at each of the ascending ``depths``."""
        layout = _VoteLayout(
            depths, 1 << (62 - self.voters.bit_length()), self.numbers_leaves
        )
        if self.n_nodes <= BROADCAST_NODES:
            scored_df = df.withColumn(_TALLY_COL, self._tally_in_place(layout))
        else:
            scored_df = self._tally_by_join(df, layout)
        max_total = float(layout.full_vote * self.voters)
        probabilities = array(
            *(col(_TALLY_COL)[i] / max_total for i in range(len(depths)))
        )
        leaf_cols = (
            {LEAF_COL: col(_TALLY_COL)[len(depths)]} if self.numbers_leaves else {}
        )
        return scored_df.withColumns(
            {**leaf_cols, PROBABILITIES_COL: probabilities}
        ).drop(_TALLY_COL)

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = self.at_depths(df, [self.depth])
        return with_prediction(scored_df, col(PROBABILITIES_COL)[0]).drop(
            PROBABILITIES_COL
        )

    def _tally_in_place(self, layout: _VoteLayout) -> Column:
        bins = Bins(self.thresholds)
        top_trees = self.crown_trees()
        stubs = self.stubs
        subtree_rows = self.groves.toArrow().to_pylist()

        def assemble_trees() -> Iterable[Trees]:
            if not top_trees:
                return map(Trees.from_row, subtree_rows)
            subtrees = _load_subtrees(stubs, subtree_rows)
            return (
                top_tree.grafted(subtrees[tree])
                for tree, top_tree in enumerate(top_trees)
            )

        @arrow_udf("array<long>")
        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorers = list(map(layout.voter, assemble_trees()))
            for features in batches:
                distinct, inverse = deduplicate_binned_rows(
                    bins.locate(as_matrix(features))
                )
                yield _as_lists(layout.tally(scorers, distinct)[inverse])

        return score_batches(FEATURES_COL)

    def _tally_by_join(self, df: DataFrame, layout: _VoteLayout) -> DataFrame:
        bins, n_rows = Bins(self.thresholds), df.count()
        if n_rows == 0:
            return df.withColumn(_TALLY_COL, lit(None).cast("array<long>"))
        encoded_df = df.select(bins.code().alias("code"), lit(0).alias("label"))
        group_ids = self._stands()
        # Use smaller blocks as the number of partial scores per row grows.
        n_partials = n_rows * min(max(group_ids) + 1, self.voters)
        blocks = fold_rows(
            bins,
            encoded_df,
            max(n_rows, n_partials * MAX_BLOCK_ROWS // MAX_TASK_VISITS),
        )
        top_trees = self.crown_trees()
        leaf_counts = [{} for _ in self.crowns]
        for tree, node, n_leaves in self.stubs:
            leaf_counts[tree][node] = n_leaves

        def sum_partial_scores(block: pa.Table, partial_scores: pa.Table) -> pa.Table:
            records = bins.joined(block)
            scorers = (
                layout.voter(top_tree, leaf_counts[tree])
                for tree, top_tree in enumerate(top_trees)
            )
            totals = layout.tally(scorers, bins.unpack(records))
            for payload in partial_scores["tallies"]:
                indexed_scores = np.frombuffer(payload.as_buffer(), np.int64).reshape(
                    -1, totals.shape[1] + 1
                )
                totals[indexed_scores[:, 0]] += indexed_scores[:, 1:]
            return pa.table(
                {_CODE_COL: as_binary(records["code"]), _TALLY_COL: _as_lists(totals)}
            )

        sides = blocks.table, self._answers(bins, blocks, layout, group_ids)
        rows, partial_scores = (
            s.repartitionById(blocks.count, "block").groupBy("block") for s in sides
        )
        schema = f"{_CODE_COL} binary, {_TALLY_COL} array<long>"
        scores_df = materialize(
            rows.cogroup(partial_scores).applyInArrow(sum_partial_scores, schema)
        )
        return salted_join(
            df.withColumn(_CODE_COL, bins.code()), scores_df, [_CODE_COL]
        ).drop(_CODE_COL)

    def _stands(self) -> list[int]:
        """Return each subtree's tree group ID, keeping each tree in as few groups as possible."""
        sizes = dict(self.groves.groupBy("grove").sum("n_nodes").collect())
        group_ids = [0] * self.n_groves
        group_id = 0
        group_size = 0
        for subtree_id in sorted(
            sizes, key=self.stubs.__getitem__ if self.stubs else None
        ):
            if group_size >= STAND_NODES:
                group_id, group_size = group_id + 1, 0
            group_ids[subtree_id], group_size = group_id, group_size + sizes[subtree_id]
        return group_ids

    def _answers(
        self, bins: Bins, blocks: Blocks, layout: _VoteLayout, group_ids: list[int]
    ) -> DataFrame:
        """Compute partial scores (``tallies``) per ``block`` and tree group.

        Each routed row's scores are prefixed with its index in the block.
        """
        top_trees = self.crown_trees()
        stubs = self.stubs
        n_groups = max(group_ids) + 1
        # Nodes without a subtree map to an extra sentinel group, which is never scored.
        node_to_group = [
            np.full(len(top_tree.nodes), n_groups) for top_tree in top_trees
        ]
        for subtree_id, (tree, node, _) in enumerate(stubs):
            node_to_group[tree][node] = group_ids[subtree_id]

        def route_to_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            traversals = [
                TreeTraversal(top_tree, 0, len(top_tree.nodes))
                for top_tree in top_trees
            ]
            for block, records in bins.each_block(batches):
                batch = BinnedBatch(bins.unpack(records))
                indexed_records = records.copy()
                indexed_records["n"] = batch.rows
                routing_mask = np.full((n_groups + 1, len(records)), not top_trees)
                for traversal, group_lookup in zip(
                    traversals, node_to_group, strict=True
                ):
                    routing_mask[
                        group_lookup.take(traversal.reached(batch)), batch.rows
                    ] = True
                groups = enumerate(map(np.flatnonzero, routing_mask[:-1]))
                routed_rows = build_routed_batch(
                    block, indexed_records, (group for group in groups if len(group[1]))
                )
                yield routed_rows.rename_columns({"grove": "stand"})

        def score_group(routed_rows: pa.Table, tree_group: pa.Table) -> pa.Table:
            records = bins.joined(routed_rows)
            subtree_rows = tree_group.to_pylist()
            if top_trees:
                subtrees_by_tree = _load_subtrees(stubs, subtree_rows).items()
                scorers = (
                    layout.voter_under(top_trees[tree], subtrees)
                    for tree, subtrees in subtrees_by_tree
                )
            else:
                scorers = map(layout.voter, map(Trees.from_row, subtree_rows))
            indexed_scores = np.column_stack(
                [records["n"], layout.tally(scorers, bins.unpack(records))]
            )
            ends = np.cumsum(
                [len(rows) for _, rows in bins.each_block([routed_rows])], dtype=int
            )
            payloads = [
                scores.tobytes() for scores in np.split(indexed_scores, ends)[:-1]
            ]
            return pa.table(
                {
                    "block": routed_rows["block"],
                    "tallies": pa.array(payloads, pa.binary()),
                }
            )

        # Replicate tree groups to limit the votes computed and rows read by each replica.
        n_tasks = max(
            get_num_partitions(
                blocks.n_distinct * self.voters, MIN_TASK_VOTES, MAX_TASK_VOTES
            ),
            blocks.n_distinct * min(n_groups, self.voters) / MAX_TASK_VISITS,
        )
        target_replicas = max(
            n_tasks / n_groups, blocks.n_distinct / self.rows_per_copy
        )
        n_replicas = math.ceil(blocks.count / max(blocks.count // target_replicas, 1))
        first_replica = col("stand") * n_replicas
        assignments_df = create_small_df(
            self.groves.sparkSession, enumerate(group_ids), "grove long, stand int"
        )
        routed_df = blocks.table.mapInArrow(route_to_groups, _TREE_GROUP_ROWS_SCHEMA)
        subtrees_df = self.groves.join(broadcast(assignments_df), "grove")
        sides = (
            routed_df.withColumn("copy", first_replica + col("block") % n_replicas),
            subtrees_df.withColumn(
                "copy", explode(sequence(first_replica, first_replica + n_replicas - 1))
            ),
        )
        grouped_rows, grouped_subtrees = (
            side.repartitionById(max(n_groups * n_replicas, 2), "copy").groupBy("copy")
            for side in sides
        )
        return grouped_rows.cogroup(grouped_subtrees).applyInArrow(
            score_group, "block int, tallies binary"
        )
