"""Distance joins between tables of distinct points.

Both sides are grouped by cell into blocks of bounded size. A query probes only the cells that its
search radius overlaps. Each task processes a range of adjacent cells, so a query is shuffled once
per task rather than once per cell. Every input has a unique bigint ``point`` and an array
``vector``, and is read several times, so it should be checkpointed.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, lag, struct, when
from pyspark.sql.types import StructType

from tabwright.execution import freeze_gc, get_num_partitions
from tabwright.functions.numeric import floor_divide
from tabwright.operators.arrow import as_matrix, coalesce_batches
from tabwright.operators.joins import disable_broadcast
from tabwright.operators.neighbours import distances
from tabwright.operators.neighbours.space import RadiusFunction, Space, iter_cell_probes

BLOCK_POINTS = 4_096
MIN_TASK_POINTS = 250
TASK_POINTS = 32_768

BlockKernel = Callable[..., Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class SearchConfig:
    """Settings for nearest-neighbour search.

    Distances within ``tolerance`` are treated as ties. The search is exact when ``reach`` is 1.
    Below 1, a query probes only the cells within that fraction of its radius; the returned
    distances are still accurate, and at most ``1 / reach`` times those of the true neighbours. When
    few cells can be pruned, as in high dimensions, larger blocks reduce query replication.
    """

    tolerance: float = 1e-9
    reach: float = 1.0
    block_points: int = BLOCK_POINTS


EXACT_SEARCH = SearchConfig()
APPROXIMATE_SEARCH = SearchConfig(reach=0.4)


class NeighbourMatches(NamedTuple):
    """Matched pairs, where ``rows`` indexes ``queries`` and ``columns`` indexes ``corpus``."""

    queries: pa.RecordBatch
    corpus: pa.RecordBatch
    rows: np.ndarray
    columns: np.ndarray
    distances: np.ndarray


@dataclass(frozen=True)
class _Layout:
    """The spatial partitioning and task count for one join."""

    space: Space
    tasks: int

    @classmethod
    def fit(
        cls, queries: DataFrame, corpus: DataFrame, block_points: int
    ) -> "_Layout | None":
        """Fit cells balanced over both sides of the join. Return ``None`` if both are empty."""
        points = corpus.select("point", "vector")
        if queries is not corpus:
            points = points.union(queries.select("point", "vector"))
        n = points.count()
        if n == 0:
            return None
        n_tasks = get_num_partitions(n, MIN_TASK_POINTS, max(TASK_POINTS, block_points))
        return cls(
            Space.fit(points, n, max(n_tasks, math.ceil(n / block_points))), n_tasks
        )

    @property
    def width(self) -> int:
        """The number of adjacent cells assigned to each task."""
        return math.ceil(self.space.count / self.tasks)

    @property
    def region_width(self) -> int:
        """The number of regions routed together: 1 if they are subdivided, otherwise ``width``."""
        return 1 if self.space.levels else self.width

    def blocks(self, points: DataFrame, output_col: str) -> DataFrame:
        """Return one row per ``cell``, with its points as an array of structs."""
        return (
            self.space.assign(points)
            .repartitionById(self.tasks, "cell")
            .groupBy("cell")
            .agg(collect_list(struct(*points.columns)).alias(output_col))
        )

    def meet(
        self,
        probes: DataFrame,
        radius_fn: RadiusFunction,
        corpus: DataFrame,
        kernel: BlockKernel,
        schema: StructType | str,
    ) -> DataFrame:
        """Call ``kernel`` with the queries that probe each cell and that cell's corpus block.

        Each task loads its corpus blocks once, then streams the queries against them in batches.
        """
        cells_per_task = self.width

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            corpus_blocks = {}
            for is_corpus, rows in groupby(
                _iter_block_rows(batches), lambda row: row[-1].num_rows > 0
            ):
                if is_corpus:
                    corpus_blocks = {
                        cell % cells_per_task: corpus_block
                        for cell, _, corpus_block in rows
                    }
                    continue
                for query_block in coalesce_batches(
                    (points for _, points, _ in rows), BLOCK_POINTS
                ):
                    probe_mask = as_matrix(query_block["stops"])
                    for cell_offset, corpus_block in corpus_blocks.items():
                        if probe_mask[:, cell_offset].any():
                            yield from kernel(
                                query_block.filter(probe_mask[:, cell_offset]),
                                corpus_block,
                            )

        return (
            self.space.forward(probes, radius_fn, cells_per_task)
            .unionByName(corpus, allowMissingColumns=True)
            .repartitionById(
                self.tasks, floor_divide(F.col("cell"), cells_per_task).cast("int")
            )
            .sortWithinPartitions(F.col("corpus").isNull())
            .mapInArrow(process_partition, schema)
        )


def _build_probe_schema(radius_field: str) -> str:
    probe_fields = (
        f"point long, vector array<double>, {radius_field}, stops array<boolean>"
    )
    return f"cell int, points array<struct<{probe_fields}>>"


def _iter_block_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row's ``cell``, followed by each of its blocks as a record batch."""
    freeze_gc()
    for batch in batches:
        block_columns = batch.drop_columns("cell").columns
        for row, cell in enumerate(batch["cell"].to_pylist()):
            blocks = (col.slice(row, 1).flatten() for col in block_columns)
            yield cell, *map(pa.RecordBatch.from_struct_array, blocks)


def _map_blocks(
    blocks: DataFrame, kernel: BlockKernel, schema: StructType | str
) -> DataFrame:
    """Call ``kernel`` once per row, with each of the row's blocks as a record batch."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, *row_blocks in _iter_block_rows(batches):
            yield from kernel(*row_blocks)

    return blocks.mapInArrow(process_partition, schema)


def find_nearest_points(
    queries: DataFrame, corpus: DataFrame, k: int, config: SearchConfig = EXACT_SEARCH
) -> DataFrame:
    """Find each query's nearest corpus points until their ``weight`` reaches ``k``, including ties.

    Returns the query's ``point``, the ``distance``, the corpus row without its vector as the struct
    ``neighbour``, and ``nearer``, the total weight of closer points, excluding ties.
    """
    neighbour_schema = corpus.drop("vector").schema.toNullable()
    schema = StructType.fromDDL("point long, distance double").add(
        "neighbour", neighbour_schema
    )

    def to_record_batch(matches: NeighbourMatches) -> pa.RecordBatch:
        query_ids = matches.queries["point"].take(matches.rows)
        neighbours = (
            matches.corpus.drop_columns("vector")
            .take(matches.columns)
            .to_struct_array()
        )
        return pa.record_batch([query_ids, matches.distances, neighbours], schema.names)

    candidates = map_neighbour_matches(
        queries, corpus, k, config, to_record_batch, schema
    )
    return _keep_nearest(candidates, k, config.tolerance)


def map_neighbour_matches(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    config: SearchConfig,
    map_fn: Callable[[NeighbourMatches], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``map_fn`` to each query's ``k`` nearest points in every cell it probes.

    The ``k``-th nearest point in a query's own cell bounds its search radius. The query then probes
    the cells within that radius. The caller is responsible for merging matches across cells.
    """
    layout = _Layout.fit(queries, corpus, max(config.block_points, 4 * k))
    if layout is None:
        return queries.sparkSession.createDataFrame([], schema)
    regions = layout.space.regions
    width = layout.region_width

    def get_probe_radii(query_block: pa.RecordBatch) -> np.ndarray:
        return config.reach * query_block["radius"].to_numpy() + config.tolerance

    def generate_probes(
        query_block: pa.RecordBatch, corpus_block: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        query_vectors = as_matrix(query_block["vector"])
        corpus_vectors = (
            as_matrix(corpus_block["vector"])
            if corpus_block.num_rows
            else query_vectors[:0]
        )
        radii = pa.array(
            distances.compute_kth_distance(query_vectors, corpus_vectors, k)
        )
        return iter_cell_probes(
            regions,
            query_block.append_column("radius", radii),
            get_probe_radii,
            width=width,
        )

    def probe_cell(
        query_block: pa.RecordBatch, corpus_block: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        matrices = as_matrix(query_block["vector"]), as_matrix(corpus_block["vector"])
        radii = query_block["radius"].to_numpy()
        yield map_fn(
            NeighbourMatches(
                query_block,
                corpus_block,
                *distances.find_nearest(*matrices, radii, k, config.tolerance),
            )
        )

    corpus_blocks = layout.blocks(corpus, "corpus")
    query_blocks = layout.blocks(queries.select("point", "vector"), "queries")
    joined_blocks = query_blocks.join(disable_broadcast(corpus_blocks), "cell", "left")
    probes = _map_blocks(
        joined_blocks, generate_probes, _build_probe_schema("radius double")
    )
    return layout.meet(probes, get_probe_radii, corpus_blocks, probe_cell, schema)


def _keep_nearest(candidates: DataFrame, k: int, tolerance: float) -> DataFrame:
    distance_window = Window.partitionBy("point").orderBy("distance")
    cumulative_window = distance_window.rowsBetween(Window.unboundedPreceding, 0)
    weight = F.col("neighbour.weight")
    starts_tie_group = (
        F.col("distance") > lag("distance").over(distance_window) + tolerance
    )
    preceding_weight = when(
        starts_tie_group, F.sum(weight).over(cumulative_window) - weight
    ).otherwise(0)
    return (
        candidates.withColumn("nearer", preceding_weight)
        .withColumn("nearer", F.max("nearer").over(cumulative_window))
        .filter(F.col("nearer") < k)
    )


def weight_within(
    queries: DataFrame,
    corpus: DataFrame,
    n_radii: int,
    config: SearchConfig = EXACT_SEARCH,
) -> DataFrame:
    """Sum the corpus ``weight`` strictly within each of a query's ``n_radii`` ``radii``.

    Returns the query's ``point`` and the totals as the array ``inside``. Both inputs must be
    non-empty. A query with no corpus points within its radii may be omitted.
    """
    # Large radii overlap most cells, so use task-sized blocks to reduce query replication.
    layout = _Layout.fit(
        queries, corpus, TASK_POINTS // BLOCK_POINTS * config.block_points
    )
    regions = layout.space.regions
    width = layout.region_width

    def get_probe_radii(query_block: pa.RecordBatch) -> np.ndarray:
        return as_matrix(query_block["radii"]).max(axis=1, initial=0)

    def generate_probes(query_block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return iter_cell_probes(regions, query_block, get_probe_radii, width=width)

    def probe_cell(
        query_block: pa.RecordBatch, corpus_block: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        matrices = as_matrix(query_block["vector"]), as_matrix(corpus_block["vector"])
        weights = corpus_block["weight"].to_numpy()
        radii = as_matrix(query_block["radii"])
        totals = distances.sum_weights_within_radii(*matrices, weights, radii).ravel()
        totals_per_query = pa.ListArray.from_arrays(
            np.arange(0, len(totals) + 1, n_radii), totals
        )
        yield pa.record_batch(
            {"point": query_block["point"], "inside": totals_per_query}
        )

    query_blocks = layout.blocks(queries.select("point", "vector", "radii"), "queries")
    probes = _map_blocks(
        query_blocks, generate_probes, _build_probe_schema("radii array<double>")
    )
    corpus_blocks = layout.blocks(corpus, "corpus")
    totals = array(*(F.sum(F.col("inside")[index]) for index in range(n_radii)))
    partial_sums = layout.meet(
        probes,
        get_probe_radii,
        corpus_blocks,
        probe_cell,
        "point long, inside array<long>",
    )
    return partial_sums.groupBy("point").agg(totals.alias("inside"))
