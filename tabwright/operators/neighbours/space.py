"""Hierarchical partitioning of a vector space into any number of cells with similar point counts.

The top-level splits, which define regions, are fitted on a collected sample of bounded size. If
more cells are needed, executors subdivide each region level by level using its own sample, and
those splits stay in DataFrames. Sampling uses a hash of ``point``, so cells depend only on the data.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_list,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tabwright.execution import materialize
from tabwright.operators.arrow import as_lists, as_matrix
from tabwright.operators.joins import disable_broadcast
from tabwright.operators.neighbours.cells import Cells

LEVEL_DEPTH = 10
SAMPLES_PER_CELL = 64

RadiusFunction = Callable[[pa.RecordBatch], np.ndarray]


def iter_cell_probes(
    cells: Cells,
    points: pa.RecordBatch,
    radius_fn: RadiusFunction | None,
    first: int = 0,
    width: int = 1,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per cell group, with its lowest ``cell`` ID and the ``points`` that probe it.

    Cell IDs start at ``first``, and ``width`` consecutive cells form a group. A point probes every
    cell within its search radius, and its ``stops`` mask marks those cells in the group. Without
    ``radius_fn``, each point is assigned only to the group that contains it and has no ``stops``.
    """
    vectors = as_matrix(points["vector"])
    if radius_fn:
        probes = cells.within_reach(vectors, radius_fn(points))
    else:
        cell_ids = cells.locate(vectors)
        probes = (
            (cell, np.flatnonzero(cell_ids == cell)) for cell in np.unique(cell_ids)
        )
    for group_id, group_probes in groupby(
        probes, lambda probe: (first + probe[0]) // width
    ):
        probe_mask = np.zeros((points.num_rows, width), bool)
        for cell, rows in group_probes:
            probe_mask[rows, (first + cell) % width] = True
        row_mask = probe_mask.any(axis=1)
        group_points = points.filter(row_mask)
        if radius_fn:
            group_points = group_points.append_column(
                "stops", as_lists(probe_mask[row_mask])
            )
        points_array = pa.ListArray.from_arrays(
            [0, group_points.num_rows], group_points.to_struct_array()
        )
        yield pa.record_batch(
            {"cell": pa.array([group_id * width], pa.int32()), "points": points_array}
        )


@dataclass(frozen=True)
class Space:
    """A hierarchical partitioning of a vector space.

    ``regions`` holds the top-level cells. ``levels`` holds the depth of each lower level and a
    DataFrame of its splits, keyed by parent cell.
    """

    regions: Cells
    levels: tuple[tuple[int, DataFrame], ...] = ()

    @classmethod
    def fit(cls, points: DataFrame, n_points: int, n_cells: int) -> "Space":
        """Fit at least ``n_cells`` cells to a non-empty DataFrame of ``point`` and ``vector``."""

        def sample_points(depth: int) -> DataFrame:
            fraction = SAMPLES_PER_CELL * 2**depth / n_points
            is_sampled = F.abs(xxhash64("point") / 2.0**63) <= fraction
            return points.filter(is_sampled).select("point", "vector")

        target_depth = math.ceil(math.log2(n_cells))
        depth = min(target_depth, LEVEL_DEPTH)
        space = cls(_build_cells(sample_points(depth).toArrow(), depth))
        while step := min(target_depth - depth, LEVEL_DEPTH):
            depth += step
            cuts = _cut_each_cell(space.assign(sample_points(depth)), step)
            space = cls(space.regions, (*space.levels, (step, cuts)))
        return space

    @property
    def count(self) -> int:
        return self.regions.count << sum(depth for depth, _ in self.levels)

    def assign(self, points: DataFrame) -> DataFrame:
        """Add ``cell``, the zero-based ID of the cell that contains each vector."""
        regions = self.regions

        @arrow_udf("int")
        def locate_region(vectors: pa.Array) -> pa.Array:
            return pa.array(regions.locate(as_matrix(vectors)), pa.int32())

        # Without the coalesce, Spark would evaluate the UDF again for a null filter before joins.
        assigned_df = points.withColumn(
            "cell", coalesce(locate_region("vector"), lit(0))
        )
        for level, (depth, cuts) in enumerate(self.levels):
            # Group points into batches the size of a leaf cell before joining to their cell's splits.
            n_batches = 1 << sum(level_depth for level_depth, _ in self.levels[level:])
            batched_df = assigned_df.groupBy(
                "cell", pmod(F.hash("point"), lit(n_batches))
            ).agg(collect_list(struct(*points.columns)).alias("points"))
            assigned_df = _route_to_child_cells(batched_df, depth, cuts, None).select(
                inline("points"), "cell"
            )
        return assigned_df

    def forward(
        self, probes: DataFrame, radius_fn: RadiusFunction, width: int
    ) -> DataFrame:
        """Route region-level probes from ``iter_cell_probes`` down to the leaf cell groups."""
        for level, (depth, cuts) in enumerate(self.levels, start=1):
            probes = _route_to_child_cells(
                probes,
                depth,
                cuts,
                radius_fn,
                width if level == len(self.levels) else 1,
            )
        return probes


def _build_cells(sample: pa.Table, depth: int) -> Cells:
    vectors = as_matrix(sample["vector"])
    return Cells.from_sample(np.unique(vectors, axis=0), depth if vectors.size else 0)


def _cut_each_cell(sample: DataFrame, depth: int) -> DataFrame:
    def fit_cell(cell_sample: pa.Table) -> pa.Table:
        serialized_cuts = pickle.dumps(astuple(_build_cells(cell_sample, depth)))
        return pa.table({"cell": cell_sample["cell"][:1], "cuts": [serialized_cuts]})

    return materialize(
        sample.groupBy("cell").applyInArrow(fit_cell, "cell int, cuts binary")
    )


def _route_to_child_cells(
    probes: DataFrame,
    depth: int,
    cuts: DataFrame,
    radius_fn: RadiusFunction | None,
    width: int = 1,
) -> DataFrame:
    """Route each row's points to the children of its cell. An unsampled cell has a single child."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell, points, serialized_cuts in zip(*batch.columns, strict=True):
                cell_points = pa.RecordBatch.from_struct_array(points.values)
                if radius_fn:
                    cell_points = cell_points.drop_columns("stops")
                if serialized_cuts.is_valid:
                    cells = Cells(*pickle.loads(serialized_cuts.as_py()))
                else:
                    cells = Cells.from_sample(as_matrix(cell_points["vector"]), depth=0)
                yield from iter_cell_probes(
                    cells, cell_points, radius_fn, cell.as_py() << depth, width
                )

    probes = probes.select("cell", "points")
    joined_df = probes.join(disable_broadcast(cuts), "cell", "left")
    return joined_df.mapInArrow(route_batches, probes.schema.toNullable())
