"""Group near-duplicate embeddings by cosine similarity, using an inverted multi-index.

Identical vectors are deduplicated into one weighted point. Each point is indexed in one cell and
probes its nearest cells as a query, where it is compared exactly with the points indexed there.
Large cells are split into tiles. Each tile emits link counts and a spanning forest, so a cluster of
near-duplicates is never expanded into all of its pairs.
"""

import math
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from tabwright.execution import materialize
from tabwright.llm.arrays import ArrowColumn
from tabwright.llm.components import connected_components, with_components
from tabwright.llm.corpus import salted_left_join
from tabwright.llm.multi_index import MultiIndex
from tabwright.operators.arrow import flat_values
from tabwright.operators.joins import lookup_join

COSINE_THRESHOLD = 0.93
TARGET_RECALL = 0.99
SAMPLE_VALUES = 2_000_000
POINTS_PER_CELL = 64
TILE_POINTS = 1_500

_CODEBOOK_SIZES = range(4, 2049)
_VALUES_PER_BATCH = 2_000_000
_POINT_KEYS = ["high", "low"]
_CELL_KEYS = ["label", "size", "cell"]


def find_embedding_duplicate_groups(
    vectors: DataFrame,
    cosine: float = COSINE_THRESHOLD,
    recall: float = TARGET_RECALL,
    sample_values: int = SAMPLE_VALUES,
    tile_points: int = TILE_POINTS,
) -> DataFrame:
    """Group near-duplicate ``vectors`` (``vec_id``, ``embedding``, ``label``) within each label.

    Rows are linked at a similarity of ``cosine`` or above, never below. The index is fitted on a
    sample of at most ``sample_values`` scalars and covers every vector. Each point probes enough
    cells to reach ``recall`` for pairs exactly at the threshold; closer pairs have higher recall.

    Returns per row: ``vec_id``, ``n_links`` (number of other rows linked directly),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether the row has
    that id). A row has no links if its id, label or vector is null, or its vector is zero or has
    non-finite values. Vectors of different lengths never link. Duplicate rows link with each other,
    and rows with the same id belong to the same group.
    """
    rows, points = _deduplicate_vectors(vectors)
    tile_links = materialize(
        _compare_in_tiles(
            _assign_cells(points, cosine, recall, sample_values),
            lambda queries, candidates: _link_tile(queries, candidates, cosine),
            "high long, low long, n_links long, a long, b long",
            tile_points,
        )
    )
    link_counts = _sum_links_per_point(points, tile_links)
    point_components = with_components(link_counts, connected_components(tile_links))
    component_id = coalesce("component", "vec_id")
    return salted_left_join(rows, point_components, _POINT_KEYS).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def measure_recall(
    vectors: DataFrame,
    groups: DataFrame,
    cosine: float = COSINE_THRESHOLD,
    query_step: int = 50,
) -> float:
    """Return the fraction of true links found in ``groups`` for ids divisible by ``query_step``.

    Ground truth comes from a tiled brute-force comparison of those queries with all rows of the
    same label. Returns 1 if there are no true links.
    """
    is_query = col("vec_id") % query_step == 0
    valid_vectors = (
        _flag_valid_vectors(vectors).filter(col("usable")).withColumn("cell", lit(0))
    )
    assignments = valid_vectors.withColumn("resident", lit(True)).unionByName(
        valid_vectors.filter(is_query).withColumn("resident", lit(False))
    )

    def count_matches(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return pa.table(
            {
                "n": [
                    np.count_nonzero(
                        _cosine_similarities(queries, candidates) >= cosine
                    )
                ]
            }
        )

    n_matches = (
        _compare_in_tiles(assignments, count_matches, "n long", TILE_POINTS)
        .agg(F.sum("n"))
        .first()[0]
        or 0
    )
    n_true_links = n_matches - valid_vectors.filter(is_query).count()
    n_found_links = groups.filter(is_query).agg(F.sum("n_links")).first()[0]
    return n_found_links / n_true_links if n_true_links else 1.0


def _flag_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Flag rows that are valid for linking; key each by a 128-bit hash of its label and vector."""
    rows = vectors.select(
        col("vec_id").cast("long"), col("label").cast("string"), "embedding"
    )
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    has_id_and_label = col("vec_id").isNotNull() & col("label").isNotNull()
    is_valid = coalesce(
        has_id_and_label & is_finite & exists("embedding", lambda v: v != 0), lit(False)
    )
    # Invalid rows also hash their id, so their join keys avoid skew and match no valid point.
    hash_inputs = ["label", "embedding", "usable", when(~col("usable"), col("vec_id"))]
    flagged = rows.withColumns({"usable": is_valid, "size": size("embedding")})
    return flagged.withColumns(
        {key: xxhash64(lit(key), *hash_inputs) for key in _POINT_KEYS}
    )


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each row's point key, and the distinct points with their minimum id and row count."""
    rows = _flag_valid_vectors(vectors)
    points = (
        rows.filter("usable")
        .groupBy(*_POINT_KEYS, "label", "size", "embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    return materialize(rows.select("vec_id", *_POINT_KEYS)), materialize(points)


def _sum_links_per_point(points: DataFrame, tile_links: DataFrame) -> DataFrame:
    duplicate_links = points.select(
        *_POINT_KEYS, "node", (col("copies") - 1).alias("n_links")
    )
    all_links = duplicate_links.union(tile_links.select(*_POINT_KEYS, "a", "n_links"))
    return materialize(
        all_links.groupBy(*_POINT_KEYS, "node").agg(F.sum("n_links").alias("n_links"))
    )


def _to_scaled_matrix(embeddings: ArrowColumn, dim: int) -> np.ndarray:
    """Build a zero-padded float64 matrix, scaling rows by powers of two to a safe magnitude."""
    sizes = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(sizes), dim))
    matrix[np.arange(dim) < sizes[:, None]] = flat_values(embeddings)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: ArrowColumn, dim: int) -> np.ndarray:
    matrix = _to_scaled_matrix(embeddings, dim)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_cells(
    points: DataFrame, cosine: float, recall: float, sample_values: int
) -> DataFrame:
    """Index each point in its ``home`` cell (``resident``) and add query rows for nearby cells.

    Cells with an id below ``home`` are not probed, so each pair is linked in at most one cell.
    """
    group_counts = points.groupBy("label", "size").count()
    max_group_size, dim = group_counts.agg(F.max("count"), F.max("size")).first()
    zero = lit(0).cast("long")
    default_assignments = points.withColumns(
        {"cell": zero, "home": zero, "resident": lit(True)}
    )
    if max_group_size is None:
        return default_assignments

    dim = max(dim, 2)
    sample_df = (
        points.orderBy("high").limit(math.ceil(sample_values / dim)).select("embedding")
    )
    sample = _to_unit_vectors(sample_df.toArrow()[0], dim)
    codebook_size = math.ceil(math.sqrt(max_group_size / POINTS_PER_CELL))
    index = MultiIndex.fit(
        sample, min(max(codebook_size, _CODEBOOK_SIZES[0]), _CODEBOOK_SIZES[-1])
    )
    n_probes = index.cells_for_recall(sample, cosine, recall)
    chunk_size = math.ceil(_VALUES_PER_BATCH / (n_probes * dim + len(index.first)))

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                nearest_cells = index.traverse(
                    _to_unit_vectors(chunk["embedding"], dim)
                )
                cells = np.array(list(islice(nearest_cells, n_probes)))
                cells = np.vstack([cells[:1], cells])
                probe_idx, point_idx = np.nonzero(cells >= cells[0])
                cell_columns = [
                    cells[probe_idx, point_idx],
                    cells[0, point_idx],
                    probe_idx == 0,
                ]
                names = [*chunk.schema.names, "cell", "home", "resident"]
                yield pa.record_batch(
                    [*chunk.take(point_idx).columns, *cell_columns], names
                )

    return points.mapInArrow(assign_batches, default_assignments.schema)


def _compare_in_tiles(
    assignments: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_points: int,
) -> DataFrame:
    """Compare each query-candidate pair in a cell once, in tiles about ``tile_points`` per side."""
    assignments = materialize(assignments)
    is_candidate = col("resident")
    grid_sizes = assignments.groupBy(*_CELL_KEYS).agg(
        ceil(count_if(~is_candidate) / tile_points).alias("rows"),
        ceil(count_if(is_candidate) / tile_points).alias("columns"),
    )
    n_rows = col("rows")
    n_columns = col("columns")
    row = pmod("low", n_rows)
    column = pmod("low", n_columns)
    column_tiles = sequence(column, (n_rows - 1) * n_columns + column, n_columns)
    row_tiles = sequence(row * n_columns, (row + 1) * n_columns - 1)
    tile_ids = when(is_candidate, column_tiles).otherwise(row_tiles)

    def compare_tile(tile: pa.Table) -> pa.Table:
        return compare(
            tile.filter(pc.invert(tile["resident"])), tile.filter(tile["resident"])
        )

    return (
        lookup_join(assignments, materialize(grid_sizes), _CELL_KEYS)
        .filter((n_rows > 0) & (n_columns > 0))
        .withColumn("tile", explode(tile_ids))
        .groupBy(*_CELL_KEYS, "tile")
        .applyInArrow(compare_tile, schema)
    )


def _cosine_similarities(queries: pa.Table, candidates: pa.Table) -> np.ndarray:
    if not len(queries) or not len(candidates):
        return np.empty((len(queries), len(candidates)))
    dim = candidates["size"][0].as_py()
    left = _to_scaled_matrix(queries["embedding"], dim)
    right = _to_scaled_matrix(candidates["embedding"], dim)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _link_tile(queries: pa.Table, candidates: pa.Table, cosine: float) -> pa.Table:
    """Return each linked point's link count in a tile and an edge (``a``, ``b``) to its root."""

    def build_sort_keys(points: pa.Table) -> np.ndarray:
        return np.rec.fromarrays(
            [points[name].to_numpy() for name in ("home", *_POINT_KEYS)]
        )

    all_points = pa.concat_tables([queries, candidates])
    ranks = np.split(
        np.unique(build_sort_keys(all_points), return_inverse=True)[1], [len(queries)]
    )
    adjacency = (_cosine_similarities(queries, candidates) >= cosine) & (
        ranks[0][:, None] < ranks[1]
    )
    link_counts = np.append(
        adjacency @ candidates["copies"].to_numpy(),
        queries["copies"].to_numpy() @ adjacency,
    )
    linked_idx = np.flatnonzero(link_counts)
    points = all_points.take(linked_idx)
    roots = candidates["node"].take(_roots(adjacency)[linked_idx])
    columns = [
        points["high"],
        points["low"],
        link_counts[linked_idx],
        points["node"],
        roots,
    ]
    return pa.table(columns, [*_POINT_KEYS, "n_links", "a", "b"])


def _roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest connected column index for each row, then each column; -1 if isolated."""
    row_roots, column_roots = (np.full(count, -1) for count in adjacency.shape)
    for root in np.flatnonzero(adjacency.any(axis=0)):
        columns = [root] if column_roots[root] < 0 else []
        while len(columns):
            column_roots[columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_roots < 0))
            row_roots[rows] = root
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_roots < 0))
    return np.append(row_roots, column_roots)
