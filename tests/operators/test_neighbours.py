import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, sort_array

from tabwright.execution import PARTITION_MULTIPLE, create_small_df
from tabwright.operators.neighbours import cells, distances, space
from tabwright.operators.neighbours import rows as neighbour_rows
from tabwright.operators.neighbours.points import (
    APPROXIMATE_SEARCH,
    SearchConfig,
    map_neighbour_matches,
)
from tabwright.operators.neighbours.rows import build_neighbour_graph, with_neighbours
from tests.helpers import pairwise_distances, make_feature_table, collect_sorted_rows

RNG = np.random.default_rng(8)
SMALL_BLOCK_SEARCH = SearchConfig(block_points=32)
POINT_SETS = {
    "cloud": RNG.normal(size=(600, 5)),
    "lattice with ties": RNG.integers(4, size=(600, 3)) * 0.1,
    "a third are copies": np.vstack([np.ones((200, 2)), RNG.normal(size=(400, 2))]),
    "far apart": np.vstack(
        [RNG.normal(0, 1e-3, (150, 3)), RNG.normal(1e9, 1, (150, 3))]
    ),
    "fewer than k": RNG.normal(size=(3, 2)),
    "no dimensions": np.zeros((9, 0)),
    "one row": np.zeros((1, 2)),
    "no rows": np.zeros((0, 2)),
}


def brute_force_knn_graph(points, k):
    edges = []
    for key, row in enumerate(pairwise_distances(points, points)):
        neighbours = [
            idx for idx in np.argsort(row.round(10), kind="stable") if idx != key
        ]
        edges += [
            (key, rank, idx, pytest.approx(row[idx]))
            for rank, idx in enumerate(neighbours[:k], 1)
        ]
    return edges


@pytest.mark.parametrize("shape", POINT_SETS)
def test_exact_neighbours_match_brute_force(spark, shape):
    graph = build_neighbour_graph(
        make_feature_table(spark, POINT_SETS[shape]),
        "id",
        "features",
        6,
        SMALL_BLOCK_SEARCH,
    )
    assert collect_sorted_rows(graph) == brute_force_knn_graph(POINT_SETS[shape], 6)


def test_multilevel_partitioning_bounds_cell_size(spark, monkeypatch):
    monkeypatch.setattr(space, "LEVEL_DEPTH", 2)
    points_df = make_feature_table(spark, RNG.lognormal(size=(20_000, 3))).toDF(
        "point", "vector"
    )
    sizes = (
        space.Space.fit(points_df, 20_000, 32)
        .assign(points_df)
        .groupBy("cell")
        .count()
        .collect()
    )
    assert len(sizes) == 32 and max(size for _, size in sizes) < 1.7 * 20_000 / 32


def test_search_is_exact_with_multilevel_partitioning(spark, monkeypatch):
    monkeypatch.setattr(space, "LEVEL_DEPTH", 2)
    df = make_feature_table(spark, POINT_SETS["cloud"])
    graph = build_neighbour_graph(df, "id", "features", 6, SMALL_BLOCK_SEARCH)
    assert collect_sorted_rows(graph) == brute_force_knn_graph(POINT_SETS["cloud"], 6)


def test_finds_neighbours_for_queries_far_from_corpus(spark):
    corpus = POINT_SETS["cloud"][:100]
    queries = POINT_SETS["cloud"][100:] + 20
    tables = make_feature_table(spark, queries), make_feature_table(spark, corpus)
    neighbours_df = with_neighbours(
        *tables, "id", "features", 3, search=SMALL_BLOCK_SEARCH
    )
    actual = [
        keys for _, keys in collect_sorted_rows(neighbours_df, "id", "neighbours.key")
    ]
    assert actual == np.argsort(pairwise_distances(queries, corpus))[:, :3].tolist()


def test_approximate_search_maintains_recall_with_many_cells(spark):
    points = np.random.default_rng(9).normal(size=(4_000, 11))
    k = 15
    config = SearchConfig(reach=APPROXIMATE_SEARCH.reach, block_points=64)
    graph = build_neighbour_graph(
        make_feature_table(spark, points), "id", "features", k, config
    )
    edges = np.array(collect_sorted_rows(graph))
    keys = edges[:, 0].astype(int)
    neighbour_keys = edges[:, 2].astype(int)
    exact_distances = pairwise_distances(points, points)
    assert len(set(zip(keys, neighbour_keys, strict=True))) == len(points) * k
    np.testing.assert_allclose(edges[:, 3], exact_distances[keys, neighbour_keys])
    assert np.mean(edges[:, 3] <= np.sort(exact_distances)[keys, k] + 1e-9) >= 0.9


def test_distances_of_close_points_far_from_the_origin_are_accurate():
    points = POINT_SETS["far apart"]
    actual = np.vstack(
        [
            squared_distances
            for _, squared_distances in distances.squared_strips(points, points)
        ]
    )
    expected = pairwise_distances(points, points) ** 2
    np.testing.assert_allclose(actual, expected, rtol=distances.RELATIVE_ERROR)


def test_cells_are_balanced_and_small_radius_queries_probe_few_cells():
    points = np.random.default_rng(10).lognormal(size=(8_000, 3))
    partitioner = cells.Cells.from_sample(points[::2], depth=5)
    assert (
        np.bincount(partitioner.locate(points)).max()
        < 1.5 * len(points) / partitioner.count
    )
    n_probes = sum(
        len(rows) for _, rows in partitioner.within_reach(points, np.full(8_000, 0.05))
    )
    assert len(points) <= n_probes < 2 * len(points)


def test_each_block_processes_queries_from_all_cells_in_one_batch(spark):
    def get_block_size(matches):
        return pa.record_batch({"size": [matches.corpus.num_rows]})

    points_df = make_feature_table(spark, POINT_SETS["cloud"]).toDF("point", "vector")
    sizes = map_neighbour_matches(
        points_df, points_df, 6, SMALL_BLOCK_SEARCH, get_block_size, "size long"
    ).collect()
    assert len(sizes) == 32 and sum(row["size"] for row in sizes) == 600


@pytest.mark.parametrize("level_depth", [3, space.LEVEL_DEPTH])
def test_query_is_shuffled_at_most_once_per_task(spark, monkeypatch, level_depth):
    original_forward = space.Space.forward
    forwarded_dfs = []

    def spy_forward(*args):
        forwarded_dfs.append(original_forward(*args))
        return forwarded_dfs[-1]

    monkeypatch.setattr(space, "LEVEL_DEPTH", level_depth)
    monkeypatch.setattr(space.Space, "forward", spy_forward)
    points = np.random.default_rng(11).normal(size=(2_000, 8))
    graph = build_neighbour_graph(
        make_feature_table(spark, points), "id", "features", 3, SMALL_BLOCK_SEARCH
    )
    assert collect_sorted_rows(graph) == brute_force_knn_graph(points, 3)
    replica_counts_df = (
        forwarded_dfs[0].select(inline("points")).groupBy("point").count()
    )
    assert replica_counts_df.agg(F.max("count")).first()[0] <= PARTITION_MULTIPLE


def test_search_is_exact_in_unsampled_cells(spark, monkeypatch):
    split_cells = space._cut_each_cell
    monkeypatch.setattr(space, "LEVEL_DEPTH", 3)
    monkeypatch.setattr(
        space, "_cut_each_cell", lambda *args: split_cells(*args).filter("cell % 2 = 0")
    )
    df = make_feature_table(spark, POINT_SETS["cloud"])
    graph = build_neighbour_graph(df, "id", "features", 6, SMALL_BLOCK_SEARCH)
    assert collect_sorted_rows(graph) == brute_force_knn_graph(POINT_SETS["cloud"], 6)


def test_duplicate_queries_are_preserved_with_empty_and_nonempty_corpus(spark):
    corpus = POINT_SETS["cloud"][:400]
    queries = POINT_SETS["cloud"][400:]
    queries_df = make_feature_table(spark, queries)
    corpus_df = make_feature_table(spark, corpus)
    nearest = (
        np.argsort(pairwise_distances(queries, corpus))[:, :3]
        .repeat(2, axis=0)
        .tolist()
    )
    for df, expected in (
        (corpus_df, nearest),
        (corpus_df.limit(0), [None] * len(nearest)),
    ):
        neighbours_df = with_neighbours(
            queries_df.union(queries_df),
            df,
            "id",
            "features",
            3,
            search=SMALL_BLOCK_SEARCH,
        )
        assert [
            keys
            for _, keys in collect_sorted_rows(neighbours_df, "id", "neighbours.key")
        ] == expected


def test_group_duplicate_vectors_limits_and_aggregates_in_one_shuffle(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(neighbour_rows, "materialize", lambda df: df)
    df = make_feature_table(spark, POINT_SETS["a third are copies"])
    neighbour_rows._group_duplicate_vectors(df, "id", "features", 5, []).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_group_duplicate_vectors_handles_duplicate_keys_nulls_and_signed_zeros(spark):
    rows = [
        *((key, [zero], 1) for key, zero in ((4, 0.0), (2, -0.0), (3, 0.0))),
        *[(5, [1.0], None)] * 3,
        *((key, [2.0], 0) for key in (None, 6)),
        (7, None, 0),
        (8, [], 1),
    ]
    df = create_small_df(spark, rows, "id int, features array<double>, label int")
    points_df = neighbour_rows._group_duplicate_vectors(
        df, "id", "features", 2, ["label"]
    )
    assert collect_sorted_rows(
        points_df.select("point", "vector", "weight", sort_array("members"))
    ) == [
        (2, [0.0], 2, [(2, 1), (3, 1)]),
        (5, [1.0], 2, [(5, None), (5, None)]),
        (6, [2.0], 2, [(None, 0), (6, 0)]),
        (7, None, 1, [(7, 0)]),
        (8, [], 1, [(8, 1)]),
    ]
