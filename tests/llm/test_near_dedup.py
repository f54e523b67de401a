"""Test text and embedding near-duplicate detection against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tabwright.llm.components import connected_components
from tabwright.llm.embedding_dedup import (
    find_embedding_duplicate_groups,
    measure_recall,
)
from tabwright.llm.minhash import Banding
from tabwright.llm.multi_index import MultiIndex
from tabwright.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tabwright.llm.queries import embedding_duplicates, near_duplicates
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    assign_doc_ids,
    generate_words,
    read_sample_rows,
    read_sample_documents,
)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def expected_text_groups(docs, threshold_pct):
    shingles = {}
    for doc_id, text in sorted(docs):
        words = tuple((text or "").encode().lower().split())
        shingles[doc_id] = {
            words[i : i + 5] for i in range(max(len(words) - 4, 1)) if words
        }
    edges = (
        (a, b)
        for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2)
        if (n_shared := len(shingles_a & shingles_b))
        and 100 * n_shared >= threshold_pct * len(shingles_a | shingles_b)
    )
    component_ids = find_connected_components(shingles, edges)
    return [
        (node, len(shingles[node]), component_ids[node], component_ids[node] == node)
        for node in shingles
    ]


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((9_999, leaf) for leaf in range(100, 300)),
    ]
    edges += [
        (rng.randrange(300, 600), rng.randrange(300, 600)) for _ in range(150)
    ] * 2
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_rows(components_df) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )


@pytest.mark.parametrize("size", [4, 40, 4_000])
def test_densified_minhash_estimates_jaccard_similarity(size):
    rng = np.random.default_rng(size)
    unions = rng.integers(0, 2**64, (300, size), dtype=np.uint64)
    full_signatures, subset_signatures = (
        Banding(30, 6).signatures(list(np.sort(sets)))
        for sets in (unions, unions[:, size // 4 :])
    )
    assert full_signatures.all() and np.mean(
        full_signatures == subset_signatures
    ) == pytest.approx(0.75, abs=0.01)


def test_text_groups_match_brute_force(spark):
    rng = random.Random(3)
    base = generate_words(rng, 200)
    shared_prefix = generate_words(rng, 60)
    sliding_window = generate_words(rng, 150)
    texts = [base] * 100
    for _ in range(150):
        edited = list(base)
        for i in rng.sample(range(200), rng.randrange(1, 6)):
            edited[i] = "edit"
        texts.append(edited)
    texts += [
        shared_prefix + generate_words(rng, rng.randrange(1, 25)) for _ in range(100)
    ]
    for _ in range(12):
        sliding_window = sliding_window[9:] + generate_words(rng, 9)
        texts.append(sliding_window)
    # Sharing 17 of 20 shingles is exactly at the Jaccard threshold; 16 of 19 is just below it.
    at_threshold = generate_words(rng, 24)
    below_threshold = generate_words(rng, 23)
    texts += [at_threshold, at_threshold[:21], below_threshold, below_threshold[:20]]
    texts = [" ".join(words) for words in texts] + [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\nwords",
        "ärger",
    ]
    docs = list(
        zip(rng.sample(range(-(10**17), 10**17), len(texts)), texts, strict=True)
    )
    groups_df = find_near_duplicate_groups(corpus(spark, docs), similarity=0.85)
    assert collect_sorted_rows(groups_df.drop("key")) == expected_text_groups(docs, 85)


def test_keeps_one_row_per_group_with_duplicate_rows(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A  b"),
        (3, "c"),
        (4, None),
        (5, ""),
        (None, "a b"),
    ]
    docs_df = corpus(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (3,),
        (4,),
        (5,),
    ]
    assert find_near_duplicate_groups(corpus(spark, [])).collect() == []


def test_near_duplicates_query_matches_brute_force(spark, tiny_dir):
    assert collect_sorted_rows(
        near_duplicates(spark, tiny_dir)
    ) == expected_text_groups(read_sample_documents(tiny_dir), 85)


def make_vector_table(spark, rows):
    fields = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    table = pa.Table.from_struct_array(pa.array(rows, pa.struct(fields)))
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .selectExpr("*", "0 AS cell", "0 AS n_links")
    )


def expected_vector_groups(rows):
    ids, vectors, labels = map(np.array, zip(*sorted(rows), strict=True))
    unit_vectors = vectors.astype(np.float32).astype(float)
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    component_ids = find_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = zip(ids, adjacency.sum(axis=1) - 1, strict=True)
    return [
        (node, degree, component_ids[node], component_ids[node] == node)
        for node, degree in degrees
    ]


def generate_clustered_vectors(noise):
    """Generate small clusters plus a near-duplicate and an exact-duplicate one (20% of rows each)."""
    rng = np.random.default_rng(4)
    cluster_ids = np.concatenate(
        [rng.integers(2, 300, 900), np.zeros(300, int), np.ones(300, int)]
    )
    jitter = (
        rng.normal(scale=noise, size=(len(cluster_ids), 32))
        * (cluster_ids != 1)[:, None]
    )
    vectors = rng.normal(size=(300, 32))[cluster_ids] + jitter
    columns = (
        rng.permutation(len(cluster_ids)),
        vectors,
        rng.random(len(cluster_ids)) < 0.1,
    )
    return [
        (int(i), v.tolist(), int(label)) for i, v, label in zip(*columns, strict=True)
    ]


def test_traversal_visits_all_cells_in_distance_order():
    rng = np.random.default_rng(0)
    index = MultiIndex.fit(rng.normal(size=(500, 9)), 6)
    vectors = rng.normal(size=(40, 9))
    centroids = np.array(
        [np.append(first, second) for first in index.first for second in index.second]
    )
    expected = np.argsort(np.linalg.norm(vectors[:, None] - centroids, axis=2), axis=1)
    assert np.array_equal(np.array(list(index.traverse(vectors))).T, expected)


def test_embedding_groups_match_brute_force_across_tiles(spark):
    rows = generate_clustered_vectors(noise=0.08)
    groups_df = find_embedding_duplicate_groups(
        make_vector_table(spark, rows), tile_points=70
    )
    assert collect_sorted_rows(groups_df) == expected_vector_groups(rows)


def test_recall_near_threshold_is_high_and_measured_correctly(spark):
    rows = generate_clustered_vectors(noise=0.27)
    vectors_df = make_vector_table(spark, rows)
    groups_df = find_embedding_duplicate_groups(vectors_df)
    actual_degrees, expected_degrees = (
        np.array(result)[:, 1]
        for result in (collect_sorted_rows(groups_df), expected_vector_groups(rows))
    )
    assert (
        actual_degrees <= expected_degrees
    ).all() and actual_degrees.sum() >= 0.97 * expected_degrees.sum()
    halved_df = groups_df.selectExpr("vec_id", "n_links div 2 AS n_links")
    assert (
        measure_recall(vectors_df, halved_df)
        == (actual_degrees[::50] // 2).sum() / expected_degrees[::50].sum()
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, np.nan], [1, np.inf]]
    rows = [
        (vec_id, vector, 0) for vec_id, vector in assign_doc_ids(invalid_vectors * 2)
    ]
    rows += [
        (20, [1, 1], None),
        (21, [1, 1], None),
        (None, [1, 1], 0),
        (22, [1, 1, 0], 0),
    ]
    rows += [(30, [1, 1], 0), (30, [1, 1], 0), (31, [3e38, 3e38], 0)]
    assert collect_sorted_rows(
        find_embedding_duplicate_groups(make_vector_table(spark, rows))
    ) == [
        *((node, 0, node, True) for node in (None, *range(12), 20, 21, 22)),
        *((node, 2, 30, node == 30) for node in (30, 30, 31)),
    ]
    assert find_embedding_duplicate_groups(make_vector_table(spark, [])).collect() == []


def test_embedding_duplicates_query_matches_brute_force(spark, tiny_dir):
    rows = read_sample_rows(tiny_dir, "embeddings", ["vec_id", "embedding", "label"])
    assert collect_sorted_rows(
        embedding_duplicates(spark, tiny_dir)
    ) == expected_vector_groups(rows)
