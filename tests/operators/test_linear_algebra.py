import numpy as np
import pandas as pd
import pytest

from tabwright.operators.clustering import KMeans, with_cluster_size
from tabwright.operators.correlation import (
    compute_covariance,
    compute_element_correlations,
)
from tabwright.operators.pca import PCA
from tabwright.operators.stage import load_model, save_model
from tests.helpers import (
    reference_pca,
    make_feature_table,
    collect_matrix,
    collect_sorted_rows,
)


def test_correlations_use_pairwise_complete_rows_across_batches_and_tasks(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(size=(25_000, 6)) @ rng.normal(size=(6, 6))
    values[rng.random(values.shape) < 0.2] = np.nan
    expected = pd.DataFrame(values).corr().to_numpy()[np.triu_indices(6, 1)]
    df = make_feature_table(spark, values + 1e6).repartition(2)
    actual = [
        row[-1]
        for row in collect_sorted_rows(compute_element_correlations(df, "features", 6))
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_correlation_ignores_outlier_in_incomplete_pair(spark):
    nan = np.nan
    values = [
        [1e12, nan, 5.0],
        [0.1, 1.0, 0.1],
        [0.2, 3.0, 0.1],
        [0.4, 4.0, 0.1],
        [nan, 9.0, nan],
    ]
    df = make_feature_table(spark, np.array(values)).coalesce(1)
    first_pair, _, constant_pair = collect_sorted_rows(
        compute_element_correlations(df, "features", 3)
    )
    assert first_pair == (1, 2, 3, pytest.approx(13 / 14, abs=1e-12))
    assert constant_pair == (2, 3, 3, None)


@pytest.mark.parametrize("rescale", [False, True])
def test_pca_components_match_svd(spark, tmp_path, rescale):
    rng = np.random.default_rng(6)
    values = rng.normal(size=(400, 4)) @ rng.normal(size=(4, 4)) + 50
    df = make_feature_table(spark, values)
    save_model(PCA(list("abcd"), count=3, rescale=rescale).fit(df), f"{tmp_path}/model")
    model = load_model(spark, f"{tmp_path}/model")
    centred = (values - values.mean(axis=0)) / (values.std(axis=0) if rescale else 1)
    variance_ratios, components = reference_pca(centred)
    np.testing.assert_allclose(
        [ratio for ratio, _ in model.explained], variance_ratios, atol=1e-10
    )
    expected = centred @ components[:3].T
    np.testing.assert_allclose(
        collect_matrix(model.transform(df), "id", "scores"), expected, atol=1e-9
    )
    long_scores = [
        row[-1]
        for row in collect_sorted_rows(model.long_scores(df), "id", "pc", "score")
    ]
    np.testing.assert_allclose(long_scores, expected.ravel(), atol=1e-9)


def test_constant_features_have_no_explained_variance(spark):
    df = make_feature_table(spark, np.full((30, 2), 0.1))
    assert not compute_covariance(df, ["a", "b"]).matrix.any()
    model = PCA(["a", "b"]).fit(df)
    assert collect_sorted_rows(model.variance_table(spark)) == [
        (1, None, None),
        (2, None, None),
    ]
    assert model.explaining(0.9).long_scores(df).isEmpty()


def test_kmeans_recovers_well_separated_clusters_of_unequal_size(spark):
    rng = np.random.default_rng(7)
    groups = np.repeat([0, 1, 2], [300, 60, 20])
    points = np.array([[0, 0], [30, 0], [0, 30]])[groups] + rng.normal(size=(380, 2))
    df = make_feature_table(spark, points, group=groups)
    clustered_df = with_cluster_size(KMeans("id", k=3).fit(df).transform(df))
    sizes_df = clustered_df.select("group", "cluster_size").distinct()
    assert collect_sorted_rows(sizes_df) == [(0, 300), (1, 60), (2, 20)]
