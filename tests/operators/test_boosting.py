"""Tests for block-based boosting on deduplicated rows, which is used for large tables."""

import numpy as np
import pytest

from tabwright.operators.classifiers import trees
from tabwright.operators.classifiers.growing import boosting
from tabwright.operators.classifiers.trees import BoostedTrees
from tabwright.operators.stage import load_model, save_model
from tabwright.operators.training import prepare_training_data
from tests.helpers import make_feature_table, collect_matrix


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(29)
    features = np.column_stack(
        [rng.normal(size=(900, 3)), rng.integers(2, size=(900, 2))]
    )
    features[:200] = features[0]
    labels = features @ [2, 1, 0, 1, -1] + 2 * rng.normal(size=900) > 0
    df = make_feature_table(spark, features, label=labels.astype("int32"))
    return prepare_training_data(df, "id", ["label"])


def predict_probabilities(model, df):
    return collect_matrix(model.transform(df), "id", "probability")


def test_block_boosting_matches_mllib(rows, monkeypatch):
    estimator = BoostedTrees("label", trees=5, max_depth=3)
    expected = estimator.fit(rows)
    monkeypatch.setattr(trees, "BLOCK_BOOSTING_ROWS", 0)
    monkeypatch.setattr(boosting, "CHECKPOINT_ROUNDS", 2)
    model = estimator.fit(rows)
    assert len(model.fitted.trees) == 5
    np.testing.assert_allclose(
        predict_probabilities(model, rows),
        predict_probabilities(expected, rows),
        atol=1e-6,
    )
    assert model.importances(5) == pytest.approx(expected.importances(5), abs=1e-6)


def test_subsampled_boosting_is_deterministic_and_survives_save_and_load(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(trees, "BLOCK_BOOSTING_ROWS", 0)
    estimator = BoostedTrees(
        "label", trees=2, max_depth=2, row_share=0.8, feature_share=0.8
    )
    model = estimator.fit(rows)
    assert (
        BoostedTrees("label", trees=2, max_depth=2).fit(rows).fitted.trees
        != model.fitted.trees
    )
    monkeypatch.setattr(boosting, "COLLECTED_SUMS", 0)
    assert estimator.fit(rows.repartition(5)).fitted.trees == model.fitted.trees
    save_model(model, f"{tmp_path}/model")
    reloaded = load_model(spark, f"{tmp_path}/model")
    np.testing.assert_array_equal(
        predict_probabilities(reloaded, rows), predict_probabilities(model, rows)
    )


def test_boosting_merges_small_partitions(rows, monkeypatch):
    def fake_large_fold_rows(*args):
        deduplicated = original_fold_rows(*args)
        return deduplicated._replace(
            table=deduplicated.table.repartition(8), n_distinct=800_000
        )

    def spy_grow(booster, blocks, *args):
        partition_counts.append(blocks.getNumPartitions())
        return original_grow(booster, blocks, *args)

    monkeypatch.setattr(trees, "BLOCK_BOOSTING_ROWS", 0)
    estimator = BoostedTrees("label", trees=1, max_depth=2)
    partition_counts = []
    expected = estimator.fit(rows)
    original_fold_rows = boosting.fold_rows
    original_grow = boosting._grow
    monkeypatch.setattr(boosting, "fold_rows", fake_large_fold_rows)
    monkeypatch.setattr(boosting, "_grow", spy_grow)
    assert estimator.fit(rows).fitted.trees == expected.fitted.trees
    assert partition_counts == [2]
