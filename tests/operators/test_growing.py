"""Tests that tree training and prediction do not depend on how work is split across tasks."""

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from tabwright.operators.classifiers import trees
from tabwright.operators.classifiers.growing import ensemble, fitting
from tabwright.operators.classifiers.growing.bins import Bins, fold_rows
from tabwright.operators.classifiers.trees import DecisionTree, RandomForest
from tabwright.operators.reshape import union_all
from tabwright.operators.stage import load_model, save_model
from tabwright.operators.training import VECTOR_COL, prepare_training_data, with_vector
from tests.helpers import make_feature_table, collect_matrix


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(23)
    features = np.column_stack(
        [rng.normal(size=(900, 3)), rng.integers(2, size=(900, 2))]
    )
    features[:200] = features[0]
    labels = features @ [2, 1, 0, 1, -1] + rng.normal(size=900) > 0
    df = make_feature_table(spark, features, label=labels.astype("int32"))
    return prepare_training_data(df, "id", ["label"])


def predict_probabilities(model, df, *extra_cols):
    return collect_matrix(model.transform(df), "id", "probability", *extra_cols)


def test_distributed_decision_tree_matches_mllib(rows, monkeypatch):
    estimator = DecisionTreeRegressor(
        featuresCol=VECTOR_COL, leafCol="leaf", maxDepth=30, maxBins=64
    )
    mllib_tree = estimator.fit(with_vector(rows))
    expected = collect_matrix(
        mllib_tree.transform(with_vector(rows)), "id", "prediction", "leaf"
    )
    monkeypatch.setattr(fitting, "TASK_ROWS", 250)
    tree = DecisionTree("label").fit(rows)
    assert tree.fitted.n_groves > 3 and tree.fitted.depth == mllib_tree.depth
    assert tree.importances(5) == pytest.approx(mllib_tree.featureImportances.toArray())
    np.testing.assert_array_equal(predict_probabilities(tree, rows, "leaf"), expected)
    monkeypatch.setattr(ensemble, "BROADCAST_NODES", 0)
    np.testing.assert_array_equal(predict_probabilities(tree, rows, "leaf"), expected)


def test_forest_is_independent_of_task_size(rows, monkeypatch):
    baseline = RandomForest("label", trees=6, max_depth=30).fit(rows)
    monkeypatch.setattr(fitting, "TASK_ROWS", 300)
    partitioned = RandomForest("label", trees=6, max_depth=30).fit(rows)
    assert len(partitioned.fitted.stubs) > 6 and not baseline.fitted.stubs
    assert partitioned.importances(5) == pytest.approx(baseline.importances(5))
    np.testing.assert_array_equal(
        predict_probabilities(partitioned, rows), predict_probabilities(baseline, rows)
    )


def test_truncated_forest_matches_shallow_forest(rows):
    deep, shallow = (
        RandomForest("label", trees=6, max_depth=depth).fit(rows) for depth in (30, 3)
    )
    actual = collect_matrix(
        deep.fitted.at_depths(rows, [3, 30]), "id", ensemble.PROBABILITIES_COL
    )
    np.testing.assert_array_equal(
        actual,
        np.hstack(
            [predict_probabilities(shallow, rows), predict_probabilities(deep, rows)]
        ),
    )


def test_large_forest_reloads_and_predicts_without_broadcast(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(fitting, "TASK_ROWS", 300)
    forest = RandomForest("label", trees=6, max_depth=30).fit(rows.filter("id < 450"))
    expected = predict_probabilities(forest, rows)
    monkeypatch.setattr(ensemble, "BROADCAST_NODES", forest.fitted.n_nodes - 1)
    monkeypatch.delattr(ensemble.Ensemble, "_tally_in_place")
    save_model(forest, f"{tmp_path}/model")
    np.testing.assert_array_equal(
        predict_probabilities(load_model(spark, f"{tmp_path}/model"), rows), expected
    )


def test_duplicate_rows_are_aggregated_into_one_compact_record(rows):
    bins = Bins.fit(rows, 900, max_bins=32, seed=1)
    binned_df = rows.select(bins.code().alias("code"), "label")
    baseline = fold_rows(bins, binned_df, 900)
    tripled = fold_rows(bins, union_all([binned_df] * 3), 2_700)
    records = bins.joined(tripled.table.toArrow())
    assert len(records) == baseline.n_distinct <= 702
    assert records.itemsize == 12 and records["n"].sum() == 2_700


def test_depth_search_skips_deep_trial_when_score_plateaus(rows, monkeypatch):
    def spy_grow_trees(trainer, *args):
        depths.append(trainer.rule.max_depth)
        return fitting.grow_trees(trainer, *args)

    noise_df = rows.selectExpr("features", "pmod(hash(id), 2) AS label")
    depths = []
    expected = RandomForest("label").with_depth_for(noise_df).max_depth
    monkeypatch.setattr(trees, "SHALLOW_TRIAL_ROWS", 0)
    monkeypatch.setattr(trees, "grow_trees", spy_grow_trees)
    assert RandomForest("label").with_depth_for(noise_df).max_depth == expected
    assert depths == [18]


def test_depth_search_runs_deep_trial_when_score_keeps_improving(rows, monkeypatch):
    monkeypatch.setattr(trees, "SHALLOW_TRIAL_ROWS", 0)
    monkeypatch.setattr(RandomForest, "_best_depth", lambda _, __, depths: depths[-1])
    assert RandomForest("label").with_depth_for(rows).max_depth == 30
