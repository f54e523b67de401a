"""Tests that join-based scoring gives each row one result per tree group and matches broadcast scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tabwright.operators.classifiers.growing import ensemble, fitting
from tabwright.operators.classifiers.growing.ensemble import (
    LEAF_COL,
    PROBABILITIES_COL,
    Ensemble,
)
from tabwright.operators.classifiers.trees import DecisionTree, RandomForest
from tests.helpers import make_feature_table, collect_matrix

N_ROWS = 600
# Each result holds the row index, its votes and its leaf ID.
RESULT_BYTES = 24


@pytest.fixture(scope="module")
def rows(spark):
    features = np.random.default_rng(37).normal(size=(N_ROWS, 5))
    labels = features[:, 0] + features[:, 4] > 0
    return make_feature_table(spark, features[:, :4], label=labels.astype("int32"))


def fit_with_small_tasks(estimator, rows):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(fitting, "TASK_ROWS", 350)
        return estimator.fit(rows).fitted


@pytest.fixture(scope="module")
def forest(rows):
    return fit_with_small_tasks(RandomForest("label", trees=12, max_depth=30), rows)


def count_results_per_block(forest, rows, monkeypatch):
    def spy_compute_results(*args):
        results_df = compute_results(*args)
        sizes = (
            results_df.groupBy("block").agg(F.sum(octet_length("tallies"))).collect()
        )
        counts.extend(size // RESULT_BYTES for _, size in sizes)
        return results_df

    compute_results, counts = Ensemble._answers, []
    monkeypatch.setattr(ensemble, "BROADCAST_NODES", 0)
    monkeypatch.setattr(Ensemble, "_answers", spy_compute_results)
    forest.transform(rows)
    return counts


def test_tree_group_emits_at_most_one_result_per_row(forest, rows, monkeypatch):
    assert 0 < sum(count_results_per_block(forest, rows, monkeypatch)) <= N_ROWS


def test_results_per_task_stay_bounded_with_many_tree_groups(forest, rows, monkeypatch):
    monkeypatch.setattr(ensemble, "STAND_NODES", 200)
    monkeypatch.setattr(ensemble, "MAX_TASK_VISITS", N_ROWS)
    counts = count_results_per_block(forest, rows, monkeypatch)
    assert sum(counts) > 6 * N_ROWS and max(counts) < 1.5 * N_ROWS


@pytest.mark.parametrize("kind", ["crowned forest", "plain forest", "crowned tree"])
def test_scoring_across_tree_groups_matches_broadcast_scoring(
    forest, rows, monkeypatch, kind
):
    model, columns = forest, [PROBABILITIES_COL]
    if kind == "plain forest":
        model = RandomForest("label", trees=4, max_depth=30).fit(rows).fitted
    if kind == "crowned tree":
        model = fit_with_small_tasks(DecisionTree("label"), rows)
        columns = [PROBABILITIES_COL, LEAF_COL]
    expected_df = model.at_depths(rows, [0, 1, 4, 30])
    monkeypatch.setattr(ensemble, "BROADCAST_NODES", 0)
    monkeypatch.setattr(ensemble, "STAND_NODES", model.n_nodes // 5)
    joined_df = model.at_depths(rows, [0, 1, 4, 30])
    assert max(model._stands()) > 0
    for name in columns:
        expected = collect_matrix(expected_df, "id", name)
        np.testing.assert_array_equal(collect_matrix(joined_df, "id", name), expected)
