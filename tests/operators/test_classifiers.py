from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import desc
from tabwright.operators.classifiers.trees import DecisionTree, RandomForest
from tabwright.operators.training import prepare_training_data
from tests.helpers import make_feature_table, collect_matrix

FEATURE_NAMES = ["noise", "strong", "constant", "weak"]
SMALL_FOREST = RandomForest("label", trees=10, max_depth=3)


@pytest.fixture(scope="module")
def planted(spark):
    """Return training data whose label depends on 'strong' and, to a lesser extent, 'weak'."""
    rng = np.random.default_rng(18)
    features = rng.normal(size=(900, 4)) * [1, 1, 0, 1]
    labels = features @ [0, 3, 0, 1.5] + rng.normal(size=900) > 0
    df = make_feature_table(spark, features, label=labels.astype("int32"))
    return prepare_training_data(df, "id", ["label"])


def test_decision_tree_split_minimizes_gini_impurity(spark):
    rng = np.random.default_rng(19)
    features = rng.integers(8, size=(400, 3))
    labels = (features @ [1, 1.2, 0.8] + rng.normal(size=400) * 3 > 13).astype("int32")
    df = make_feature_table(spark, features, label=labels)
    leaf_ids = collect_matrix(
        DecisionTree("label", max_depth=1).fit(df).transform(df), "id", "leaf"
    )

    def compute_impurity(right_mask):
        return sum(
            child.sum() * (1 - child.mean())
            for child in (labels[right_mask], labels[~right_mask])
        )

    min_impurity = min(
        compute_impurity(values > threshold)
        for values in features.T
        for threshold in range(7)
    )
    assert compute_impurity(leaf_ids.ravel() == 1) == pytest.approx(min_impurity)


def test_seeded_forest_is_independent_of_row_order_and_partitioning(planted):
    reordered_df = prepare_training_data(
        planted.orderBy(desc("id")).repartition(5), "id", ["label"]
    )
    assert SMALL_FOREST.fit(planted).importances(4) == SMALL_FOREST.fit(
        reordered_df
    ).importances(4)


def test_forest_depth_increases_only_when_holdout_score_improves(spark):
    rng = np.random.default_rng(22)
    features = rng.integers(24, size=(6_000, 2))
    labels = {
        "stripes": features.sum(axis=1) // 3 % 2,
        "noise": rng.integers(2, size=6_000),
    }
    df = make_feature_table(spark, features + rng.random((6_000, 2)) / 10, **labels)
    stripes_depth, noise_depth = (
        RandomForest(label).with_depth_for(df).max_depth for label in labels
    )
    assert stripes_depth > noise_depth == 6
