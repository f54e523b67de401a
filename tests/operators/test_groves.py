"""Tests for how rows are partitioned across tasks during forest training."""

import numpy as np
from pyspark.sql.functions import spark_partition_id

from tabwright.operators.classifiers.growing import fitting
from tabwright.operators.classifiers.trees import RandomForest
from tests.helpers import make_feature_table


def test_each_task_processes_one_subtree(spark, monkeypatch):
    features = np.random.default_rng(31).normal(size=(900, 4))
    labels = features[:, 0] + features[:, 3] > 0
    df = make_feature_table(spark, features[:, :3], label=labels.astype("int32"))
    monkeypatch.setattr(fitting, "TASK_ROWS", 600)
    subtrees_df = RandomForest("label", trees=6, max_depth=5).fit(df).fitted.groves
    partition_sizes = subtrees_df.groupBy(spark_partition_id()).count().collect()
    assert [row["count"] for row in partition_sizes] == [1] * 12
