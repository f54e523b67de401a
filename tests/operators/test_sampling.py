import hashlib

import pytest
from pyspark.sql.functions import col, lit

from tabwright.operators.sampling import (
    ceiling_quota,
    get_fold_train_test,
    proportional_quota,
    get_train_test,
    assign_stratified_folds,
    stratified_split,
)
from tests.helpers import collect_sorted_rows


def make_binary_label_table(spark, n_negatives, n_positives):
    label = (col("id") >= n_negatives).cast("int")
    return spark.range(n_negatives + n_positives).withColumn("label", label)


@pytest.mark.parametrize(
    ("sizes", "share", "quota", "expected"),
    [
        ((70, 31), 0.75, proportional_quota, [(0, 52), (1, 23)]),
        ((458, 241), 0.75, proportional_quota, [(0, 343), (1, 181)]),
        ((2, 2), 0.75, proportional_quota, [(0, 2), (1, 1)]),
        ((1, 0), 0.75, proportional_quota, []),
        ((0, 0), 0.75, proportional_quota, []),
        ((70, 31), 0.8, ceiling_quota, [(0, 56), (1, 25)]),
        ((4, 5), 0.8, ceiling_quota, [(0, 4), (1, 4)]),
    ],
)
def test_training_counts_are_exact(spark, sizes, share, quota, expected):
    split_df = stratified_split(
        make_binary_label_table(spark, *sizes), "id", "label", share, quota=quota
    )
    train_df, test_df = get_train_test(split_df)
    assert collect_sorted_rows(train_df.groupBy("label").count()) == expected
    assert collect_sorted_rows(train_df.union(test_df), "id") == [
        (key,) for key in range(sum(sizes))
    ]


def test_training_rows_are_selected_in_hash_order(spark):
    n = 300_000
    train_df, _ = get_train_test(
        stratified_split(make_binary_label_table(spark, n, 0), "id", "label", seed=7)
    )
    keys_by_hash = sorted(
        range(n), key=lambda key: hashlib.md5(f"7:{key}".encode()).hexdigest()
    )
    assert set(train_df.toArrow()["id"].to_pylist()) == set(keys_by_hash[: n * 3 // 4])


def test_stratified_split_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="unique"):
        stratified_split(
            make_binary_label_table(spark, 8, 0).withColumn("id", lit(1)), "id", "label"
        )


def test_folds_are_balanced_and_independent_of_partitioning(spark):
    df = make_binary_label_table(spark, 103, 52)
    folds_df = assign_stratified_folds(df, "id", "label")
    assert collect_sorted_rows(folds_df) == collect_sorted_rows(
        assign_stratified_folds(df.repartition(5), "id", "label")
    )
    sizes = [
        row[-1]
        for row in collect_sorted_rows(folds_df.groupBy("label", "fold").count())
    ]
    assert sizes == [21, 21, 21, 20, 20, 11, 11, 10, 10, 10]
    train_df, test_df = get_fold_train_test(folds_df, 2)
    assert collect_sorted_rows(train_df) == collect_sorted_rows(
        folds_df.subtract(test_df)
    )
