import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.functions import col, exp, when

from tabwright.execution import create_small_df
from tabwright.operators import joins, ordering
from tests.helpers import collect_sorted_rows


def test_number_rows_matches_pandas_groupby(spark):
    rng = np.random.default_rng(0)
    keys = rng.permutation(3_000) * 1_000_003 + 2**62
    groups = rng.choice(["hot", "hot", "a", None], size=len(keys))
    df = spark.createDataFrame(pa.table({"key": keys, "group": groups}))
    actual = ordering.number_rows(df, ["group"], "key").orderBy("key").toPandas()
    grouped_keys = actual.groupby("group", dropna=False)["key"]
    assert actual["row_no"].tolist() == (grouped_keys.cumcount() + 1).tolist()
    assert actual["group_size"].tolist() == grouped_keys.transform("size").tolist()


def test_range_buckets_are_balanced_for_skewed_values(spark):
    df = spark.range(20_000).select(exp(col("id") / 100).alias("value"))
    bucketed_df = ordering.with_range_buckets(
        df, col("value"), ordering.compute_bucket_boundaries(df, col("value"))
    )
    sizes = pd.Series(
        [
            row["count"]
            for row in bucketed_df.groupBy(ordering.BUCKET_COL).count().collect()
        ]
    )
    assert sizes.max() < 1.5 * 20_000 / ordering.get_bucket_count(df)


def test_detects_all_groups_larger_than_one_bucket(spark):
    n_buckets = ordering.get_bucket_count(spark.range(0))
    key = when(col("id") % 5 == 0, -1).when(col("id") < 130, -2).otherwise(col("id"))
    df = spark.range(100 * n_buckets).select(when(col("id") != 1, key).alias("key"))
    hot_keys = {
        row.key for row in df.where(ordering.in_large_group(df, "key")).collect()
    }
    assert {-1, -2, None} <= hot_keys and len(hot_keys) <= n_buckets + 1


def test_top_k_with_ties_keeps_every_tied_row(spark):
    df = create_small_df(spark, [[3], [2], [2], [1], [None]], "score int")
    assert collect_sorted_rows(ordering.top_k_with_ties(df, "score", 2)) == [
        (2, 2),
        (2, 2),
        (3, 1),
    ]
    assert collect_sorted_rows(ordering.top_k_with_ties(df, "score", 9), "rank") == [
        (1,),
        (2,),
        (2,),
        (4,),
    ]
    assert ordering.top_k_with_ties(df.limit(0), "score", 2).isEmpty()


def test_limit_per_group_keeps_first_rows(spark):
    df = spark.range(7).withColumn("group", col("id") < 6)
    assert collect_sorted_rows(
        ordering.limit_per_group(df, ["group"], "id", 2), "id"
    ) == [(0,), (1,), (6,)]


def make_skewed_tables(spark):
    join_key = when(col("id") % 3 == 0, 7).when(col("id") % 5 > 0, col("id") % 50)
    lookup_df = spark.range(40).select(
        col("id").alias("key"), (col("id") * 2).alias("detail")
    )
    return spark.range(3_000).withColumn("key", join_key), lookup_df


def test_salted_join_matches_left_join(spark):
    fact_df, lookup_df = make_skewed_tables(spark)
    salted_df = joins.salted_join(fact_df, lookup_df, ["key"], rows_per_salt=100)
    expected_df = fact_df.join(lookup_df, "key", "left")
    assert salted_df.columns == expected_df.columns
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(expected_df)


def test_lookup_join_broadcasts_only_below_size_threshold(spark, monkeypatch):
    fact_df, lookup_df = make_skewed_tables(spark)
    expected = collect_sorted_rows(joins.lookup_join(fact_df, lookup_df, ["key"]))
    assert joins.can_broadcast(lookup_df)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    assert not joins.can_broadcast(lookup_df)
    assert (
        collect_sorted_rows(joins.lookup_join(fact_df, lookup_df, ["key"])) == expected
    )
