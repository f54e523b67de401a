from types import SimpleNamespace

import pytest

from tabwright import execution


def session_stub(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_configured_checkpoint_dir_is_used():
    spark = session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert execution.new_scratch_path(spark, "model").startswith(
        "hdfs:///shared/model-"
    )
    assert spark.sparkContext.getCheckpointDir() == "hdfs:///shared"


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_checkpoint_dir(session_stub("yarn", {}))


def test_collect_bounded_fails_instead_of_truncating(spark):
    assert len(execution.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="more than 3 rows"):
        execution.collect_bounded(spark.range(4), 3, "rows")


def test_partition_count_scales_with_row_count():
    assert execution.get_num_partitions(10, 100, 1_000) == 2
    assert 0 <= execution.get_num_partitions(10**9, 100, 1_000) - 10**6 < 8


def test_concurrent_execution_preserves_order_and_propagates_exceptions(spark):
    assert execution.map_concurrently(
        spark, lambda n: spark.range(n).count(), [3, 1]
    ) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        execution.run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_cached_unpersists_on_exit(spark):
    with execution.cached(spark.range(5)) as df:
        assert df.is_cached
    assert not df.is_cached


def test_materialized_df_and_source_are_readable_after_shuffle_cleanup(spark):
    counts_df = spark.range(100).selectExpr("id % 3 AS rest").groupBy("rest").count()
    materialized_df = execution.materialize(counts_df)
    assert (
        sorted(materialized_df.collect())
        == sorted(counts_df.collect())
        == [(0, 34), (1, 33), (2, 33)]
    )
