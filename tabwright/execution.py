"""Execution helpers for checkpointing, partition sizing and concurrent Spark jobs."""

import atexit
import gc
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import TaskContext, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS = 8
PARTITION_MULTIPLE = 8

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors for checkpoints and scratch output.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local sessions fall back to a
    temporary directory, which is removed when Python exits.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder shared by all executors"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tabwright-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss.

    Upstream shuffle files are cleaned up immediately. Spark would otherwise keep them on executor
    disks until its next garbage collection, so disk usage would accumulate across chained steps.
    """
    get_checkpoint_dir(df.sparkSession)
    df_copy = df.select("*")
    checkpointed_df = df_copy.checkpoint()
    df_copy._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df``, preserving its partitioning, for the duration of a ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@cache
def freeze_gc() -> None:
    """Exclude a Python worker's existing objects from future garbage collections.

    Workers run GC after every task, and scanning NumPy, pandas and Spark objects takes longer
    than a short task itself. This is a no-op outside a task.
    """
    if TaskContext.get() is not None:
        gc.collect()
        gc.freeze()


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a wide stage in this session."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_num_partitions(num_rows: int, min_rows: int, max_rows: int) -> int:
    """Return a small partition count, scaled up to stay within ``max_rows`` per partition.

    Intended for compute-bound stages with little data, which AQE would coalesce. The count
    depends only on the data, so seeded results are reproducible on any cluster.
    """
    if num_rows > PARTITION_MULTIPLE * max_rows:
        return PARTITION_MULTIPLE * math.ceil(
            num_rows / (PARTITION_MULTIPLE * max_rows)
        )
    return max(2, min(PARTITION_MULTIPLE, math.ceil(num_rows / min_rows)))


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that the Spark jobs run concurrently."""
    pool = ThreadPoolExecutor(CONCURRENT_JOBS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order."""
    return map_concurrently(spark, lambda step: step(), steps)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
