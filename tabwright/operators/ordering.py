"""Running totals, row numbers and top-k for groups of any size.

A plain window processes an entire group in one task. This module first splits the sort order into
range buckets of similar size, runs the window within each bucket, and then adds the totals of the
preceding buckets as offsets.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, monotonically_increasing_id, struct

from tabwright.execution import get_parallelism
from tabwright.functions.categories import case_when

BUCKET_COL = "_slice"
BUCKETS_PER_TASK = 4
SAMPLES_PER_BUCKET = 100
# Upper limit on the number of frequent items that Spark tracks.
MAX_LARGE_GROUPS = 10_000


def get_bucket_count(df: DataFrame) -> int:
    """Return the number of range buckets to use, based on the session's parallelism."""
    return BUCKETS_PER_TASK * get_parallelism(df.sparkSession)


def in_large_group(df: DataFrame, key: str) -> Column:
    """Return a predicate that matches every ``key`` with more rows than a bucket.

    False positives are possible. The keys are found in one scan, and their number depends on the
    bucket count rather than the table size.
    """
    support = 1 / min(get_bucket_count(df), MAX_LARGE_GROUPS)
    frequent_keys = df.dropna(subset=key).freqItems([key], support).first()[0]
    return col(key).isNull() | col(key).isin(frequent_keys)


def compute_bucket_boundaries(df: DataFrame, sort_expr: Column) -> list[float]:
    """Return boundaries that split a numeric expression into buckets of similar row counts.

    As in Spark's range partitioning, they come from a sample whose size depends on the bucket count
    rather than the table size. They affect load balancing only, never the result.
    """
    values_df = df.select(sort_expr.cast("double"))
    n_buckets = get_bucket_count(df)
    fraction = min(SAMPLES_PER_BUCKET * n_buckets / max(values_df.count(), 1), 1.0)
    sample = np.sort(values_df.sample(fraction, seed=0).toArrow()[0].to_numpy())
    step = max(len(sample) // n_buckets, 1)
    return np.unique(sample[np.isfinite(sample)][step::step] + 0.0).tolist()


def with_range_buckets(
    df: DataFrame, sort_expr: Column, boundaries: Sequence[float]
) -> DataFrame:
    """Add ``BUCKET_COL``, a bucket index that is non-decreasing in ``sort_expr``."""
    splits = [-math.inf, *(boundaries or [0.0]), math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol="_at", outputCol=BUCKET_COL, handleInvalid="keep"
    )
    # Adding 0.0 normalizes -0.0 to 0.0, so both fall in the same bucket.
    return bucketizer.transform(
        df.withColumn("_at", sort_expr.cast("double") + 0.0)
    ).drop("_at")


def with_running_totals(
    bucketed_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add a per-group running total (``<col>_so_far``) and total (``<col>_total``) of ``sum_cols``.

    The running total includes the current row, and null keys form their own group. ``bucketed_df``
    must have a ``BUCKET_COL`` column that is non-decreasing in ``order_by``.
    """
    # A struct join key is null-safe and lets the join reuse the window's partitioning.
    keyed_df = bucketed_df.withColumn("_part", struct(*by, BUCKET_COL))
    bucket_window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_df = keyed_df.withColumns(
        {f"{name}_so_far": F.sum(name).over(bucket_window) for name in sum_cols}
    )

    # This window has one row per bucket, so it stays small even without grouping columns.
    group_window = Window.partitionBy(*(col("_part")[name] for name in by))
    running_window = group_window.orderBy(col("_part")[BUCKET_COL])
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        keyed_df.groupBy("_part")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            "_part",
            *(
                (F.sum(name).over(running_window) - col(name)).alias(f"_{name}")
                for name in sum_cols
            ),
            *(
                F.sum(name).over(full_window).alias(f"{name}_total")
                for name in sum_cols
            ),
        )
    )
    running_totals = {
        f"{name}_so_far": col(f"{name}_so_far") + col(f"_{name}") for name in sum_cols
    }
    return (
        partial_df.join(offsets_df, "_part")
        .withColumns(running_totals)
        .drop("_part", *(f"_{name}" for name in sum_cols))
    )


def number_bucketed_rows(
    bucketed_df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a one-based ``row_no`` and ``group_size`` within each group, and drop ``BUCKET_COL``."""
    return (
        with_running_totals(
            bucketed_df.withColumn("_row", lit(1)), by, order_by, ["_row"]
        )
        .withColumnsRenamed({"_row_so_far": "row_no", "_row_total": "group_size"})
        .drop("_row", BUCKET_COL)
    )


def number_rows(df: DataFrame, by: Sequence[str], key: str) -> DataFrame:
    """Add ``row_no`` and ``group_size`` within each group, ordered by a unique numeric key."""
    bucketed_df = with_range_buckets(
        df, col(key), compute_bucket_boundaries(df, col(key))
    )
    return number_bucketed_rows(bucketed_df, by, [key])


def number_in_file_order(scan_df: DataFrame) -> DataFrame:
    """Add ``row_no`` to a file scan, ordered by file path and then by position in the file."""
    file_split = struct("_metadata.file_path", "_metadata.file_block_start")
    bucketed_df = scan_df.withColumns(
        {BUCKET_COL: file_split, "_read_order": monotonically_increasing_id()}
    )
    return number_bucketed_rows(bucketed_df, [], ["_read_order"]).drop(
        "_read_order", "group_size"
    )


def limit_per_group(df: DataFrame, by: Sequence[str], key: str, n: int) -> DataFrame:
    """Return the ``n`` rows with the lowest keys in each group.

    Spark also applies the limit before the shuffle, so even a large group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(key))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def top_k_with_ties(df: DataFrame, score_col: str, k: int) -> DataFrame:
    """Return the rows whose ``rank`` (1 plus the number of higher scores) is at most ``k``."""
    top_rows = df.select(score_col).dropna().orderBy(desc(score_col)).limit(k).collect()
    rank_cases = [
        (col(score_col) >= row[score_col], rank)
        for rank, row in enumerate(top_rows, start=1)
    ]
    return df.withColumn("rank", case_when(rank_cases).cast("int")).filter(
        col("rank").isNotNull()
    )
