"""Column profiling and group statistics. Inputs must represent all missing values as null."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    min_by,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import FractionalType, StringType

from tabwright.execution import run_concurrently, create_small_df
from tabwright.functions.arrays import axes
from tabwright.functions.columns import (
    columns_by_name,
    column,
    get_columns_by_type,
    alias_columns,
)
from tabwright.functions.numeric import stable_mean, stable_variance
from tabwright.operators.quantiles import QUARTILES, compute_exact_quantiles
from tabwright.operators.reshape import (
    collect_column_stats,
    aggregate_per_column,
    to_long,
)

QUARTILE_NAMES = ("q25", "median", "q75")
# A HyperLogLog sketch with 2^15 registers has a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15
# A KLL quantile sketch of this size has a rank error below 0.02%.
QUANTILE_SKETCH_SIZE = 16_384
SKETCHES_PER_MERGE = 512


def count_levels(df: DataFrame, columns: Sequence[str], key: str | None) -> DataFrame:
    """Return the row count (``n``) and lowest key (``first_seen``) of each distinct value.

    The result has one row per ``column_name`` and ``value``, with values cast to string.
    """
    fractional_cols = get_columns_by_type(df, FractionalType)
    # Adding 0 normalizes -0.0 to 0.0, so both cast to the same string.
    string_exprs = {
        c: (column(c) + 0 if c in fractional_cols else column(c)).cast("string")
        for c in columns
    }
    return (
        to_long(df, string_exprs, keep=[(column(key) if key else lit(0)).alias("key")])
        .groupBy("column_name", "value")
        .agg(count("*").alias("n"), F.min("key").alias("first_seen"))
    )


def mode_expr() -> Column:
    """Aggregate ``count_levels`` output to its non-null mode, breaking ties by ``first_seen``."""
    sort_key = when(col("value").isNotNull(), struct(-col("n"), "first_seen"))
    return min_by("value", sort_key)


def profile_columns(df: DataFrame, key: str) -> DataFrame:
    """Return one row per column with its type, exact counts and, for strings, the mode.

    ``key`` must be unique and non-null, so its values can be counted without a shuffle.
    """
    non_null_count = when(col("value").isNotNull(), col("n"))
    counts_df = (
        count_levels(df, [name for name in df.columns if name != key], key)
        .groupBy("column_name")
        .agg(
            F.sum(non_null_count).alias("n_present"),
            count("value").alias("n_distinct"),
            mode_expr().alias("top_value"),
            F.max(non_null_count).alias("top_count"),
        )
    )
    n_rows = df.count()
    schema_df = create_small_df(
        df.sparkSession,
        [
            (position, name, dtype, n_rows)
            for position, (name, dtype) in enumerate(df.dtypes, 1)
        ],
        "position int, column_name string, data_type string, n_rows long",
    )
    default_count = when(col("column_name") == key, col("n_rows")).otherwise(0)
    is_string = col("column_name").isin(get_columns_by_type(df, StringType))
    return schema_df.join(counts_df, "column_name", "left").select(
        *schema_df.columns,
        *(
            coalesce(name, default_count).alias(name)
            for name in ("n_present", "n_distinct")
        ),
        *(
            when(is_string, col(name)).alias(name)
            for name in ("top_value", "top_count")
        ),
    )


def _rank_columns(stats: Mapping[str, float | None]) -> dict[str, int]:
    """Rank columns from 1 by a statistic, descending, with nulls last and ties in input order."""
    sorted_cols = sorted(
        stats, key=lambda c: math.inf if stats[c] is None else -stats[c]
    )
    return {name: rank for rank, name in enumerate(sorted_cols, start=1)}


def build_missing_report(df: DataFrame) -> DataFrame:
    """Return each column's null count and percentage; ``report_order`` ranks most nulls first."""
    n_rows, *non_null_counts = df.agg(
        count("*"), *(count(column(c)) for c in df.columns)
    ).first()
    null_counts = {
        name: n_rows - n for name, n in zip(df.columns, non_null_counts, strict=True)
    }
    rows = [
        (
            name,
            null_counts[name],
            100 * null_counts[name] / n_rows if n_rows else None,
            rank,
        )
        for name, rank in _rank_columns(null_counts).items()
    ]
    schema = (
        "column_name string, missing_count long, missing_pct double, report_order int"
    )
    return create_small_df(df.sparkSession, rows, schema)


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the counts, mean, sample variance, range and exact quartiles of each numeric column."""
    agg_exprs = {
        "n_rows": count("*"),
        "n": count("value"),
        "mean": stable_mean("value"),
        "variance": stable_variance("value", sample=True),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
    }
    stats, quartiles = run_concurrently(
        df.sparkSession,
        lambda: collect_column_stats(df, columns_by_name(columns), **agg_exprs),
        lambda: compute_exact_quantiles(df, columns_by_name(columns), QUARTILES),
    )
    ranks = _rank_columns({name: row.variance for name, row in stats.items()})
    rows = [
        (c, *stats[c], *(quartiles[c] or [None] * len(QUARTILES)), ranks[c])
        for c in columns
    ]
    schema = (
        "column_name string, n_rows long, n long, mean double, variance double, min_value double, "
        "max_value double, q25 double, median double, q75 double, variance_rank int"
    )
    null_count = col("n_rows") - col("n")
    derived_cols = {
        "sd": sqrt("variance"),
        "iqr": col("q75") - col("q25"),
        "missing_count": null_count,
        "missing_pct": try_divide(100.0 * null_count, "n_rows"),
    }
    report_df = create_small_df(df.sparkSession, rows, schema).fillna(
        0, ["n_rows", "n"]
    )
    return report_df.withColumns(derived_cols)


def approx_describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact counts and ranges, and approximate quartiles and distinct counts, in one scan.

    Sketches are merged in two levels, so no single task merges the sketches of all partitions.
    """

    def build_sketches(name: str) -> Column:
        value = column(name)
        hashed = when(value.isNotNull(), xxhash64(value))
        return struct(
            count(value).alias("n"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            kll_sketch_agg_double(value.cast("double"), QUANTILE_SKETCH_SIZE).alias(
                "ranks"
            ),
            hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS).alias("distinct"),
        ).alias(name)

    def merge_sketches(name: str) -> dict[str, Column]:
        partial = column(name)
        kll_sketch = kll_merge_agg_double(partial["ranks"], QUANTILE_SKETCH_SIZE)
        quartiles = kll_sketch_get_quantile_double(kll_sketch, lit(list(QUARTILES)))
        return {
            "n": total(partial["n"]),
            "min_value": F.min(partial["low"]),
            "max_value": F.max(partial["high"]),
            "quartiles": when(total(partial["n"]) > 0, quartiles),
            "n_distinct": hll_sketch_estimate(hll_union_agg(partial["distinct"])),
        }

    merge_group = floor(spark_partition_id() / SKETCHES_PER_MERGE)
    partial_df = (
        df.withColumn("_group", merge_group)
        .groupBy("_group")
        .agg(*map(build_sketches, columns))
    )
    quartiles = axes(col("quartiles"), QUARTILE_NAMES)
    return aggregate_per_column(partial_df, columns, merge_sketches).select(
        "column_name", "n", "min_value", "max_value", *quartiles, "n_distinct"
    )


def get_top_variance_columns(
    df: DataFrame, columns: Sequence[str], k: int = 3
) -> list[str]:
    """Return the ``k`` column names with the highest sample variance, with ties in input order."""
    stats = collect_column_stats(
        df, columns_by_name(columns), variance=stable_variance("value", sample=True)
    )
    return list(_rank_columns({name: row.variance for name, row in stats.items()}))[:k]


def value_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's row count (``n``), the total (``n_rows``) and their ratio (``share``)."""
    counts_df = df.groupBy(*by).agg(count("*").alias("n"))
    with_total_df = counts_df.withColumn("n_rows", df.agg(count("*")).scalar())
    return with_total_df.withColumn("share", col("n") / col("n_rows"))


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def compute_group_totals(
    df: DataFrame, by: Sequence[str], value_col: str, **aggregates: Column
) -> DataFrame:
    """Return each group's row count (``n``), ``total``, ``mean`` and any extra ``aggregates``."""
    agg_exprs = {
        "n": count("*"),
        "total": total(value_col),
        "mean": avg(value_col),
        **aggregates,
    }
    return df.groupBy(*by).agg(*alias_columns(agg_exprs))
