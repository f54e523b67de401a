"""Small aggregate tables for plotting histograms, box plots and scatter densities."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tabwright.execution import create_small_df
from tabwright.functions.arrays import double_array
from tabwright.functions.columns import columns_by_name, column
from tabwright.functions.numeric import equal_width_bin
from tabwright.operators.quantiles import QUARTILES, compute_exact_quantiles
from tabwright.operators.reshape import Name, collect_column_stats, to_long

# A value is an outlier only if it lies beyond a fence by more than this tolerance.
FENCE_TOLERANCE = 1e-9
# An axis with a range below this is treated as constant, since the variation is rounding error.
CONSTANT_AXIS_TOLERANCE = 1e-6


def compute_iqr_fences(
    q25: float, q75: float, multiplier: float = 1.5
) -> tuple[float, float]:
    """Return the outlier fences, ``multiplier`` interquartile ranges beyond the quartiles."""
    return q25 - multiplier * (q75 - q25), q75 + multiplier * (q75 - q25)


def _compute_column_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the minimum and maximum of each column that has non-null values."""
    ranges = collect_column_stats(
        df, columns_by_name(columns), low=F.min("value"), high=F.max("value")
    )
    return {name: tuple(row) for name, row in ranges.items() if row.low is not None}


def _count_bins(
    df: DataFrame, bin_exprs: Mapping[str, Column], bins_df: DataFrame
) -> DataFrame:
    """Add the count ``n`` to every ``(column_name, bin)`` row of ``bins_df``."""
    if not bin_exprs:
        return bins_df.withColumn("n", lit(0).cast("long"))
    counts_df = (
        to_long(df, bin_exprs).groupBy("column_name", col("value").alias("bin")).count()
    )
    return bins_df.join(counts_df, ["column_name", "bin"], "left").select(
        *bins_df.columns, coalesce("count", lit(0)).alias("n")
    )


def compute_histogram(
    df: DataFrame, columns: Sequence[str], bins: int = 30
) -> DataFrame:
    """Count values in equal-width bins spanning each column's range, including empty bins."""
    bin_exprs, bin_rows = {}, []
    for name, (col_min, col_max) in _compute_column_ranges(df, columns).items():
        low, high = (
            (col_min, col_max) if col_min < col_max else (col_min - 0.5, col_max + 0.5)
        )
        bin_exprs[name] = equal_width_bin(column(name), low, high, bins)
        edges = [low + index * (high - low) / bins for index in range(bins + 1)]
        bin_rows += [
            (name, index, edges[index], edges[index + 1]) for index in range(bins)
        ]
    schema = "column_name string, bin int, lower_edge double, upper_edge double"
    return _count_bins(
        df, bin_exprs, create_small_df(df.sparkSession, bin_rows, schema)
    )


def compute_centred_histogram(
    df: DataFrame, columns: Sequence[str], bins: int = 30
) -> DataFrame:
    """Count values in right-closed bins centred on bin-width multiples, including empty bins."""
    bin_exprs, bin_rows = {}, []
    for name, (low, high) in _compute_column_ranges(df, columns).items():
        if low == high:
            bin_exprs[name] = when(column(name).isNotNull(), 0).cast("long")
            bin_rows.append((name, 0, low))
            continue
        span, steps = high - low, bins - 1
        bin_exprs[name] = ceil(steps * column(name) / span - 0.5)
        first, last = (math.ceil(steps * bound / span - 0.5) for bound in (low, high))
        bin_rows += [
            (name, index, index * (span / steps)) for index in range(first, last + 1)
        ]
    schema = "column_name string, bin long, centre double"
    return _count_bins(
        df, bin_exprs, create_small_df(df.sparkSession, bin_rows, schema)
    )


def compute_outlier_stats(
    df: DataFrame,
    exprs: Mapping[Name, Column],
    fences: Mapping[Name, tuple[float, float]],
) -> dict[Name, Row]:
    """Return each expression's non-null count, low and high outlier counts, and inlier range."""
    value, index = col("value"), col("index")
    is_below = (
        value < double_array(fences[name][0] - FENCE_TOLERANCE for name in exprs)[index]
    )
    is_above = (
        value > double_array(fences[name][1] + FENCE_TOLERANCE for name in exprs)[index]
    )
    inlier = when(~is_below & ~is_above, value)
    counts = {
        "n": count(value),
        "n_below": count_if(is_below),
        "n_above": count_if(is_above),
    }
    return collect_column_stats(
        df, exprs, **counts, least=F.min(inlier), greatest=F.max(inlier)
    )


def compute_box_stats(
    df: DataFrame, columns: Sequence[str], by: str, classes: Sequence
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts per non-empty (column, class) pair."""
    class_filters = {label: column(by) == label for label in classes}
    exprs = {
        (c, label): when(class_filters[label], column(c))
        for c in columns
        for label in classes
    }
    quartiles = {
        key: q for key, q in compute_exact_quantiles(df, exprs, QUARTILES).items() if q
    }
    fences = {
        key: compute_iqr_fences(q25, q75) for key, (q25, _, q75) in quartiles.items()
    }
    rows = [
        (
            *key,
            stats.n,
            *quartiles[key],
            stats.least,
            stats.greatest,
            stats.n_below + stats.n_above,
        )
        for key, stats in compute_outlier_stats(
            df, {key: exprs[key] for key in fences}, fences
        ).items()
    ]
    schema = (
        f"column_name string, label {df.schema[by].dataType.simpleString()}, n long, q25 double, "
        "median double, q75 double, whisker_low double, whisker_high double, n_outliers long"
    )
    return create_small_df(df.sparkSession, rows, schema).withColumnRenamed("label", by)


def count_value_pairs(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Count rows per column pair, value pair and label, for low-cardinality scatter plots."""
    points = [
        struct(
            lit(x_col).alias("feature_x"),
            lit(y_col).alias("feature_y"),
            column(x_col).alias("x"),
            column(y_col).alias("y"),
        )
        for x_col, y_col in combinations(columns, 2)
    ]
    long_df = df.select(inline(array(*points)), label_col).dropna(subset=["x", "y"])
    return long_df.groupBy(*long_df.columns).agg(count("*").alias("n"))


def compute_grid_density(
    df: DataFrame, columns: Sequence[str], label_col: str, bins: int = 30
) -> DataFrame:
    """Count rows per grid cell (``bin1``, ...) and label, for scatter plots of continuous data."""
    ranges = _compute_column_ranges(df, columns)
    bin_exprs = []
    for axis, name in enumerate(columns, start=1):
        low, high = ranges.get(name, (0.0, 0.0))
        is_constant = high - low < CONSTANT_AXIS_TOLERANCE
        bin_index = (
            lit(0) if is_constant else equal_width_bin(column(name), low, high, bins)
        )
        bin_exprs.append(bin_index.alias(f"bin{axis}"))
    binned_df = df.select(*bin_exprs, label_col)
    return binned_df.groupBy(*binned_df.columns).agg(count("*").alias("n"))
