"""Exact, linearly interpolated quantiles, computed without loading a whole column into one task.

Spark's ``percentile`` keeps every distinct value in one buffer. Here, column quantiles are instead
found by iterative histogram refinement, which shuffles no input rows. Per-group quantiles, for any
number of groups, are found by ranking the distinct values with running totals.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, log, row_number, when

from tabwright.execution import get_parallelism
from tabwright.functions.arrays import double_array
from tabwright.functions.columns import alias_columns
from tabwright.functions.numeric import ceil_divide, floor_divide
from tabwright.operators.ordering import (
    BUCKET_COL,
    with_running_totals,
    compute_bucket_boundaries,
    with_range_buckets,
)
from tabwright.operators.reshape import Name, to_indexed_long

QUARTILES = (0.25, 0.5, 0.75)
# The initial histogram is log-scaled, with this many bins per factor of e, so it needs no range.
BINS_PER_MAGNITUDE = 256
# Each refinement scan splits a bin into this many, so any double is resolved within four of them.
BINS_PER_REFINEMENT = 8_192


class _Bin(NamedTuple):
    """The minimum and maximum value in a bin, and the number of values below it."""

    low: float
    high: float
    below: int


class _Histogram(NamedTuple):
    """The non-empty bins of a histogram, in ascending order."""

    counts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def bin_at(self, position: int, offset: int = 0) -> _Bin:
        """Return the bin containing a zero-based position, given ``offset`` values below all bins."""
        starts = offset + np.cumsum(self.counts) - self.counts
        index = np.searchsorted(starts, position, side="right") - 1
        return _Bin(
            float(self.lows[index]), float(self.highs[index]), int(starts[index])
        )


def _collect_histograms(
    long_df: DataFrame, n_histograms: int, *bin_keys: Column
) -> list[_Histogram]:
    """Collect one histogram for each ``index`` in ``range(n_histograms)``."""
    agg_exprs = {"n": count("*"), "low": F.min("value"), "high": F.max("value")}
    bins_df = (
        long_df.groupBy("index", *bin_keys)
        .agg(*alias_columns(agg_exprs))
        .select("index", *agg_exprs)
    )
    index, *columns = (
        col.to_numpy() for col in bins_df.toArrow().sort_by("low").columns
    )
    return [
        _Histogram(*(col[index == i] for col in columns)) for i in range(n_histograms)
    ]


def _build_initial_histograms(
    df: DataFrame, values: Sequence[Column]
) -> list[_Histogram]:
    magnitude = floor(BINS_PER_MAGNITUDE * log(F.abs("value")))
    long_df = to_indexed_long(df, values).filter(F.abs("value") < math.inf)
    return _collect_histograms(long_df, len(values), magnitude, F.col("value") > 0)


def _refine_histograms(
    df: DataFrame, ranges: Sequence[tuple[Column, _Bin]]
) -> list[_Histogram]:
    values, bins = zip(*ranges, strict=True)
    value, index = F.col("value"), F.col("index")
    low = double_array(b.low for b in bins)[index]
    high = double_array(b.high for b in bins)[index]
    long_df = to_indexed_long(df, values).filter(value.between(low, high))
    return _collect_histograms(
        long_df, len(values), floor((value - low) / (high - low) * BINS_PER_REFINEMENT)
    )


def _resolve_order_statistics(
    df: DataFrame, values: Mapping[Name, Column], bins: dict[tuple[Name, int], _Bin]
) -> dict[tuple[Name, int], float]:
    """Find the value at each ``(name, position)`` by refining its bin to a single distinct value."""
    while unresolved := list(
        {(name, b): None for (name, _), b in bins.items() if b.low < b.high}
    ):
        refined = dict(
            zip(
                unresolved,
                _refine_histograms(df, [(values[name], b) for name, b in unresolved]),
                strict=True,
            )
        )
        bins = {
            (name, position): (
                refined[name, b].bin_at(position, b.below) if b.low < b.high else b
            )
            for (name, position), b in bins.items()
        }
    return {target: b.low for target, b in bins.items()}


def compute_exact_quantiles(
    df: DataFrame, values: Mapping[Name, Column], probabilities: Sequence[float]
) -> dict[Name, list[float] | None]:
    """Return the exact quantiles of each expression's finite values, or None if it has none.

    All expressions share each scan. Low-cardinality columns take one scan, most others two or three.
    """
    histograms = dict(
        zip(values, _build_initial_histograms(df, list(values.values())), strict=True)
    )
    positions = {
        name: [p * (int(histogram.counts.sum()) - 1) for p in probabilities]
        for name, histogram in histograms.items()
        if len(histogram.counts)
    }
    bins = {
        (name, rank): histograms[name].bin_at(rank)
        for name, target_positions in positions.items()
        for position in target_positions
        for rank in (math.floor(position), math.ceil(position))
    }
    order_stats = _resolve_order_statistics(df, values, bins)

    def interpolate(name: Name, position: float) -> float:
        lower = order_stats[name, math.floor(position)]
        upper = order_stats[name, math.ceil(position)]
        fraction = position % 1
        return lower if lower == upper else (1 - fraction) * lower + fraction * upper

    quantiles = {
        name: [interpolate(name, position) for position in positions[name]]
        for name in positions
    }
    return {name: quantiles.get(name) for name in values}


def rank_distinct_values(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    small_groups: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Return one row per group and distinct ``value``, as input to ``group_quantile``.

    ``n`` counts the rows with that value (0 for null), ``n_below`` the group's smaller values and
    ``n_total`` all its non-null values. Any extra ``aggregates`` are computed per value.

    Groups are ranked in range buckets, so they can be of any size. With ``small_groups``, each group
    is ranked in one window, which needs a single shuffle that a later per-group aggregation reuses.
    """
    agg_exprs = {"n": count(value_col), **aggregates}
    if small_groups:
        return _rank_whole_groups(df, by, value_col, agg_exprs)
    counts_df = df.groupBy(*by, F.col(value_col).alias("value")).agg(
        *alias_columns(agg_exprs)
    )
    bucketed_df = with_range_buckets(
        counts_df, F.col("value"), compute_bucket_boundaries(df, F.col(value_col))
    )
    return (
        with_running_totals(bucketed_df, by, ["value"], ["n"])
        .withColumn("n_below", F.col("n_so_far") - F.col("n"))
        .drop("n_so_far", BUCKET_COL)
    )


def _rank_whole_groups(
    df: DataFrame, by: Sequence[str], value_col: str, agg_exprs: Mapping[str, Column]
) -> DataFrame:
    running_window = Window.partitionBy(*by).orderBy(value_col)
    peer_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # AQE coalesces partitions by byte size, and would put too many of these narrow rows in one task.
    ranked_df = df.repartition(get_parallelism(df.sparkSession), *by).select(
        *by,
        F.col(value_col).alias("value"),
        *alias_columns(
            {name: expr.over(peer_window) for name, expr in agg_exprs.items()}
        ),
        count(value_col).over(full_window).alias("n_total"),
        (
            count(value_col).over(running_window) - count(value_col).over(peer_window)
        ).alias("n_below"),
        (row_number().over(running_window) == F.rank().over(running_window)).alias(
            "_first"
        ),
    )
    return ranked_df.filter("_first").drop("_first")


def quantile_bounds(numerator: Column | int, denominator: int) -> tuple[Column, Column]:
    """Aggregate ``rank_distinct_values`` output to the two values that bracket a quantile."""

    def get_value_at(position: Column) -> Column:
        return F.max(when(F.col("n_below") <= position, F.col("value")))

    scaled_rank = (F.col("n_total") - 1) * numerator
    return get_value_at(floor_divide(scaled_rank, denominator)), get_value_at(
        ceil_divide(scaled_rank, denominator)
    )


def group_quantile(numerator: Column | int, denominator: int) -> Column:
    """Aggregate ``rank_distinct_values`` output to the quantile at ``numerator / denominator``."""
    lower, upper = quantile_bounds(numerator, denominator)
    fraction = (F.max("n_total") - 1) * numerator % denominator / denominator
    return lower + fraction * (upper - lower)
