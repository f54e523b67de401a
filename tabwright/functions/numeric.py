"""Numeric expressions that are safe under ANSI mode and use null as the only missing value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    floor,
    least,
    lit,
    try_divide,
    var_pop,
    var_samp,
    when,
)

from tabwright.functions.categories import case_when, recode


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    number = value.cast("double")
    # Spark orders NaN above infinity, so one comparison excludes NaN, +inf and -inf.
    return when(F.abs(number) < float("inf"), number)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 if the denominator is 0 or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def floor_divide(numerator: Column, denominator: Column | int) -> Column:
    """Return the exact floor division of non-negative integers."""
    return call_function("div", numerator, lit(denominator))


def ceil_divide(numerator: Column, denominator: Column | int) -> Column:
    """Return the exact ceiling division of non-negative integers."""
    return floor_divide(numerator + denominator - 1, denominator)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def stable_mean(value: Column | str) -> Column:
    """Return a mean aggregate that has no rounding error for a constant column."""
    return when(F.min(value) == F.max(value), F.min(value)).otherwise(avg(value))


def stable_variance(value: Column | str, sample: bool = False) -> Column:
    """Return a variance aggregate that is exactly 0 for a constant column.

    Merging moments across partitions would otherwise introduce floating-point error.
    """
    variance = var_samp(value) if sample else var_pop(value)
    return when(variance.isNull() | (F.min(value) < F.max(value)), variance).otherwise(
        0.0
    )


def z_score(value: Column, mean: float, stddev: float) -> Column:
    """Standardize the value, returning 0 for a zero-variance column."""
    return (value - mean) / stddev if stddev else lit(0.0)


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Rescale the value from ``[low, high]`` to ``[0, 1]``. A constant column becomes 0."""
    return (value - low) / (high - low + 1e-9)


def net_amount(gross: Column, deduction: Column) -> Column:
    """Return ``gross - deduction`` floored at 0, or null if either operand is null."""
    net = gross - deduction
    return when(net < 0, 0).otherwise(net)


def scale_by_category(
    value: Column, category: Column, factors: Mapping[str, float]
) -> Column:
    """Multiply by the category's factor (default 1) and truncate toward zero."""
    return (value * coalesce(recode(category, factors), lit(1.0))).cast("long")


def bucketize(value: Column, edges: Sequence[float], labels: Sequence) -> Column:
    """Label values by inclusive upper bucket edges. Larger values and nulls get the last label."""
    *bounded_labels, last_label = labels
    cases = [
        (value <= edge, label)
        for edge, label in zip(edges, bounded_labels, strict=True)
    ]
    return case_when(cases, otherwise=last_label)


def equal_width_bin(value: Column, low: float, high: float, num_bins: int) -> Column:
    """Return the zero-based bin index. Bins are left-closed; the last also includes ``high``."""
    bin_index = floor(try_divide(num_bins * (value - low), lit(high - low)))
    return when(value.isNotNull(), least(bin_index, lit(num_bins - 1))).cast("int")


def threshold(score: Column, cut: float = 0.5, inclusive: bool = False) -> Column:
    """Return 1 if ``score > cut`` (``>=`` if ``inclusive``) and 0 otherwise, preserving nulls."""
    return (score >= cut if inclusive else score > cut).cast("int")
