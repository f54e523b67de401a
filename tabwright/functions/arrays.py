"""Expressions for feature vectors stored as ``array<double>`` columns."""

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, get, lit, split, sqrt, zip_with


def double_array(values: Iterable[float]) -> Column:
    """Build a constant array from one string literal, so long arrays do not slow down planning."""
    joined = ",".join(repr(float(value)) for value in values)
    return (split(lit(joined), ",") if joined else array()).cast("array<double>")


def string_array(values: Sequence[str]) -> Column:
    """Build a constant string array from one string literal, like ``double_array``."""
    separator = uuid.uuid4().hex
    array_col = split(lit(separator.join(values)), separator) if values else array()
    return array_col.cast("array<string>")


def axes(vector: Column, names: Sequence[str]) -> list[Column]:
    """Extract the leading elements as named columns, with null where the array is too short."""
    return [get(vector, index).alias(name) for index, name in enumerate(names)]


def select_elements(vector: Column, indices: Iterable[int]) -> Column:
    """Return an array of the elements at the given zero-based indices."""
    return array(*(vector[index] for index in indices))


def euclidean_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two arrays of equal length."""
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
