"""Covariance and Pearson correlation of all column pairs, in one scan.

A SQL aggregate per pair is too slow for wide tables. Each task instead computes partial moments
with matrix products, and Spark merges the partial results per pair. Each pair uses only the rows in
which both values are finite (pairwise deletion).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    lit,
    max_by,
    size,
    sqrt,
    try_divide,
)

from tabwright.execution import create_small_df
from tabwright.functions.columns import column
from tabwright.functions.numeric import clip, finite_or_null
from tabwright.operators.arrow import as_matrix
from tabwright.operators.stage import FEATURES_COL

_PARTIAL_SCHEMA = "a int, b int, n long, mean_a double, mean_b double, ss_a double, ss_b double, sp double"
# A difference below this fraction of its terms is recomputed to avoid catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-5


class _Moments(NamedTuple):
    """Pairwise moments. Entry ``[a, b]`` describes column ``a`` over rows where both are finite."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _compute_batch_moments(values: np.ndarray) -> _Moments:
    is_finite = np.isfinite(values)
    mask = is_finite.astype(float)
    # Shift each column by its first finite value so that constant columns become exactly zero.
    origin = np.where(is_finite, values, 0)[
        is_finite.argmax(axis=0), np.arange(values.shape[1])
    ]
    shifted = np.where(is_finite, values - origin, 0)
    n = mask.T @ mask
    sums = shifted.T @ mask
    raw_squares = (shifted**2).T @ mask
    offset = sums / np.maximum(n, 1)
    mean = origin[:, None] + offset
    squares = raw_squares - sums * offset
    products = shifted.T @ shifted - sums * offset.T
    for a, b in np.argwhere(squares < _CANCELLATION_THRESHOLD * raw_squares):
        pair = values[:, [a, b]][is_finite[:, a] & is_finite[:, b]]
        x, y = (pair - pair[0]).T
        mean[a, b] = pair[0, 0] + x.mean()
        squares[a, b] = len(x) * x.var()
        products[a, b] = products[b, a] = (x - x.mean()) @ (y - y.mean())
    return _Moments(n, np.where(n > 0, mean, 0), squares, products)


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    n = left.n + right.n
    delta = right.mean - left.mean
    right_weight = right.n / np.maximum(n, 1)
    weighted_delta = left.n * right_weight * delta
    return _Moments(
        n,
        left.mean + right_weight * delta,
        left.squares + right.squares + weighted_delta * delta,
        left.products + right.products + weighted_delta * delta.T,
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partials = (
        _compute_batch_moments(as_matrix(batch[0]))
        for batch in batches
        if batch.num_rows
    )
    first = next(partials, None)
    if first is None:
        return
    n, mean, squares, products = reduce(_merge_moments, partials, first)
    a, b = np.nonzero(np.triu(n))
    yield pa.record_batch(
        {
            "a": a.astype(np.int32),
            "b": b.astype(np.int32),
            "n": n[a, b].astype(np.int64),
            "mean_a": mean[a, b],
            "mean_b": mean[b, a],
            "ss_a": squares[a, b],
            "ss_b": squares[b, a],
            "sp": products[a, b],
        }
    )


def compute_pairwise_moments(df: DataFrame, vector: Column) -> DataFrame:
    """Compute centred sums of squares and products for indices ``a <= b`` of a fixed-length array."""
    partials_df = df.select(vector).mapInArrow(
        _compute_partition_moments, _PARTIAL_SCHEMA
    )
    pair_window = Window.partitionBy("a", "b")
    n = col("n")
    mean_deltas = {
        f"gap_{side}": col(f"mean_{side}") - max_by(f"mean_{side}", n).over(pair_window)
        for side in "ab"
    }

    def merge_centred_sums(sum_col: str, x: str, y: str) -> Column:
        weighted_x = n * col(x)
        correction = F.sum(weighted_x * col(y)) - F.sum(weighted_x) * F.sum(
            n * col(y)
        ) / F.sum(n)
        return (F.sum(sum_col) + correction).alias(sum_col)

    return (
        partials_df.withColumns(mean_deltas)
        .groupBy("a", "b")
        .agg(
            F.sum(n).alias("n"),
            (F.sum(n * col("mean_a")) / F.sum(n)).alias("mean_a"),
            merge_centred_sums("ss_a", "gap_a", "gap_a"),
            merge_centred_sums("ss_b", "gap_b", "gap_b"),
            merge_centred_sums("sp", "gap_a", "gap_b"),
        )
    )


def _correlate(df: DataFrame, vector: Column, pairs_df: DataFrame) -> DataFrame:
    """Replace the indices ``a <= b`` in ``pairs_df`` with each pair's count and correlation."""
    coefficient = finite_or_null(try_divide("sp", sqrt("ss_a") * sqrt("ss_b")))
    return pairs_df.join(
        compute_pairwise_moments(df, vector), ["a", "b"], "left"
    ).select(
        *pairs_df.drop("a", "b").columns,
        coalesce("n", lit(0)).alias("n_pairs"),
        clip(coefficient, -1.0, 1.0).alias("correlation"),
    )


def compute_correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered column pair. The correlation is null if either is constant."""
    pairs = [
        (column_a, column_b, min(a, b), max(a, b))
        for a, column_a in enumerate(columns)
        for b, column_b in enumerate(columns)
    ]
    pairs_df = create_small_df(
        df.sparkSession, pairs, "column_a string, column_b string, a int, b int"
    )
    return _correlate(df, array(*map(column, columns)).cast("array<double>"), pairs_df)


def compute_element_correlations(
    df: DataFrame, vector_col: str, n_dims: int
) -> DataFrame:
    """Correlate the first ``n_dims`` array elements, one row per 1-based pair ``dim_a < dim_b``."""
    pairs = [(a + 1, b + 1, a, b) for b in range(n_dims) for a in range(b)]
    pairs_df = create_small_df(
        df.sparkSession, pairs, "dim_a int, dim_b int, a int, b int"
    )
    padding = array_repeat(lit(None), n_dims - size(vector_col))
    padded = F.slice(concat(col(vector_col).cast("array<double>"), padding), 1, n_dims)
    return _correlate(df.filter(col(vector_col).isNotNull()), padded, pairs_df)


@dataclass(frozen=True)
class Covariance:
    """Means and population covariance matrix of named features."""

    names: list[str]
    means: np.ndarray
    matrix: np.ndarray

    @property
    def sds(self) -> np.ndarray:
        return np.sqrt(np.diag(self.matrix))

    def correlations(self) -> np.ndarray:
        """Return the correlation matrix, with zeros for constant features."""
        sds = np.where(self.sds > 0, self.sds, np.inf)
        return self.matrix / np.outer(sds, sds)

    def subset(self, indices: Sequence[int]) -> "Covariance":
        """Return the statistics for the features at these 0-based indices, without another scan."""
        idx = np.array(indices, dtype=int)
        return Covariance(
            [self.names[i] for i in idx], self.means[idx], self.matrix[np.ix_(idx, idx)]
        )


def compute_covariance(df: DataFrame, feature_names: Sequence[str]) -> Covariance:
    """Compute the means and covariance of the feature array, which must have no missing values."""
    means = np.zeros(len(feature_names))
    matrix = np.zeros((len(feature_names), len(feature_names)))
    for row in compute_pairwise_moments(df, col(FEATURES_COL)).collect():
        means[row.a] = row.mean_a
        matrix[row.a, row.b] = matrix[row.b, row.a] = row.sp / row.n
    return Covariance(list(feature_names), means, matrix)
