"""Helpers for building small test tables and comparing results."""

import csv
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(map(tuple, selected.collect()), key=_nulls_first)


def _nulls_first(values: Iterable) -> list[tuple]:
    return [(value is not None, 0 if value is None else value) for value in values]


def make_feature_table(
    spark: SparkSession, features: np.ndarray, **columns: np.ndarray
) -> DataFrame:
    """Create a DataFrame with a zero-based ``id``, a ``features`` array and any extra columns."""
    vectors = pa.array(np.asarray(features, float).tolist(), pa.list_(pa.float64()))
    table = pa.table({"id": np.arange(len(features)), "features": vectors, **columns})
    return spark.createDataFrame(table)


def collect_matrix(df: DataFrame, key: str, *columns: str) -> np.ndarray:
    """Collect the columns, or a single array column, into a matrix ordered by ``key``."""
    values = np.array(
        [tuple(row) for row in df.orderBy(key).select(*columns).collect()], float
    )
    return values.reshape(len(values), -1)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _sort_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding errors cannot reorder them."""
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    order = sorted(range(len(is_float)), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: _nulls_first(row[index] for index in order))


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-10, abs_tol=tolerance
        )
    return actual == expected


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=True
    ):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(_values_match(a, b, tolerance) for a, b in pairs), (
            actual_row,
            expected_row,
        )


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    assert_same_table(df.toArrow(), run_sql(sql, data_dir), tolerance)


def read_report(run_dir: Path, name: str) -> list[dict[str, str]]:
    """Read the rows of a CSV report without Spark."""
    files = sorted((Path(run_dir) / "reports" / name).glob("*.csv"))
    assert files, f"the report {name} was not written"
    return [
        row
        for file in files
        for row in csv.DictReader(file.read_text().splitlines(True))
    ]


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances directly from coordinate differences."""
    return np.array([np.sqrt(((right - point) ** 2).sum(axis=1)) for point in left])


def pairwise_auc(labels: np.ndarray, scores: np.ndarray) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean((score_diffs > 0) + (score_diffs == 0) / 2))


def assert_roc_curve(curve, labels, scores) -> None:
    """Assert that a pandas DataFrame of ordered points matches the brute-force ROC curve."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    thresholds = np.append(np.nan, np.unique(scores)[::-1])
    np.testing.assert_array_equal(curve["point"], np.arange(len(thresholds)))
    np.testing.assert_allclose(curve["threshold"], thresholds, atol=1e-9)
    for label, count_col, rate_col in ((0, "fp", "fpr"), (1, "tp", "tpr")):
        predicted_positive = scores[labels == label] >= thresholds[:, None]
        np.testing.assert_array_equal(curve[count_col], predicted_positive.sum(axis=1))
        np.testing.assert_allclose(curve[rate_col], predicted_positive.mean(axis=1))
    np.testing.assert_allclose(curve["roc_auc"], pairwise_auc(labels, scores))


def brute_force_trustworthiness(
    original: np.ndarray, embedded: np.ndarray, k: int = 12
) -> float:
    """Compute embedding trustworthiness by brute force. Both matrices must be in key order."""
    n, penalty = len(original), 0
    for i in range(n):
        embedded_dists = np.linalg.norm(embedded - embedded[i], axis=1)
        original_dists = np.linalg.norm(original - original[i], axis=1)
        embedded_dists[i] = original_dists[i] = np.inf
        for j in np.argsort(embedded_dists.round(9), kind="stable")[:k]:
            penalty += max(
                0, 1 + np.count_nonzero(original_dists < original_dists[j] - 1e-9) - k
            )
    return 1 - 2 * penalty / (n * k * (2 * n - 3 * k - 1))


def reference_pca(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return explained variance ratios and sign-normalized components (as rows), using SVD."""
    _, singular_values, components = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    top_loadings = components[
        np.arange(len(components)), np.abs(components).round(9).argmax(axis=1)
    ]
    return (
        singular_values**2 / (singular_values**2).sum(),
        components * np.sign(top_loadings)[:, None],
    )
