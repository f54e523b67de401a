"""Principal component analysis of the feature array, computing the covariance matrix in one scan.

Unlike MLlib's PCA, scores are centred, signs are reproducible and all eigenvalues are retained.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, posexplode

from tabwright.execution import create_small_df
from tabwright.functions.arrays import double_array
from tabwright.operators.correlation import Covariance, compute_covariance
from tabwright.operators.stage import (
    FEATURES_COL,
    DataclassEstimator,
    DataclassTransformer,
)

SCORES_COL = "scores"
SIGN_TOLERANCE = 1e-9


@dataclass
class Components(DataclassTransformer):
    """Fitted PCA model that adds ``scores``, each row's projection onto the retained components.

    ``eigenvalues`` covers all components and ``loadings`` only the retained ones.
    """

    names: list[str]
    means: list[float]
    scales: list[float]
    loadings: list[list[float]]
    eigenvalues: list[float]

    @property
    def explained(self) -> list[tuple[float | None, float | None]]:
        """Explained and cumulative variance ratios per component; None if total variance is 0."""
        cumulative = list(accumulate(self.eigenvalues))
        if not cumulative or not cumulative[-1]:
            return [(None, None)] * len(cumulative)
        pairs = zip(self.eigenvalues, cumulative, strict=True)
        return [
            (variance / cumulative[-1], cum_variance / cumulative[-1])
            for variance, cum_variance in pairs
        ]

    def leading(self, n_components: int) -> "Components":
        """Keep only the first ``n_components`` components."""
        loadings = self.loadings[:n_components]
        return Components(
            self.names, self.means, self.scales, loadings, self.eigenvalues
        )

    def explaining(self, min_ratio: float) -> "Components":
        """Keep the fewest components that explain at least ``min_ratio`` of the variance."""
        candidate_counts = (
            pc
            for pc, (_, ratio) in enumerate(self.explained, 1)
            if (ratio or 0) >= min_ratio
        )
        return self.leading(next(candidate_counts, 0))

    def variance_table(self, spark: SparkSession) -> DataFrame:
        """Return ``pc``, ``explained_ratio`` and ``cumulative_ratio`` per retained component."""
        rows = [
            (pc, *ratios)
            for pc, ratios in enumerate(self.explained[: len(self.loadings)], 1)
        ]
        return create_small_df(
            spark, rows, "pc int, explained_ratio double, cumulative_ratio double"
        )

    def loading_table(self, spark: SparkSession) -> DataFrame:
        """Return the loadings, with one row per retained component and feature."""
        explained = self.explained
        rows = [
            (index + 1, name, loading, explained[index][0])
            for index, component in enumerate(self.loadings)
            for name, loading in zip(self.names, component, strict=True)
        ]
        schema = "pc int, feature string, loading double, explained_ratio double"
        return create_small_df(spark, rows, schema)

    def _weights(self) -> list[list[float]]:
        """Return each component's coefficients on the raw features, followed by its intercept."""
        coefficients = [
            np.divide(component, self.scales) for component in self.loadings
        ]
        return [[*row.tolist(), -float(row @ self.means)] for row in coefficients]

    def _score(self, weights: Sequence[str]) -> Column:
        *coefficients, intercept = weights
        terms = [
            f"{coef} * {FEATURES_COL}[{index}]"
            for index, coef in enumerate(coefficients)
        ]
        return expr(" + ".join([*terms, intercept]))

    def _transform(self, df: DataFrame) -> DataFrame:
        scores = [
            self._score([f"{weight!r}D" for weight in row]) for row in self._weights()
        ]
        return df.withColumn(SCORES_COL, array(*scores).cast("array<double>"))

    def long_scores(self, df: DataFrame) -> DataFrame:
        """Return one row per input row and retained component, with ``pc`` and ``score``.

        The generated code contains a single weighted sum regardless of the number of components.
        """
        weight_matrix = array(*map(double_array, self._weights())).cast(
            "array<array<double>>"
        )
        score = self._score(
            [f"_weights[{index}]" for index in range(len(self.names) + 1)]
        )
        return (
            df.select("*", posexplode(weight_matrix).alias("pc", "_weights"))
            .withColumns({"pc": col("pc") + 1, "score": score})
            .drop("_weights")
        )


def compute_principal_components(
    covariance: Covariance, rescale: bool = False
) -> Components:
    """Compute all components of the covariance matrix, or the correlation matrix if ``rescale``.

    Each component's sign is chosen so that its first loading of greatest magnitude is positive.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance.correlations() if rescale else covariance.matrix
    )
    loadings = []
    for component in eigenvectors.T[::-1]:
        magnitudes = np.abs(component)
        dominant_loading = component[
            np.argmax(magnitudes >= magnitudes.max() - SIGN_TOLERANCE)
        ]
        loadings.append((np.sign(dominant_loading) * component).tolist())
    scales = np.where(rescale & (covariance.sds > 0), covariance.sds, 1.0)
    variances = np.maximum(eigenvalues[::-1], 0.0)
    return Components(
        covariance.names,
        covariance.means.tolist(),
        scales.tolist(),
        loadings,
        variances.tolist(),
    )


@dataclass
class PCA(DataclassEstimator):
    """Fits the first ``count`` principal components (default: all) of the features in ``names``."""

    names: Sequence[str]
    count: int | None = None
    rescale: bool = False

    def _fit(self, df: DataFrame) -> Components:
        components = compute_principal_components(
            compute_covariance(df, self.names), self.rescale
        )
        return components if self.count is None else components.leading(self.count)
