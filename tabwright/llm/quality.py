"""Rank documents by quality with a Bradley-Terry model and filter them at a quantile threshold.

A document's strength is a weighted sum of statistics computed over its full text. The probability
that one document is preferred to another is the sigmoid of their strength difference, so the
weights are fitted by logistic regression on the feature differences of preference pairs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit

from tabwright.execution import materialize
from tabwright.llm.corpus import ROW_KEY_TYPE, select_keyed_texts, anti_join_documents
from tabwright.llm.text_statistics import compute_text_statistics
from tabwright.llm.words import slice_batches
from tabwright.operators.arrow import as_matrix
from tabwright.operators.joins import disable_broadcast
from tabwright.operators.quantiles import compute_exact_quantiles

PASS_SCORE = 0.7
MAX_LABELLED = 40_000
NUM_PAIRS = 100_000

_PAIR_PENALTY = 1e-4
_CALIBRATION_PENALTY = 1e-6


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_fraction: float | None = None,
    max_labelled: int = MAX_LABELLED,
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1) and score every document.

    Each preference pair has one positive and one negative document. Pairs are drawn from at most
    ``max_labelled`` labelled rows, sampled by text hash; other labels are ignored, and conflicting
    labels both count. The threshold is the exact ``reject_fraction`` quantile over all documents.
    This defaults to the fraction of low-quality documents the model expects in the corpus, so
    nothing is rejected from a clean corpus.

    Returns per row, including null or duplicate ids: ``key``, ``doc_id``, ``score`` (0 to 1,
    increasing with strength and equal to ``PASS_SCORE`` at the threshold) and ``accepted``.
    Identical texts get equal scores, and ties at the threshold are accepted. If either label class
    is missing, every score is ``PASS_SCORE``.
    """
    featurized = materialize(_extract_features(docs))
    features, is_positive = _sample_labelled(featurized, labels, max_labelled)
    margin = lit(0.0)
    if is_positive.any() and not is_positive.all():
        weights, intercept = _fit_ranker(features, is_positive)
        terms = (
            col("features")[i] * weight for i, weight in enumerate(weights.tolist())
        )
        featurized = featurized.select(
            "key", sum(terms, lit(intercept)).alias("strength")
        )
        margin = col("strength") - _find_reject_threshold(featurized, reject_fraction)
    score = PASS_SCORE / (PASS_SCORE + (1 - PASS_SCORE) * exp(-margin))
    scored = featurized.select("key", "key.doc_id", score.alias("score"))
    return scored.withColumn("accepted", col("score") >= PASS_SCORE)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the unmodified rows of ``docs`` that ``score_quality`` accepts."""
    return anti_join_documents(
        docs, score_quality(docs, labels).filter(~col("accepted"))
    )


def fit_preferences(
    differences: np.ndarray, penalty: float = _PAIR_PENALTY
) -> np.ndarray:
    """Fit weights that minimize mean logistic loss on feature differences (preferred - rejected).

    ``penalty`` is the L2 regularization strength. Uses Newton's method, halving any step that
    would increase the loss.
    """

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ weights)).mean()
            + penalty / 2 * weights @ weights
        )

    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)
    while True:
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = penalty * weights - error_prob @ differences / n_pairs
        hessian = (
            differences.T * (error_prob * (1 - error_prob)) @ differences / n_pairs
        )
        step = np.linalg.solve(hessian + penalty * np.eye(n_features), gradient)
        if not gradient @ step > 1e-12:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step


def _extract_features(docs: DataFrame) -> DataFrame:
    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            features = pa.array(
                list(compute_text_statistics(batch["text"])), pa.list_(pa.float32())
            )
            yield pa.record_batch({"key": batch["key"], "features": features})

    return select_keyed_texts(docs).mapInArrow(
        featurize, f"key {ROW_KEY_TYPE}, features array<float>"
    )


def _sample_labelled(
    featurized: DataFrame, labels: DataFrame, size: int
) -> tuple[np.ndarray, np.ndarray]:
    valid_labels = labels.filter(col("quality").isin(0, 1))
    binary_labels = valid_labels.select(
        "doc_id", (col("quality") == 1).alias("good")
    ).distinct()
    sample = (
        featurized.select("key.*", "features")
        .join(disable_broadcast(binary_labels), "doc_id")
        .dropDuplicates(["text_hash", "good"])
        .orderBy("text_hash", "good")
        .limit(size)
        .toArrow()
    )
    if not len(sample):
        return np.empty((0, 0)), np.empty(0, bool)
    return as_matrix(sample["features"]).astype(float), sample["good"].to_numpy()


def _fit_ranker(
    features: np.ndarray, is_positive: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept such that strength is the log-odds of a positive label."""
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.01)
    standardized = (features - mean) / scale
    rng = np.random.default_rng(0)
    pos_idx, neg_idx = (
        rng.choice(np.flatnonzero(mask), NUM_PAIRS)
        for mask in (is_positive, ~is_positive)
    )
    weights = fit_preferences(standardized[pos_idx] - standardized[neg_idx])

    # Pairs don't determine the intercept, so calibrate against the labels (Platt scaling).
    calibration_inputs = np.column_stack(
        [standardized @ weights, np.ones(len(is_positive))]
    )
    calibration_inputs[~is_positive] *= -1
    slope, intercept = fit_preferences(calibration_inputs, _CALIBRATION_PENALTY)
    weights = slope * weights / scale
    return weights, float(intercept - mean @ weights)


def _find_reject_threshold(scored: DataFrame, reject_fraction: float | None) -> float:
    """Return the strength midway between the best rejected and the worst accepted document."""
    strength = col("strength")
    # Round so that small probabilities don't accumulate over many documents, such as duplicates.
    negative_prob = F.round(1 / (1 + exp(strength)), 1)
    n_docs, expected_negatives, min_strength, max_strength = scored.agg(
        count("*"), F.sum(negative_prob), F.min(strength), F.max(strength)
    ).first()
    n_rejected = round(
        expected_negatives if reject_fraction is None else reject_fraction * n_docs
    )
    if n_rejected <= 0:
        return min(0.0, min_strength)
    if n_rejected >= n_docs:
        return max(0.0, max_strength + 1)
    return compute_exact_quantiles(
        scored, {"cut": strength}, [(n_rejected - 0.5) / (n_docs - 1)]
    )["cut"][0]
