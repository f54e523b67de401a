"""Check cell sample curves, calibration, delivery scores and map densities against NumPy."""

import numpy as np
import pandas as pd
import pytest

from tabwright.plans import deliveries_sql
from tabwright.plans.cells import samples_sql, screening_sql
from tabwright.plans.cells.deliveries import cell_delivery_scoring_job
from tabwright.plans.cells.samples import GRADES
from tests.helpers import pairwise_distances, run_sql

FEATURE_NAMES = list(samples_sql.FEATURE_NAMES)


def log_odds(train, points, ddof, smoothing):
    epsilon = smoothing * train[FEATURE_NAMES].var(ddof=0).max()
    class_dfs = [
        train.loc[train["malignant"] == label, FEATURE_NAMES] for label in (0, 1)
    ]
    mask = np.all([(df.nunique() > 1) | (epsilon > 0) for df in class_dfs], axis=0)

    def joint_log_likelihood(df):
        mean = df.mean().values[mask]
        variance = df.var(ddof=ddof).values[mask] + epsilon
        nll_terms = (points[:, mask] - mean) ** 2 / variance + np.log(variance)
        return np.log(len(df)) - nll_terms.sum(axis=1) / 2

    return joint_log_likelihood(class_dfs[1]) - joint_log_likelihood(class_dfs[0])


def logistic(scores):
    return np.exp(-np.logaddexp(0, -scores))


def load_split_with_knn_probabilities(data_dir, features_sql, votes_sql):
    """Return the train/test split, with the k-NN ``probability`` joined onto the test rows."""
    features_df = run_sql(features_sql, data_dir).to_pandas().dropna()
    votes_df = run_sql(votes_sql, data_dir).to_pandas()[["row_id", "probability"]]
    return features_df[
        ~features_df["row_id"].isin(votes_df["row_id"])
    ], features_df.merge(votes_df)


@pytest.fixture(scope="module")
def holdouts(tiny_dir):
    """Return the test set labels, scores and probabilities, keyed by job and model."""
    results = {}
    for job, features_sql, votes_sql, *variance_params in (
        ("screening", samples_sql.CELL_FEATURES, screening_sql.CELL_KNN_VOTE, 0, 1e-9),
        (
            "archive",
            samples_sql.CELL_ZSCORE_FEATURES,
            screening_sql.CELL_KNN_VOTE_ALL_TIES,
            1,
            0,
        ),
    ):
        train, test = load_split_with_knn_probabilities(
            tiny_dir, features_sql, votes_sql
        )
        labels = test["malignant"].values
        knn_probabilities = test["probability"].values
        scores = log_odds(train, test[FEATURE_NAMES].values, *variance_params)
        results[job, "naive_bayes"] = labels, scores, logistic(scores)
        results[job, "knn"] = labels, knn_probabilities, knn_probabilities
    return results


def test_delivery_scores_match_numpy_reference(spark, tiny_dir):
    scored = cell_delivery_scoring_job(spark, tiny_dir).toPandas()
    files = run_sql(deliveries_sql.CSV_FILE_VALIDATION, tiny_dir).to_pandas()
    assert len(scored) == files.query("folder == 'cells'")["n_records"].sum()

    records = run_sql(deliveries_sql.CELL_CSV_LOAD, tiny_dir).to_pandas().merge(scored)
    grades = pd.read_parquet(f"{tiny_dir}/cell_samples.parquet")[list(GRADES)]
    imputed = grades.fillna(grades.median())
    z = (
        (records[list(GRADES)].fillna(grades.median()) - imputed.mean()) / imputed.std()
    ).values
    points = np.hstack([z, z[:, :3] / z[:, 1:4]])
    queries = samples_sql.CELL_ZSCORE_FEATURES, screening_sql.CELL_KNN_VOTE_ALL_TIES
    train, _ = load_split_with_knn_probabilities(tiny_dir, *queries)

    assert len(records) > 0
    expected = logistic(log_odds(train, points, ddof=1, smoothing=0))
    np.testing.assert_allclose(records["bayes_probability"], expected, atol=1e-9)
    distances = pairwise_distances(points, train[FEATURE_NAMES].values)
    neighbor_mask = distances <= np.sort(distances)[:, 4:5] + 1e-9
    np.testing.assert_array_equal(records["n_voters"], neighbor_mask.sum(axis=1))
    knn_probabilities = (
        neighbor_mask @ train["malignant"].values / neighbor_mask.sum(axis=1)
    )
    np.testing.assert_allclose(records["knn_probability"], knn_probabilities)
