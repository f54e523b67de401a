"""DuckDB reference SQL for the naive Bayes and k-nearest neighbours classifiers."""

from tabwright.plans.cells.samples_sql import WITH_GRADES, build_long_features_sql
from tabwright.plans.sql import (
    ceiling_split,
    assign_five_folds,
    proportional_split,
    aggregate_with_auc,
)

# Both clauses define the ``sides`` CTE: one row per run, labelled sample and feature, with its
# train/test assignment.
WITH_RAW_RATIO_SPLIT = f"""{WITH_GRADES},
features AS ({build_long_features_sql(z_score_ratios=False)}),
sides AS (
    SELECT * FROM features
    JOIN ({proportional_split("samples", "malignant")}) USING (row_id, malignant))"""

WITH_Z_SCORE_SPLIT = f"""{WITH_GRADES},
features AS ({build_long_features_sql(z_score_ratios=True)}),
sides AS (
    SELECT * FROM features
    JOIN ({ceiling_split("samples", "malignant", seed=42, parts=4)}) USING (row_id, malignant))"""

_TEST_ROWS = "(SELECT * FROM sides WHERE split = 'test')"


def naive_bayes(smoothed: bool, rows: str = _TEST_ROWS) -> str:
    """Build SQL that fits Gaussian naive Bayes on the training split of ``sides``.

    The query returns the log-odds (``score``), probability and predicted class for ``rows``.
    """
    variance_expr = (
        "var_pop(value) + 1e-9 * max(largest)" if smoothed else "var_samp(value)"
    )
    return f"""
    WITH train AS (SELECT * FROM sides WHERE split = 'train'),
    overall AS (
        SELECT run, max(variance) AS largest, max(prior) AS prior
        FROM (SELECT run, var_pop(value) AS variance, avg(malignant) AS prior
              FROM train GROUP BY run, name)
        GROUP BY run),
    densities AS (
        SELECT run, name, 2 * malignant - 1 AS side, avg(value) AS mean, {variance_expr} AS variance
        FROM train JOIN overall USING (run) GROUP BY run, name, malignant
        QUALIFY count(*) FILTER (variance > 0) OVER (PARTITION BY run, name) = 2),
    evidence AS (
        SELECT run, row_id, malignant,
               coalesce(list_sum(list(-side * (ln(variance) + (value - mean) ** 2 / variance) / 2
                                      ORDER BY name, side)), 0) AS score
        FROM {rows} LEFT JOIN densities USING (run, name) GROUP BY ALL)
    SELECT run, row_id, malignant, score,
           prior / (prior + (1 - prior) * exp(least(-score, 700))) AS probability,
           (probability > 0.5)::INT AS predicted
    FROM evidence LEFT JOIN overall USING (run)"""


_DISTANCES = """
    WITH points AS (
        SELECT row_id, malignant, split, list(value ORDER BY name) AS vector
        FROM sides GROUP BY ALL)
    SELECT q.row_id, q.malignant, t.malignant AS vote,
           list_distance(q.vector, t.vector) AS distance,
           row_number() OVER (PARTITION BY q.row_id ORDER BY round(distance, 9), t.row_id) AS place
    FROM points q JOIN points t ON q.split = 'test' AND t.split = 'train'"""

KNN_VOTE = f"""
    SELECT row_id, malignant, avg(vote) AS probability, (probability > 0.5)::INT AS predicted,
           max(distance) AS radius
    FROM ({_DISTANCES}) WHERE place <= 5 GROUP BY row_id, malignant"""

KNN_VOTE_WITH_TIES = f"""
    SELECT row_id, malignant, radius, count(*) AS n_voters, avg(vote) AS probability,
           (probability >= 0.5)::INT AS predicted
    FROM (SELECT *, max(distance) FILTER (place <= 5) OVER (PARTITION BY row_id) AS radius
          FROM ({_DISTANCES}))
    WHERE distance <= radius + 1e-9 GROUP BY row_id, malignant, radius"""

CELL_NAIVE_BAYES = f"""{WITH_RAW_RATIO_SPLIT}
SELECT row_id, malignant, probability, predicted FROM ({naive_bayes(smoothed=True)})"""

CELL_NAIVE_BAYES_SAMPLE_SD = f"""{WITH_Z_SCORE_SPLIT}
SELECT row_id, malignant, probability, predicted FROM ({naive_bayes(smoothed=False)})"""

CELL_KNN_VOTE = WITH_RAW_RATIO_SPLIT + KNN_VOTE

CELL_KNN_VOTE_ALL_TIES = WITH_Z_SCORE_SPLIT + KNN_VOTE_WITH_TIES

CELL_NAIVE_BAYES_CV = f"""{WITH_GRADES},
runs AS (
    SELECT *, fold <> run AS learn
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS run FROM ({assign_five_folds("samples", "malignant")}))),
run_grades AS (SELECT * FROM grades JOIN runs USING (row_id, malignant)),
sides AS (
    SELECT *, CASE WHEN learn THEN 'train' ELSE 'test' END AS split
    FROM ({build_long_features_sql(False, "run_grades")}) JOIN runs USING (run, row_id, malignant)),
held_out AS (SELECT *, malignant AS label FROM ({naive_bayes(smoothed=True)}))
SELECT run AS fold, tn + fp + fn + tp AS n_test, accuracy, roc_auc,
       avg(accuracy) OVER () AS accuracy_mean, stddev_pop(accuracy) OVER () AS accuracy_sd,
       avg(roc_auc) OVER () AS roc_auc_mean, stddev_pop(roc_auc) OVER () AS roc_auc_sd
FROM ({aggregate_with_auc("held_out", "run")})"""

CELL_RUN_SNAPSHOT = f"""{WITH_Z_SCORE_SPLIT},
stored AS (
    SELECT 'processed' AS table_name, row_id, name, value FROM features
    UNION ALL SELECT split, row_id, name, value FROM sides)
SELECT table_name, count(*) AS n_rows, min(row_id) AS first_row_id, max(row_id) AS last_row_id,
       max(value) AS max_clump_thickness, sum(predicted)::BIGINT AS n_predicted_malignant
FROM stored JOIN ({naive_bayes(smoothed=False, rows="features")}) USING (row_id)
WHERE name = 'clump_thickness' GROUP BY table_name
UNION ALL
SELECT 'raw', count(*), min(row_id), max(row_id), max(clump_thickness), NULL FROM cell_samples"""
