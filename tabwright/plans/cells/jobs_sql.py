"""DuckDB reference SQL for the metrics of the two screening jobs."""

from tabwright.plans.cells.screening_sql import (
    KNN_VOTE,
    KNN_VOTE_WITH_TIES,
    WITH_RAW_RATIO_SPLIT,
    WITH_Z_SCORE_SPLIT,
    naive_bayes,
)
from tabwright.plans.sql import aggregate_with_auc


def _build_model_comparison_sql(split_ctes: str, bayes_sql: str, knn_sql: str) -> str:
    return f"""{split_ctes},
    predictions AS (
        SELECT 'naive_bayes' AS model, malignant AS label, score, predicted FROM ({bayes_sql})
        UNION ALL SELECT 'knn', malignant, probability, predicted FROM ({knn_sql}))
    {aggregate_with_auc("predictions", "model")}"""


CELL_SCREENING_JOB = _build_model_comparison_sql(
    WITH_RAW_RATIO_SPLIT, naive_bayes(smoothed=True), KNN_VOTE
)

CELL_SCREENING_ARCHIVE_JOB = _build_model_comparison_sql(
    WITH_Z_SCORE_SPLIT, naive_bayes(smoothed=False), KNN_VOTE_WITH_TIES
)
