"""DuckDB reference SQL for the screening features."""

from itertools import pairwise

from tabwright.plans.cells.samples import GRADES
from tabwright.plans.sql import (
    format_each,
    finite_or_null,
    pivot_columns,
    unpivot_columns,
)

FEATURE_NAMES = (*GRADES, *(f"ratio_{a}_to_{b}" for a, b in pairwise(GRADES[:4])))

WITH_GRADES = f"""
WITH samples AS (
    SELECT row_id, CASE WHEN class_code IN (2, 0) THEN 0 WHEN class_code IN (4, 1) THEN 1 END
               AS malignant, {format_each(lambda grade: f"{finite_or_null(grade)} AS {grade}", GRADES)}
    FROM cell_samples),
grades AS ({unpivot_columns("samples", GRADES, "row_id, malignant")})"""

ALL_ROWS = "(SELECT *, 0 AS run, true AS learn FROM grades)"


def build_long_features_sql(z_score_ratios: bool, grades_table: str = ALL_ROWS) -> str:
    """Build SQL that returns one row per ``run``, sample and feature.

    Imputation and scaling statistics are computed only from rows where ``learn`` is true.
    """
    stddev_func, ratio_col = (
        ("stddev_samp", "z") if z_score_ratios else ("stddev_pop", "filled")
    )
    return f"""
    WITH complete AS (
        SELECT *, coalesce(value, median(value) FILTER (learn) OVER (PARTITION BY run, name), 0)
            AS filled FROM {grades_table}),
    figures AS (
        SELECT run, name, sum(filled) / count(*) AS mean, {stddev_func}(filled) AS sd
        FROM complete WHERE learn GROUP BY ALL),
    scaled AS (
        SELECT *, CASE WHEN sd > 0 THEN (filled - mean) / sd ELSE 0 END AS z
        FROM complete JOIN figures USING (run, name))
    SELECT run, row_id, malignant, name, z AS value FROM scaled
    UNION ALL
    SELECT run, row_id, a.malignant, 'ratio_' || a.name || '_to_' || b.name,
           coalesce(a.{ratio_col} / nullif(b.{ratio_col}, 0), 0)
    FROM scaled a JOIN scaled b USING (run, row_id)
    WHERE b.position = a.position + 1 AND a.position <= 3"""


CELL_FEATURES = f"""{WITH_GRADES}
SELECT row_id, malignant, {pivot_columns(FEATURE_NAMES)}
FROM ({build_long_features_sql(z_score_ratios=False)}) GROUP BY row_id, malignant"""

CELL_ZSCORE_FEATURES = f"""{WITH_GRADES}
SELECT row_id, malignant, {pivot_columns(FEATURE_NAMES)}
FROM ({build_long_features_sql(z_score_ratios=True)}) GROUP BY row_id, malignant"""
