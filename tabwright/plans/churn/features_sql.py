"""DuckDB reference SQL for the subscriber features and splits."""

from tabwright.plans.churn.subscribers import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from tabwright.plans.churn.subscribers_sql import WITH_CLEAN
from tabwright.plans.sql import (
    ceiling_split,
    format_each,
    assign_five_folds,
    pivot_columns,
    proportional_split,
    aggregate_with_auc,
)

# Defines the ``catalog`` (feature metadata) and ``moded`` (mode-imputed categoricals) CTEs.
WITH_CATALOG = f"""{WITH_CLEAN},
medians AS (SELECT name, coalesce(median(value), 0) AS fill_value FROM numbers GROUP BY name),
modes AS (
    SELECT name, value AS mode FROM categories WHERE value IS NOT NULL GROUP BY name, value
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, min(row_id)) = 1),
moded AS (
    SELECT row_id, churn, name, coalesce(value, mode) AS value
    FROM categories LEFT JOIN modes USING (name)),
levels AS (
    SELECT * FROM (SELECT DISTINCT position, name, value FROM categories WHERE value IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY value) > 1),
catalog AS (
    SELECT position, name AS feature, name AS source_column, NULL::VARCHAR AS level, fill_value,
           avg(coalesce(value, fill_value)) AS mean, stddev_pop(coalesce(value, fill_value)) AS sd
    FROM numbers JOIN medians USING (name) GROUP BY position, name, fill_value
    UNION ALL
    SELECT ({len(NUMERIC_COLUMNS)} + row_number() OVER (ORDER BY position, value))::INT,
           name || '_' || value, name, value, NULL, NULL, NULL
    FROM levels)"""


def build_encoding_sql(
    passthrough_cols: str, numeric_table: str, categorical_table: str, scaled: bool
) -> str:
    """Build SQL that encodes unpivoted values using ``catalog``.

    Numeric values are imputed and optionally scaled. Categorical values are dummy-encoded.
    """
    imputed_expr = "coalesce(value, fill_value)"
    numeric_expr = (
        f"CASE WHEN sd > 0 THEN ({imputed_expr} - mean) / sd ELSE 0 END"
        if scaled
        else imputed_expr
    )
    return f"""
    SELECT {passthrough_cols}, c.position, feature, {numeric_expr} AS value
    FROM {numeric_table} JOIN catalog c ON name = source_column
    UNION ALL
    SELECT {passthrough_cols}, c.position, feature, (value IS NOT DISTINCT FROM level)::DOUBLE
    FROM {categorical_table} JOIN catalog c ON name = source_column"""


_MODE_FILLED_FEATURES = build_encoding_sql(
    "row_id, churn", "numbers", "moded", scaled=False
)
_FILL_MEDIAN = "coalesce({0}, median({0}) OVER ()) AS {0}"
_FILL_MODE = "coalesce({0}, (SELECT mode FROM modes WHERE name = '{0}')) AS {0}"

CHURN_IMPUTED = f"""{WITH_CATALOG}
SELECT row_id, customer_id, {format_each(_FILL_MEDIAN, NUMERIC_COLUMNS)}, {format_each(_FILL_MODE, CATEGORICAL_COLUMNS)}, churn
FROM clean"""

CHURN_ORDINAL_CODES = f"""{WITH_CLEAN},
coded AS (
    SELECT row_id, name, CASE WHEN value IS NOT NULL
        THEN (dense_rank() OVER (PARTITION BY name ORDER BY value NULLS LAST))::INT END AS code
    FROM categories)
SELECT row_id, {pivot_columns(CATEGORICAL_COLUMNS, "code")} FROM coded GROUP BY row_id"""

CHURN_FEATURE_CATALOG = f"{WITH_CATALOG} SELECT * FROM catalog"

CHURN_FEATURE_MATRIX = f"""{WITH_CATALOG}
SELECT row_id, position, feature, value, churn
FROM ({build_encoding_sql("row_id, churn", "numbers", "categories", scaled=True)})"""

CHURN_SCALED_MATRIX = f"""{WITH_CATALOG}
SELECT row_id, position, feature,
       CASE WHEN min(value) OVER w < max(value) OVER w
            THEN (value - avg(value) OVER w) / stddev_samp(value) OVER w ELSE 0 END AS value, churn
FROM ({_MODE_FILLED_FEATURES}) WINDOW w AS (PARTITION BY position)"""

CHURN_FEATURE_AUC = f"""{WITH_CATALOG},
scored AS (
    SELECT position, feature, churn AS label, value AS score
    FROM ({build_encoding_sql("churn", "numbers", "categories", scaled=False)}) WHERE churn IS NOT NULL)
SELECT position, feature, roc_auc, greatest(roc_auc, 1 - roc_auc) AS strength
FROM catalog LEFT JOIN ({aggregate_with_auc("scored", "position", "count(*) AS n")}) USING (position)"""

CHURN_NEAR_ZERO_VARIANCE = f"""{WITH_CATALOG},
counts AS (
    SELECT position, feature, value, count(*) AS n FROM ({_MODE_FILLED_FEATURES}) GROUP BY ALL)
SELECT position, feature, count(*) AS n_distinct, 100 * count(*) / sum(n) AS percent_unique,
       max(n) / list(n ORDER BY n DESC)[2] AS freq_ratio,
       n_distinct = 1 OR freq_ratio > 19 AND percent_unique <= 10 AS dropped
FROM counts GROUP BY position, feature"""

CHURN_HOLDOUT_SPLIT = f"{WITH_CLEAN} {proportional_split('clean', 'churn')}"

CHURN_CEILING_SPLIT = (
    f"{WITH_CLEAN} {ceiling_split('clean', 'churn', seed=123, parts=5)}"
)

CHURN_FOLDS = f"{WITH_CLEAN} {assign_five_folds('clean', 'churn')}"
