"""Preprocessing and feature pruning queries for the wine measures in DuckDB SQL."""

from tabwright.plans.sql import finite_or_null, pivot_columns, unpivot_columns
from tabwright.plans.wine.measures import MEASURES

_WITH_SCALED = f"""
WITH measured AS (
    SELECT * REPLACE ({finite_or_null("value")} AS value)
    FROM ({unpivot_columns("wine_samples", MEASURES, "row_id, quality")})),
complete AS (
    SELECT *, coalesce(median(value) OVER (PARTITION BY name), 0) AS fill_value,
           coalesce(value, fill_value) AS filled
    FROM measured),
fences AS (
    SELECT name, quantile_cont(filled, 0.25) AS q25, quantile_cont(filled, 0.75) AS q75,
           q25 - 1.5 * (q75 - q25) AS lower_fence, q75 + 1.5 * (q75 - q25) AS upper_fence
    FROM complete GROUP BY name),
fenced AS (
    SELECT *, least(greatest(filled, lower_fence), upper_fence) AS capped
    FROM complete JOIN fences USING (name)),
scaled AS (
    SELECT row_id, quality, position, name, CASE WHEN q25 < q75
        THEN (capped - favg(capped) OVER w) / stddev_pop(capped) OVER w ELSE 0 END AS value
    FROM fenced WINDOW w AS (PARTITION BY name))"""

WINE_OUTLIER_REPORT = f"""{_WITH_SCALED}
SELECT name AS measure, count(*) - count(value) AS n_missing, fill_value, q25, q75, lower_fence,
       upper_fence, count(*) FILTER (filled < lower_fence - 1e-9) AS n_below,
       count(*) FILTER (filled > upper_fence + 1e-9) AS n_above
FROM fenced GROUP BY ALL"""

WINE_STANDARDIZED = f"""{_WITH_SCALED}
SELECT row_id, {pivot_columns(MEASURES)}, quality FROM scaled GROUP BY row_id, quality"""

WINE_FEATURE_PRUNING = f"""{_WITH_SCALED},
variances AS (SELECT name, position, var_pop(value) AS variance FROM scaled GROUP BY ALL),
lively AS (SELECT * FROM scaled JOIN variances USING (name, position) WHERE variance > 0.01),
pairs AS (
    SELECT a.name, b.name AS earlier, b.position, abs(corr(a.value, b.value)) AS strength
    FROM lively a JOIN lively b USING (row_id) WHERE b.position < a.position GROUP BY ALL),
partners AS (
    SELECT name, max(strength) AS max_abs_correlation, arg_min(earlier, position) AS partner
    FROM (SELECT * FROM pairs QUALIFY strength >= max(strength) OVER (PARTITION BY name) - 1e-9)
    GROUP BY name)
SELECT name AS measure, position, variance, max_abs_correlation, partner,
       CASE WHEN variance <= 0.01 THEN 'low_variance'
            WHEN max_abs_correlation > 0.95 THEN 'correlated' ELSE 'kept' END AS status
FROM variances LEFT JOIN partners USING (name)"""
