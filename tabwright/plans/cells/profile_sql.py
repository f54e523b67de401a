"""DuckDB reference SQL for the tissue data profiling reports."""

from tabwright.plans.cells.samples_sql import WITH_GRADES
from tabwright.plans.sql import box_plot_stats, histograms

CELL_CLASS_COUNTS = """
SELECT class_recoded,
       CASE class_recoded WHEN 0 THEN 'benign' WHEN 1 THEN 'malignant' END AS diagnosis,
       count(*) AS n
FROM (SELECT CASE class_code WHEN 2 THEN 0 WHEN 4 THEN 1 ELSE class_code END AS class_recoded
      FROM cell_samples)
GROUP BY class_recoded"""

_SUMMARY = """
SELECT name AS feature, count(*) - count(value) AS missing_count,
       100 * missing_count / count(*) AS missing_pct, avg(value) AS mean,
       stddev_samp(value) AS sd, var_samp(value) AS variance, quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75, q75 - q25 AS iqr,
       (row_number() OVER (ORDER BY var_samp(value) DESC NULLS LAST, position))::INT
           AS variance_rank
FROM grades GROUP BY name, position"""

CELL_SUMMARY = WITH_GRADES + _SUMMARY

CELL_HISTOGRAMS = f"{WITH_GRADES} SELECT * FROM ({histograms('grades', 'feature')})"

CELL_BOX_STATS = (
    f"{WITH_GRADES} SELECT * FROM ({box_plot_stats('grades', 'feature', 'malignant')})"
)

CELL_CENTRED_HISTOGRAMS = f"""{WITH_GRADES},
binned AS (
    SELECT name, value, span, CASE WHEN span > 0 THEN ceil(29 * value / span - 0.5) ELSE 0 END
        ::BIGINT AS bin
    FROM (SELECT *, max(value) OVER w - min(value) OVER w AS span
          FROM grades WHERE value IS NOT NULL WINDOW w AS (PARTITION BY name))),
layout AS (
    SELECT name, max(span) AS span, min(value) AS lo, unnest(range(min(bin), max(bin) + 1)) AS bin
    FROM binned GROUP BY name)
SELECT name AS feature, bin, CASE WHEN l.span > 0 THEN bin * l.span / 29 ELSE lo END AS centre,
       count(value) AS n
FROM layout l LEFT JOIN binned USING (name, bin) GROUP BY ALL"""

CELL_TOP_VARIANCE_SCATTER = f"""{WITH_GRADES},
top AS (
    SELECT g.*, variance_rank FROM grades g JOIN ({_SUMMARY}) ON feature = name
    WHERE variance_rank <= 3 AND value IS NOT NULL)
SELECT a.name AS feature_x, b.name AS feature_y, a.value AS x, b.value AS y, a.malignant,
       count(*) AS n
FROM top a JOIN top b USING (row_id) WHERE a.variance_rank < b.variance_rank GROUP BY ALL"""
