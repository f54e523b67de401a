"""DuckDB SQL for the subscriber profiling reports."""

from tabwright.plans.churn.subscribers import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from tabwright.plans.churn.subscribers_sql import WITH_CLEAN
from tabwright.plans.sql import box_plot_stats, format_each, histograms, unpivot_columns

_ROLES = {
    "row_id": "id",
    "customer_id": "id",
    **dict.fromkeys(NUMERIC_COLUMNS, "numeric"),
    **dict.fromkeys(CATEGORICAL_COLUMNS, "category"),
    "churn": "label",
}
_COLUMN_COUNTS = " UNION ALL ".join(
    f"SELECT {position} AS position, '{name}' AS column_name, '{role}' AS role, "
    f"count(*) AS n_rows, count({name}) AS n_present, count(DISTINCT {name}) AS n_distinct "
    "FROM clean"
    for position, (name, role) in enumerate(_ROLES.items(), start=1)
)
_TENURE_GROUP = (
    "CASE WHEN {0} <= 12 THEN 'short' WHEN {0} <= 48 THEN 'medium' ELSE 'long' END"
)

CHURN_OVERVIEW = f"""{WITH_CLEAN},
tops AS (
    SELECT name AS column_name, value AS top_value, count(*) AS top_count
    FROM ({unpivot_columns("clean", ("customer_id", *CATEGORICAL_COLUMNS), "row_id", "VARCHAR")})
    WHERE value IS NOT NULL GROUP BY name, value
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, min(row_id)) = 1)
SELECT * FROM ({_COLUMN_COUNTS}) LEFT JOIN tops USING (column_name)"""

CHURN_DESCRIBE = f"""{WITH_CLEAN}
SELECT name AS column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
       min(value) AS min_value, quantile_cont(value, 0.25) AS q25,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75,
       max(value) AS max_value, q75 - q25 AS iqr
FROM numbers GROUP BY name"""

CHURN_MISSING_REPORT = f"""{WITH_CLEAN}
SELECT column_name, n_rows - n_present AS missing_count,
       100 * (n_rows - n_present) / n_rows AS missing_pct,
       (row_number() OVER (ORDER BY n_present, position))::INT AS report_order
FROM ({_COLUMN_COUNTS}) WHERE n_present < n_rows"""

CHURN_DISTRIBUTION = f"""{WITH_CLEAN},
counts AS (SELECT churn, count(*) AS n, (sum(count(*)) OVER ())::BIGINT AS total
           FROM clean GROUP BY churn)
SELECT churn, n, n / total AS share, concat(tenths // 10, '.', tenths % 10, '%') AS percent_label
FROM (SELECT *, (10000 * n // total + 5) // 10 AS tenths FROM counts)"""

CHURN_TENURE_GROUPS = f"""{WITH_CLEAN},
tenures AS (SELECT tenure, coalesce(tenure, median(tenure) OVER ()) AS filled FROM clean)
SELECT tenure_group,
       count(*) FILTER (tenure_group = {_TENURE_GROUP.format("tenure")}) AS n_unfilled,
       count(*) FILTER (tenure_group = {_TENURE_GROUP.format("filled")}) AS n_filled
FROM (SELECT *, unnest(['short', 'medium', 'long']) AS tenure_group FROM tenures)
GROUP BY tenure_group"""

CHURN_CONTRACT_TOTALS = f"""{WITH_CLEAN}
SELECT contract, count(*) AS n, coalesce(sum(monthly_charges), 0) AS total_monthly,
       avg(monthly_charges) AS avg_monthly,
       sum(coalesce(monthly_charges, (SELECT median(monthly_charges) FROM clean), 0))
           AS total_monthly_filled
FROM clean GROUP BY contract"""

CHURN_CUSTOMER_TOTALS = f"""{WITH_CLEAN}
SELECT customer_id, count(*) AS n_lines, count(*) FILTER (churn = 1) AS n_churned,
       coalesce(sum(monthly_charges), 0) AS total_monthly, avg(monthly_charges) AS avg_monthly,
       median(monthly_charges) AS median_monthly
FROM clean WHERE customer_id IS NOT NULL GROUP BY customer_id"""

CHURN_RATE_BY_LEVEL = f"""{WITH_CLEAN}
SELECT name AS column_name, value AS level, count(*) AS n,
       count(*) / (SELECT count(*) FROM clean) AS share, avg(churn) AS churn_rate,
       {format_each("avg(churn) FILTER (band = '{0}') AS churn_rate_{0}", ("short", "medium", "long"))}
FROM (SELECT *, {_TENURE_GROUP.format("tenure")} AS band FROM categories) GROUP BY name, value"""

CHURN_CORRELATIONS = f"""{WITH_CLEAN},
long AS ({unpivot_columns("clean", (*NUMERIC_COLUMNS, "churn"), "row_id")})
SELECT a.name AS column_a, b.name AS column_b, count(a.value + b.value) AS n_pairs,
       CASE WHEN isfinite(corr(a.value, b.value)) THEN corr(a.value, b.value) END AS correlation
FROM long a JOIN long b USING (row_id) GROUP BY a.name, b.name"""

CHURN_HISTOGRAMS = (
    f"{WITH_CLEAN} SELECT * FROM ({histograms('numbers', 'column_name')})"
)

CHURN_BOX_STATS = (
    f"{WITH_CLEAN} SELECT * FROM ({box_plot_stats('numbers', 'column_name', 'churn')})"
)
