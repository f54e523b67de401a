"""DuckDB SQL fragments shared by the ``*_sql`` modules.

These reference queries are written for simplicity, using whole-table windows and all-pairs
comparisons. They validate results on small tables and are never run by Spark.
"""

from collections.abc import Callable, Iterable

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_WHITESPACE_PATTERN = r"[\p{Z}\t-\r\x{85}]+"


def format_each(
    template: str | Callable[[str], str], names: Iterable[str], separator: str = ", "
) -> str:
    """Apply a ``{0}`` format string or a callable to each name and join the results."""
    formatter = template.format if isinstance(template, str) else template
    return separator.join(map(formatter, names))


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def trim_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def clean_text(expr: str) -> str:
    return f"nullif(nullif(nullif({trim_whitespace(expr)}, ''), 'NA'), 'N/A')"


def number(expr: str) -> str:
    parsed = finite_or_null(f"TRY_CAST({trim_whitespace(expr)} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({trim_whitespace(expr)}, '{DECIMAL_PATTERN}') THEN {parsed} END"


def unpivot_columns(
    table: str, columns: Iterable[str], id_cols: str, value_type: str = "DOUBLE"
) -> str:
    """Build SQL to unpivot to ``id_cols``, ``position``, ``name`` and ``value``, keeping nulls."""
    return " UNION ALL ".join(
        f"SELECT {id_cols}, {position} AS position, '{name}' AS name, {name}::{value_type} AS value "
        f"FROM {table}"
        for position, name in enumerate(columns, start=1)
    )


def pivot_columns(columns: Iterable[str], value_expr: str = "value") -> str:
    """Build aggregate expressions that pivot ``unpivot_columns`` output back into columns."""
    return format_each(f"max({value_expr}) FILTER (name = '{{0}}') AS {{0}}", columns)


def shuffle_within_class(table: str, label: str, seed: int) -> str:
    """Build SQL that numbers the labelled rows of each class in seeded hash order.

    ``place`` is the row number, ``size`` the class size and ``total`` the labelled row count.
    """
    return f"""
    SELECT row_id, {label},
           row_number() OVER (PARTITION BY {label} ORDER BY md5('{seed}:' || row_id), row_id)
               AS place,
           count(*) OVER (PARTITION BY {label}) AS size, count(*) OVER () AS total
    FROM {table} WHERE {label} IS NOT NULL"""


def proportional_split(table: str, label: str) -> str:
    """Build SQL for a stratified 75/25 split of two classes, using largest-remainder rounding."""
    return f"""
    SELECT row_id, {label},
           CASE WHEN place <= due // total
                    + (2 * (due % total) > total OR 2 * (due % total) = total AND {label} = 0)::INT
                THEN 'train' ELSE 'test' END AS split
    FROM (SELECT *, (3 * total // 4) * size AS due FROM ({shuffle_within_class(table, label, 42)}))"""


def ceiling_split(table: str, label: str, seed: int, parts: int) -> str:
    """Build SQL for a stratified split that holds out ``1 / parts`` of each class, rounded down."""
    return f"""
    SELECT row_id, {label},
           CASE WHEN place <= size - size // {parts} THEN 'train' ELSE 'test' END AS split
    FROM ({shuffle_within_class(table, label, seed)})"""


def assign_five_folds(table: str, label: str) -> str:
    return f"""
    SELECT row_id, {label}, ((place - 1) % 5 + 1)::INT AS fold
    FROM ({shuffle_within_class(table, label, 42)})"""


def histograms(long_table: str, name_alias: str) -> str:
    """Build SQL for a 30-bin equal-width histogram per ``name`` in an unpivoted table."""
    return f"""
    WITH ranges AS (
        SELECT name, min(value) - 0.5 * (min(value) = max(value))::INT AS lo,
               max(value) + 0.5 * (min(value) = max(value))::INT AS hi
        FROM {long_table} WHERE value IS NOT NULL GROUP BY name),
    counts AS (
        SELECT name, least(floor(30 * (value - lo) / (hi - lo)), 29) AS bin, count(*) AS n
        FROM {long_table} JOIN ranges USING (name) WHERE value IS NOT NULL GROUP BY ALL)
    SELECT name AS {name_alias}, bin::INT AS bin, lo + bin * (hi - lo) / 30 AS lower_edge,
           lo + (bin + 1) * (hi - lo) / 30 AS upper_edge, coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(30)) AS bin FROM ranges) LEFT JOIN counts USING (name, bin)"""


def box_plot_stats(long_table: str, name_alias: str, label: str) -> str:
    """Build SQL for box plot statistics per ``name`` and class in an unpivoted table."""
    return f"""
    WITH quartiles AS (
        SELECT name, {label}, quantile_cont(value, 0.25) AS q25,
               quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q75
        FROM {long_table} GROUP BY ALL),
    judged AS (
        SELECT *, value < q25 - 1.5 * (q75 - q25) - 1e-9
                  OR value > q75 + 1.5 * (q75 - q25) + 1e-9 AS outlier
        FROM {long_table} JOIN quartiles USING (name, {label}) WHERE value IS NOT NULL)
    SELECT name AS {name_alias}, {label}, count(*) AS n, q25, median, q75,
           min(value) FILTER (NOT outlier) AS whisker_low,
           max(value) FILTER (NOT outlier) AS whisker_high,
           count(*) FILTER (outlier) AS n_outliers
    FROM judged GROUP BY ALL"""


# Confusion matrix counts and rates. Requires ``label`` and ``predicted`` columns.
CONFUSION_AGGREGATES = """
    count(*) FILTER (label = 0 AND predicted = 0) AS tn,
    count(*) FILTER (label = 0 AND predicted = 1) AS fp,
    count(*) FILTER (label = 1 AND predicted = 0) AS fn,
    count(*) FILTER (label = 1 AND predicted = 1) AS tp,
    avg((label = predicted)::INT) AS accuracy,
    avg(predicted) FILTER (label = 1) AS sensitivity,
    avg(1 - predicted) FILTER (label = 0) AS specificity"""


def aggregate_with_auc(
    table: str, group_by: str, aggregates: str = CONFUSION_AGGREGATES
) -> str:
    """Build SQL that computes ``aggregates`` and the ROC AUC of ``score`` per group.

    The AUC is derived from the mean rank of the positives (Mann-Whitney U).
    """
    return f"""
    SELECT {group_by}, {aggregates},
           (avg(midrank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0)
               AS roc_auc
    FROM (SELECT *, (rank() OVER ranked + count(*) OVER ranked) / 2 AS midrank
          FROM {table} WINDOW ranked AS (PARTITION BY {group_by} ORDER BY score))
    GROUP BY {group_by}"""
