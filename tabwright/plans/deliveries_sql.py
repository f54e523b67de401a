"""DuckDB SQL for validating and loading delivered CSV files."""

from collections.abc import Iterable

from tabwright.plans.cells.samples import GRADES
from tabwright.plans.churn.subscribers import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from tabwright.plans.churn.subscribers_sql import CLEANED_LABEL
from tabwright.plans.sql import DECIMAL_PATTERN, clean_text, format_each, number
from tabwright.plans.wine.measures import MEASURES

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*),'

_WITH_LINES = f"""
WITH texts AS (
    SELECT * REPLACE (regexp_replace(line_text, '\\r$', '') AS line_text) FROM export_lines),
parsed AS (
    SELECT *, row_number() OVER (PARTITION BY folder, file_name ORDER BY line_id) AS place,
           CASE WHEN regexp_full_match(line_text || ',', '({_FIELD_PATTERN})+') THEN list_transform(
               regexp_extract_all(line_text || ',', '{_FIELD_PATTERN}', 1),
               lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
           END AS fields
    FROM texts WHERE line_text <> ''),
files AS (
    SELECT folder, file_name, fields AS header FROM (SELECT DISTINCT folder, file_name FROM texts)
    LEFT JOIN (SELECT * FROM parsed WHERE place = 1) USING (folder, file_name)),
lines AS (
    SELECT *, coalesce(len(fields) = len(header), false) AS is_record
    FROM parsed JOIN files USING (folder, file_name) WHERE place > 1),
field_values AS (
    SELECT folder, file_name, position::INT AS position, c.header[position] AS column_name, line_id,
           fields[position] AS value
    FROM (SELECT *, generate_subscripts(header, 1) AS position FROM files) c
    LEFT JOIN (SELECT * FROM lines WHERE is_record) USING (folder, file_name))"""


def _build_records_sql(folder: str, columns: Iterable[str]) -> str:
    select_list = format_each("fields[list_position(header, '{0}')] AS {0}", columns)
    return (
        f"(SELECT *, {select_list} FROM lines WHERE is_record AND folder = '{folder}')"
    )


def _build_numeric_casts_sql(columns: Iterable[str]) -> str:
    return format_each(lambda name: f"{number(name)} AS {name}", columns)


CSV_FILE_VALIDATION = f"""{_WITH_LINES}
SELECT folder, file_name, coalesce(len(f.header), 0)::INT AS n_columns,
       count(*) FILTER (is_record) AS n_records, count(*) FILTER (NOT is_record) AS n_rejected,
       list_contains(coalesce(f.header, []), CASE folder WHEN 'cells' THEN 'class_code'
           WHEN 'churn' THEN 'churn' WHEN 'wine' THEN 'quality' END) AS has_label
FROM files f LEFT JOIN lines USING (folder, file_name) GROUP BY ALL"""

CSV_REJECTED_LINES = f"""{_WITH_LINES}
SELECT folder, file_name, line_id, line_text,
       CASE WHEN header IS NULL THEN 'malformed header' WHEN fields IS NULL THEN 'malformed quoting'
            ELSE 'wrong number of fields' END AS reason
FROM lines WHERE NOT is_record"""

CSV_SCHEMA_INFERENCE = f"""{_WITH_LINES}
SELECT folder, file_name, position, column_name, count(line_id) AS n_records,
       count(present) AS n_present,
       CASE WHEN bool_and(regexp_full_match(present, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(present, '{DECIMAL_PATTERN}')) THEN 'double'
            WHEN bool_and(lower(present) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type
FROM (SELECT *, CASE WHEN value NOT IN ('', ' ', 'NA', 'N/A', 'NaN') THEN value END AS present
      FROM field_values)
GROUP BY folder, file_name, position, column_name"""

CSV_NUMERIC_PROMOTION = f"""{_WITH_LINES}
SELECT folder, file_name, position, column_name,
       coalesce(bool_and(regexp_full_match(value, 'NA|[0-9.]*')), true) AS promoted,
       CASE WHEN promoted THEN count({number("value")}) END AS n_numbers,
       CASE WHEN promoted THEN coalesce(sum({number("value")}), 0) END AS total
FROM field_values GROUP BY folder, file_name, position, column_name"""

CELL_CSV_LOAD = f"""{_WITH_LINES}
SELECT line_id, file_name, {_build_numeric_casts_sql(GRADES)},
       CASE {number("class_code")} WHEN 2 THEN 0 WHEN 4 THEN 1 ELSE {number("class_code")} END
           AS class_recoded
FROM {_build_records_sql("cells", (*GRADES, "class_code"))} WHERE list_contains(header, 'class_code')"""

CHURN_CSV_LOAD = f"""{_WITH_LINES}
SELECT line_id, file_name, {clean_text("customer_id")} AS customer_id, {_build_numeric_casts_sql(NUMERIC_COLUMNS)},
       {format_each(lambda name: f"{clean_text(name)} AS {name}", CATEGORICAL_COLUMNS)}, {CLEANED_LABEL}
FROM {_build_records_sql("churn", ("customer_id", *NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS, "churn"))}"""

WINE_CSV_LOAD = f"""{_WITH_LINES}
SELECT line_id, file_name, {_build_numeric_casts_sql((*MEASURES, "quality"))}
FROM {_build_records_sql("wine", (*MEASURES, "quality"))}"""
