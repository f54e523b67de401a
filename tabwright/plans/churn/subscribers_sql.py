"""DuckDB SQL for cleaning the subscriber table."""

from tabwright.plans.churn.subscribers import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from tabwright.plans.sql import (
    clean_text,
    format_each,
    finite_or_null,
    number,
    unpivot_columns,
)

CLEANED_FIELDS = ", ".join(
    [
        f"{clean_text('customer_id')} AS customer_id",
        format_each(
            lambda c: f"{number(c) if c == 'total_charges' else finite_or_null(c)} AS {c}",
            NUMERIC_COLUMNS,
        ),
        format_each(lambda c: f"{clean_text(c)} AS {c}", CATEGORICAL_COLUMNS),
    ]
)
CLEANED_LABEL = (
    f"CASE {clean_text('churn')} WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS churn"
)

CHURN_CLEAN = f"SELECT row_id, {CLEANED_FIELDS}, {CLEANED_LABEL} FROM subscribers"
CHURN_CSV_EXPORT = CHURN_CLEAN

# CTEs for the cleaned table and its unpivoted numeric and categorical columns.
WITH_CLEAN = f"""
WITH clean AS ({CHURN_CLEAN}),
numbers AS ({unpivot_columns("clean", NUMERIC_COLUMNS, "row_id, churn")}),
categories AS ({unpivot_columns("clean", CATEGORICAL_COLUMNS, "row_id, churn, tenure", "VARCHAR")})"""
