"""Column definitions, cleaning and CSV export for the subscriber table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType, StringType

from tabwright.execution import new_scratch_path
from tabwright.functions.categories import recode
from tabwright.functions.columns import get_columns_by_type, require_columns
from tabwright.operators.prepare import clean_strings, coerce_numbers
from tabwright.session import configure_wide_projection_codegen
from tabwright.sources.csv import read_csv_with_schema, write_csv
from tabwright.sources.tables import Source, read_source, table_path

KEY = "row_id"
FEED_KEY = "feed_id"
CUSTOMER = "customer_id"
LABEL = "churn"
NUMERIC_COLUMNS = (
    "senior_citizen",
    "tenure",
    "monthly_charges",
    "total_charges",
    "data_gb",
    "support_calls",
)
CATEGORICAL_COLUMNS = (
    "contract",
    "internet_service",
    "tech_support",
    "online_security",
    "payment_method",
    "paperless_billing",
    "service_area",
)
NON_FEATURE_COLUMNS = (KEY, FEED_KEY, CUSTOMER, LABEL)


def get_numeric_columns(subscribers: DataFrame) -> list[str]:
    """Return the numeric feature columns, selected by type so that extra columns are included."""
    return get_columns_by_type(subscribers, NumericType, exclude=NON_FEATURE_COLUMNS)


def get_categorical_columns(subscribers: DataFrame) -> list[str]:
    """Return the categorical feature columns."""
    return get_columns_by_type(subscribers, StringType, exclude=NON_FEATURE_COLUMNS)


def clean_records(raw: DataFrame) -> DataFrame:
    """Cast numeric features to finite doubles, trim strings and normalize missing values to null.

    The label column, if present, is encoded as 0/1.
    """
    configure_wide_projection_codegen(raw.sparkSession)
    numeric_cols = {*get_numeric_columns(raw), *NUMERIC_COLUMNS}
    cleaned = clean_strings(
        coerce_numbers(raw, [name for name in raw.columns if name in numeric_cols])
    )
    if LABEL not in cleaned.columns:
        return cleaned
    return cleaned.withColumn(LABEL, recode(col(LABEL), {"Yes": 1, "No": 0}))


def load_subscribers(spark: SparkSession, source: str | Source) -> DataFrame:
    """Read and clean subscribers from a table or a CSV file with a header."""
    string_cols = (CUSTOMER, LABEL, *CATEGORICAL_COLUMNS)
    column_types = dict.fromkeys(string_cols, "string") | dict.fromkeys(
        NUMERIC_COLUMNS, "double"
    )
    raw = read_source(spark, source, KEY, column_types)
    require_columns(raw, [KEY, LABEL])
    return clean_records(raw)


def churn_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all subscriber rows with typed columns, missing values as null and churn as 0/1."""
    return load_subscribers(spark, table_path(data_dir, "subscribers"))


def churn_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned rows to ``<output>/subscribers`` as CSV with a header and read them back."""
    path = f"{output or new_scratch_path(spark, 'export')}/subscribers"
    subscribers = churn_clean(spark, data_dir)
    write_csv(subscribers, path, "overwrite")
    return read_csv_with_schema(spark, path, subscribers.schema)
