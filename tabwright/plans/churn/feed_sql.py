"""DuckDB reference SQL for the encoded subscriber feed and its daily totals."""

from tabwright.plans.churn.features_sql import WITH_CATALOG, build_encoding_sql
from tabwright.plans.churn.subscribers import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from tabwright.plans.churn.subscribers_sql import CLEANED_FIELDS
from tabwright.plans.sql import unpivot_columns

CLEAN_FEED = (
    f"SELECT DISTINCT feed_id, changed_at, {CLEANED_FIELDS} FROM subscriber_feed"
)

FEED_ENCODED = f"""{WITH_CATALOG},
feed AS ({CLEAN_FEED}),
feed_numbers AS ({unpivot_columns("feed", NUMERIC_COLUMNS, "feed_id")}),
feed_categories AS ({unpivot_columns("feed", CATEGORICAL_COLUMNS, "feed_id", "VARCHAR")})
{build_encoding_sql("feed_id", "feed_numbers", "feed_categories", scaled=True)}"""

STREAM_CONTRACT_TOTALS = f"""
SELECT changed_at::DATE AS day, contract, count(*) AS n,
       coalesce(sum(monthly_charges), 0) AS total_monthly, avg(monthly_charges) AS avg_monthly
FROM ({CLEAN_FEED}) GROUP BY ALL"""

LATEST_CUSTOMER_RECORDS = f"""
SELECT customer_id, feed_id, changed_at, contract, monthly_charges
FROM ({CLEAN_FEED}) WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, feed_id DESC) = 1"""
