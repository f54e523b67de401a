"""Validate and load batches of delivered CSV files, each with its own header.

The input has one row per line: ``folder``, ``file_name``, ``line_text`` and a ``line_id`` sort key.
Lines are never collected per file. Each is joined to its file's header and parsed within its
partition, so a single large file does not cause data skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    arrays_zip,
    bool_and,
    col,
    count,
    count_if,
    element_at,
    get,
    greatest,
    left,
    length,
    lit,
    posexplode,
    replace,
    split,
    struct,
    url_decode,
    when,
)

from tabwright.execution import materialize
from tabwright.functions.columns import alias_columns
from tabwright.functions.numeric import finite_or_null
from tabwright.functions.text import is_unsigned_or_na, nullify_missing
from tabwright.operators.joins import lookup_join
from tabwright.operators.ordering import number_in_file_order
from tabwright.operators.profile import total
from tabwright.sources.csv import (
    CSV_MISSING_TOKENS,
    inferred_type,
    rejection_reason,
    split_fields,
)

FILE_KEY_COLUMNS = ["folder", "file_name"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the files under ``path`` into a DataFrame with one row per line."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    parts = split(url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))), "/")
    file_columns = {"folder": element_at(parts, -2), "file_name": element_at(parts, -1)}
    numbered = number_in_file_order(lines.withColumns(file_columns))
    return numbered.select("row_no", *FILE_KEY_COLUMNS, "value").toDF(
        "line_id", *FILE_KEY_COLUMNS, "line_text"
    )


class Deliveries:
    """A batch of CSV files. Empty lines are skipped; a file's first non-empty line is its header.

    ``files`` has one row per file, with the parsed ``header`` (null if malformed).
    """

    def __init__(self, lines: DataFrame) -> None:
        raw = col("line_text")
        text = when(raw.endswith("\r"), left(raw, length(raw) - 1)).otherwise(raw)
        has_text = ~raw.isin("", "\r")
        first_line = F.min(when(has_text, struct("line_id", text.alias("text"))))
        self.files = materialize(
            lines.groupBy(*FILE_KEY_COLUMNS)
            .agg(first_line.alias("first"), count_if(has_text).alias("n_lines"))
            .select(
                *FILE_KEY_COLUMNS,
                "n_lines",
                col("first.line_id").alias("header_id"),
                split_fields(col("first.text")).alias("header"),
            )
        )
        self._lines = lines.filter(has_text).withColumn("line_text", text)

    def _checked(self, **file_columns: Column) -> DataFrame:
        """Return non-header lines with their parsed ``fields`` and any rejection ``reason``."""
        n_columns = array_size("header").alias("width")
        files = self.files.select(
            *FILE_KEY_COLUMNS, "header_id", n_columns, *alias_columns(file_columns)
        )
        reason = when(col("width").isNull(), "malformed header").otherwise(
            rejection_reason(col("fields"), col("width"))
        )
        return (
            lookup_join(self._lines, files, FILE_KEY_COLUMNS)
            .filter(~col("line_id").eqNullSafe(col("header_id")))
            .withColumn("fields", split_fields(col("line_text")))
            .withColumn("reason", reason)
        )

    def rejected_lines(self) -> DataFrame:
        """Return the invalid lines with their source file and rejection reason."""
        rejected = self._checked().dropna(subset="reason")
        return rejected.select(*FILE_KEY_COLUMNS, "line_id", "line_text", "reason")

    def summary(self, rejected: DataFrame) -> DataFrame:
        """Return ``header``, ``n_columns``, ``n_records`` and ``n_rejected`` for each file.

        Pass a persisted copy of ``rejected_lines`` to avoid rescanning the input.
        """
        counts = rejected.groupBy(*FILE_KEY_COLUMNS).agg(count("*").alias("n_rejected"))
        files = self.files.withColumn("n_columns", array_size("header"))
        n_records = greatest(col("n_lines") - 1, lit(0)) - col("n_rejected")
        return (
            files.join(counts, FILE_KEY_COLUMNS, "left")
            .fillna(0)
            .select(
                *FILE_KEY_COLUMNS,
                "header",
                "n_columns",
                n_records.alias("n_records"),
                "n_rejected",
            )
        )

    def files_without(self, column_name: str) -> DataFrame:
        """Return the files whose header is missing the given column."""
        return self.files.filter(
            ~array_contains("header", column_name).eqNullSafe(True)
        ).select(*FILE_KEY_COLUMNS)

    def records(self, columns: Sequence[str], required: str | None = None) -> DataFrame:
        """Return one row per valid record, with the requested columns as strings.

        Columns missing from a file are null. Files without the ``required`` column are skipped.
        """
        # array_position is 1-based and returns 0 for a missing column; ``get`` returns null at -1.
        indices = array(
            *(array_position("header", name).cast("int") - 1 for name in columns)
        )
        has_required = array_contains("header", required) if required else lit(True)
        values = [
            get("fields", col("places")[i]).alias(name)
            for i, name in enumerate(columns)
        ]
        return (
            self._checked(places=indices, usable=has_required)
            .filter(col("usable") & col("reason").isNull())
            .select("line_id", "file_name", *values)
        )

    def long_records(self, label_col: str) -> DataFrame:
        """Unpivot valid records to one row per field, for files that contain ``label_col``.

        Each row has the field's 1-based ``position``, ``column_name`` and ``value``, plus the
        record's label.
        """
        label_position = array_position("header", label_col).cast("int")
        records = self._checked(header=col("header"), label_at=label_position)
        records = records.filter((col("label_at") > 0) & col("reason").isNull())
        label_value = get("fields", col("label_at") - 1).alias(label_col)
        cells = posexplode(arrays_zip("header", "fields")).alias("index", "cell")
        return records.select(*FILE_KEY_COLUMNS, "line_id", label_value, cells).select(
            *FILE_KEY_COLUMNS,
            "line_id",
            label_col,
            (col("index") + 1).alias("position"),
            col("cell.header").alias("column_name"),
            col("cell.fields").alias("value"),
        )

    def _per_column(
        self, missing_tokens: Sequence[str], **metrics: Column
    ) -> DataFrame:
        """Aggregate ``value`` by file and column. Metrics are null for files with no valid rows."""
        cells = (
            self._checked()
            .filter(col("reason").isNull())
            .select(*FILE_KEY_COLUMNS, posexplode("fields").alias("index", "value"))
            .withColumn("value", nullify_missing(col("value"), missing_tokens))
        )
        return (
            self.files.select(
                *FILE_KEY_COLUMNS, posexplode("header").alias("index", "column_name")
            )
            .join(
                cells.groupBy(*FILE_KEY_COLUMNS, "index").agg(*alias_columns(metrics)),
                [*FILE_KEY_COLUMNS, "index"],
                "left",
            )
            .select(
                *FILE_KEY_COLUMNS,
                (col("index") + 1).alias("position"),
                "column_name",
                *metrics,
            )
        )

    def infer_schemas(self) -> DataFrame:
        """Return each file's column names and types, inferred from all values."""
        return self._per_column(
            CSV_MISSING_TOKENS,
            n_records=count("*"),
            n_present=count("value"),
            inferred_type=inferred_type(col("value")),
        ).fillna({"n_records": 0, "n_present": 0, "inferred_type": "string"})

    def promote_numbers(self) -> DataFrame:
        """Flag columns with only digits and decimal points, and count and sum their numbers."""
        is_promotable = is_unsigned_or_na(col("value"))
        number = when(is_promotable, finite_or_null(col("value").try_cast("double")))
        column_stats = self._per_column(
            ("", "NA"),
            promoted=bool_and(is_promotable),
            n_numbers=count(number),
            total=total(number),
        ).fillna({"promoted": True, "n_numbers": 0, "total": 0.0})
        return column_stats.withColumns(
            {name: when(col("promoted"), col(name)) for name in ("n_numbers", "total")}
        )
