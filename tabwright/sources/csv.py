"""Read and write UTF-8 CSV files with a header row, inferring column types from all values."""

import csv
import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    bit_and,
    coalesce,
    col,
    concat,
    explode_outer,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import StructType

from tabwright.functions.categories import case_when
from tabwright.functions.columns import column
from tabwright.functions.text import (
    DECIMAL_PATTERN,
    MISSING_TOKENS,
    nullify_missing,
    to_number,
    to_whole_number,
)
from tabwright.operators.ordering import number_in_file_order

DIALECT = {"header": True, "quote": '"', "escape": '"'}
CSV_MISSING_TOKENS = (*MISSING_TOKENS, "NaN")

# Bit flags for the candidate types in type inference, narrowest first.
_BIGINT, _DOUBLE, _BOOLEAN = 1, 2, 4
_TYPE_NAMES = {_BIGINT: "bigint", _DOUBLE: "double", _BOOLEAN: "boolean"}

# A field is either fully quoted, with embedded quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Callback that receives malformed lines as a DataFrame matching REJECTED_LINES_SCHEMA.
QuarantineHandler = Callable[[DataFrame], object]
REJECTED_LINES_SCHEMA = "file_name string, line_text string, reason string"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted values, or return null if its quoting is malformed.

    The result is a single-row generator expression, which prevents Spark from pushing filters
    below the split and evaluating it repeatedly.
    """

    def unquote(field: Column) -> Column:
        inner = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), inner).otherwise(field)

    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"))
    values = when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), transform(fields, unquote)
    )
    return explode_outer(array(values))


def rejection_reason(fields: Column, n_columns: Column | int) -> Column:
    """Return the reason to reject a parsed line, or null if it has ``n_columns`` valid fields."""
    return when(fields.isNull(), "malformed quoting").when(
        array_size(fields) != n_columns, "wrong number of fields"
    )


def inferred_type(text: Column) -> Column:
    """Return an aggregate for the narrowest type that fits all non-null values, or 'string'."""
    type_mask = (
        when(text.rlike(r"\A[+-]?[0-9]{1,18}\z"), _BIGINT | _DOUBLE)
        .when(text.rlike(DECIMAL_PATTERN), _DOUBLE)
        .when(text.rlike(r"\A(?i:true|false)\z"), _BOOLEAN)
        .when(text.isNotNull(), 0)
    )
    common_mask = bit_and(type_mask)
    cases = [
        (common_mask.bitwiseAND(bit) > 0, name) for bit, name in _TYPE_NAMES.items()
    ]
    return case_when(cases, otherwise="string")


def _parse(text: Column, dtype: str) -> Column:
    if dtype == "double":
        return to_number(text)
    if dtype in ("int", "bigint"):
        # Some tools write integers as "7.0" when the column contains nulls.
        return coalesce(text.try_cast(dtype), to_whole_number(text, dtype))
    return text.try_cast(dtype)


def _read_line_records(
    spark: SparkSession, path: str, quarantine: QuarantineHandler | None
) -> tuple[list[str], DataFrame]:
    """Return the headers and a DataFrame with the ``fields`` of each valid line."""
    # With a delimiter that never occurs, Spark validates and skips headers without splitting lines.
    read_options = {
        "sep": uuid.uuid4().hex,
        "quote": "",
        "escape": "",
        "enforceSchema": False,
    }
    lines = spark.read.csv(path, header=True, **read_options)
    if not lines.columns:
        raise ValueError(f"{path} has no header")
    headers = next(csv.reader(lines.columns))
    text = column(lines.columns[0])
    parsed = lines.select(
        "_metadata", text.alias("line_text"), split_fields(text).alias("fields")
    )
    parsed = parsed.withColumn("reason", rejection_reason(col("fields"), len(headers)))
    rejected = parsed.dropna(subset="reason").select(
        "_metadata.file_name", "line_text", "reason"
    )
    if quarantine:
        quarantine(rejected)
    elif bad_row := rejected.first():
        raise ValueError(
            f"{bad_row.file_name}: {bad_row.reason} in {bad_row.line_text[:200]!r}"
        )
    return headers, parsed.filter(col("reason").isNull()).select("_metadata", "fields")


def _read_multi_line_records(
    spark: SparkSession, path: str
) -> tuple[list[str], DataFrame]:
    raw = spark.read.csv(
        path, **DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return raw.columns, raw.select(
        "_metadata", array(*map(column, raw.columns)).alias("fields")
    )


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    missing_tokens: Sequence[str] = CSV_MISSING_TOKENS,
    position: str | None = None,
    rename: Callable[[str], str] = str,
    multi_line: bool = False,
    quarantine: QuarantineHandler | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory of CSV files with the same header.

    Column names must be unique after applying ``rename``. Columns listed in ``types`` are cast to
    the declared type, with unparseable values as null; the rest get the narrowest type that fits.
    Empty fields are read as null, as are ``missing_tokens`` except in columns declared as strings.
    If ``position`` names a column that is not in the file, it is added as a 1-based row number.

    By default, each line is one record and files are read in parallel splits. Lines with malformed
    quoting or the wrong field count go to ``quarantine``, or raise an error if no handler is given.
    With ``multi_line``, quoted fields may span lines, but each file is read by a single task and
    malformed records always raise an error.
    """
    headers, records = (
        _read_multi_line_records(spark, path)
        if multi_line
        else _read_line_records(spark, path, quarantine)
    )
    names = [rename(header or f"_c{i}") for i, header in enumerate(headers)]
    if duplicates := [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]:
        raise ValueError(f"Several columns of {path} would be named {duplicates}")

    dtypes = dict(types or {})
    values = {
        name: nullify_missing(
            get("fields", i), [""] if dtypes.get(name) == "string" else missing_tokens
        )
        for i, name in enumerate(names)
    }
    if undeclared := [name for name in values if name not in dtypes]:
        inferred_types = records.agg(
            *(inferred_type(values[name]) for name in undeclared)
        ).first()
        dtypes.update(zip(undeclared, inferred_types, strict=True))
    typed_columns = [
        _parse(value, dtypes[name]).alias(name) for name, value in values.items()
    ]
    if position is None or position in values:
        return records.select(*typed_columns)
    return number_in_file_order(records).select(
        col("row_no").alias(position), *typed_columns
    )


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write CSV files with headers that round-trip losslessly through ``read_csv_with_schema``."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    df.write.csv(path, mode, **DIALECT, **whitespace_options)


def read_csv_with_schema(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the output of ``write_csv``, failing on any record that does not match the schema."""
    # Empty fields are null for any nullValue. An unused token keeps a quoted "" as an empty string.
    options = {
        "multiLine": True,
        "lineSep": "\n",
        "nullValue": uuid.uuid4().hex,
        "mode": "FAILFAST",
    }
    return spark.read.csv(path, schema, **DIALECT, **options)
