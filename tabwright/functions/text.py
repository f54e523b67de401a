"""Expressions for cleaning strings, parsing numbers and formatting values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    format_string,
    lit,
    lower,
    substring,
    when,
)

from tabwright.functions.numeric import finite_or_null, floor_divide

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Common missing-value tokens in exported data.
MISSING_TOKENS = ("", " ", "NA", "N/A")
# ASCII digits with optional sign, point and exponent. Spark's cast also accepts "12d" and "NaN".
DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
# Fast path for the common case, which needs no trimming and cannot overflow.
_SHORT_DECIMAL_PATTERN = r"\A-?+[0-9]{1,18}+(?:\.[0-9]*+)?+\z"


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.trim(text, lit(WHITE_SPACE))


def nullify_missing(text: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace missing-value tokens with null."""
    return when(~text.isin(*tokens), text)


def clean_text(text: Column) -> Column:
    """Trim whitespace, then replace common missing-value tokens with null."""
    # Trimming with a character list is slow and most values have no padding, so check first.
    unpadded = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(unpadded & ~text.isin(*MISSING_TOKENS), text).otherwise(
        nullify_missing(trim(text))
    )


def to_number(text: Column) -> Column:
    """Parse the trimmed string as a double, or return null if it is not a finite decimal."""
    trimmed = trim(text)
    return when(text.rlike(_SHORT_DECIMAL_PATTERN), text.try_cast("double")).when(
        trimmed.rlike(DECIMAL_PATTERN), finite_or_null(trimmed.try_cast("double"))
    )


def is_unsigned_or_na(text: Column) -> Column:
    """Check whether the string is 'NA' or contains only digits and decimal points."""
    return text.rlike(r"\A(?:NA|[0-9.]*+)\z")


def to_whole_number(text: Column, kind: str = "int") -> Column:
    """Parse as the integer type ``kind``. Return null if invalid, fractional or out of range."""
    number = to_number(text)
    return when(number % 1 == 0, number.try_cast(kind))


def to_boolean(text: Column) -> Column:
    """Parse the trimmed string as 'true' or 'false', ignoring case. Other values become null."""
    return when(trim(text).rlike(r"\A(?i:true|false)\z"), lower(trim(text)) == "true")


def format_label(template: str, *values: Column, null_value: str = "nan") -> Column:
    """Fill the ``%s`` placeholders in a template, rendering nulls as ``null_value``."""
    string_cols = [coalesce(value.cast("string"), lit(null_value)) for value in values]
    return format_string(template, *string_cols)


def format_metric(value: Column, digits: int = 3) -> Column:
    """Format a number to a fixed number of decimal places, preserving nulls."""
    return when(value.isNotNull(), format_string(f"%.{digits}f", value.cast("double")))


def percent_label(count: Column, total: Column) -> Column:
    """Format ``count / total`` like ``24.7%``, rounding half up in exact integer arithmetic."""
    tenths = floor_divide(2000 * count + total, 2 * total)
    return format_string("%d.%d%%", floor_divide(tenths, 10), tenths % 10)


def join_names(names: Column, separator: str = ", ") -> Column:
    """Join an array of names into one string, treating null elements as empty strings."""
    return array_join(names, separator, "")
