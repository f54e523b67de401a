"""Helpers for selecting, aliasing and validating columns."""

import re
from collections.abc import Collection, Iterable, Mapping
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DataType


@lru_cache(maxsize=4_096)
def column(name: str) -> Column:
    """Return a quoted column reference, safe for names containing dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def columns_by_name(names: Iterable[str]) -> dict[str, Column]:
    """Map each name to its column reference."""
    return {name: column(name) for name in names}


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key."""
    return [expression.alias(name) for name, expression in expressions.items()]


def get_columns_by_type(
    df: DataFrame, dtype: type[DataType], exclude: Collection[str] = ()
) -> list[str]:
    """Return the names of columns of the given type, such as ``NumericType``, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, dtype) and f.name not in exclude
    ]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any required columns missing from ``df``."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"The input lacks the required columns {missing}; it has {df.columns}"
        )


def to_snake_case(name: str) -> str:
    """Convert a header such as ``MonthlyCharges`` or ``Type 1`` to snake_case."""
    separated = re.sub(r"(?<=[a-z]{2})(?=[A-Z])", "_", name)
    return re.sub(r"\W+", "_", separated).strip("_").lower()
