"""Expressions for recoding categorical values."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


def case_when(cases: Sequence[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression from ``(condition, result)`` pairs, evaluated in order."""
    if not cases:
        return lit(otherwise)
    expr = when(*cases[0])
    for condition, result in cases[1:]:
        expr = expr.when(condition, result)
    return expr.otherwise(otherwise)


def recode(value: Column, mapping: Mapping, keep_others: bool = False) -> Column:
    """Replace values using ``mapping``. Unmapped values become null unless ``keep_others``."""
    cases = [(value == old, new) for old, new in mapping.items()]
    return case_when(cases, otherwise=value if keep_others else None)


def as_factor(
    value: Column, levels: Sequence, labels: Sequence | None = None
) -> Column:
    """Keep only the given levels, mapped to ``labels`` if provided. Other values become null."""
    return recode(value, dict(zip(levels, labels or levels, strict=True)))
