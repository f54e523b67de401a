"""Reshaping between wide format, long format and one-row-per-column reports."""

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from functools import reduce
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, col, inline, lit, posexplode_outer, struct

from tabwright.functions.columns import alias_columns
from tabwright.operators.stage import FEATURES_COL

Name = TypeVar("Name", bound=Hashable)


def to_long(
    df: DataFrame, values: Mapping[str, Column], keep: Sequence[Column | str] = ()
) -> DataFrame:
    """Unpivot named expressions into rows of ``column_name`` and ``value``."""
    structs = [
        struct(lit(name).alias("column_name"), value.alias("value"))
        for name, value in values.items()
    ]
    return df.select(*keep, inline(array(*structs)))


def to_indexed_long(df: DataFrame, values: Sequence[Column]) -> DataFrame:
    """Unpivot numeric expressions into rows of zero-based ``index`` and ``value``."""
    value_array = array(*values).cast("array<double>")
    return df.select(posexplode_outer(value_array).alias("index", "value"))


def collect_column_stats(
    df: DataFrame, values: Mapping[Name, Column], **aggregates: Column
) -> dict[Name, Row]:
    """Collect the same aggregates of ``value`` for each numeric expression, in one scan.

    The query plan stays small for any number of expressions. Empty input gives all-null statistics.
    """
    if not values:
        return {}
    grouped = to_indexed_long(df, list(values.values())).groupBy("index")
    stats_by_index = dict(grouped.agg(struct(*alias_columns(aggregates))).collect())
    null_stats = Row(**dict.fromkeys(aggregates))
    return {
        name: stats_by_index.get(index, null_stats) for index, name in enumerate(values)
    }


def features_to_long(
    df: DataFrame, names: Sequence[str], key: str, *keep: str
) -> DataFrame:
    """Explode the feature array into rows of one-based ``position``, ``feature`` and ``value``."""
    long_df = df.select(
        key, posexplode_outer(FEATURES_COL).alias("index", "value"), *keep
    )
    index = col("index")
    feature = lit(list(names))[index].alias("feature")
    return long_df.select(key, (index + 1).alias("position"), feature, "value", *keep)


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], agg_fn: Callable[[str], Mapping[str, Column]]
) -> DataFrame:
    """Aggregate all ``columns`` in one scan.

    Return one row per column with ``position``, ``column_name`` and the aggregates from ``agg_fn``.
    """
    structs = [
        struct(
            lit(position).alias("position"),
            lit(name).alias("column_name"),
            *alias_columns(agg_fn(name)),
        )
        for position, name in enumerate(columns, start=1)
    ]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames, adding a leading ``source_col`` column with the name of each source."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )
