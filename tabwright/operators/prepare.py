"""Preprocessing stages that cast, impute, winsorize, scale and combine columns.

Estimators are fitted on one DataFrame and return a model that applies the same statistics to others.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bool_and, coalesce, lit, sqrt
from pyspark.sql.types import StringType

from tabwright.functions.columns import (
    columns_by_name,
    column,
    get_columns_by_type,
    require_columns,
)
from tabwright.functions.numeric import (
    clip,
    finite_or_null,
    safe_ratio,
    stable_mean,
    stable_variance,
    z_score,
)
from tabwright.functions.text import clean_text, is_unsigned_or_na, to_number
from tabwright.operators.distributions import compute_iqr_fences
from tabwright.operators.profile import count_levels, mode_expr
from tabwright.operators.quantiles import compute_exact_quantiles
from tabwright.operators.reshape import collect_column_stats
from tabwright.operators.stage import (
    FEATURES_COL,
    DataclassEstimator,
    DataclassTransformer,
)


def coerce_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast numeric or string columns to double, replacing invalid or non-finite values with null."""
    string_cols = get_columns_by_type(df, StringType)
    return df.withColumns(
        {
            c: (to_number if c in string_cols else finite_or_null)(column(c))
            for c in columns
        }
    )


def promote_numeric(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Cast string columns whose values all look like unsigned numbers to double, using one scan."""
    string_cols = get_columns_by_type(df, StringType, exclude)
    if not string_cols:
        return df
    numeric_flags = df.agg(
        *(bool_and(is_unsigned_or_na(column(name))) for name in string_cols)
    ).first()
    numeric_cols = [
        name
        for name, flag in zip(string_cols, numeric_flags, strict=True)
        if flag is not False
    ]
    return coerce_numbers(df, numeric_cols)


def clean_strings(df: DataFrame) -> DataFrame:
    """Trim every string column and replace common missing-value markers with null."""
    return df.withColumns(
        {c: clean_text(column(c)) for c in get_columns_by_type(df, StringType)}
    )


@dataclass
class ImputerModel(DataclassTransformer):
    """Replaces the nulls in each column with a fixed value."""

    values: dict[str, float | str | None]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {c: coalesce(column(c), lit(v)) for c, v in self.values.items()}
        )


@dataclass
class MedianImputer(DataclassEstimator):
    """Computes each column's exact median. A column without values is imputed with ``default``."""

    columns: Sequence[str]
    default: float | None = 0.0

    def _fit(self, df: DataFrame) -> ImputerModel:
        medians = compute_exact_quantiles(df, columns_by_name(self.columns), [0.5])
        return ImputerModel(
            {
                name: values[0] if values else self.default
                for name, values in medians.items()
            }
        )


@dataclass
class ModeImputer(DataclassEstimator):
    """Computes each string column's most frequent value, breaking ties by lowest key."""

    columns: Sequence[str]
    key: str

    def _fit(self, df: DataFrame) -> ImputerModel:
        if not self.columns:
            return ImputerModel({})
        modes_df = (
            count_levels(df, self.columns, self.key)
            .groupBy("column_name")
            .agg(mode_expr())
        )
        return ImputerModel(dict(modes_df.collect()))


@dataclass
class WinsorizerModel(DataclassTransformer):
    """Clips each column at ``reach`` interquartile ranges beyond its first and third quartiles."""

    quartiles: dict[str, list[float]]
    reach: float

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                c: clip(column(c), *compute_iqr_fences(*pair, self.reach))
                for c, pair in self.quartiles.items()
            }
        )


@dataclass
class Winsorizer(DataclassEstimator):
    """Computes IQR fences from exact quartiles. Outliers are clipped, so no rows are dropped."""

    columns: Sequence[str]
    reach: float = 1.5

    def _fit(self, df: DataFrame) -> WinsorizerModel:
        quartiles = compute_exact_quantiles(
            df, columns_by_name(self.columns), [0.25, 0.75]
        )
        return WinsorizerModel(
            {name: pair for name, pair in quartiles.items() if pair}, self.reach
        )


@dataclass
class StandardizerModel(DataclassTransformer):
    """Converts each column to z-scores. A column with zero standard deviation becomes 0."""

    means: dict[str, float]
    sds: dict[str, float]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {c: z_score(column(c), mean, self.sds[c]) for c, mean in self.means.items()}
        )


@dataclass
class Standardizer(DataclassEstimator):
    """Computes each column's mean and standard deviation (population, or sample if ``sample_sd``)."""

    columns: Sequence[str]
    sample_sd: bool = False

    def _fit(self, df: DataFrame) -> StandardizerModel:
        sd = sqrt(stable_variance("value", self.sample_sd))
        stats = collect_column_stats(
            df, columns_by_name(self.columns), mean=stable_mean("value"), sd=sd
        )
        return StandardizerModel(
            means={name: row.mean or 0.0 for name, row in stats.items()},
            sds={name: row.sd or 0.0 for name, row in stats.items()},
        )


@dataclass
class Ratios(DataclassTransformer):
    """Adds ``ratio_<a>_to_<b>`` for each pair of columns. The ratio is 0 where ``b`` is 0."""

    pairs: Sequence[Sequence[str]]

    @classmethod
    def of_neighbours(cls, columns: Sequence[str], max_pairs: int = 3) -> "Ratios":
        """Create ratios for the first ``max_pairs`` pairs of adjacent columns."""
        return cls(list(pairwise(columns))[:max_pairs])

    @property
    def names(self) -> list[str]:
        return [f"ratio_{a}_to_{b}" for a, b in self.pairs]

    def _transform(self, df: DataFrame) -> DataFrame:
        ratios = [safe_ratio(column(a), column(b)) for a, b in self.pairs]
        return df.withColumns(dict(zip(self.names, ratios, strict=True)))


@dataclass
class FeatureAssembler(DataclassTransformer):
    """Assembles numeric columns, in order, into the feature array used as model input."""

    columns: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.columns)
        return df.withColumn(
            FEATURES_COL, array(*map(column, self.columns)).cast("array<double>")
        )
