"""Encode numeric and categorical columns as model features."""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import chain, groupby
from typing import Literal

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from tabwright.execution import (
    collect_bounded,
    materialize,
    run_concurrently,
    create_small_df,
)
from tabwright.functions.arrays import double_array, string_array
from tabwright.functions.columns import columns_by_name, column
from tabwright.operators.joins import lookup_join
from tabwright.operators.ordering import number_rows
from tabwright.operators.prepare import (
    FeatureAssembler,
    ImputerModel,
    MedianImputer,
    StandardizerModel,
    Standardizer,
)
from tabwright.operators.profile import count_levels
from tabwright.operators.reshape import to_long
from tabwright.operators.stage import (
    FEATURES_COL,
    DataclassEstimator,
    DataclassTransformer,
)

# Above this many levels across all columns, ordinal encoding uses a join instead of literals.
MAX_LEVELS = 2_000
# Up to this many levels per column, one-hot vectors are sliced from a precomputed lookup array.
TABULATED_LEVELS = 32

ScalingMode = Literal["none", "numbers", "all"]


def get_distinct_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``column_name`` and distinct non-null ``value``."""
    return to_long(df, columns_by_name(columns)).distinct().dropna()


def _sort_levels_by_column(
    levels: Sequence[Row], columns: Sequence[str]
) -> dict[str, list[str]]:
    return {
        c: sorted(row.value for row in levels if row.column_name == c) for c in columns
    }


def ordinal_encode(
    df: DataFrame, columns: Sequence[str], max_levels: int = MAX_LEVELS
) -> DataFrame:
    """Replace each string with its 1-based index in the column's sorted levels, preserving nulls.

    Up to ``max_levels`` levels are inlined as array literals; larger sets are indexed and joined.
    """
    levels_df = get_distinct_levels(df, columns)
    level_rows = levels_df.limit(max_levels + 1).collect()
    if len(level_rows) > max_levels:
        return OrdinalEncoderModel(
            columns, index_levels(levels_df, ["column_name"]), None
        ).transform(df)
    code_exprs = {
        name: array_position(string_array(sorted_levels), column(name)).cast("int")
        for name, sorted_levels in _sort_levels_by_column(level_rows, columns).items()
    }
    return df.withColumns(code_exprs)


def index_levels(levels: DataFrame, by: Sequence[str]) -> DataFrame:
    """Assign a 1-based ``code`` to each group's distinct ``value`` strings, in code point order."""
    sorted_df = levels.orderBy("value", *by).withColumn(
        "order", monotonically_increasing_id()
    )
    indexed_df = number_rows(materialize(sorted_df), by, "order")
    return materialize(
        indexed_df.select(*by, "value", col("row_no").cast("int").alias("code"))
    )


@dataclass
class OrdinalEncoderModel(DataclassTransformer):
    """Maps each string to its code in ``levels``, and null or unseen values to ``default``."""

    columns: Sequence[str]
    levels: DataFrame | None
    default: int | None

    def _transform(self, df: DataFrame) -> DataFrame:
        for name in self.columns:
            codes_df = self.levels.filter(col("column_name") == name).select(
                "value", "code"
            )
            keyed_df = df.withColumn("_level", column(name))
            joined_df = lookup_join(
                keyed_df, codes_df.toDF("_level", "_code"), ["_level"]
            )
            encoded_df = joined_df.withColumn(
                name, coalesce("_code", lit(self.default))
            )
            df = encoded_df.drop("_level", "_code")
        return df


@dataclass
class OrdinalEncoder(DataclassEstimator):
    """Fits the ``ordinal_encode`` mapping for use in a model. Null and unseen values map to 0."""

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> OrdinalEncoderModel:
        if not self.columns:
            return OrdinalEncoderModel([], None, 0)
        levels_df = index_levels(get_distinct_levels(df, self.columns), ["column_name"])
        return OrdinalEncoderModel(self.columns, levels_df, 0)


@dataclass
class OneHotEncoderModel(DataclassTransformer):
    """Appends a 0/1 feature for each ``(column, level)``. Other levels are encoded as all zeros.

    Nulls are imputed from ``modes`` where available, and otherwise encoded as all zeros. ``counts``
    holds each level's frequency in the ``n_rows`` training rows, so ``standardized`` features need
    no extra scan. Levels are looked up by index, so the query plan does not grow with cardinality.
    """

    levels: Sequence[Sequence[str]]
    modes: dict[str, str]
    counts: Sequence[int]
    n_rows: int
    standardized: bool = False

    @property
    def names(self) -> list[str]:
        return [f"{source_col}_{level}" for source_col, level in self.levels]

    def moments(self) -> list[tuple[float, float] | tuple[None, None]]:
        """Return each dummy's mean and sample standard deviation, or ``(None, None)`` if unscaled."""
        if not self.standardized:
            return [(None, None)] * len(self.levels)
        n = self.n_rows
        return [(k / n, math.sqrt(k * (n - k) / (n * (n - 1)))) for k in self.counts]

    def _transform(self, df: DataFrame) -> DataFrame:
        feature_arrays = [
            col(FEATURES_COL) if FEATURES_COL in df.columns else double_array([])
        ]
        dummies = zip(self.levels, self.moments(), strict=True)
        for source_col, group in groupby(dummies, key=lambda dummy: dummy[0][0]):
            scaling = {level: (mean or 0, sd or 1) for (_, level), (mean, sd) in group}
            feature_arrays.append(self._features_of(source_col, scaling))
        return df.withColumn(FEATURES_COL, concat(*feature_arrays))

    def _features_of(
        self, source: str, scaling: dict[str, tuple[float, float]]
    ) -> Column:
        off_values, on_values = (
            [(x - mean) / sd for mean, sd in scaling.values()] for x in (0, 1)
        )
        level = coalesce(column(source), lit(self.modes.get(source)))
        n_levels = len(scaling)
        position = array_position(string_array(list(scaling)), level).cast("int")
        if n_levels <= TABULATED_LEVELS:
            vectors = (
                [*off_values[:i], on_values[i], *off_values[i + 1 :]]
                for i in range(n_levels)
            )
            lookup_array = double_array(chain(off_values, *vectors))
            return F.slice(
                lookup_array, coalesce(position, lit(0)) * n_levels + 1, n_levels
            )
        off_values, on_values = double_array(off_values), double_array(on_values)
        prefix = F.slice(off_values, 1, position - 1)
        suffix = F.slice(off_values, position + 1, n_levels)
        return when(
            position > 0, concat(prefix, F.slice(on_values, position, 1), suffix)
        ).otherwise(off_values)


@dataclass
class OneHotEncoder(DataclassEstimator):
    """Fits one dummy variable per level of each column, in code point order, dropping the first.

    If ``mode_key`` is set, nulls are imputed with the mode, with ties broken by the lowest key.
    Exceeding ``max_levels``, if set, raises an error, which guards against encoding ID columns.
    """

    columns: Sequence[str]
    mode_key: str | None = None
    max_levels: int | None = None

    def _fit(self, df: DataFrame) -> OneHotEncoderModel:
        if not self.columns:
            return OneHotEncoderModel([], {}, [], 0)
        description = f"levels in the category columns {list(self.columns)}"
        counts_df = count_levels(df, self.columns, self.mode_key)
        rows = (
            collect_bounded(counts_df, self.max_levels, description)
            if self.max_levels
            else counts_df.collect()
        )
        non_null_rows = [row for row in rows if row.value is not None]
        modes = {}
        if self.mode_key:
            for row in sorted(non_null_rows, key=lambda row: (-row.n, row.first_seen)):
                modes.setdefault(row.column_name, row.value)
        counts = Counter()
        for name, value, n, _ in rows:
            counts[name, modes.get(name) if value is None else value] += n
        sorted_levels = _sort_levels_by_column(non_null_rows, self.columns)
        levels = [
            (name, level) for name in self.columns for level in sorted_levels[name][1:]
        ]
        n_rows = counts.total() // len(self.columns)
        return OneHotEncoderModel(
            levels, modes, [counts[level] for level in levels], n_rows
        )


@dataclass
class Encoding(DataclassTransformer):
    """Adds the feature array: numeric features, then dummy variables. Other columns are unchanged."""

    numeric: Sequence[str]
    fill: ImputerModel
    dummies: OneHotEncoderModel
    scale: StandardizerModel

    @property
    def names(self) -> list[str]:
        return [*self.numeric, *self.dummies.names]

    def unscaled(self) -> "Encoding":
        """Return a copy of this encoding with standardisation disabled."""
        unscaled_dummies = replace(self.dummies, standardized=False)
        return Encoding(
            self.numeric, self.fill, unscaled_dummies, StandardizerModel({}, {})
        )

    def catalog(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature with its source and its imputation and scaling parameters."""
        fitted_stats = (self.fill.values, self.scale.means, self.scale.sds)
        metadata = [
            (name, None, *(stats.get(name) for stats in fitted_stats))
            for name in self.numeric
        ]
        dummies = zip(self.dummies.levels, self.dummies.moments(), strict=True)
        metadata += [
            (*column_level, None, *moments) for column_level, moments in dummies
        ]
        rows = [
            (index + 1, name, *metadata[index]) for index, name in enumerate(self.names)
        ]
        schema = (
            "position int, feature string, source_column string, level string, "
            "fill_value double, mean double, sd double"
        )
        return create_small_df(spark, rows, schema)

    def _transform(self, df: DataFrame) -> DataFrame:
        features_df = df.withColumn("_original", struct("*"))
        features_df = self.scale.transform(self.fill.transform(features_df))
        features_df = self.dummies.transform(
            FeatureAssembler(self.numeric).transform(features_df)
        )
        return features_df.select("_original.*", FEATURES_COL)


@dataclass
class FeatureEncoder(DataclassEstimator):
    """Fits an encoding of median-imputed numeric features followed by one-hot encoded categories.

    ``scaled`` selects the features to standardise: 'numbers' (numeric only, by population standard
    deviation), 'all' (including dummies, by sample standard deviation) or 'none'. If ``mode_key``
    is set, missing categories are imputed with the column's mode, using that key to break ties.
    """

    numeric: Sequence[str]
    categories: Sequence[str]
    scaled: ScalingMode = "numbers"
    mode_key: str | None = None

    def _fit(self, df: DataFrame) -> Encoding:
        def fit_numeric_stages() -> tuple[ImputerModel, StandardizerModel]:
            median_model = MedianImputer(self.numeric).fit(df)
            columns = [] if self.scaled == "none" else self.numeric
            scaler = Standardizer(columns, sample_sd=self.scaled == "all")
            return median_model, scaler.fit(median_model.transform(df))

        one_hot_encoder = OneHotEncoder(self.categories, self.mode_key)
        (imputer_model, scaler_model), one_hot_model = run_concurrently(
            df.sparkSession, fit_numeric_stages, lambda: one_hot_encoder.fit(df)
        )
        one_hot_model = replace(one_hot_model, standardized=self.scaled == "all")
        return Encoding(self.numeric, imputer_model, one_hot_model, scaler_model)
