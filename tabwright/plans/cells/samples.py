"""Load and clean the tissue samples, and build two variants of the twelve screening features."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType, StringType

from tabwright.functions.categories import as_factor, recode
from tabwright.functions.columns import column, get_columns_by_type, require_columns
from tabwright.operators.encode import OrdinalEncoder
from tabwright.operators.prepare import (
    FeatureAssembler,
    MedianImputer,
    Ratios,
    Standardizer,
    coerce_numbers,
    promote_numeric,
)
from tabwright.operators.sampling import (
    Quota,
    ceiling_quota,
    proportional_quota,
    get_train_test,
    stratified_split,
)
from tabwright.operators.stage import FEATURES_COL
from tabwright.operators.training import prepare_training_data
from tabwright.sources.tables import Source, read_source, table_path

KEY = "row_id"
SAMPLE_NUMBER = "sample_code_number"
CLASS_CODE = "class_code"
LABEL = "malignant"
GRADES = (
    "clump_thickness",
    "uniformity_of_cell_size",
    "uniformity_of_cell_shape",
    "marginal_adhesion",
    "single_epithelial_cell_size",
    "bare_nuclei",
    "bland_chromatin",
    "normal_nucleoli",
    "mitoses",
)


def recode_class() -> Column:
    """Map the lab's class codes 2 (benign) and 4 (malignant) to 0 and 1. Others pass through."""
    return recode(col(CLASS_CODE), {2: 0, 4: 1}, keep_others=True)


def read_samples(spark: SparkSession, source: str | Source) -> DataFrame:
    """Read raw samples from a table or a CSV with a header row. The class column is required."""
    column_types = {CLASS_CODE: "int", **dict.fromkeys(GRADES, "double")}
    raw_df = read_source(
        spark, source, KEY, column_types, aliases={"class": CLASS_CODE}
    )
    require_columns(raw_df, [KEY, CLASS_CODE])
    return raw_df


def get_grade_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, excluding IDs and labels."""
    return get_columns_by_type(
        df, NumericType, exclude=(KEY, SAMPLE_NUMBER, CLASS_CODE, LABEL)
    )


def clean_samples(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the key, ``malignant`` (0, 1 or null), grades (finite or null) and ``keep`` columns."""
    candidate_cols = {*GRADES, *get_grade_columns(raw_df)}
    grade_cols = [name for name in raw_df.columns if name in candidate_cols]
    label = as_factor(recode_class(), levels=(0, 1)).alias(LABEL)
    return coerce_numbers(
        raw_df.select(KEY, label, *map(column, [*grade_cols, *keep])), grade_cols
    )


def clean_samples_with_texts(raw_df: DataFrame) -> DataFrame:
    """Clean samples, keeping extra string columns as grades if all numeric, else as categoricals."""
    known_cols = (KEY, SAMPLE_NUMBER, CLASS_CODE, LABEL, *GRADES)
    promoted_df = promote_numeric(raw_df, exclude=known_cols)
    return clean_samples(
        promoted_df,
        keep=get_columns_by_type(promoted_df, StringType, exclude=known_cols),
    )


def load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_samples(read_samples(spark, table_path(data_dir, "cell_samples")))


def build_raw_ratio_stages(grade_cols: list[str]) -> list:
    """Build stages to impute medians, add raw grade ratios and scale grades by population stddev."""
    ratios = Ratios.of_neighbours(grade_cols)
    return [
        MedianImputer(grade_cols),
        ratios,
        Standardizer(grade_cols),
        FeatureAssembler(grade_cols + ratios.names),
    ]


def build_z_score_stages(grade_cols: list[str], categorical_cols: list[str]) -> list:
    """Build stages to impute medians, scale grades by sample stddev and add z-score ratios.

    Categorical columns are ordinal-encoded and left unscaled.
    """
    ratios = Ratios.of_neighbours(grade_cols)
    scaler = Standardizer(grade_cols, sample_sd=True)
    assembler = FeatureAssembler(grade_cols + categorical_cols + ratios.names)
    return [
        MedianImputer(grade_cols),
        scaler,
        ratios,
        OrdinalEncoder(categorical_cols),
        assembler,
    ]


@dataclass(frozen=True)
class Prepared:
    """Preprocessed samples, with their fitted pipeline and the matching train/test quota rule."""

    preparation: PipelineModel
    rows: DataFrame
    quota: Quota

    @classmethod
    def with_raw_ratios(cls, df: DataFrame) -> "Prepared":
        preprocessor = Pipeline(
            stages=build_raw_ratio_stages(get_grade_columns(df))
        ).fit(df)
        return cls(preprocessor, preprocessor.transform(df), proportional_quota)

    @classmethod
    def with_z_scores(cls, df: DataFrame) -> "Prepared":
        stages = build_z_score_stages(
            get_grade_columns(df), get_columns_by_type(df, StringType)
        )
        preprocessor = Pipeline(stages=stages).fit(df)
        return cls(preprocessor, preprocessor.transform(df), ceiling_quota)

    @property
    def names(self) -> list[str]:
        return list(self.preparation.stages[-1].columns)

    def labelled(self) -> DataFrame:
        """Return all labelled rows, repartitioned and checkpointed for training tree models."""
        return prepare_training_data(self.rows.dropna(subset=LABEL), KEY, [LABEL])

    def split(self) -> tuple[DataFrame, DataFrame]:
        """Return the training and test DataFrames of a stratified 75/25 split."""
        return get_train_test(stratified_split(self.rows, KEY, LABEL, quota=self.quota))


def cell_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nine median-imputed, standardised grades and three ratios of adjacent raw grades."""
    return Prepared.with_raw_ratios(load_samples(spark, data_dir)).rows.drop(
        FEATURES_COL
    )


def cell_zscore_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nine median-imputed grades as z-scores and three ratios of adjacent z-scores."""
    return Prepared.with_z_scores(load_samples(spark, data_dir)).rows.drop(FEATURES_COL)
