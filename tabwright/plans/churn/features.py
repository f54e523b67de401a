"""Feature encoding, dimensionality reduction and evaluation splits for the churn models.

There are two encodings. The plain encoding standardises numeric columns and leaves dummy variables
as 0/1. The scaled encoding also imputes categoricals with the mode and standardises the dummies.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest

from tabwright.execution import run_concurrently, new_scratch_path
from tabwright.functions.arrays import double_array
from tabwright.functions.columns import column
from tabwright.operators.correlation import compute_covariance
from tabwright.operators.encode import (
    Encoding,
    FeatureEncoder,
    ScalingMode,
    ordinal_encode,
)
from tabwright.operators.metrics import roc_auc
from tabwright.operators.ordering import compute_bucket_boundaries
from tabwright.operators.pca import PCA, compute_principal_components
from tabwright.operators.prepare import MedianImputer, ModeImputer
from tabwright.operators.pruning import near_zero_variance
from tabwright.operators.reshape import features_to_long, to_indexed_long
from tabwright.operators.sampling import (
    ceiling_quota,
    assign_stratified_folds,
    stratified_split,
)
from tabwright.operators.selection import KeepFeatures
from tabwright.plans.churn.subscribers import (
    KEY,
    LABEL,
    get_categorical_columns,
    churn_clean,
    get_numeric_columns,
)
from tabwright.sources.runs import RunFolder

TUNING_SEED = 123
MAX_REPORTED_COMPONENTS = 10
EXPLAINED_VARIANCE_THRESHOLD = 0.9


def fit_plain_encoder(df: DataFrame, scaled: ScalingMode = "numbers") -> Encoding:
    column_groups = get_numeric_columns(df), get_categorical_columns(df)
    return FeatureEncoder(*column_groups, scaled).fit(df)


def fit_scaled_encoder(df: DataFrame, scaled: ScalingMode = "all") -> Encoding:
    column_groups = get_numeric_columns(df), get_categorical_columns(df)
    return FeatureEncoder(*column_groups, scaled, mode_key=KEY).fit(df)


def holdout_split(df: DataFrame) -> DataFrame:
    return stratified_split(df, KEY, LABEL)


def tuning_split(df: DataFrame) -> DataFrame:
    return stratified_split(df, KEY, LABEL, 0.8, TUNING_SEED, ceiling_quota)


def compute_numeric_explained_variance(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Fit PCA on only the encoded numeric columns and return the explained variance."""
    numeric_df = KeepFeatures(range(len(encoding.numeric))).transform(
        encoding.transform(df)
    )
    pca_model = PCA(encoding.numeric, MAX_REPORTED_COMPONENTS).fit(numeric_df)
    return pca_model.variance_table(df.sparkSession)


def flag_near_zero_variance(df: DataFrame, encoding: Encoding) -> DataFrame:
    return near_zero_variance(encoding.unscaled().transform(df), encoding.names)


def fit_pca_pipeline(df: DataFrame, encoding: Encoding) -> PipelineModel:
    """Fit a pipeline of encoding, near-zero-variance filtering and PCA retaining 90% of variance."""
    variance_flags, covariance = run_concurrently(
        df.sparkSession,
        lambda: flag_near_zero_variance(df, encoding).collect(),
        lambda: compute_covariance(encoding.transform(df), encoding.names),
    )
    selected_indices = sorted(
        row.position - 1 for row in variance_flags if not row.dropped
    )
    pca_model = compute_principal_components(
        covariance.subset(selected_indices)
    ).explaining(EXPLAINED_VARIANCE_THRESHOLD)
    return PipelineModel([encoding, KeepFeatures(selected_indices), pca_model])


def churn_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric columns with the median and categorical columns with the mode."""
    subscribers_df = churn_clean(spark, data_dir)
    median_imputer, mode_imputer = run_concurrently(
        spark,
        lambda: MedianImputer(get_numeric_columns(subscribers_df), default=None).fit(
            subscribers_df
        ),
        lambda: ModeImputer(get_categorical_columns(subscribers_df), KEY).fit(
            subscribers_df
        ),
    )
    return mode_imputer.transform(median_imputer.transform(subscribers_df))


def churn_ordinal_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each categorical value as its 1-based index in the column's sorted levels."""
    subscribers_df = churn_clean(spark, data_dir)
    categorical_cols = get_categorical_columns(subscribers_df)
    return ordinal_encode(
        subscribers_df.select(KEY, *categorical_cols), categorical_cols
    )


def churn_feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the plain encoding's features with their fill values, scaling statistics and levels."""
    return fit_plain_encoder(churn_clean(spark, data_dir)).catalog(spark)


def churn_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plain encoding in long format, with one row per subscriber and feature."""
    subscribers_df = churn_clean(spark, data_dir)
    encoding = fit_plain_encoder(subscribers_df)
    return features_to_long(
        encoding.transform(subscribers_df), encoding.names, KEY, LABEL
    )


def churn_scaled_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled encoding in long format, with one row per subscriber and feature."""
    subscribers_df = churn_clean(spark, data_dir)
    encoding = fit_scaled_encoder(subscribers_df)
    return features_to_long(
        encoding.transform(subscribers_df), encoding.names, KEY, LABEL
    )


def churn_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC AUC for churn, as a baseline for the models."""
    subscribers_df = churn_clean(spark, data_dir)
    encoding = fit_plain_encoder(subscribers_df, scaled="none")
    labelled_df = encoding.transform(subscribers_df.dropna(subset=LABEL))
    long_df = features_to_long(labelled_df, encoding.names, KEY, LABEL)
    scores_df = long_df.withColumnsRenamed({LABEL: "label", "value": "score"})
    # Dummy variables are binary, so compute bucket boundaries from the numeric columns only.
    numeric_df = to_indexed_long(
        subscribers_df, [column(name) for name in encoding.numeric]
    )
    auc_df = roc_auc(
        scores_df,
        ["position"],
        cuts=compute_bucket_boundaries(numeric_df, col("value")),
    )
    strength = greatest("roc_auc", 1 - col("roc_auc")).alias("strength")
    features_df = encoding.catalog(spark).join(auc_df, "position", "left")
    return features_df.select("position", "feature", "roc_auc", strength)


def churn_near_zero_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the scaled encoding's near-zero-variance features, which are excluded from PCA."""
    subscribers_df = churn_clean(spark, data_dir)
    return flag_near_zero_variance(
        subscribers_df, fit_scaled_encoder(subscribers_df, scaled="none")
    )


def churn_pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance ratio of each principal component of the numeric features."""
    subscribers_df = churn_clean(spark, data_dir)
    encoding = FeatureEncoder(get_numeric_columns(subscribers_df), categories=[]).fit(
        subscribers_df
    )
    return compute_numeric_explained_variance(subscribers_df, encoding)


def churn_pca_90(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Project onto the fewest components that explain 90% of the variance, and save the model."""
    subscribers_df = churn_clean(spark, data_dir)
    pipeline_model = fit_pca_pipeline(
        subscribers_df, fit_scaled_encoder(subscribers_df)
    )
    run = RunFolder(spark, output or new_scratch_path(spark, "subscriber-components"))
    run.write_model("components", pipeline_model)
    encoding, selector, pca_model = pipeline_model.stages
    cumulative_ratios = double_array(ratio or 0.0 for _, ratio in pca_model.explained)
    return pca_model.long_scores(
        selector.transform(encoding.transform(subscribers_df))
    ).select(
        KEY,
        "pc",
        "score",
        cumulative_ratios[col("pc") - 1].alias("cumulative_ratio"),
        LABEL,
    )


def churn_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled subscribers 75/25, reproducibly and with exact class proportions."""
    return holdout_split(churn_clean(spark, data_dir).select(KEY, LABEL))


def churn_ceiling_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled subscribers 80/20, rounding each class's training size up.

    Pass the result to ``get_train_test`` to get the training and test DataFrames.
    """
    return tuning_split(churn_clean(spark, data_dir).select(KEY, LABEL))


def churn_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled subscribers to five shuffled, stratified folds.

    Pass the result to ``get_fold_train_test`` to get one fold's training and held-out rows.
    """
    return assign_stratified_folds(
        churn_clean(spark, data_dir).select(KEY, LABEL), KEY, LABEL
    )
