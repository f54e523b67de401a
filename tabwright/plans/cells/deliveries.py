"""Schema-agnostic preprocessing and batch scoring of delivered tissue files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, coalesce, col, lit, nullifzero, sqrt, when

from tabwright.execution import materialize, run_concurrently, new_scratch_path
from tabwright.functions.categories import as_factor
from tabwright.functions.numeric import safe_ratio, stable_mean, stable_variance
from tabwright.functions.text import is_unsigned_or_na, nullify_missing, to_number
from tabwright.operators.encode import index_levels
from tabwright.operators.joins import lookup_join
from tabwright.operators.prepare import coerce_numbers
from tabwright.operators.quantiles import group_quantile, rank_distinct_values
from tabwright.operators.validation import fit_each
from tabwright.plans.cells.samples import (
    CLASS_CODE,
    KEY,
    LABEL,
    SAMPLE_NUMBER,
    Prepared,
    load_samples,
    recode_class,
)
from tabwright.plans.cells.screening import Z_SCORE_LEARNERS
from tabwright.plans.deliveries import read_deliveries, report_rejected_tissue_files
from tabwright.sources.csv import CSV_MISSING_TOKENS, inferred_type
from tabwright.sources.deliveries import Deliveries
from tabwright.sources.runs import RunFolder

_COLUMN_KEYS = ["file_name", "position"]


def _with_label(df: DataFrame) -> DataFrame:
    label = as_factor(recode_class(), levels=(0, 1))
    return coerce_numbers(df, [CLASS_CODE]).withColumn(LABEL, label).drop(CLASS_CODE)


def _infer_column_kinds(long_df: DataFrame) -> DataFrame:
    value = col("value")
    is_numeric = inferred_type(nullify_missing(value, CSV_MISSING_TOKENS)).isin(
        "bigint", "double"
    )
    kind = when(is_numeric, "numeric").when(
        bool_and(is_unsigned_or_na(value)), "promoted"
    )
    return materialize(
        long_df.groupBy(*_COLUMN_KEYS).agg(kind.otherwise("category").alias("kind"))
    )


def _standardize_values(long_df: DataFrame) -> DataFrame:
    """Impute ``value`` with the median and convert it to a z-score, per file and column."""
    numeric_df = materialize(long_df.withColumn("value", to_number(col("value"))))
    ranked_df = rank_distinct_values(
        numeric_df.dropna(subset="value"), _COLUMN_KEYS, "value"
    )
    medians_df = materialize(
        ranked_df.groupBy(*_COLUMN_KEYS).agg(group_quantile(1, 2).alias("median"))
    )
    value = coalesce("value", "median", lit(0.0))
    imputed_df = lookup_join(numeric_df, medians_df, _COLUMN_KEYS).withColumn(
        "value", value
    )
    stddev = sqrt(stable_variance("value", sample=True))
    stats_df = imputed_df.groupBy(*_COLUMN_KEYS).agg(
        stable_mean("value").alias("mean"), stddev.alias("sd")
    )
    z_score = safe_ratio(col("value") - col("mean"), col("sd"))
    return lookup_join(imputed_df, materialize(stats_df), _COLUMN_KEYS).withColumn(
        "value", z_score
    )


def _codes(long_df: DataFrame) -> DataFrame:
    """Ordinal-encode ``value`` per file and column, mapping 'NA' to null."""
    levels_df = (
        long_df.filter(col("value") != "NA").select(*_COLUMN_KEYS, "value").distinct()
    )
    encoded_df = lookup_join(
        long_df, index_levels(levels_df, _COLUMN_KEYS), [*_COLUMN_KEYS, "value"]
    )
    return encoded_df.withColumn("value", col("code").cast("double"))


def prepare_deliveries(deliveries: Deliveries) -> DataFrame:
    """Preprocess each labelled file independently, returning one row per record and feature.

    A column's ``kind`` is 'numeric' if its inferred type is numeric, 'promoted' if its strings
    contain only digits and decimal points, and 'category' otherwise. Numeric and promoted columns
    are converted to z-scores, and categorical columns are ordinal-encoded.
    """
    long_df = deliveries.long_records(CLASS_CODE).drop("folder")
    is_feature = ~col("column_name").isin(SAMPLE_NUMBER, CLASS_CODE)
    long_df = materialize(_with_label(long_df.filter(is_feature)))
    long_df, is_category = (
        lookup_join(long_df, _infer_column_kinds(long_df), _COLUMN_KEYS),
        col("kind") == "category",
    )
    scaled_df, encoded_df = run_concurrently(
        long_df.sparkSession,
        lambda: _standardize_values(long_df.filter(~is_category)),
        lambda: _codes(long_df.filter(is_category)),
    )
    output_cols = ["line_id", *_COLUMN_KEYS, "column_name", "kind", "value", LABEL]
    return scaled_df.select(output_cols).union(encoded_df.select(output_cols))


def score_deliveries(deliveries: Deliveries, run: RunFolder) -> DataFrame:
    """Score every record, labelled or not, with a run's saved preprocessor and classifiers."""
    preprocessor = run.model("preparation")
    grade_cols = list(preprocessor.stages[0].values)
    records_df = _with_label(
        coerce_numbers(deliveries.records([*grade_cols, CLASS_CODE]), grade_cols)
    )
    df = materialize(
        preprocessor.transform(records_df).withColumnRenamed("line_id", KEY)
    )
    for model_name, prefix in {"naive_bayes": "bayes", "knn": "knn"}.items():
        renames = {name: f"{prefix}_{name}" for name in ("probability", "predicted")}
        df = run.model(model_name).transform(df).withColumnsRenamed(renames)
    return df.select(
        col(KEY).alias("line_id"),
        "file_name",
        LABEL,
        "bayes_probability",
        "bayes_predicted",
        nullifzero("n_voters").alias("n_voters"),
        "knn_probability",
        "knn_predicted",
    )


def cell_delivery_preparation_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Preprocess the delivered tissue files and write the 'prepared' and 'refused_files' reports."""
    deliveries = read_deliveries(spark, data_dir, "cells")
    run = RunFolder(spark, output or new_scratch_path(spark, "tissue-preparation"))
    report_rejected_tissue_files(deliveries, run)
    prepared_df = prepare_deliveries(deliveries)
    run.write_report("prepared", prepared_df)
    return prepared_df


def cell_delivery_scoring_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the z-score preprocessor and both classifiers, then reload to score deliveries."""
    run = RunFolder(spark, output or new_scratch_path(spark, "tissue-scoring"))
    prepared = Prepared.with_z_scores(load_samples(spark, data_dir))
    train_df, _ = prepared.split()
    run.save(
        {},
        {"preparation": prepared.preparation, **fit_each(Z_SCORE_LEARNERS, train_df)},
    )
    return score_deliveries(read_deliveries(spark, data_dir, "cells"), run)
