"""Evaluation of external classifiers from their logged predictions on held-out cases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, to_date, when
from pyspark.sql.streaming import StreamingQuery

from tabwright.execution import materialize, new_scratch_path
from tabwright.functions.categories import as_factor, recode
from tabwright.functions.columns import alias_columns
from tabwright.functions.numeric import finite_or_null, min_max_scale, threshold
from tabwright.operators.curves import (
    quantile_calibration,
    roc_corners,
    roc_curve,
    uniform_calibration,
)
from tabwright.operators.joins import lookup_join
from tabwright.operators.metrics import (
    CONFUSION,
    approx_roc_auc,
    binary_metrics,
    confusion,
    confusion_rates,
)
from tabwright.operators.validation import across_folds
from tabwright.sources.tables import read_table, table_path
from tabwright.streaming.files import read_parquet_stream
from tabwright.streaming.upsert import UpsertTable

MODEL_KEYS = ["model"]
CASE_SCHEMA = (
    "score_id long, model string, fold int, scored_at timestamp_ntz, label int, "
    "probability double, margin double, vote int"
)


def _as_binary(col_name: str) -> Column:
    return as_factor(col(col_name), levels=(0, 1))


def with_probability_scores(cases: DataFrame) -> DataFrame:
    """Filter to cases with a 0/1 label and a finite probability; add ``score`` and ``predicted``."""
    return (
        cases.filter(col("label").isin(0, 1) & col("probability").isNotNull())
        .withColumn("score", finite_or_null(col("probability")))
        .dropna(subset="score")
        .withColumn("predicted", threshold(col("score"), inclusive=True))
    )


def with_fallback_scores(cases: DataFrame) -> DataFrame:
    """Score each case using the highest-priority output that its model provides for any case.

    The fallback order is probability, margin (min-max scaled per model), then vote.
    """
    probability = finite_or_null(col("probability"))
    margin = finite_or_null(col("margin"))
    score_source = when(count(probability) > 0, "probability").when(
        count(margin) > 0, "margin"
    )
    model_stats = cases.groupBy(*MODEL_KEYS).agg(
        score_source.otherwise("vote").alias("score_source"),
        F.min(margin).alias("low"),
        F.max(margin).alias("high"),
    )
    scores_by_source = {
        "probability": probability,
        "margin": min_max_scale(margin, col("low"), col("high")),
        "vote": _as_binary("vote"),
    }
    return lookup_join(cases, materialize(model_stats), MODEL_KEYS).select(
        "score_id",
        *MODEL_KEYS,
        _as_binary("label").alias("label"),
        "score_source",
        recode(col("score_source"), scores_by_source).alias("score"),
        coalesce(_as_binary("vote"), threshold(probability, inclusive=True)).alias(
            "predicted"
        ),
    )


def _load_scored_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_probability_scores(read_table(spark, data_dir, "scored_cases"))


def score_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a score and predicted class per case, regardless of the classifier's output type."""
    return with_fallback_scores(read_table(spark, data_dir, "scored_cases"))


def score_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, sensitivity, specificity and exact AUC per classifier."""
    cases = score_fallback(spark, data_dir).dropna(
        subset=["label", "score", "predicted"]
    )
    return binary_metrics(cases, MODEL_KEYS).select(
        *MODEL_KEYS, *CONFUSION, *confusion_rates(), "roc_auc"
    )


def score_approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each classifier's AUC to within 0.002, usually in one scan with a small shuffle."""
    return approx_roc_auc(_load_scored_cases(spark, data_dir), MODEL_KEYS)


def score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's full ROC curve, with one point per distinct probability."""
    return roc_curve(_load_scored_cases(spark, data_dir), MODEL_KEYS)


def score_roc_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the corner points needed to plot each ROC curve, with the cumulative AUC."""
    return roc_corners(_load_scored_cases(spark, data_dir), MODEL_KEYS)


def score_calibration_uniform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's mean probability and positive rate in ten equal-width bins."""
    return uniform_calibration(_load_scored_cases(spark, data_dir), MODEL_KEYS)


def score_calibration_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's mean probability and positive rate in ten quantile bins."""
    return quantile_calibration(_load_scored_cases(spark, data_dir), MODEL_KEYS)


def score_fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and population stddev of each classifier's AUC and accuracy across folds."""
    per_fold = binary_metrics(
        _load_scored_cases(spark, data_dir).dropna(subset="fold"), [*MODEL_KEYS, "fold"]
    )
    counts = {"n_folds": count("*"), "n_auc_folds": count("roc_auc")}
    return per_fold.groupBy(*MODEL_KEYS).agg(*alias_columns(counts | across_folds()))


def get_score_monitor_table(output: str) -> UpsertTable:
    """Return the upsert table of daily confusion counts per classifier.

    The counts increase monotonically, so they also serve as the row version.
    """
    return UpsertTable(
        output, key=[*MODEL_KEYS, "day"], version=CONFUSION, bucket_by=["day"]
    )


def start_score_monitor(
    spark: SparkSession, source: str, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that upserts daily confusion counts and rates.

    Late-arriving cases are still counted under their event date.
    """
    cases = with_probability_scores(read_parquet_stream(spark, source, CASE_SCHEMA))
    daily_metrics = confusion(
        cases.withColumn("day", to_date("scored_at")), [*MODEL_KEYS, "day"]
    )
    return get_score_monitor_table(output).start(daily_metrics, interval)


def stream_score_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all scored cases and return the resulting daily confusion counts and rates."""
    output = output or new_scratch_path(spark, "score-monitor")
    start_score_monitor(
        spark, table_path(data_dir, "scored_cases"), output
    ).awaitTermination()
    return get_score_monitor_table(output).read(spark)
