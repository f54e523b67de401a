"""Output columns shared by all classifiers, and their selection for evaluation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tabwright.functions.numeric import threshold


def with_prediction(
    df: DataFrame,
    probability: Column,
    score_col: str = "probability",
    ties_positive: bool = False,
) -> DataFrame:
    """Add ``probability``, the ``predicted`` class, and a copy of ``score_col`` as ``score``."""
    predicted = threshold(col("probability"), inclusive=ties_positive)
    return df.withColumn("probability", probability.cast("double")).withColumns(
        {"predicted": predicted, "score": col(score_col)}
    )


def select_evaluation_columns(
    predictions: DataFrame, label: str, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the columns needed for metrics and curves, along with ``extra_cols``."""
    true_label = col(label).alias("label")
    return predictions.select(
        *extra_cols, true_label, "score", "probability", "predicted"
    )
