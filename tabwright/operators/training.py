"""Training data preparation for MLlib's iterative estimators."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from tabwright.execution import cached, materialize, get_num_partitions
from tabwright.operators.stage import FEATURES_COL

VECTOR_COL = "_vector"
MIN_PARTITION_ROWS = 4_000
# Cap each partition at 128 MiB of doubles, including a small per-row overhead.
MAX_PARTITION_VALUES = 16 * 1024**2
ROW_OVERHEAD_VALUES = 8


def prepare_training_data(
    df: DataFrame, key_col: str, extra_cols: Sequence[str] = (), parallel_fits: int = 1
) -> DataFrame:
    """Checkpoint the key, features and ``extra_cols``, partitioned and locally sorted by key.

    MLlib draws random numbers per partition, so this makes a seeded fit independent of the input
    file layout. It also truncates the lineage, keeping preprocessing out of each iteration's plan.
    With more ``parallel_fits``, each fit needs fewer partitions to keep the cores busy.
    """
    with cached(df.select(key_col, *extra_cols, FEATURES_COL)) as cached_df:
        n_rows, n_features = cached_df.agg(
            count("*"), F.max(size(FEATURES_COL))
        ).first()
        max_partition_rows = MAX_PARTITION_VALUES // (
            (n_features or 0) + ROW_OVERHEAD_VALUES
        )
        n_partitions = get_num_partitions(
            n_rows,
            min(parallel_fits * MIN_PARTITION_ROWS, max_partition_rows),
            max_partition_rows,
        )
        return materialize(
            cached_df.repartition(n_partitions, key_col).sortWithinPartitions(key_col)
        )


def with_vector(df: DataFrame) -> DataFrame:
    """Add the feature array as the MLlib vector column ``VECTOR_COL``."""
    return df.withColumn(VECTOR_COL, array_to_vector(FEATURES_COL))
