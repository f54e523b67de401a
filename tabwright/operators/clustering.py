"""k-means clustering of the feature array."""

from dataclasses import dataclass

from pyspark.ml import clustering
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from tabwright.functions.categories import recode
from tabwright.operators.stage import DataclassEstimator, DataclassTransformer
from tabwright.operators.training import VECTOR_COL, prepare_training_data, with_vector

CLUSTER_COL = "cluster"


@dataclass
class KMeansModel(DataclassTransformer):
    """Adds ``cluster``, the zero-based index of the nearest centroid; null if fitted on no rows."""

    fitted: clustering.KMeansModel | None

    def _transform(self, df: DataFrame) -> DataFrame:
        if self.fitted is None:
            return df.withColumn(CLUSTER_COL, lit(None).cast("int"))
        return self.fitted.transform(with_vector(df)).drop(VECTOR_COL)


@dataclass
class KMeans(DataclassEstimator):
    """Fits ``k`` centroids, stopping once none of them moves by more than ``tolerance``."""

    key: str
    k: int = 6
    seed: int = 42
    max_iterations: int = 300
    tolerance: float = 1e-3

    def _fit(self, df: DataFrame) -> KMeansModel:
        train_df = prepare_training_data(df, self.key)
        if train_df.isEmpty():
            return KMeansModel(None)
        estimator = clustering.KMeans(
            featuresCol=VECTOR_COL,
            predictionCol=CLUSTER_COL,
            k=self.k,
            seed=self.seed,
            initSteps=4,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        )
        return KMeansModel(estimator.fit(with_vector(train_df)))


def compute_cluster_sizes(clustered_df: DataFrame) -> DataFrame:
    """Return one row per cluster with its row count as ``cluster_size``."""
    return clustered_df.groupBy(CLUSTER_COL).agg(count("*").alias("cluster_size"))


def with_cluster_size(clustered_df: DataFrame) -> DataFrame:
    """Add ``cluster_size`` to every row without shuffling the rows."""
    sizes = dict(compute_cluster_sizes(clustered_df).collect())
    return clustered_df.withColumn(
        "cluster_size", recode(col(CLUSTER_COL), sizes).cast("long")
    )
