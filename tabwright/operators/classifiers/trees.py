"""Decision trees, random forests and boosted trees.

MLlib keeps a model in one process and sends it to the executors on every pass, so single trees and
forests, whose size scales with the data, use the ``growing`` package instead. Boosted trees use it
only for large tables: MLlib's passes have less startup overhead but a higher cost per row.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod

from tabwright.execution import get_checkpoint_dir, create_small_df
from tabwright.operators.classifiers.growing.bins import Bins
from tabwright.operators.classifiers.growing.boosting import (
    BoostedEnsemble,
    Booster,
    boost_trees,
)
from tabwright.operators.classifiers.growing.ensemble import (
    LEAF_COL,
    PROBABILITIES_COL,
    Ensemble,
)
from tabwright.operators.classifiers.growing.fitting import ForestTrainer, grow_trees
from tabwright.operators.classifiers.growing.levels import SplitRule
from tabwright.operators.classifiers.outputs import with_prediction
from tabwright.operators.stage import (
    FEATURES_COL,
    DataclassEstimator,
    DataclassTransformer,
)
from tabwright.operators.training import VECTOR_COL, with_vector

MAX_DEPTH = 30
FOREST_DEPTHS = (6, 9, 13, 18, 24, MAX_DEPTH)
TRIAL_TREES = 24
# At this row count and above, a trial forest's deep levels cost more than starting a second trial.
SHALLOW_TRIAL_ROWS = 250_000
SHALLOW_DEPTHS = FOREST_DEPTHS[:4]
# Minimum relative error reduction to accept the next depth, since it multiplies the forest's size.
MIN_GAIN = 0.01
BLOCK_BOOSTING_ROWS = 400_000
BOOSTING_BINS = 32
_OUTPUT_COL = "_output"


@dataclass
class TreeModel(DataclassTransformer):
    """A fitted tree or ensemble. A single tree also adds ``leaf``, numbered from left to right."""

    fitted: Ensemble | BoostedEnsemble | GBTClassificationModel | None

    def importances(self, width: int) -> list[float]:
        """Return the normalized impurity decrease of ``width`` features; all 0 without a split."""
        if self.fitted is None:
            return [0.0] * width
        if isinstance(self.fitted, Ensemble | BoostedEnsemble):
            return list(self.fitted.importances)
        return self.fitted.featureImportances.toArray().tolist()

    def _transform(self, df: DataFrame) -> DataFrame:
        if self.fitted is None:
            return with_prediction(
                df.withColumn(LEAF_COL, lit(None).cast("long")), lit(None)
            )
        if isinstance(self.fitted, Ensemble | BoostedEnsemble):
            return self.fitted.transform(df)
        scored_df = self.fitted.transform(with_vector(df))
        return with_prediction(scored_df, vector_to_array(_OUTPUT_COL)[1]).drop(
            VECTOR_COL, _OUTPUT_COL
        )


@dataclass
class DecisionTree(DataclassEstimator):
    """A fully grown Gini decision tree whose leaves predict their fraction of positive rows."""

    label: str
    max_depth: int = MAX_DEPTH
    min_leaf_rows: int = 1
    max_bins: int = 64
    seed: int = 42

    def _fit(self, df: DataFrame) -> TreeModel:
        if not (n_rows := df.count()):
            return TreeModel(None)
        bins = Bins.fit(df, n_rows, self.max_bins, self.seed)
        rule = SplitRule(
            bins.sizes, self.max_depth, self.min_leaf_rows, len(bins.sizes)
        )
        trainer = ForestTrainer(bins, rule, trees=1, bootstrap=False, seed=self.seed)
        return TreeModel(grow_trees(trainer, df, self.label, n_rows))


@dataclass
class RandomForest(DataclassEstimator):
    """A forest of Gini trees trained on bootstrap samples.

    Each split considers ``split_features`` features, by default the square root of the feature
    count. If ``max_depth`` is not set, it is tuned by ``with_depth_for``.
    """

    label: str
    trees: int = 100
    split_features: int | None = None
    max_depth: int | None = None
    max_bins: int = 32
    seed: int = 42

    def with_depth_for(self, df: DataFrame) -> "RandomForest":
        """Return an estimator with ``max_depth`` set, tuning it on ``df`` if needed.

        The depth increases while a small trial forest's Brier score on held-out rows improves.
        """
        if self.max_depth is not None:
            return self
        if df.count() >= SHALLOW_TRIAL_ROWS:
            depth = self._best_depth(df, SHALLOW_DEPTHS)
            if depth < SHALLOW_DEPTHS[-1]:
                return replace(self, max_depth=depth)
        return replace(self, max_depth=self._best_depth(df, FOREST_DEPTHS))

    def _best_depth(self, df: DataFrame, depths: Sequence[int]) -> int:
        # Split by feature hash so that duplicates of training rows cannot leak into the holdout set.
        is_holdout = pmod(F.hash(col(FEATURES_COL).cast("array<float>")), lit(4)) == 0
        # Fit only once: truncating a deep tree is equivalent to training with a lower depth limit.
        trial = replace(self, trees=TRIAL_TREES, max_depth=depths[-1]).fit(
            df.filter(~is_holdout)
        )
        best_depth, best_error = depths[0], math.inf
        if trial.fitted is None:
            return best_depth
        scored_df = trial.fitted.at_depths(df.filter(is_holdout), depths)
        residuals = (
            col(PROBABILITIES_COL)[i] - col(self.label) for i in range(len(depths))
        )
        errors = scored_df.agg(*(avg(residual**2) for residual in residuals)).first()
        for depth, error in zip(depths, errors, strict=True):
            if error is None or error >= (1 - MIN_GAIN) * best_error:
                break
            best_depth, best_error = depth, error
        return best_depth

    def _fit(self, df: DataFrame) -> TreeModel:
        if not (n_rows := df.count()):
            return TreeModel(None)
        bins = Bins.fit(df, n_rows, self.max_bins, self.seed)
        split_features = self.split_features or math.ceil(math.sqrt(len(bins.sizes)))
        rule = SplitRule(
            bins.sizes, self.with_depth_for(df).max_depth, 1, split_features
        )
        trainer = ForestTrainer(bins, rule, self.trees, bootstrap=True, seed=self.seed)
        return TreeModel(grow_trees(trainer, df, self.label, n_rows))


@dataclass
class BoostedTrees(DataclassEstimator):
    """Gradient boosting with log loss.

    ``row_share`` is the fraction of rows sampled per tree, and ``feature_share`` is the fraction of
    features sampled per split.
    """

    label: str
    trees: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_rows: int = 10
    seed: int = 42

    def _fit(self, df: DataFrame) -> TreeModel:
        if not (n_rows := df.count()):
            return TreeModel(None)
        if n_rows < BLOCK_BOOSTING_ROWS:
            return self._fit_with_mllib(df)
        bins = Bins.fit(df, n_rows, BOOSTING_BINS, self.seed)
        split_features = math.ceil(self.feature_share * len(bins.sizes))
        rule = SplitRule(bins.sizes, self.max_depth, self.min_leaf_rows, split_features)
        booster = Booster(
            bins, rule, self.trees, self.learning_rate, self.row_share, self.seed
        )
        return TreeModel(boost_trees(booster, df, self.label, n_rows))

    def _fit_with_mllib(self, df: DataFrame) -> TreeModel:
        # MLlib truncates the lineage of long fits only if the session has a checkpoint directory.
        get_checkpoint_dir(df.sparkSession)
        estimator = GBTClassifier(
            predictionCol="",
            maxIter=self.trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.row_share,
            featureSubsetStrategy=str(float(self.feature_share)),
            minInstancesPerNode=self.min_leaf_rows,
            checkpointInterval=5,
        )
        estimator.setRawPredictionCol("").setProbabilityCol(_OUTPUT_COL)
        estimator.setParams(featuresCol=VECTOR_COL, labelCol=self.label, seed=self.seed)
        return TreeModel(estimator.fit(with_vector(df)))


def build_importance_table(
    spark: SparkSession,
    model: DataclassTransformer,
    names: Sequence[str],
    shared_ranks: bool = False,
) -> DataFrame:
    """Return one row per feature: ``position``, ``feature``, ``importance``, ``importance_rank``.

    Ties are ranked in feature order, or get the same rank with ``shared_ranks``.
    """
    importances = model.importances(len(names))
    rows = []
    for index, (name, importance) in enumerate(zip(names, importances, strict=True)):
        n_higher = sum(other > importance for other in importances)
        n_earlier_ties = 0 if shared_ranks else importances[:index].count(importance)
        rows.append((index + 1, name, importance, n_higher + n_earlier_ties + 1))
    schema = "position int, feature string, importance double, importance_rank int"
    return create_small_df(spark, sorted(rows, key=lambda row: row[-1]), schema)
