"""Gradient-boosted regression trees, fitted with MLlib on mean-imputed features."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.functions.tensors import flatten_if_size, fill_missing
from barloom.models.moments import Moments
from barloom.session import enable_checkpoints

# Below this many samples, a task's histograms for a few trees are larger than the samples themselves.
_SAMPLES_PER_TASK = 32_768


def _add_feature_vector(samples: DataFrame, fill: np.ndarray) -> DataFrame:
    return samples.withColumn("_vector", array_to_vector(F.expr(fill_missing(fill))))


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble and its imputation values for missing features."""

    ensemble: GBTRegressionModel
    fill: np.ndarray

    def predict(self, samples: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to ``samples``, NULL where the tensor has the wrong size."""
        scored_df = self.ensemble.transform(_add_feature_vector(samples, self.fill))
        prediction_expr = f"if({flatten_if_size(len(self.fill))} IS NULL, NULL, prediction) AS prediction"
        return scored_df.selectExpr("* EXCEPT (_vector, prediction)", prediction_expr)


def fit_boosted_trees(
    train: DataFrame,
    moments: Moments,
    trees: int = 100,
    learning_rate: float = 0.05,
    depth: int = 5,
    min_leaf: int = 20,
) -> BoostedTrees:
    """Fit gradient-boosted trees on squared error. Each level of each tree takes one pass over the samples.

    In each pass, every task shuffles one histogram per node and feature, regardless of its sample count. The input
    is therefore coalesced to about ``_SAMPLES_PER_TASK`` samples per partition, with the partition count capped at
    the number of cores but never set below two.
    """
    enable_checkpoints(train.sparkSession)
    regressor = GBTRegressor(
        featuresCol="_vector",
        labelCol="y",
        lossType="squared",
        maxIter=trees,
        stepSize=learning_rate,
        maxDepth=depth,
        minInstancesPerNode=min_leaf,
        seed=0,
    )
    fill = moments.means[:-1]
    num_cores = train.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        2, min(num_cores, -(-moments.sample_count // _SAMPLES_PER_TASK))
    )
    return BoostedTrees(
        regressor.fit(_add_feature_vector(train, fill).coalesce(num_partitions)), fill
    )
