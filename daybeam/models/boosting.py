"""A single gradient-boosted model of `fact` across all stations, fitted with Spark MLlib.

All functions expect rows in the format produced by `datasets.fitting_rows`.
"""

import math
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybeam.schemas import (
    DOUBLE,
    FEATURES,
    INT,
    STATION_HOUR_KEYS,
    STRING,
    build_schema,
)
from daybeam.session import cached, get_shared_folder, create_small_df
from daybeam.sources.folders import move_folder, read_json, write_json

FEATURE_VECTOR_COL = "feature_vector"
LOSS_TYPES = {"RMSE": "squared", "MAE": "absolute"}

# A fit scans every partition once per tree level. Small datasets get small partitions to use
# several cores; large datasets get large partitions so scheduling overhead does not dominate.
_FINE_ROWS, _COARSE_ROWS = 25_000, 1_000_000

# A running fit caches over 400 bytes per row, so no new fit starts above this many rows per core.
_ROWS_PER_CORE = 1_000_000


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters of a boosted model. The defaults are the tuned production values.

    Attributes:
        feature_share: fraction of the features considered at each split.
        subsample: fraction of the rows sampled for each tree; None uses all rows.
        tasks: maximum number of tasks per fit, exceeded only to keep each within about a million
            rows. MLlib samples per task, so this slightly affects the model.
    """

    rounds: int = 1000
    depth: int = 10
    learning_rate: float = 0.5167
    min_data_in_leaf: int = 17
    feature_share: float = 0.0997
    subsample: float | None = None
    loss_function: str = "RMSE"
    max_bins: int = 64
    seed: int = 118
    tasks: int = 8


class Labels(NamedTuple):
    """Row count of a dataset and the variance of its `fact` label."""

    count: int
    variance: float

    @classmethod
    def of(cls, rows: DataFrame) -> "Labels":
        count, variance = rows.agg(F.count("*"), F.var_pop("fact")).first()
        return cls(count, variance or 0.0)


def feature_vector() -> Column:
    """Assemble the 19 features, in their fixed order, into an MLlib vector."""
    return array_to_vector(F.expr(f"array({', '.join(FEATURES)})"))


@dataclass(frozen=True)
class BoostedModel:
    """A fitted model. If fitted on empty data, it has no trees and raises on non-empty input.

    Attributes:
        unit: scale factor that converts the trees' output to kWh.
    """

    trees: GBTRegressionModel | None
    unit: float = 1.0
    fit_seconds: float = 0.0

    @property
    def nodes(self) -> int:
        """Total number of nodes across all trees."""
        return 0 if self.trees is None else self.trees.totalNumNodes

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a `prediction` column to rows that contain the feature columns."""
        return self.predict_vectors(
            rows.withColumn(FEATURE_VECTOR_COL, feature_vector())
        ).drop(FEATURE_VECTOR_COL)

    def predict_vectors(
        self, rows: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Add predictions as `output_col` to rows that already have `FEATURE_VECTOR_COL`."""
        if self.trees is None:
            if not rows.isEmpty():
                raise ValueError(
                    "there are rows to predict, but there were no rows to fit on"
                )
            return rows.withColumn(output_col, F.lit(None).cast("double"))
        scored_df = self.trees.transform(rows, {self.trees.predictionCol: output_col})
        return scored_df.withColumn(output_col, F.col(output_col) * self.unit)

    def error_curve(self, rows: DataFrame) -> list[float]:
        """Compute the mean squared error on `rows` after each boosting round, in one pass."""
        examples_df = _to_training_examples(rows, self.unit, F.lit(1.0))
        return [
            mse * self.unit**2
            for mse in self.trees.evaluateEachIteration(examples_df, "squared")
        ]

    @classmethod
    def joined(
        cls, spark: SparkSession, models: Sequence["BoostedModel"], rounds: int
    ) -> "BoostedModel":
        """Concatenate the models' trees into one additive model, truncated to `rounds` trees.

        The constructor that takes trees and their weights is only available in MLlib's Java API.
        """
        gateway = spark.sparkContext._gateway
        jvm = spark.sparkContext._jvm
        regression = jvm.org.apache.spark.ml.regression
        trees = gateway.new_array(regression.DecisionTreeRegressionModel, rounds)
        weights = gateway.new_array(jvm.double, rounds)
        weighted_trees = (
            (tree, weight * model.unit)
            for model in models
            for tree, weight in zip(
                model.trees._java_obj.trees(), model.trees.treeWeights
            )
        )
        for index, (tree, weight) in enumerate(islice(weighted_trees, rounds)):
            trees[index], weights[index] = tree, weight
        java_model = regression.GBTRegressionModel(models[0].trees.uid, trees, weights)
        return cls(GBTRegressionModel(java_model).setFeaturesCol(FEATURE_VECTOR_COL))

    def load(self, spark: SparkSession) -> "BoostedModel":
        """Return self, for interface compatibility with `SavedModel`."""
        return self

    def save(self, spark: SparkSession, path: str) -> "SavedModel":
        """Write the model to a staging folder and move it to `path` once it is complete."""
        staging_path = f"{path}.draft-{uuid.uuid4().hex}"
        metadata = {
            "unit": self.unit,
            "nodes": self.nodes,
            "fit_seconds": self.fit_seconds,
        }
        write_json(spark, f"{staging_path}/model.json", metadata)
        if self.trees is not None:
            self.trees.save(f"{staging_path}/trees")
        move_folder(spark, staging_path, path)
        return SavedModel(path, **metadata)


@dataclass(frozen=True)
class SavedModel:
    """A reference to a saved model. Its trees use no memory until they are loaded."""

    path: str
    unit: float
    nodes: int
    fit_seconds: float

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "SavedModel":
        """Read the metadata of the model saved at `path`."""
        return cls(path, **read_json(spark, f"{path}/model.json"))

    def load(self, spark: SparkSession) -> BoostedModel:
        """Load the trees into memory."""
        trees = GBTRegressionModel.load(f"{self.path}/trees") if self.nodes else None
        return BoostedModel(trees, self.unit, self.fit_seconds)

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Read the trees in MLlib's storage format: one `treeID` and `nodeData` row per node."""
        return spark.read.parquet(f"{self.path}/trees/data")


def _to_training_examples(
    rows: DataFrame, label_scale: float, weight: Column
) -> DataFrame:
    label = F.col("fact") / label_scale
    return rows.select(
        feature_vector().alias(FEATURE_VECTOR_COL),
        label.alias("label"),
        weight.alias("weight"),
    )


@contextmanager
def arranged(rows: DataFrame, tasks: int) -> Iterator[DataFrame]:
    """Repartition and sort the rows by key, and cache them for the duration of the context.

    MLlib samples by partition and position. This deterministic layout makes the same rows produce
    the same model, regardless of storage layout or upstream filters. `rows` is evaluated twice,
    so it should be cheap to read.
    """
    row_count = rows.count()
    num_partitions = max(
        1,
        min(math.ceil(row_count / _FINE_ROWS), tasks),
        math.ceil(row_count / _COARSE_ROWS),
    )
    partitioned_df = rows.repartition(
        num_partitions, *STATION_HOUR_KEYS
    ).sortWithinPartitions(*STATION_HOUR_KEYS)
    with cached(partitioned_df):
        yield partitioned_df


def max_concurrent_fits(rows: DataFrame, requested_fits: int) -> int:
    """Cap `requested_fits` at the number that can run concurrently without spilling to disk."""
    row_capacity = _ROWS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    return min(requested_fits, math.ceil(row_capacity / max(rows.count(), 1)))


def fit_arranged(
    rows: DataFrame, params: BoostingParams, weight: Column | None = None
) -> BoostedModel:
    """Fit a model on rows prepared by `arranged`, with an optional sample `weight`."""
    if rows.isEmpty():
        return BoostedModel(None)
    # Ensure a checkpoint directory is set so MLlib periodically truncates the residuals' lineage.
    get_shared_folder(rows.sparkSession)

    if params.loss_function == "RMSE":
        # MLlib's gradient of the squared loss is twice the residual.
        label_scale = 1.0
        step_size = params.learning_rate / 2
    else:
        # The gradient of the absolute loss is only a sign, so scale the labels by a typical
        # error. Unscaled, each round would move a prediction by less than 1 kWh.
        label_scale = rows.agg(F.avg(F.abs("fact"))).first()[0] / 4 or 1.0
        step_size = params.learning_rate

    regressor = GBTRegressor(
        featuresCol=FEATURE_VECTOR_COL,
        weightCol="weight",
        lossType=LOSS_TYPES[params.loss_function],
        maxIter=params.rounds,
        maxDepth=params.depth,
        stepSize=step_size,
        minInstancesPerNode=params.min_data_in_leaf,
        featureSubsetStrategy=str(math.ceil(params.feature_share * len(FEATURES))),
        subsamplingRate=params.subsample or 1.0,
        maxBins=params.max_bins,
        seed=params.seed,
    )
    examples_df = _to_training_examples(
        rows, label_scale, F.lit(1.0) if weight is None else weight
    )
    start_time = time.monotonic()
    return BoostedModel(
        regressor.fit(examples_df), label_scale, time.monotonic() - start_time
    )


def fit_boosted(rows: DataFrame, params: BoostingParams) -> BoostedModel:
    """Fit one model on all `rows`."""
    with arranged(rows, params.tasks) as partitioned_df:
        return fit_arranged(partitioned_df, params)


def feature_importance(model: BoostedModel, rows: DataFrame) -> DataFrame:
    """Compute each feature's percentage of the reduction in squared error on the training rows.

    Each tree's importances are weighted by the actual error reduction of its round. MLlib's
    built-in importance ignores the learning rate and therefore overweights later trees.
    """
    gains = np.zeros(len(FEATURES))
    if model.trees is not None:
        errors = [Labels.of(rows).variance, *model.error_curve(rows)]
        for tree, (mse_before, mse_after) in zip(
            model.trees.trees, pairwise(errors), strict=True
        ):
            gains += tree.featureImportances.toArray() * max(
                mse_before - mse_after, 0.0
            )
    importances = 100 * gains / (gains.sum() or 1.0)
    ranked = sorted(
        zip(FEATURES, importances.tolist()), key=lambda item: (-item[1], item[0])
    )
    return create_small_df(
        rows.sparkSession,
        [
            (feature, importance, rank)
            for rank, (feature, importance) in enumerate(ranked, start=1)
        ],
        build_schema(feature=STRING, importance=DOUBLE, importance_rank=INT),
    )
