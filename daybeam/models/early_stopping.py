"""Gradient boosting with early stopping on the validation error."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybeam.models.boosting import (
    BoostedModel,
    BoostingParams,
    Labels,
    arranged,
    fit_arranged,
)
from daybeam.schemas import BOOLEAN, DOUBLE, FEATURES, INT, build_schema
from daybeam.session import checkpoint_to_shared_folder, create_small_df

# Minimum rounds per stage. Every fit first bins all rows, which costs as much as several rounds.
MIN_STRETCH = 20


@dataclass(frozen=True)
class HoldoutSplit:
    """Training and validation sets with their label statistics, prepared for repeated fits."""

    train: DataFrame
    validation: DataFrame
    train_labels: Labels
    validation_labels: Labels


@contextmanager
def prepared_holdout(split_rows: DataFrame, tasks: int) -> Iterator[HoldoutSplit]:
    """Split rows tagged by `holdout_split`, caching the training set until the context exits."""
    validation_df = split_rows.filter(F.col("split") == "validation")
    with arranged(split_rows.filter(F.col("split") == "train"), tasks) as train_df:
        holdout = HoldoutSplit(
            train_df, validation_df, Labels.of(train_df), Labels.of(validation_df)
        )
        if not (holdout.train_labels.count and holdout.validation_labels.count):
            raise ValueError("too few rows to hold some out for validation")
        yield holdout


@dataclass(frozen=True)
class LearningCurve:
    """Mean squared errors after each round, up to the round at which boosting stopped."""

    train_mse: Sequence[float]
    validation_mse: Sequence[float]
    best_round: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per round with the training and validation RMSE."""
        errors = enumerate(
            zip(self.train_mse, self.validation_mse, strict=True), start=1
        )
        return create_small_df(
            spark,
            [
                (
                    boost_round,
                    math.sqrt(train_mse),
                    math.sqrt(validation_mse),
                    boost_round == self.best_round,
                )
                for boost_round, (train_mse, validation_mse) in errors
            ],
            build_schema(
                boost_round=INT,
                train_rmse=DOUBLE,
                validation_rmse=DOUBLE,
                is_best=BOOLEAN,
            ),
        )


def best_round(errors: Sequence[float], patience: int) -> int:
    """Return the best round (1-based), stopping after `patience` rounds without improvement."""
    best = 1
    for boost_round, error in enumerate(errors, start=1):
        if boost_round - best > patience:
            break
        if error < errors[best - 1]:
            best = boost_round
    return best


def _compute_residuals(model: BoostedModel, df: DataFrame) -> DataFrame:
    return checkpoint_to_shared_folder(
        model.predict(df).selectExpr(*FEATURES, "fact - prediction AS fact")
    )


def boost_with_patience(
    holdout: HoldoutSplit, params: BoostingParams, patience: int
) -> tuple[BoostedModel, LearningCurve]:
    """Boost until early stopping or `params.rounds`, and keep the trees up to the best round.

    MLlib's early stopping has no patience setting, so boosting runs in stages of about `patience`
    rounds. Each stage fits the residuals of the previous ones, so no round is fitted twice. As in
    any MLlib fit, the first tree of a stage is not shrunk by the learning rate.
    """
    train_df = holdout.train
    validation_df = holdout.validation
    stage_models = []
    train_mse = []
    validation_mse = []
    while True:
        completed_rounds = len(train_mse)
        stage_rounds = min(
            max(patience + 1, MIN_STRETCH), params.rounds - completed_rounds
        )
        model = fit_arranged(
            train_df,
            replace(params, rounds=stage_rounds, seed=params.seed + completed_rounds),
        )
        stage_models.append(model)
        train_mse += model.error_curve(train_df)
        validation_mse += model.error_curve(validation_df)
        best = best_round(validation_mse, patience)
        if (
            stop_round := min(best + patience, params.rounds)
        ) <= completed_rounds + stage_rounds:
            best_model = BoostedModel.joined(train_df.sparkSession, stage_models, best)
            return best_model, LearningCurve(
                train_mse[:stop_round], validation_mse[:stop_round], best
            )
        train_df = _compute_residuals(model, train_df)
        validation_df = _compute_residuals(model, validation_df)


def fit_early_stopping(
    split_rows: DataFrame,
    params: BoostingParams = BoostingParams(),
    patience: int = 200,
) -> tuple[BoostedModel, LearningCurve]:
    """Return the model truncated at its best validation round, and its learning curve."""
    with prepared_holdout(split_rows, params.tasks) as holdout:
        return boost_with_patience(holdout, params, patience)
