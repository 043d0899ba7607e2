"""Boosting hyperparameter search that maximises R-squared and logs every trial."""

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybeam.models.boosting import BoostingParams, Labels
from daybeam.models.early_stopping import (
    HoldoutSplit,
    boost_with_patience,
    prepared_holdout,
)
from daybeam.models.search_space import (
    SEARCH_SPACE,
    Experience,
    Settings,
    SearchSpace,
    draw_at_random,
)
from daybeam.schemas import BOOLEAN, DOUBLE, INT, LONG, STRING, TRIALS, build_schema
from daybeam.session import map_concurrently, create_small_df
from daybeam.sources.scans import AppendableTable

TRIAL_REPORT_SCHEMA = build_schema(
    trial_id=LONG,
    loss_function=STRING,
    learning_rate=DOUBLE,
    depth=INT,
    min_data_in_leaf=INT,
    feature_share=DOUBLE,
    subsample=DOUBLE,
    train_score=DOUBLE,
    score=DOUBLE,
    best_on_train=BOOLEAN,
    best_on_validation=BOOLEAN,
)


@dataclass(frozen=True)
class SearchParams:
    """Search budget and strategy. The defaults are the production values.

    Attributes:
        trials: maximum number of new trials.
        seconds: time limit after which no new trial starts.
        adaptive: sample hyperparameters based on the study's previous scores instead of at random.
        base: values of the parameters that are not searched, including the maximum rounds.
    """

    trials: int = 1000
    seconds: float = 3600.0
    patience: int = 200
    adaptive: bool = True
    parallel_trials: int = 4
    seed: int = 0
    base: BoostingParams = BoostingParams()
    space: SearchSpace = field(default_factory=lambda: SEARCH_SPACE)


@dataclass(frozen=True)
class Trial:
    """A trial's parameters and its training and validation R-squared at the best round."""

    trial_id: int
    params: BoostingParams
    train_score: float
    score: float


def _r2(mse: float, label_stats: Labels) -> float:
    return 1 - mse / label_stats.variance if label_stats.variance else float(mse == 0)


def _run_trial(
    holdout: HoldoutSplit, search: SearchParams, proposal: tuple[int, Settings]
) -> Trial:
    trial_id, hyperparams = proposal
    params = replace(search.base, **hyperparams)
    _, curve = boost_with_patience(holdout, params, search.patience)
    return Trial(
        trial_id,
        params,
        _r2(curve.train_mse[curve.best_round - 1], holdout.train_labels),
        _r2(curve.validation_mse[curve.best_round - 1], holdout.validation_labels),
    )


def _to_log_row(trial: Trial, study_id: int, space: SearchSpace) -> tuple:
    values = {
        dimension.logged_as: getattr(trial.params, name)
        for name, dimension in space.items()
    }
    entries = [
        {"name": name, "value": str(value)}
        for name, value in values.items()
        if value is not None
    ]
    return trial.trial_id, study_id, entries, trial.train_score, trial.score


def search_hyperparameters(
    split_df: DataFrame,
    trial_log: AppendableTable,
    study_id: int,
    search: SearchParams = SearchParams(),
    clock: Callable[[], float] = time.monotonic,
) -> list[Trial]:
    """Add trials to a study until the budget is exhausted, and return the new trials.

    Trials run in batches of concurrent distributed fits on one fixed split. Each batch is logged
    before the next is sampled, so calling this again resumes an interrupted search.
    """
    spark = split_df.sparkSession
    last_id = trial_log.read().agg(F.max("trial_id")).first()[0]
    first_id = 0 if last_id is None else last_id + 1
    pending_ids = range(first_id, first_id + search.trials)
    completed_trials: list[Trial] = []

    with prepared_holdout(split_df, search.base.tasks) as holdout:
        run_trial = partial(_run_trial, holdout, search)
        deadline = clock() + search.seconds
        while pending_ids and clock() < deadline:
            batch_ids, pending_ids = (
                pending_ids[: search.parallel_trials],
                pending_ids[search.parallel_trials :],
            )
            sampler = partial(draw_at_random, search.space)
            if search.adaptive:
                study_df = trial_log.read().filter(F.col("study_id") == study_id)
                sampler = Experience.from_trials(study_df, search.space).draw
            proposals = [
                (id_, sampler(np.random.default_rng([search.seed, abs(id_)])))
                for id_ in batch_ids
            ]
            batch_trials = map_concurrently(spark, run_trial, proposals, len(batch_ids))
            log_rows = [
                _to_log_row(trial, study_id, search.space) for trial in batch_trials
            ]
            trial_log.append(
                create_small_df(spark, log_rows, TRIALS), f"trials-from-{batch_ids[0]}"
            )
            completed_trials += batch_trials
    return completed_trials


def trial_report(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Report one run's trials with typed parameters, flagging the best; the earliest wins ties."""
    best_on_train = max(trials, key=lambda trial: trial.train_score, default=None)
    best_on_validation = max(trials, key=lambda trial: trial.score, default=None)
    rows = [
        (
            trial.trial_id,
            *(getattr(trial.params, name) for name in SEARCH_SPACE),
            trial.train_score,
            trial.score,
            trial is best_on_train,
            trial is best_on_validation,
        )
        for trial in trials
    ]
    return create_small_df(spark, rows, TRIAL_REPORT_SCHEMA)
