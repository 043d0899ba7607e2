"""The parameter search, which is started by hand and is no part of the daily run."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeam.models.boosting import BoostingParams
from daybeam.models.search import SearchParams, search_hyperparameters, trial_report
from daybeam.models.search_space import SEARCH_SPACE
from daybeam.operators.datasets import holdout_split
from daybeam.operators.trials import best_trial
from daybeam.plans.run import Run
from daybeam.sources.scans import AppendableTable

log = logging.getLogger(__name__)


def get_latest_study_id(trials: DataFrame) -> int:
    """The study that the newest trial belongs to; 1 if there is none."""
    study_id = trials.agg(F.max_by("study_id", "trial_id")).first()[0]
    return 1 if study_id is None else study_id


def get_tuned_params(
    trials: DataFrame, study_id: int, base: BoostingParams
) -> BoostingParams:
    """`base` with the searched settings of the study's best trial on the validation rows."""
    study = trials.filter((F.col("study_id") == study_id) & F.col("score").isNotNull())
    best = study.orderBy(F.desc("score"), "trial_id").first()
    if best is None:
        raise ValueError(f"study {study_id} has no scored trial")
    logged = dict(filter(None, best.params or ()))
    settings = {
        name: axis.parse(logged[axis.logged_as])
        for name, axis in SEARCH_SPACE.items()
        if logged.get(axis.logged_as) is not None
    }
    return replace(base, **settings)


def tune(
    run: Run,
    trial_log: AppendableTable,
    study_id: int,
    search: SearchParams = SearchParams(),
) -> DataFrame:
    """Start or continue a study on the run's training set, and return the new trials."""
    trials = search_hyperparameters(
        holdout_split(run.fitting_rows()), trial_log, study_id, search
    )
    study = trial_log.read().filter(F.col("study_id") == study_id)
    if best := best_trial(study, objective="score").first():
        log.info(
            "study %d has %d trials; the best scores %s on validation rows with %s",
            study_id,
            best.n_trials,
            best.score,
            best.best_params,
        )
    return trial_report(run.site.spark, trials)
