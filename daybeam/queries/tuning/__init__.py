"""Queries that tune boosting hyperparameters and report on previous studies."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybeam.models.search import SearchParams
from daybeam.operators import trials
from daybeam.plans.tuning import get_latest_study_id, tune
from daybeam.queries.snapshot import AS_OF, SMALL_MODEL_PARAMS, open_run
from daybeam.schemas import TRIALS
from daybeam.sources.batch_table import BatchTable

SHORT_SEARCH_PARAMS = SearchParams(trials=4, base=SMALL_MODEL_PARAMS)


def tune_parameters(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    search: SearchParams = SHORT_SEARCH_PARAMS,
) -> DataFrame:
    """Run a seeded random search in a new trial log and return each trial's params and scores."""
    run = open_run(spark, data_dir, as_of)
    trial_log = BatchTable(spark, f"{run.site.store}/trials", TRIALS)
    report_df = tune(run, trial_log, study_id=1, search=replace(search, adaptive=False))
    return report_df.withColumn("trial_id", F.col("trial_id").cast("int"))


def adaptive_parameter_search(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    search: SearchParams = replace(SHORT_SEARCH_PARAMS, parallel_trials=2),
) -> DataFrame:
    """Resume the latest logged study and return new trials chosen adaptively from its scores.

    `earlier_trials` and `earlier_best_score` describe the study before it was resumed.
    """
    run = open_run(spark, data_dir, as_of)
    trials_df = run.site.tuning_trials.read()
    study_id = get_latest_study_id(trials_df)
    study_df = trials_df.filter(F.col("study_id") == study_id)
    prior_trial_count, prior_best_score = study_df.agg(
        F.count("*"), F.max("score")
    ).first()
    return tune(
        run, run.site.tuning_trials, study_id, replace(search, adaptive=True)
    ).select(
        F.lit(study_id).cast("long").alias("study_id"),
        "*",
        F.lit(prior_trial_count).cast("long").alias("earlier_trials"),
        F.lit(prior_best_score).cast("double").alias("earlier_best_score"),
    )


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trial count, best score and best hyperparameters for each logged study."""
    return trials.best_trial(open_run(spark, data_dir).site.tuning_trials.read())


def parameter_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of score variance explained by each hyperparameter alone, per study."""
    return trials.compute_param_importance(
        open_run(spark, data_dir).site.tuning_trials.read()
    )
