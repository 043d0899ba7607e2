"""Queries on the training and scoring sets."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybeam.operators import dataset_quality, datasets
from daybeam.operators.series import union_batches
from daybeam.plans import maintenance
from daybeam.queries.snapshot import AS_OF, open_run


def build_training_set(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest weather for each past station-hour, with capacity and metered output."""
    return open_run(spark, data_dir, as_of).training_set()


def build_scoring_set(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest weather and capacity for each station-hour in the 49-hour horizon."""
    return open_run(spark, data_dir, as_of).scoring_set()


def model_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the 19 numeric features for the fitting (`train`) and scoring (`score`) rows."""
    run = open_run(spark, data_dir, as_of)
    return union_batches(
        datasets.fitting_rows(run.training_set()).select(
            F.lit("train").alias("dataset"), "*"
        ),
        datasets.select_features(run.scoring_set()).select(
            F.lit("score").alias("dataset"), "*"
        ),
    )


def holdout_split(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, seed: int = 0
) -> DataFrame:
    """Return a deterministic 80/20 train/validation split of the fitting rows."""
    train_df = datasets.fitting_rows(open_run(spark, data_dir, as_of).training_set())
    return datasets.holdout_split(train_df, seed=seed).select(
        "gtp", "datetime_msc", "fact", "split"
    )


def roll_training_set(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the inserts, updates and deletes from yesterday's stored training set to today's."""
    run = open_run(spark, data_dir, as_of)
    previous_run = run.replay(as_of - timedelta(days=1))
    run.site.keyed("training_set").apply(previous_run.training_set(), previous_run.name)
    return maintenance.roll_training_set(run)


def backfill_scoring_sets(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Backfill the scoring set for each run date in the past year, using point-in-time weather."""
    run = open_run(spark, data_dir, as_of)
    first_run_date = as_of.date() - timedelta(days=run.rules.history_days)
    return maintenance.backfill_scoring_sets(run, first_run_date)


def label_loss_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report per station why past weather hours are included in or excluded from training."""
    run = open_run(spark, data_dir, as_of)
    past_weather = datasets.filter_history(run.latest_weather(), as_of)
    return dataset_quality.label_outcomes(past_weather, run.actuals())


def daylight_outages(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find periods with no output despite forecast sunshine. Training silently drops these hours."""
    return dataset_quality.daylight_outages(build_training_set(spark, data_dir, as_of))


def night_generation(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find days with nighttime output, which indicates a wrong meter clock or time zone offset."""
    run = open_run(spark, data_dir, as_of)
    return dataset_quality.nighttime_output(
        run.latest_weather("sunrise", "sunset"), run.actuals()
    )


def meter_clock_shift(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate meter clock offset per station and month from the output's lag behind solar time."""
    return dataset_quality.estimate_clock_shift(
        build_training_set(spark, data_dir, as_of)
    )


def weather_output_correlation(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the correlation between each weather variable and metered output, per station."""
    return dataset_quality.output_correlation(
        build_training_set(spark, data_dir, as_of)
    )


def feature_range_check(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Flag scoring features outside a station's training range, since trees cannot extrapolate."""
    run = open_run(spark, data_dir, as_of)
    return dataset_quality.feature_ranges(
        datasets.fitting_rows(run.training_set()),
        datasets.select_features(run.scoring_set()),
    )
