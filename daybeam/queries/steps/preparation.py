"""Preparation steps that turn the stored history into training and scoring sets."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybeam.functions import times
from daybeam.operators import datasets, registry
from daybeam.operators.series import union_batches
from daybeam.plans import forecast
from daybeam.queries.snapshot import AS_OF, open_run
from daybeam.schemas import STATION_HOUR_KEYS
from daybeam.sources import scans


def run_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run's date bounds for each load date in the weather history."""
    history_df = open_run(spark, data_dir).site.weather_history.read()
    run_dates_df = history_df.select(F.to_date("loadtime").alias("run_date")).distinct()
    bounds_df = run_dates_df.withColumn("bounds", times.run_bounds(F.col("run_date")))
    return bounds_df.select("run_date", "bounds.*")


def lookback_scan(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Read the weather history rows loaded within the run's 365-day lookback window."""
    return scans.lookback_scan(
        open_run(spark, data_dir).site.weather_history, "loadtime", as_of
    )


def latest_vintage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Deduplicate the weather history to the latest row per station-hour."""
    return datasets.latest_vintage(lookback_scan(spark, data_dir, as_of))


def calendar_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each station-hour with its hour of day and month in market time."""
    station_hours_df = latest_vintage(spark, data_dir, as_of).select(*STATION_HOUR_KEYS)
    return station_hours_df.withColumns(times.calendar_features(F.col("datetime_msc")))


def scoring_window(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Filter the latest weather to the forecast horizon."""
    return datasets.filter_scoring_window(latest_vintage(spark, data_dir, as_of), as_of)


def join_capacity(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Join station capacity to each station-hour in the forecast horizon."""
    station_hours_df = scoring_window(spark, data_dir, as_of).select(*STATION_HOUR_KEYS)
    return registry.join_capacity(
        station_hours_df, open_run(spark, data_dir).stations()
    )


def history_cutoff(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Filter the latest weather to the hours that had started by the run timestamp."""
    return datasets.filter_history(latest_vintage(spark, data_dir, as_of), as_of)


def join_actuals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Join actuals to each past station-hour, leaving the label null where there is no match."""
    station_hours_df = history_cutoff(spark, data_dir, as_of).select(*STATION_HOUR_KEYS)
    return datasets.join_actuals(
        station_hours_df, open_run(spark, data_dir, as_of).actuals()
    )


def drop_unlabelled(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Drop station-hours without a label, leaving the rows used to compute the caps."""
    return datasets.drop_unlabelled(join_actuals(spark, data_dir, as_of))


def drop_zero_labels(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Drop station-hours with a zero label, leaving the rows used to fit the model."""
    return datasets.drop_zero_labels(drop_unlabelled(spark, data_dir, as_of))


def select_features(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Select the 19 model features for each station-hour in the forecast horizon."""
    return datasets.select_features(open_run(spark, data_dir, as_of).scoring_set())


def build_datasets(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each station's row count and time range in the training and scoring sets."""
    train_df, scoring_df = forecast.build_datasets(open_run(spark, data_dir, as_of))
    combined_df = union_batches(
        train_df.withColumn("dataset", F.lit("train")),
        scoring_df.withColumn("dataset", F.lit("score")),
    )
    return combined_df.groupBy("dataset", "gtp").agg(
        F.count("*").alias("n_rows"),
        F.min("datetime_msc").alias("first_dt"),
        F.max("datetime_msc").alias("last_dt"),
    )
