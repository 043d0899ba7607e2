"""Queries that evaluate published forecasts against metered output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from daybeam.operators import accuracy, published
from daybeam.queries.snapshot import AS_OF, TEST_DAYS, is_in_test_week, open_run
from daybeam.session import materialized
from daybeam.sources.scans import Days


def day_ahead_errors(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Join each model's day-ahead forecast to the metered output for the same hour."""
    return open_run(spark, data_dir, as_of).day_ahead_errors()


def forecast_accuracy(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each model's bias, absolute and squared error and R^2, per station and fleet-wide."""
    return accuracy.forecast_accuracy(day_ahead_errors(spark, data_dir, as_of))


def accuracy_by_lead_and_hour(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each model's error by lead time in days and hour of day."""
    run = open_run(spark, data_dir, as_of)
    return accuracy.accuracy_by_lead_and_hour(run.published(), run.actuals())


def model_leaderboard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Rank the models per station and month, using only the hours forecast by all of them."""
    return accuracy.model_leaderboard(day_ahead_errors(spark, data_dir, as_of))


def persistence_skill(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each model to a persistence baseline: the last fully metered day at forecast time."""
    run = open_run(spark, data_dir, as_of)
    actuals = run.actuals()
    return accuracy.persistence_skill(
        published.day_ahead_errors(run.published(), actuals), actuals
    )


def uplift_sweep(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the over- and under-forecast per station family for uplifts from -10% to 20%."""
    return accuracy.uplift_sweep(day_ahead_errors(spark, data_dir, as_of))


def fleet_imbalance(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each model's daily market imbalance, netting station errors within each hour."""
    return accuracy.fleet_imbalance(day_ahead_errors(spark, data_dir, as_of))


def worst_forecast_days(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each station's five worst forecast days, with the forecast cloud cover and snow."""
    run = open_run(spark, data_dir, as_of)
    return accuracy.worst_days(run.day_ahead_errors(), run.weather())


def approx_error_bands(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate P10, P50 and P90 of capacity-normalized error per model and hour of day."""
    run = open_run(spark, data_dir, as_of)
    return accuracy.error_bands(run.day_ahead_errors(), run.stations())


def forecast_intervals(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    calibration_days: int = 14,
) -> DataFrame:
    """Return last week's forecasts and actuals, with 80% intervals calibrated on preceding days."""
    run = open_run(spark, data_dir, as_of)
    date_range = Days.lookback("dt", as_of, calibration_days + TEST_DAYS)
    errors = materialized(run.day_ahead_errors(date_range))
    in_test_week = is_in_test_week("dt", as_of)
    forecasts = errors.filter(in_test_week).select(
        "gtp", "dt", "id_foreca", "value", "fact"
    )
    return accuracy.forecast_intervals(
        forecasts, errors.filter(~in_test_week), run.stations()
    )
