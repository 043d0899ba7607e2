"""Queries that run all or part of the forecast job and inspect its output limits."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybeam.models.boosting import BoostingParams
from daybeam.models.ensemble import EnsembleParams
from daybeam.operators import dataset_quality, limits
from daybeam.operators.series import union_batches
from daybeam.plans import forecast, release
from daybeam.plans.daily import run_daily
from daybeam.plans.run import Run
from daybeam.queries.snapshot import (
    AS_OF,
    BACKTEST_DATES,
    SMALL_ENSEMBLE_PARAMS,
    UNCAPPED_MODEL_ID,
    open_run,
)
from daybeam.schemas import PUBLISHED

CANDIDATE_PARAMS = {
    "default_share": EnsembleParams(2, BoostingParams(rounds=5, depth=8)),
    "all_features": EnsembleParams(
        2, BoostingParams(rounds=5, depth=8, feature_share=1.0)
    ),
}


def daily_forecast_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    params: EnsembleParams = SMALL_ENSEMBLE_PARAMS,
) -> DataFrame:
    """Run the daily pipeline (ingest, prepare, fit, limit, publish) and return the new forecast."""
    run = open_run(spark, data_dir, as_of)
    run_daily(run, params=params)
    return run.site.published_forecasts.stored_rows().select(*PUBLISHED.names)


def resume_daily_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    params: EnsembleParams = SMALL_ENSEMBLE_PARAMS,
) -> DataFrame:
    """Stop a run after weather ingestion, resume it, and summarize appended rows per station."""
    interrupted_run = open_run(spark, data_dir, as_of)
    run_daily(interrupted_run, stages=["weather"])
    site = replace(open_run(spark, data_dir).site, store=interrupted_run.site.store)
    run_daily(Run(site, as_of), params=params)
    tables = (site.weather_history, site.published_forecasts)
    appended_df = union_batches(*(table.stored_rows() for table in tables))
    return appended_df.groupBy("gtp").agg(
        F.count("datetime_msc").alias("weather_rows"),
        F.count("dt").alias("forecast_rows"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )


def forecast_generation(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    params: EnsembleParams = SMALL_ENSEMBLE_PARAMS,
) -> DataFrame:
    """Forecast from the stored history and return the published values and raw predictions."""
    return forecast.forecast_generation(open_run(spark, data_dir, as_of), params)


def walk_forward_backtest(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    run_dates: Sequence[date] = BACKTEST_DATES,
    params: EnsembleParams = SMALL_ENSEMBLE_PARAMS,
) -> DataFrame:
    """Backtest the forecast job on point-in-time data and return its forecasts with actuals."""
    return forecast.backtest(open_run(spark, data_dir, as_of), run_dates, params)


def release_best_model(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    run_dates: Sequence[date] = BACKTEST_DATES,
    candidates: Mapping[str, EnsembleParams] = CANDIDATE_PARAMS,
) -> DataFrame:
    """Backtest candidates against the published forecast and report which, if any, is released."""
    results_df = release.release_best(
        open_run(spark, data_dir, as_of), candidates, run_dates
    )
    feature_share = F.get_json_object("settings", "$.boosting.feature_share").cast(
        "double"
    )
    return results_df.select(
        "candidate",
        feature_share.alias("feature_share"),
        "n_hours",
        "mae",
        "published_mae",
        "released",
    )


def hourly_caps(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each forecast station's maximum output per hour of day over the last 29 days."""
    return open_run(spark, data_dir, as_of).caps()


def inflated_caps(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return caps made ineffective by a meter spike, with the hour in which the spike occurred."""
    return limits.inflated_caps(open_run(spark, data_dir, as_of).recent_training_set())


def limit_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    raw_model: str = UNCAPPED_MODEL_ID,
) -> DataFrame:
    """Apply output limits to an external model's uncapped values, treating missing hours as 0."""
    return forecast.apply_limits_to_external_model(
        open_run(spark, data_dir, as_of), raw_model
    ).select(
        "gtp", F.col("datetime_msc").alias("dt"), "raw_value", "cap", "was_gap", "value"
    )


def scoring_coverage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report weather coverage, weather freshness and missing caps over each station's horizon."""
    run = open_run(spark, data_dir, as_of)
    caps_df = limits.hourly_caps(run.recent_training_set())
    return dataset_quality.scoring_coverage(
        run.scoring_set(), caps_df, run.stations(), as_of
    )


def _first_run_date_with_full_caps(run: Run) -> date:
    return run.as_of.date() - timedelta(
        days=run.rules.history_days - run.rules.cap_days
    )


def backfill_hourly_caps(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the rolling 29-day cap per station and hour of day for every past run date."""
    run = open_run(spark, data_dir, as_of)
    return limits.rolling_caps(
        run.training_set(), _first_run_date_with_full_caps(run), as_of
    )


def cap_exceedance(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report how often output exceeded the cap and how much a perfect forecast would be clipped."""
    run = open_run(spark, data_dir, as_of)
    return limits.cap_exceedance(
        run.training_set(), _first_run_date_with_full_caps(run), as_of
    )
