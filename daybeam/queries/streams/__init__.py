"""Queries that replay stored tables through the streaming jobs and return the sink table.

Each replay splits the rows randomly into several batches and restarts the job between batches.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from daybeam.models.ensemble import Ensemble, EnsembleParams, fit_bagged
from daybeam.operators.meter_quality import staleness_report
from daybeam.queries.snapshot import AS_OF, SMALL_ENSEMBLE_PARAMS, open_run
from daybeam.schemas import WEATHER
from daybeam.streaming import errors, incremental, meters, weather
from daybeam.streaming.feed import Feed
from daybeam.streaming.replay import replay


def _open_feed(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> Feed:
    run = open_run(spark, data_dir, as_of)
    return Feed(run, f"{run.site.store}/landing")


def stream_ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each streamed response exactly once and return the new weather history rows."""
    feed = _open_feed(spark, data_dir)
    replay(feed, ["weather_responses"], weather.start_ingest)
    return feed.run.site.weather_history.stored_rows().select(*WEATHER.names)


def stream_latest_weather(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Maintain the latest weather forecast per station-hour from an out-of-order stream."""
    feed = _open_feed(spark, data_dir, as_of)
    replay(feed, ["weather_history"], weather.start_latest_weather)
    return weather.get_latest_weather_table(feed).read()


def stream_score_weather(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    params: EnsembleParams = SMALL_ENSEMBLE_PARAMS,
) -> DataFrame:
    """Score streamed weather with a saved ensemble, updating raw predictions on newer data."""
    feed = _open_feed(spark, data_dir, as_of)
    model_dir = f"{feed.run.site.store}/model"
    fit_bagged(feed.run.fitting_rows(), params, model_dir)
    start_query = partial(
        weather.start_scoring, ensemble=Ensemble.load(spark, model_dir)
    )
    replay(feed, ["weather_responses"], start_query)
    predictions_df = weather.get_predictions_table(feed).read()
    return predictions_df.select(
        "gtp", "datetime_msc", "loadtime", "solarradiation", "prediction"
    )


def stream_hourly_actuals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Maintain hourly actuals per station from streamed readings, including late-arriving ones."""
    feed = _open_feed(spark, data_dir, as_of)
    replay(feed, ["point_mains"], meters.start_hourly_output)
    return meters.get_hourly_output_table(feed).read().drop("total")


def stream_meter_silence(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    limit_minutes: int = 120,
) -> DataFrame:
    """Return each channel's latest streamed reading and whether the channel is stale."""
    feed = _open_feed(spark, data_dir, as_of)
    replay(feed, ["point_mains"], meters.start_last_readings)
    return staleness_report(
        meters.get_last_readings_table(feed).read(), as_of, limit_minutes
    )


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Maintain the daily error per model and station from streamed forecasts and readings."""
    feed = _open_feed(spark, data_dir, as_of)
    replay(feed, ["published_forecasts", "point_mains"], errors.start_forecast_errors)
    return errors.get_daily_errors_table(feed).read()


def incremental_training_set(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build the training set from the incrementally maintained hourly tables."""
    feed = _open_feed(spark, data_dir, as_of)
    replay(feed, ["point_mains"], meters.start_hourly_output)
    return incremental.run_incremental_merge(feed).training_set()
