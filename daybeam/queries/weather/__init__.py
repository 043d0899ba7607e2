"""Queries for weather ingestion, storage and data quality checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybeam.functions.times import ntz_literal
from daybeam.operators import weather_quality
from daybeam.operators.datasets import latest_vintage_with_loads
from daybeam.operators.responses import (
    build_failure_report,
    route_responses,
    get_valid_responses,
    build_weather_rows,
)
from daybeam.plans import ingest, maintenance
from daybeam.plans.merges import upsert_latest
from daybeam.queries.snapshot import AS_OF, open_run
from daybeam.schemas import WEATHER
from daybeam.sources.database import (
    DatabaseTable,
    get_jdbc_options,
    create_embedded_database,
)
from daybeam.sources.scans import Days, lookback_scan
from daybeam.sources.weather_service import RecordedService


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_run(spark, data_dir).site.weather_history.read()


def fetch_weather(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Fetch and land a response per forecast station by replaying the day's recorded responses."""
    run = open_run(spark, data_dir, as_of)
    run_day = Days("loadtime", as_of.date(), as_of.date())
    service = RecordedService(run.site.source("weather_responses").read(run_day))
    return ingest.download_weather(run, service)


def ingest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending responses and return the cleaned hourly rows they add, in market time."""
    run = open_run(spark, data_dir)
    return ingest.ingest_weather(run.site, run.responses(), run.name)


def quarantine_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses and return a failure report.

    The report gives each failure reason and whether the station had a valid response that day.
    """
    run = open_run(spark, data_dir)
    valid_df, failed_df = route_responses(run.responses(), with_hours=False)
    run.site.quarantine.append(failed_df, run.name)
    return build_failure_report(run.site.quarantine.read(), valid_df)


def latest_weather(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Deduplicate a year of overlapping downloads to the latest forecast per station-hour."""
    return latest_vintage_with_loads(open_run(spark, data_dir, as_of).weather())


def exchange_with_database(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Append the history to a database in two batches and read back the last year of loads.

    The target is the empty table configured by `spark.daybeam.jdbc.exchange.*`. Without those
    settings, a local-mode session falls back to a new embedded database.
    """
    jdbc_options = get_jdbc_options(spark, "exchange") or create_embedded_database(
        spark
    )
    table = DatabaseTable(
        spark, {"dbtable": "weather_exchange"} | jdbc_options, WEATHER, "loadtime"
    )
    history_df = _read_history(spark, data_dir)
    is_before_run_day = F.col("loadtime") < ntz_literal(as_of.date())
    table.append(history_df.filter(is_before_run_day), "earlier-days")
    table.append(history_df.filter(~is_before_run_day), "run-day")
    return lookback_scan(table, "loadtime", as_of, columns=WEATHER.names)


def upsert_latest_weather(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert pending responses into the latest-forecast table and return its current rows."""
    run = open_run(spark, data_dir, as_of)
    table = run.site.keyed("latest_weather")
    table.apply(run.latest_weather(), "initial")
    is_recent = run.lookback("loadtime").condition()
    incoming_df = build_weather_rows(
        get_valid_responses(run.responses().filter(is_recent))
    )
    upsert_latest(table, incoming_df, run.name, "loadtime", break_ties=False)
    return table.read_with_actions(run.name)


def compact_weather_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Remove expired loads and same-day reruns, and report the remaining rows per load date."""
    run = open_run(spark, data_dir, as_of)
    before_df = run.site.weather_history.read()
    maintenance.compact_weather_history(run)
    return weather_quality.build_compaction_report(
        before_df, run.site.weather_history.read()
    )


def missing_weather_loads(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find date gaps in the weather history and count the days landed responses could backfill."""
    site = open_run(spark, data_dir, as_of).site
    responses_df = site.source("weather_responses").read()
    return weather_quality.find_missing_loads(
        site.weather_history.read(), responses_df, as_of.date()
    )


def weather_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure per load date for missing, zero-filled and out-of-range values."""
    return weather_quality.build_quality_profile(_read_history(spark, data_dir))


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per measure and calendar month, for plausibility limits."""
    return weather_quality.compute_monthly_quantiles(_read_history(spark, data_dir))


def approx_history_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station-hours per load month and overall, to measure load overlap."""
    return weather_quality.estimate_history_size(_read_history(spark, data_dir))


def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each station's earlier forecasts deviate from its day-ahead forecast."""
    return weather_quality.compute_forecast_revisions(_read_history(spark, data_dir))
