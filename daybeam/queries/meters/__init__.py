"""Queries on meter readings and the hourly actuals aggregated from them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybeam.functions.times import ntz_literal
from daybeam.operators import meter_quality, meters
from daybeam.plans import maintenance
from daybeam.plans.merges import merge_readings
from daybeam.queries.snapshot import AS_OF, open_run
from daybeam.sources.database import (
    DatabaseTable,
    get_jdbc_options,
    create_embedded_database,
)
from daybeam.sources.meter_database import DIALECTS, MeterDatabase
from daybeam.sources.site import METER_TABLES, SOURCE_SCHEMAS, TIMESTAMP_COLUMNS


def hourly_actuals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last year's metered output per station-hour, used as the label by every model."""
    return open_run(spark, data_dir, as_of).actuals()


def extract_actuals_from_database(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Copy the meter tables into a database and aggregate a year of hourly actuals there.

    The target database is configured by `spark.daybeam.jdbc.extract.*` and must be empty. Without
    those settings, a single-process session falls back to a new embedded database.
    """
    run = open_run(spark, data_dir, as_of)
    jdbc_options = get_jdbc_options(spark, "extract") or create_embedded_database(spark)
    target_tables = [
        DatabaseTable(
            spark,
            jdbc_options | {"dbtable": name},
            SOURCE_SCHEMAS[name],
            TIMESTAMP_COLUMNS.get(name),
        )
        for name in METER_TABLES
    ]
    if (database := MeterDatabase.holding(*target_tables)) is None:
        raise ValueError(f"the database must be one of {', '.join(DIALECTS)}")
    for name, table in zip(METER_TABLES, target_tables, strict=True):
        table.append(run.site.source(name).read(), name)
    return database.hourly_actuals(run.rules, run.lookback("dt"))


def estimate_missing_output(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a complete hourly series per metered station, imputing gaps from solar radiation."""
    run = open_run(spark, data_dir, as_of)
    radiation_df = run.latest_weather("solarradiation")
    return meters.estimate_missing_output(run.actuals(), radiation_df, as_of)


def meter_channel_map(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each channel's station or exclusion reason, along with its reading count."""
    run = open_run(spark, data_dir, as_of)
    return meters.map_channels_to_stations(
        *run.meter_layout(), run.site.source("point_mains").read(), as_of
    )


def export_station_series(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export hourly actuals to files sorted by station and time, returning rows with positions."""
    run = open_run(spark, data_dir, as_of)
    return maintenance.export_station_series(run, f"{run.site.store}/station_series")


def refresh_hourly_actuals(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    stored_until: datetime = datetime(2024, 3, 27, 9, 15),
) -> DataFrame:
    """Load hourly actuals up to `stored_until`, merge in later readings, and return the result."""
    run = open_run(spark, data_dir, as_of)
    table = run.site.keyed("hourly_output")
    channels_df = run.channels()
    readings_df = run.readings()
    is_before_cutoff = F.col("dt") < ntz_literal(stored_until)
    merge_readings(table, channels_df, readings_df.filter(is_before_cutoff), "initial")
    merge_readings(table, channels_df, readings_df.filter(~is_before_cutoff), "refresh")
    return table.read_with_actions("refresh").select(
        "gtp", "hour_start", "dt", "fact", "action"
    )


def generation_totals(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return monthly metered energy and capacity factor at station, family and fleet level."""
    run = open_run(spark, data_dir, as_of)
    return meters.compute_generation_totals(run.actuals(), run.stations())


def meter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every gap in each channel's half-hourly series."""
    return meter_quality.meter_gaps(
        open_run(spark, data_dir).site.source("point_mains").read()
    )


def meter_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, duplicate and conflicting readings and duplicated energy per channel and day."""
    return meter_quality.daily_quality(
        open_run(spark, data_dir).site.source("point_mains").read()
    )
