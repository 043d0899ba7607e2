"""Input steps that read the station registry and the meter tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybeam.functions import output, stations
from daybeam.operators import meters, registry
from daybeam.queries.snapshot import AS_OF, open_run
from daybeam.sources import scans


def _scan_registry(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return scans.table_scan(open_run(spark, data_dir).site.source("stations"), columns)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw station codes and coordinates from the registry."""
    return _scan_registry(spark, data_dir, "gtp", "lat", "lng")


def filter_station_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the registry to the stations for which weather is requested."""
    return registry.filter_station_families(table_scan(spark, data_dir))


def normalize_coordinate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each registry row's coordinates to the format used in weather requests."""
    normalized_cols = {
        name: stations.normalize_coordinate(F.col(name)) for name in ("lat", "lng")
    }
    return table_scan(spark, data_dir).withColumns(normalized_cols)


def scale_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registry row's capacity in both MW and kW."""
    registry_df = _scan_registry(spark, data_dir, "gtp", "def_power")
    return registry_df.withColumn("capacity_kw", stations.mw_to_kw(F.col("def_power")))


def encode_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct station code with its numeric encoding, or null if it has none."""
    codes_df = _scan_registry(spark, data_dir, "gtp").distinct()
    return codes_df.withColumn("station_number", stations.encode_station(F.col("gtp")))


def filter_generation_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channels that measure active energy at a generation point."""
    points_df, params_df = open_run(spark, data_dir).meter_layout()
    channels_df = meters.filter_generation_readings(
        params_df.join(points_df, "id_point")
    )
    return channels_df.select("id_pp", "id_point", "point_name")


def exclude_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the generation channels that belong to excluded stations."""
    return meters.exclude_stations(filter_generation_readings(spark, data_dir))


def extract_station_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each remaining channel's point name with the station code extracted from it."""
    station_code = stations.extract_station_code(F.col("point_name"))
    return exclude_stations(spark, data_dir).withColumn("gtp", station_code)


def join_meter_tables(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Join the meter tables and return each station's first timestamp, reading count and energy."""
    run = open_run(spark, data_dir, as_of)
    return (
        meters.join_meter_tables(run.channels(), run.readings())
        .groupBy("gtp")
        .agg(
            F.min("dt").alias("first_dt"),
            F.sum("n_readings").alias("n_readings"),
            F.sum("total").alias("total"),
        )
    )


def hourly_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the unrounded total and reading count per station-hour."""
    run = open_run(spark, data_dir, as_of)
    hourly_df = meters.aggregate_station_hours(run.channels(), run.readings())
    return hourly_df.select("gtp", "dt", "n_readings", "total")


def round_hundreds(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each station-hour's unrounded total and its rounded label."""
    hourly_df = hourly_rollup(spark, data_dir, as_of)
    return hourly_df.select(
        "gtp", "dt", "total", output.round_hundreds(F.col("total")).alias("fact")
    )
