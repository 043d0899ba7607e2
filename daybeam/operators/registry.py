"""Operators for the manually maintained station registry, which may contain duplicate codes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeam.config import RULES
from daybeam.functions.stations import (
    contains_any,
    is_valid_location,
    parse_coordinate,
    mw_to_kw,
)
from daybeam.operators.joins import skew_safe_left_join
from daybeam.operators.series import union_batches


def filter_station_families(
    df: DataFrame, families: Iterable[str] = RULES.families
) -> DataFrame:
    """Keep rows whose station belongs to one of the forecast `families`."""
    return df.filter(contains_any(F.col("gtp"), families))


def get_station_capacities(stations: DataFrame) -> DataFrame:
    """Return the maximum listed capacity per station code as `def_power`, in kW."""
    return stations.groupBy("gtp").agg(mw_to_kw(F.max("def_power")).alias("def_power"))


def join_capacity(
    df: DataFrame, stations: DataFrame, families: Iterable[str] = RULES.families
) -> DataFrame:
    """Add `def_power` to hourly rows; null if the station is unregistered or not in `families`."""
    return skew_safe_left_join(
        df, get_station_capacities(filter_station_families(stations, families)), ["gtp"]
    )


def validate_registry(
    stations: DataFrame, families: Iterable[str] = RULES.families
) -> DataFrame:
    """Return the distinct registry rows, normalised and with data quality flags."""
    entries = stations.groupBy("gtp", "lat", "lng", "def_power").agg(
        F.count("*").alias("copies")
    )
    conflicts = entries.groupBy("gtp").agg((F.count("*") > 1).alias("conflicting"))
    lat = F.col("lat")
    lng = F.col("lng")
    capacity_mw = F.col("def_power")
    return skew_safe_left_join(
        entries, conflicts.filter("conflicting"), ["gtp"]
    ).select(
        "gtp",
        parse_coordinate(lat).alias("lat"),
        parse_coordinate(lng).alias("lng"),
        mw_to_kw(capacity_mw).alias("capacity_kw"),
        "copies",
        contains_any(F.col("gtp"), families).alias("in_family"),
        (~is_valid_location(lat, lng)).alias("bad_coordinates"),
        (capacity_mw.isNull() | (capacity_mw <= 0)).alias("bad_capacity"),
        F.col("conflicting").isNotNull().alias("conflicting"),
    )


def reconcile_stations(
    stations: DataFrame, weather: DataFrame, actuals: DataFrame, published: DataFrame
) -> DataFrame:
    """List every station code found in any source, with its last-seen timestamp per source."""
    source_rows = union_batches(
        stations.select("gtp", F.lit(True).alias("registered")),
        weather.select("gtp", "loadtime"),
        actuals.select("gtp", "dt"),
        published.select("gtp", "load_time"),
    )
    counts_per_source = [F.count(name) for name in source_rows.columns if name != "gtp"]
    return source_rows.groupBy("gtp").agg(
        F.count("registered").alias("registry_rows"),
        F.max("loadtime").alias("last_weather_load"),
        F.max("dt").alias("last_actual"),
        F.max("load_time").alias("last_published"),
        (F.least(*counts_per_source) > 0).alias("in_all"),
    )
