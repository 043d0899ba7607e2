"""Aggregate raw meter readings into hourly output per station.

Each reading belongs to a channel (`id_pp`), which measures one quantity at a metering point. The
point's free-text name identifies the station and whether the point measures output.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybeam.config import RULES, Rules
from daybeam.functions.output import round_hundreds
from daybeam.functions.stations import (
    contains_any,
    extract_station_code,
    station_family,
)
from daybeam.functions.times import (
    hours_interval,
    ntz_literal,
    month_start,
    period_start,
    run_bounds,
)
from daybeam.operators.joins import (
    fits_broadcast,
    skew_safe_left_join,
    hint_shuffle_join,
)
from daybeam.operators.registry import get_station_capacities
from daybeam.operators.series import deduplicate_by_key, union_batches
from daybeam.schemas import HOURLY_OUTPUT
from daybeam.session import checkpoint_to_shared_folder


def _is_output_point(rules: Rules) -> Column:
    name = F.col("point_name")
    matches = name.ilike if rules.ignore_name_case else name.like
    return name.isNotNull() & matches(rules.output_point_pattern)


def _is_excluded(rules: Rules) -> Column:
    if rules.ignore_name_case:
        return contains_any(
            F.upper("point_name"), map(str.upper, rules.excluded_stations)
        )
    return contains_any(F.col("point_name"), rules.excluded_stations)


def filter_generation_readings(df: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Keep the channels or readings that measure active energy at an output point."""
    return df.filter(
        _is_output_point(rules) & (F.col("id_param") == rules.energy_param)
    )


def exclude_stations(df: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Drop rows whose point name is null or matches an excluded station."""
    return df.filter(~_is_excluded(rules))


def output_channels(
    points: DataFrame, params: DataFrame, rules: Rules = RULES
) -> DataFrame:
    """Return `id_pp` and `gtp` for every channel that counts towards a station's output."""
    return (
        params.join(points, "id_point")
        .transform(filter_generation_readings, rules)
        .transform(exclude_stations, rules)
        .select("id_pp", extract_station_code(F.col("point_name")).alias("gtp"))
    )


def _aggregate_by_hour(partials: DataFrame, key: str) -> DataFrame:
    return partials.groupBy(
        key, period_start(F.col("dt"), "1 hour").alias("hour_start")
    ).agg(
        F.min("dt").alias("dt"),
        F.sum("total").alias("total"),
        F.sum("n_readings").alias("n_readings"),
    )


def _to_partial_aggregates(readings: DataFrame) -> DataFrame:
    return readings.selectExpr("id_pp", "dt", "val AS total", "1L AS n_readings")


def join_meter_tables(channels: DataFrame, readings: DataFrame) -> DataFrame:
    """Join readings to their stations as partial aggregates: `gtp, dt, total, n_readings`."""
    matched = skew_safe_left_join(
        _to_partial_aggregates(readings), channels, ["id_pp"]
    ).filter(F.isnotnull("gtp"))
    return matched.select("gtp", "dt", "total", "n_readings")


def hourly_rollup(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per station and clock hour.

    `dt` is the hour's earliest timestamp and is not truncated. `fact` is the rounded `total`. The
    result is itself a valid partial aggregate, so late readings can be merged into stored hours.
    """
    totals = _aggregate_by_hour(partials, "gtp")
    return totals.withColumn("fact", round_hundreds(F.col("total"))).to(HOURLY_OUTPUT)


def aggregate_station_hours(
    channels: DataFrame, readings: DataFrame, use_broadcast: bool | None = None
) -> DataFrame:
    """Compute the `hourly_rollup` of `join_meter_tables` without shuffling individual readings.

    `channels` is broadcast if `use_broadcast` is true, or if it is None and the table is small
    enough. Otherwise readings are pre-aggregated per channel and hour, so high-frequency meters do
    not skew the shuffle.
    """
    partials = _to_partial_aggregates(readings)
    if fits_broadcast(channels) if use_broadcast is None else use_broadcast:
        return hourly_rollup(partials.join(F.broadcast(channels), "id_pp"))
    return hourly_rollup(
        _aggregate_by_hour(partials, "id_pp").join(hint_shuffle_join(channels), "id_pp")
    )


def build_hourly_actuals(
    channels: DataFrame, readings: DataFrame, use_broadcast: bool | None = None
) -> DataFrame:
    """Build the hourly actuals (`gtp, dt, fact`) that all models use as labels."""
    return aggregate_station_hours(channels, readings, use_broadcast).select(
        "gtp", "dt", "fact"
    )


def dedup_actuals(extracts: DataFrame, order: Sequence[str]) -> DataFrame:
    """Deduplicate overlapping extracts of actuals, keeping the last row per station and time."""
    return deduplicate_by_key(extracts, ["gtp", "dt"], order)


def map_channels_to_stations(
    points: DataFrame,
    params: DataFrame,
    readings: DataFrame,
    as_of: datetime,
    rules: Rules = RULES,
) -> DataFrame:
    """List every channel with its station, or the first reason it is excluded.

    Channels are listed regardless of the age of their readings, but only readings within the
    lookback window are counted.
    """
    recent_dt = F.when(
        F.col("dt") >= run_bounds(as_of, rules)["history_start"], F.col("dt")
    )
    reading_stats = readings.groupBy("id_pp").agg(
        F.count(recent_dt).alias("n_readings"), F.max(recent_dt).alias("last_dt")
    )
    channels = skew_safe_left_join(
        params, points.withColumn("point_known", F.lit(True)), ["id_point"]
    )
    mapping_status = (
        F.when(F.col("id_point").isNull(), "unknown_channel")
        .when(F.col("point_known").isNull(), "unknown_point")
        .when(~_is_output_point(rules), "not_output")
        .when(F.col("id_param") != rules.energy_param, "other_param")
        .when(_is_excluded(rules), "excluded")
        .otherwise("used")
    )
    return channels.join(reading_stats, "id_pp", "full").select(
        "id_pp",
        mapping_status.alias("verdict"),
        F.when(
            _is_output_point(rules), extract_station_code(F.col("point_name"))
        ).alias("gtp"),
        F.zeroifnull("n_readings").alias("n_readings"),
        "last_dt",
    )


def compute_generation_totals(actuals: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute monthly energy and capacity factor at station, family and fleet level."""
    monthly = (
        actuals.filter(F.col("fact").isNotNull())
        .groupBy("gtp", month_start(F.col("dt")).alias("month_start"))
        .agg(F.count("*").alias("n_hours"), F.sum("fact").alias("energy_kwh"))
        .join(get_station_capacities(stations), "gtp", "left")
        .withColumn("family", station_family(F.col("gtp")))
    )
    has_capacity = F.col("def_power") > 0
    actual_kwh = F.sum(F.when(has_capacity, F.col("energy_kwh")))
    max_possible_kwh = F.sum(
        F.when(has_capacity, F.col("def_power") * F.col("n_hours"))
    )
    keys = ["month_start", "family", "gtp"]
    totals = monthly.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        F.sum("n_hours").alias("n_hours"),
        F.sum("energy_kwh").alias("energy_kwh"),
        (actual_kwh / max_possible_kwh).alias("capacity_factor"),
    )
    level = (
        F.when(F.col("family").isNull(), "fleet")
        .when(F.col("gtp").isNull(), "family")
        .otherwise("station")
    )
    return totals.select(level.alias("level"), "*").fillna("ALL", ["family", "gtp"])


def estimate_missing_output(
    actuals: DataFrame,
    latest_weather: DataFrame,
    as_of: datetime,
    lookback_hours: int = 29 * 24,
) -> DataFrame:
    """Return `energy_kwh` and `origin` for every completed hour since each station's first actual.

    Hours with an actual are `metered`. Missing hours are `estimated`: 0 if there is no solar
    radiation, otherwise the radiation times the output-to-radiation ratio of the metered daylight
    hours in the preceding `lookback_hours`. If the radiation or that ratio is unavailable, the hour
    is `unknown`. Estimates are never derived from other estimates.
    """
    fact = F.col("fact")
    radiation = F.col("sunlight")
    keys = ["gtp", "hour_start"]
    first_hour = F.col("first")
    last_hour = ntz_literal(as_of) - hours_interval(1)
    observations = checkpoint_to_shared_folder(
        union_batches(
            actuals.select("gtp", "dt", "fact", F.lit(True).alias("read")),
            latest_weather.selectExpr(
                "gtp", "datetime_msc AS dt", "solarradiation AS sunlight"
            ),
        )
        .groupBy("gtp", period_start(F.col("dt"), "1 hour").alias("hour_start"))
        .agg(*(F.max(name).alias(name) for name in ("fact", "sunlight", "read")))
    )
    exploded_hours = F.explode(
        F.when(
            first_hour <= last_hour,
            F.sequence(first_hour, last_hour, hours_interval(1)),
        )
    )
    station_starts = (
        observations.filter("read")
        .groupBy("gtp")
        .agg(F.min("hour_start").alias("first"))
    )
    hourly_spine = station_starts.select("gtp", exploded_hours.alias("hour_start"))
    series = hourly_spine.join(hint_shuffle_join(observations), keys, "left")

    # The series has a row for every hour, so a rolling sum is the difference of two running totals.
    station_window = Window.partitionBy("gtp").orderBy("hour_start")
    sum_inputs = {"yield": fact, "light": radiation, "n": F.lit(1)}
    for name, value in sum_inputs.items():
        running_total = F.sum(
            F.when(fact.isNotNull() & (radiation > 0), value).otherwise(0)
        ).over(station_window)
        series = series.withColumn(name, running_total)
    rolling_sums = {
        name: F.col(name) - F.lag(name, lookback_hours + 1, 0).over(station_window)
        for name in sum_inputs
    }
    estimate = F.when(radiation <= 0, 0.0).when(
        (radiation > 0) & (rolling_sums["n"] > 0),
        F.greatest(
            F.try_divide(radiation * rolling_sums["yield"], rolling_sums["light"]),
            F.lit(0.0),
        ),
    )
    origin = F.when(fact.isNotNull(), "metered").when(
        F.isnotnull("energy_kwh"), "estimated"
    )
    return series.withColumn("energy_kwh", F.coalesce(fact, estimate)).select(
        *keys, origin.otherwise("unknown").alias("origin"), "energy_kwh"
    )
