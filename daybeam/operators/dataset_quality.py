"""Data quality checks on model inputs: missing labels, suspect labels and out-of-range features."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybeam.config import RULES, Rules
from daybeam.functions.metrics import has_multiple_values
from daybeam.functions.times import (
    hours_interval,
    ntz_literal,
    local_timestamp,
    month_start,
    period_start,
)
from daybeam.operators.datasets import drop_zero_labels, join_actuals
from daybeam.operators.limits import join_caps
from daybeam.operators.registry import filter_station_families
from daybeam.operators.series import aggregate_each, union_batches
from daybeam.schemas import MODEL_MEASURES


def label_outcomes(past_weather: DataFrame, actuals: DataFrame) -> DataFrame:
    """Count each station's past weather hours by outcome: fitted, or the reason for exclusion."""
    weather_time = F.col("datetime_msc")
    reading_time = F.col("dt")
    actual = F.col("fact")
    outcome = (
        F.when(reading_time.isNull(), "no_reading")
        .when(reading_time != weather_time, "time_mismatch")
        .when(actual.isNull(), "null_fact")
        .when(actual == 0, "zero_fact")
        .otherwise("fitted")
    )
    readings_df = actuals.withColumn("clock_hour", period_start(reading_time, "1 hour"))
    # Readings without weather are excluded from `n_hours`, but show that the station has a meter.
    counts_df = (
        past_weather.withColumn("clock_hour", period_start(weather_time, "1 hour"))
        .join(readings_df, ["gtp", "clock_hour"], "full")
        .groupBy("gtp", outcome.alias("outcome"))
        .agg(
            F.count(weather_time).alias("n_hours"),
            F.count(reading_time).alias("n_metered"),
        )
    )
    station_window = Window.partitionBy("gtp")
    has_meter = F.sum("n_metered").over(station_window) > 0
    return counts_df.select(
        "gtp",
        F.when(has_meter, F.col("outcome")).otherwise("no_meter").alias("outcome"),
        "n_hours",
        F.try_divide("n_hours", F.sum("n_hours").over(station_window)).alias("share"),
    ).filter(F.col("n_hours") > 0)


def daylight_outages(train: DataFrame, min_radiation: float = 200.0) -> DataFrame:
    """Find runs of consecutive hours with no output despite high forecast solar radiation."""
    timestamp = F.col("datetime_msc")
    time_window = Window.partitionBy("gtp").orderBy(timestamp)
    is_consecutive = (timestamp - F.lag(timestamp).over(time_window)).eqNullSafe(
        hours_interval(1)
    )
    return (
        train.filter((F.col("fact") <= 0) & (F.col("solarradiation") >= min_radiation))
        .withColumn("starts_spell", ~is_consecutive)
        .withColumn(
            "first_dt",
            F.max(F.when(F.col("starts_spell"), timestamp)).over(time_window),
        )
        .groupBy("gtp", "first_dt")
        .agg(
            F.max(timestamp).alias("last_dt"),
            F.count("*").alias("n_hours"),
            F.avg("solarradiation").alias("mean_radiation"),
        )
    )


def nighttime_output(latest_weather: DataFrame, actuals: DataFrame) -> DataFrame:
    """Find the local dates on which a station's meter showed output between sunset and sunrise."""
    hour_start = F.col("datetime")
    actual = F.col("fact")
    sunrise = F.col("sunrise")
    sunset = F.col("sunset")
    local_date = F.to_date(hour_start)
    is_night = (hour_start + hours_interval(1) <= sunrise) | (hour_start >= sunset)
    return (
        join_actuals(latest_weather, actuals)
        .filter(actual > 0)
        .withColumn("sunrise", local_timestamp(local_date.cast("string"), sunrise))
        .withColumn("sunset", local_timestamp(local_date.cast("string"), sunset))
        .filter(sunrise.isNotNull() & sunset.isNotNull())
        .groupBy("gtp", local_date.alias("local_date"))
        .agg(
            F.count_if(is_night).alias("dark_hours"),
            F.sum(F.when(is_night, actual)).alias("dark_kwh"),
            F.sum(actual).alias("day_kwh"),
        )
        .filter(F.col("dark_hours") > 0)
    )


def estimate_clock_shift(train: DataFrame) -> DataFrame:
    """Estimate by how many minutes metered output lags forecast radiation, per station and month.

    The shift is the angle between the output-weighted and radiation-weighted circular means of the
    hour of day, so daylight that spans market midnight needs no special handling.
    """
    angle = F.col("hour") * (math.tau / 24)

    def resultant_vector(weight_col: str) -> tuple[Column, Column]:
        weight = F.when(F.col(weight_col) > 0, F.col(weight_col))
        return F.sum(weight * F.cos(angle)), F.sum(weight * F.sin(angle))

    (sun_x, sun_y), (output_x, output_y) = resultant_vector(
        "solarradiation"
    ), resultant_vector("fact")
    phase_shift = F.atan2(
        sun_x * output_y - sun_y * output_x, sun_x * output_x + sun_y * output_y
    )
    return (
        train.filter(F.col("solarradiation").isNotNull())
        .groupBy("gtp", month_start(F.col("datetime_msc")).alias("month_start"))
        .agg(
            F.count("*").alias("n_hours"),
            (phase_shift / math.tau * 24 * 60).alias("shift_minutes"),
        )
    )


def output_correlation(train: DataFrame) -> DataFrame:
    """Compute the correlation and regression slope of output against each measure, per station."""
    x, y = F.col("value"), F.col("fact")
    covariance = F.when(
        has_multiple_values(x) & has_multiple_values(y), F.covar_pop(x, y)
    )
    return (
        drop_zero_labels(train)
        .unpivot(["gtp", "fact"], list(MODEL_MEASURES), "measure", "value")
        .withColumn("fact", F.when(x.isNotNull(), y))
        .groupBy("gtp", "measure")
        .agg(
            F.count(x).alias("n"),
            F.try_divide(covariance, F.sqrt(F.var_pop(x) * F.var_pop(y))).alias(
                "correlation"
            ),
            F.try_divide(covariance, F.var_pop(x)).alias("slope"),
        )
    )


def feature_ranges(train_features: DataFrame, score_features: DataFrame) -> DataFrame:
    """Count daylight scoring hours outside the training range, per station and measure."""
    range_exprs = (
        f"{fn}({name}) AS {fn}_{name}"
        for name in MODEL_MEASURES
        for fn in ("min", "max")
    )
    ranges_df = train_features.groupBy("gtp").agg(
        F.count("*").alias("n_train"), *map(F.expr, range_exprs)
    )

    def build_aggregations(measure: str) -> dict[str, str]:
        out_of_range = f"solarradiation > 0 AND ({measure} < min_{measure} OR {measure} > max_{measure})"
        return {
            "n_train": "coalesce(max(n_train), 0)",
            "train_min": f"max(min_{measure})",
            "train_max": f"max(max_{measure})",
            "n_checked": "count_if(solarradiation > 0)",
            "n_outside": f"nvl2(max(n_train), count_if({out_of_range}), NULL)",
        }

    joined_df = score_features.join(ranges_df, "gtp", "left")
    return aggregate_each(
        joined_df, ["gtp"], "measure", MODEL_MEASURES, build_aggregations
    )


def scoring_coverage(
    scoring_df: DataFrame,
    caps: DataFrame,
    stations: DataFrame,
    as_of: datetime,
    rules: Rules = RULES,
) -> DataFrame:
    """Count total, stale and uncapped hours for each station that is or should be forecast."""
    timestamp = F.col("datetime_msc")
    expected_stations = filter_station_families(stations, rules.families).select("gtp")
    return (
        union_batches(join_caps(scoring_df, caps), expected_stations)
        .groupBy("gtp")
        .agg(
            F.count(timestamp).alias("n_rows"),
            F.count_if(F.col("loadtime") < ntz_literal(as_of.date())).alias("n_stale"),
            F.count_if(timestamp.isNotNull() & F.col("cap").isNull()).alias(
                "n_uncapped"
            ),
            F.min(timestamp).alias("first_dt"),
            F.max(timestamp).alias("last_dt"),
        )
    )
