"""Queries on the published forecast table, which holds overlapping and duplicate model runs."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybeam.functions.times import lead_days
from daybeam.operators.joins import skew_safe_left_join, hint_shuffle_join
from daybeam.operators.registry import get_station_capacities
from daybeam.operators.series import (
    explode_dates,
    interpolate_gaps,
    deduplicate_by_key,
    union_batches,
)

FORECAST_HOUR_KEYS = ("gtp", "dt", "id_foreca")
FORECAST_RUN_KEYS = ("gtp", "id_foreca", "load_time")

# A value counts as above capacity only if it exceeds it by more than this margin, in kWh.
CAPACITY_TOLERANCE = 0.001

HOURS_PER_DAY = 24


def get_latest_forecasts(published: DataFrame) -> DataFrame:
    """Return the latest row by `load_time` for each station, hour and model."""
    return deduplicate_by_key(published, FORECAST_HOUR_KEYS, ["load_time"])


def _deduplicate_run_hours(published: DataFrame) -> DataFrame:
    return published.groupBy(*FORECAST_RUN_KEYS, "dt").agg(
        F.max("value").alias("value")
    )


def get_current_forecasts(published: DataFrame) -> DataFrame:
    """Return the current value, previous value and run count per station, hour and model."""
    runs = _deduplicate_run_hours(published)
    recency_rank = F.row_number().over(
        Window.partitionBy(*FORECAST_HOUR_KEYS).orderBy(F.desc("load_time"))
    )
    # Filtering on the rank lets each map task shuffle only its two latest runs per forecast hour.
    previous_runs = (
        runs.withColumn("age", recency_rank)
        .filter(F.col("age") == 2)
        .select(*FORECAST_HOUR_KEYS, F.col("value").alias("previous_value"))
    )
    return (
        union_batches(runs, previous_runs)
        .groupBy(*FORECAST_HOUR_KEYS)
        .agg(
            F.max("load_time").alias("load_time"),
            F.max_by("value", "load_time").alias("value"),
            F.max("previous_value").alias("previous_value"),
            F.count("load_time").alias("n_runs"),
        )
    )


def fill_run_gaps(published: DataFrame) -> DataFrame:
    """Deduplicate each run to one row per hour and interpolate its null values."""
    run_hours = _deduplicate_run_hours(published).withColumn(
        "was_gap", F.col("value").isNull()
    )
    return interpolate_gaps(run_hours, "value", FORECAST_RUN_KEYS, "dt")


def _is_issued_on_time() -> Column:
    return F.col("value").isNotNull() & (
        lead_days(F.col("dt"), F.col("load_time")) >= 1
    )


def filter_issued_on_time(published: DataFrame) -> DataFrame:
    """Keep non-null forecasts that were written before their target date."""
    return published.filter(_is_issued_on_time())


def day_ahead_coverage(published: DataFrame, today: date) -> DataFrame:
    """Count on-time, late and missing station-hours per model and market date.

    A model is expected to cover a station from its first forecast date through `today`, or through
    its last forecast date if that is later. Of the `n_stations` expected, `n_complete` have a full
    day of on-time values and `n_skipped` have no rows. `n_empty` counts hours with only nulls, and
    `n_absent` counts hours with no row.
    """
    on_time = F.col("in_time")
    has_value = F.col("has_value")
    day = F.col("day")
    count_conditions = {
        "n_in_time": on_time,
        "n_late": has_value & ~on_time,
        "n_empty": ~has_value,
    }
    next_forecast_date = F.lead(day).over(
        Window.partitionBy("id_foreca", "gtp").orderBy(day)
    )
    daily_counts = (
        published.groupBy(*FORECAST_HOUR_KEYS)
        .agg(
            F.bool_or(_is_issued_on_time()).alias("in_time"),
            (F.count("value") > 0).alias("has_value"),
        )
        .groupBy("id_foreca", F.to_date("dt").alias("day"), "gtp")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .withColumn(
            "until", F.coalesce(next_forecast_date - 1, F.greatest(day, F.lit(today)))
        )
    )
    # Explode each forecast date to add zero-count rows for the missing dates that follow it.
    expected_days = explode_dates(
        daily_counts, "market_date", day, F.col("until")
    ).withColumns(
        {
            name: F.when(F.col("market_date") == day, F.col(name)).otherwise(0)
            for name in count_conditions
        }
    )
    hours_written = sum(map(F.col, count_conditions))
    return expected_days.groupBy("id_foreca", "market_date").agg(
        F.count("*").alias("n_stations"),
        F.count_if(F.col("n_in_time") >= HOURS_PER_DAY).alias("n_complete"),
        F.count_if(hours_written == 0).alias("n_skipped"),
        *(F.sum(name).alias(name) for name in count_conditions),
        F.sum(F.greatest(HOURS_PER_DAY - hours_written, F.lit(0))).alias("n_absent"),
    )


def join_errors(
    forecasts: DataFrame, actuals: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join forecasts to non-null actuals, adding the `fact` and `error` columns.

    A `left` join also keeps unmatched forecasts, with nulls in both columns.
    """
    valid_actuals = actuals.select("gtp", "dt", "fact").filter(
        F.col("fact").isNotNull()
    )
    joined = forecasts.join(hint_shuffle_join(valid_actuals), ["gtp", "dt"], how)
    return joined.withColumn("error", F.col("value") - F.col("fact"))


def day_ahead_errors(published: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute the error of each model's latest forecast issued before the target date."""
    return join_errors(get_latest_forecasts(filter_issued_on_time(published)), actuals)


def count_limit_violations(published: DataFrame, stations: DataFrame) -> DataFrame:
    """Count null, negative and above-capacity values per station and model."""
    value = F.col("value")
    capacity = F.col("def_power")
    return (
        skew_safe_left_join(published, get_station_capacities(stations), ["gtp"])
        .groupBy("gtp", "id_foreca")
        .agg(
            F.max(capacity).alias("capacity_kw"),
            F.count("*").alias("n_rows"),
            F.count_if(value.isNull()).alias("n_null"),
            F.count_if(value < 0).alias("n_negative"),
            F.count_if(value - capacity > CAPACITY_TOLERANCE).alias("n_above"),
            F.max(value).alias("max_value"),
        )
    )
