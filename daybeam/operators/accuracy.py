"""Accuracy reports for published forecasts.

`errors` is the result of `published.day_ahead_errors`: at most one row per station, model and
clock hour.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybeam.config import RULES, Rules
from daybeam.functions.metrics import error_metrics, r2_score, rmse, sum_positive
from daybeam.functions.stations import station_family
from daybeam.functions.times import hours_interval, lead_days, month_start
from daybeam.operators.datasets import latest_vintage, prune_trailing_columns
from daybeam.operators.joins import (
    fits_broadcast,
    skew_safe_left_join,
    hint_shuffle_join,
)
from daybeam.operators.published import (
    FORECAST_HOUR_KEYS,
    filter_issued_on_time,
    join_errors,
)
from daybeam.operators.registry import get_station_capacities
from daybeam.operators.series import aggregate_each, deduplicate_by_key, union_batches
from daybeam.session import checkpoint_to_shared_folder

# When a day-ahead forecast is made, the last fully metered day is two days before its target.
PERSISTENCE_LAG_HOURS = 48


def forecast_accuracy(errors: DataFrame) -> DataFrame:
    """Compute each model's bias, MAE, RMSE and R-squared, per station and fleet-wide."""
    keys = ["id_foreca", "gtp"]
    metrics_df = errors.groupingSets([keys, keys[:1]], *keys).agg(
        F.count("*").alias("n_hours"),
        *error_metrics(F.col("error")),
        r2_score(F.col("fact"), F.col("value")).alias("r2"),
    )
    level = F.when(F.col("gtp").isNull(), "fleet").otherwise("station")
    return metrics_df.select(level.alias("level"), "*").fillna("ALL", ["gtp"])


def accuracy_by_lead_and_hour(published: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute error metrics by model, lead days and hour of day, using each lead's latest run."""
    on_time_df = filter_issued_on_time(published).withColumn(
        "lead_days", lead_days(F.col("dt"), F.col("load_time"))
    )
    return (
        deduplicate_by_key(
            on_time_df, [*FORECAST_HOUR_KEYS, "lead_days"], ["load_time"]
        )
        .transform(join_errors, actuals)
        .groupBy("id_foreca", "lead_days", F.hour("dt").alias("hour"))
        .agg(F.count("*").alias("n"), *error_metrics(F.col("error")))
    )


def model_leaderboard(errors: DataFrame) -> DataFrame:
    """Rank models by MAE per station and month, using only the hours that all of them forecast."""
    month_window = Window.partitionBy("gtp", "month_start")
    hour_window = Window.partitionBy("gtp", "month_start", "dt")
    return (
        errors.withColumn("month_start", month_start(F.col("dt")))
        .withColumn(
            "competitors", F.size(F.collect_set("id_foreca").over(month_window))
        )
        .withColumn("present", F.count("*").over(hour_window))
        .filter(F.col("present") == F.col("competitors"))
        .groupBy("gtp", "month_start", "id_foreca")
        .agg(F.count("*").alias("n_hours"), F.avg(F.abs("error")).alias("mae"))
        .withColumn("model_rank", F.rank().over(month_window.orderBy("mae")))
    )


def persistence_skill(errors: DataFrame, actuals: DataFrame) -> DataFrame:
    """Compute each model's RMSE skill score against repeating the last fully metered day."""
    baseline_df = actuals.filter(F.col("fact").isNotNull()).select(
        "gtp",
        (F.col("dt") + hours_interval(PERSISTENCE_LAG_HOURS)).alias("dt"),
        F.col("fact").alias("baseline"),
    )
    return (
        errors.join(hint_shuffle_join(baseline_df), ["gtp", "dt"])
        .groupBy("gtp", "id_foreca")
        .agg(
            F.count("*").alias("n_hours"),
            rmse(F.col("error")).alias("model_rmse"),
            rmse(F.col("baseline") - F.col("fact")).alias("baseline_rmse"),
        )
        .withColumn("skill", 1 - F.try_divide("model_rmse", "baseline_rmse"))
    )


def uplift_sweep(
    errors: DataFrame, percents: Iterable[int] = range(-10, 21), rules: Rules = RULES
) -> DataFrame:
    """Compute the in-house model's over- and under-forecast per family and candidate uplift."""
    published_percent = round(100 * rules.uplift, 9)

    def build_aggregations(percent: int) -> dict[str, str]:
        adjusted_value = f"value * {100 + percent} / {published_percent}D"
        return {
            "n_hours": "count(*)",
            "over_kwh": f"sum(greatest({adjusted_value} - fact, 0D))",
            "under_kwh": f"sum(greatest(fact - {adjusted_value}, 0D))",
        }

    return (
        errors.filter(F.col("id_foreca") == rules.model_id)
        .withColumn("family", station_family(F.col("gtp")))
        .transform(
            aggregate_each, ["family"], "uplift_percent", percents, build_aggregations
        )
        .withColumn("mae", (F.col("over_kwh") + F.col("under_kwh")) / F.col("n_hours"))
    )


def fleet_imbalance(errors: DataFrame) -> DataFrame:
    """Compute each model's daily market imbalance, netting station errors within each hour."""
    day_keys = ["id_foreca", "market_date"]
    # A single pass yields hourly subtotals to net the errors and station subtotals for the count.
    subtotals_df = (
        errors.withColumns({"market_date": F.to_date("dt"), "hour": F.hour("dt")})
        .groupingSets(
            [[*day_keys, "hour"], [*day_keys, "gtp"]], *day_keys, "hour", "gtp"
        )
        .agg(
            F.sum("value").alias("forecast"),
            F.sum("fact").alias("actual"),
            F.sum(F.abs("error")).alias("gross"),
            F.sum("error").alias("net"),
        )
    )

    def hourly_subtotal(name: str) -> Column:
        return F.when(F.col("hour").isNotNull(), F.col(name))

    return subtotals_df.groupBy(*day_keys).agg(
        F.count("gtp").alias("n_stations"),
        F.sum(hourly_subtotal("forecast")).alias("forecast_kwh"),
        F.sum(hourly_subtotal("actual")).alias("actual_kwh"),
        F.sum(hourly_subtotal("gross")).alias("gross_error_kwh"),
        sum_positive(hourly_subtotal("net")).alias("shortfall_kwh"),
        sum_positive(-hourly_subtotal("net")).alias("surplus_kwh"),
    )


def daily_errors(errors: DataFrame) -> DataFrame:
    """Sum forecast, actual and absolute error over metered hours, per station, model and day."""
    return errors.groupBy("gtp", "id_foreca", F.to_date("dt").alias("market_date")).agg(
        F.count("fact").alias("n_hours"),
        F.sum(F.when(F.isnotnull("fact"), F.col("value"))).alias("forecast_kwh"),
        F.sum("fact").alias("actual_kwh"),
        F.sum(F.abs("error")).alias("abs_error_kwh"),
    )


def worst_days(
    errors: DataFrame, weather: DataFrame, top_n: int = 5, rules: Rules = RULES
) -> DataFrame:
    """Return the in-house model's worst days per station with the latest cloud and snow forecast.

    `weather` may contain every vintage. The days are selected first, so that only their vintages
    need to be sorted.
    """
    rank_window = Window.partitionBy("gtp").orderBy(
        F.desc("abs_error_kwh"), "market_date"
    )
    worst_df = checkpoint_to_shared_folder(
        daily_errors(errors.filter(F.col("id_foreca") == rules.model_id))
        .withColumn("day_rank", F.row_number().over(rank_window))
        .filter(F.col("day_rank") <= top_n)
    )
    day = F.to_date("datetime_msc")
    worst_day_keys = worst_df.select(F.col("gtp").alias("station"), "market_date")
    if fits_broadcast(worst_day_keys):
        join_condition = (F.col("gtp") == F.col("station")) & (
            day == F.col("market_date")
        )
        weather = weather.join(F.broadcast(worst_day_keys), join_condition, "left_semi")
    latest_weather = latest_vintage(
        prune_trailing_columns(weather, "cloudcover", "snowdepth")
    )
    daily_weather = latest_weather.groupBy("gtp", day.alias("market_date")).agg(
        F.avg("cloudcover").alias("mean_cloudcover"),
        F.max("snowdepth").alias("max_snowdepth"),
    )
    return worst_df.join(
        hint_shuffle_join(daily_weather), ["gtp", "market_date"], "left"
    ).select(
        "gtp",
        "day_rank",
        "market_date",
        "n_hours",
        "abs_error_kwh",
        "forecast_kwh",
        "actual_kwh",
        "mean_cloudcover",
        "max_snowdepth",
    )


def _positive_capacities(stations: DataFrame) -> DataFrame:
    return get_station_capacities(stations).filter(F.col("def_power") > 0)


def error_bands(
    errors: DataFrame, stations: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Compute P10, P50 and P90 of the error relative to capacity, per model and hour of day.

    The percentiles come from a mergeable sketch whose rank error is at most `1 / accuracy`.
    """
    relative_error = F.try_divide("error", "def_power")
    percentiles = F.percentile_approx(relative_error, [0.1, 0.5, 0.9], accuracy)
    return (
        errors.join(_positive_capacities(stations), "gtp")
        .groupBy("id_foreca", F.hour("dt").alias("hour"))
        .agg(
            F.count("*").alias("n"),
            percentiles[0].alias("p10"),
            percentiles[1].alias("p50"),
            percentiles[2].alias("p90"),
        )
    )


def forecast_intervals(
    forecasts: DataFrame,
    recent_errors: DataFrame,
    stations: DataFrame,
    n_levels: int = 5,
) -> DataFrame:
    """Add `low` and `high`, a prediction interval covering about 80 percent of daylight hours.

    Errors from the preceding weeks are normalized by capacity and grouped by model and forecast
    level: zero output, or one of `n_levels` capacity buckets. Night hours (no output forecast and
    none observed at that station and hour) get their own bucket so that they cannot narrow the
    daytime intervals. `n` is the sample size; if it is 0, the interval spans the full range.

    Both bounds are rounded outwards to the 100 kWh metering resolution and clamped between 0 and
    capacity. Stations without a capacity fall back to their maximum forecast across all models.
    """
    value = F.col("value")
    capacity = F.col("capacity")
    max_forecast = F.greatest(F.max("most").over(Window.partitionBy("gtp")), F.lit(0.0))
    profiles_df = checkpoint_to_shared_folder(
        union_batches(forecasts, recent_errors.withColumn("lit", F.col("fact") > 0))
        .groupBy("gtp", F.hour("dt").alias("hour"))
        .agg(F.max(value).alias("most"), F.bool_or("lit").alias("lit"))
        .join(_positive_capacities(stations), "gtp", "left")
        .select(
            "gtp",
            "hour",
            "lit",
            F.coalesce("def_power", max_forecast).alias("capacity"),
        )
    )

    def add_level(df: DataFrame) -> DataFrame:
        bucket = F.greatest(F.ceil(n_levels * F.try_divide(value, capacity)), F.lit(0))
        level = F.when(
            (value > 0) | F.col("lit"), F.least(bucket, F.lit(n_levels))
        ).otherwise(-1)
        hourly_df = df.withColumn("hour", F.hour("dt"))
        return skew_safe_left_join(hourly_df, profiles_df, ["gtp", "hour"]).withColumn(
            "level", level
        )

    def compute_bound(
        index: int, round_fn: Callable[[Column], Column], default: Column
    ) -> Column:
        bound = 100 * round_fn(
            F.round((value - capacity * F.col("points")[index]) / 100, 6)
        )
        return F.least(F.greatest(F.coalesce(bound, default), F.lit(0.0)), capacity)

    relative_error = F.try_divide("error", capacity)
    keys = ["id_foreca", "level"]
    percentiles = F.percentile_approx(relative_error, [0.1, 0.9]).alias("points")
    bands_df = (
        add_level(recent_errors)
        .groupBy(*keys)
        .agg(F.count(relative_error).alias("n"), percentiles)
    )
    return skew_safe_left_join(
        add_level(forecasts), checkpoint_to_shared_folder(bands_df), keys
    ).select(
        *forecasts.columns,
        compute_bound(1, F.floor, F.lit(0.0)).alias("low"),
        compute_bound(0, F.ceil, capacity).alias("high"),
        F.zeroifnull("n").alias("n"),
    )
