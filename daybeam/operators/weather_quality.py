"""Data profiling and load completeness checks for the weather history."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybeam.config import HOURS_PER_DOWNLOAD
from daybeam.functions.times import lead_days, month_start
from daybeam.operators.datasets import daily_vintages, resolve_vintage_ties
from daybeam.operators.responses import HTTP_OK
from daybeam.operators.series import aggregate_each, union_batches
from daybeam.schemas import MEASURES, STATION_HOUR_KEYS

# 2^15 registers give a HyperLogLog sketch a standard error of 0.6 percent.
_SKETCH_BITS = 15

# A KLL sketch (Karnin, Lang and Liberty, 2016) of this size has a rank error of about 0.04 percent.
_QUANTILE_SKETCH_SIZE = 8000


def load_audit(df: DataFrame, *keys: str) -> DataFrame:
    """Count rows, the equivalent number of complete downloads, and distinct stations."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("n_rows"),
        F.floor(F.count("*") / HOURS_PER_DOWNLOAD).alias("n_stations_estimated"),
        F.count_distinct("gtp").alias("n_stations"),
    )


def find_missing_loads(
    weather: DataFrame, responses: DataFrame, last_day: date
) -> DataFrame:
    """Find each station's date ranges with no stored weather, from its first load to `last_day`.

    `n_landed` counts the days in a range that have a successful response waiting to be loaded.
    """
    day = F.to_date("loadtime").alias("day")
    station_days = (
        union_batches(
            weather.select("gtp", day, F.lit(True).alias("stored")),
            responses.filter(F.col("status") == HTTP_OK).select("gtp", day),
        )
        .groupBy("gtp", "day")
        .agg(F.max("stored").isNotNull().alias("stored"))
        .filter(F.col("day") <= last_day)
    )
    station_window = Window.partitionBy("gtp")
    last_load = F.max(F.when(F.col("stored"), F.col("day"))).over(
        station_window.orderBy("day")
    )
    next_load = F.coalesce(
        F.lead("last_load").over(station_window.orderBy("last_load")),
        F.lit(last_day + timedelta(days=1)),
    )
    return (
        station_days.withColumn("last_load", last_load)
        .groupBy("gtp", "last_load")
        .agg(F.count_if(~F.col("stored")).cast("int").alias("n_landed"))
        .withColumn("next_load", next_load)
        .select(
            "gtp",
            F.date_add("last_load", 1).alias("first_date"),
            F.date_sub("next_load", 1).alias("last_date"),
            (F.datediff("next_load", "last_load") - 1).alias("n_days"),
            "n_landed",
        )
        .filter(F.col("n_days") > 0)
    )


def build_quality_profile(weather: DataFrame) -> DataFrame:
    """Compute the null count, zero count, min, max and mean of each measure per load date."""

    def build_profile_aggs(measure: str) -> dict[str, str]:
        return {
            "n_rows": "count(*)",
            "n_null": f"count(*) - count({measure})",
            "n_zero": f"count_if({measure} = 0)",
            "min_value": f"min({measure})",
            "max_value": f"max({measure})",
            "mean_value": f"try_divide(sum({measure}), count({measure}))",
        }

    with_load_date = weather.withColumn("load_date", F.to_date("loadtime"))
    return aggregate_each(
        with_load_date, ["load_date"], "measure", MEASURES, build_profile_aggs
    )


def compute_monthly_quantiles(
    weather: DataFrame, percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Compute approximate quantiles per measure and calendar month. Each is an observed value."""
    percentiles_sql = ", ".join(f"{pct:d}" for pct in percentiles)
    fractions_sql = ", ".join(f"{pct / 100}D" for pct in percentiles)

    def build_quantile_aggs(measure: str) -> dict[str, str]:
        sketch = f"kll_sketch_agg_double({measure}, {_QUANTILE_SKETCH_SIZE})"
        quantiles = f"kll_sketch_get_quantile_double({sketch}, array({fractions_sql}))"
        quantile_map = f"map_from_arrays(array({percentiles_sql}), {quantiles})"
        return {
            "n": f"count({measure})",
            "points": f"if(count({measure}) > 0, {quantile_map}, NULL)",
        }

    return (
        weather.withColumn("month", F.month("datetime_msc"))
        .transform(aggregate_each, ["month"], "measure", MEASURES, build_quantile_aggs)
        .select("*", F.explode("points").alias("pct", "quantile_value"))
        .select("measure", "month", "pct", "n", "quantile_value")
    )


def estimate_history_size(weather: DataFrame) -> DataFrame:
    """Count rows and estimate distinct station-hours and stations, per load month and overall.

    The overall estimates merge the monthly sketches, so the history is scanned only once.
    """
    monthly = weather.groupBy(month_start(F.col("loadtime")).alias("month_start")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64(*STATION_HOUR_KEYS), _SKETCH_BITS).alias(
            "station_hours"
        ),
        F.hll_sketch_agg(F.xxhash64("gtp"), _SKETCH_BITS).alias("n_stations"),
    )
    overall = monthly.agg(
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        F.hll_union_agg("station_hours").alias("station_hours"),
        F.hll_union_agg("n_stations").alias("n_stations"),
    )
    return union_batches(monthly, overall).select(
        F.coalesce(F.date_format("month_start", "yyyy-MM"), F.lit("ALL")).alias(
            "period"
        ),
        "n_rows",
        F.hll_sketch_estimate("station_hours").alias("station_hours"),
        F.hll_sketch_estimate("n_stations").alias("n_stations"),
    )


def compute_forecast_revisions(
    weather: DataFrame,
    measures: Sequence[str] = ("temp", "cloudcover", "solarradiation"),
) -> DataFrame:
    """Compute the mean absolute deviation from the day-ahead forecast per station and lead time."""
    lead, final = F.col("lead_days"), F.col("final")
    station_hour_window = Window.partitionBy(*STATION_HOUR_KEYS)
    day_ahead_forecast = F.max(F.when(lead == 1, F.struct(*measures))).over(
        station_hour_window
    )
    mean_abs_changes = (
        F.avg(F.abs(F.col(name) - final[name])).alias(f"{name}_change")
        for name in measures
    )
    return (
        daily_vintages(resolve_vintage_ties(weather, *measures))
        .withColumn("lead_days", lead_days(F.col("datetime_msc"), F.col("loadtime")))
        .withColumn("final", day_ahead_forecast)
        .filter((lead >= 2) & final.isNotNull())
        .groupBy("gtp", "lead_days")
        .agg(F.count("*").alias("n_pairs"), *mean_abs_changes)
    )


def build_compaction_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare row counts per load date before and after compaction, and summarise what remains."""
    load_date = F.to_date("loadtime").alias("load_date")
    after_stats = after.groupBy(load_date).agg(
        F.count("*").alias("rows_after"),
        F.count_distinct("gtp").alias("n_stations"),
        F.sum("solarradiation").alias("radiation_sum"),
    )
    return (
        before.groupBy(load_date)
        .agg(F.count("*").alias("rows_before"))
        .join(after_stats, "load_date", "left")
        .fillna(0, ["rows_after", "n_stations"])
    )
