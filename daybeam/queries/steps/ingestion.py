"""Ingestion steps that transform raw API responses into weather history rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybeam.functions import payload, times
from daybeam.operators import responses, series
from daybeam.plans import appends
from daybeam.queries.snapshot import open_run


def _hours(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_df = responses.get_valid_responses(open_run(spark, data_dir).responses())
    return responses.flatten_hours(valid_df)


def _count_hours(hours: DataFrame, *keys: str | Column) -> DataFrame:
    return hours.groupBy(*keys).agg(F.count("*").alias("n_hours"))


def parse_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the time zone offset and day count from each response body, regardless of status."""
    responses_df = open_run(spark, data_dir).responses()
    parsed_payload = payload.parse_payload(F.col("body"), with_hours=False)
    return responses_df.withColumn("payload", parsed_payload).select(
        "gtp",
        "loadtime",
        "payload.tzoffset",
        F.array_size("payload.days").alias("n_days"),
    )


def route_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each response with its route: `usable` or its quarantine reason."""
    validated_df = responses.validate_responses(open_run(spark, data_dir).responses())
    route = F.coalesce("reason", F.lit("usable"))
    return validated_df.select("gtp", "loadtime", "status", route.alias("route"))


def flatten_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid responses to one row per hour, keeping the raw API field values."""
    columns = (
        "gtp",
        "loadtime",
        "tzoffset",
        "day",
        "time",
        "sunrise",
        "sunset",
        "conditions",
    )
    return _hours(spark, data_dir).select(*columns)


def local_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct day and time pair with its row count and parsed local timestamp."""
    local_time = times.local_timestamp(F.col("day"), F.col("time"))
    return _count_hours(_hours(spark, data_dir), "day", "time").withColumn(
        "datetime", local_time
    )


def to_market_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct local time and time zone offset with its row count and market time."""
    local_time = times.local_timestamp(F.col("day"), F.col("time")).alias("datetime")
    counts_df = _count_hours(_hours(spark, data_dir), local_time, "tzoffset")
    market_time = times.to_market_time(F.col("datetime"), F.col("tzoffset"))
    return counts_df.withColumn("datetime_msc", market_time)


def flatten_preciptype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the precipitation type arrays to strings and count the rows per value."""
    preciptype = payload.flatten_preciptype(F.col("preciptype"))
    return _count_hours(_hours(spark, data_dir), preciptype.alias("preciptype"))


def clean_solarenergy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per cleaned solar energy value, split by whether the raw value was missing."""
    raw_value = F.col("solarenergy")
    return _count_hours(
        _hours(spark, data_dir),
        payload.clean_solarenergy(raw_value).alias("solarenergy"),
        payload.parse_number(raw_value).isNull().alias("was_missing"),
    )


def conform_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform hourly rows to the weather history schema, before filtering and null filling."""
    return responses.conform_weather(_hours(spark, data_dir))


def trim_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep rows with a valid timestamp within their download's horizon, before null filling."""
    return responses.trim_horizon(conform_weather(spark, data_dir))


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the trimmed rows, producing the rows to be written."""
    return responses.fill_missing(trim_horizon(spark, data_dir))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored weather history with the new rows."""
    history_df = open_run(spark, data_dir).site.weather_history.read()
    return series.union_batches(history_df, fill_missing(spark, data_dir))


def append_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the new rows to the weather history and return the write log."""
    run = open_run(spark, data_dir)
    appends.append_weather(run.site, fill_missing(spark, data_dir), run.name)
    return run.site.write_log.read()
