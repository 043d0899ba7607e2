"""Parse raw weather API responses into clean hourly rows. No parsing step requires a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeam.config import RULES, Rules
from daybeam.functions.payload import (
    NUMBER_FIELDS,
    clean_solarenergy,
    finite_or_null,
    flatten_preciptype,
    parse_payload,
)
from daybeam.functions.times import local_timestamp, run_bounds, to_market_time
from daybeam.operators.joins import skew_safe_left_join
from daybeam.schemas import HOURLY_FIELDS, QUARANTINE, WEATHER
from daybeam.session import checkpoint_to_shared_folder

HTTP_OK = 200


def validate_responses(responses: DataFrame, with_hours: bool = False) -> DataFrame:
    """Add the parsed `payload` and a failure `reason`, which is null for valid responses."""
    status = F.col("status")
    payload = F.col("payload")
    reason = (
        F.when(status.isNull(), "no_answer")
        .when(status != HTTP_OK, "bad_status")
        .when(payload["tzoffset"].isNotNull() & (F.size(payload["days"]) > 0), None)
        .otherwise("bad_body")
    )
    parsed = F.when(status == HTTP_OK, parse_payload(F.col("body"), with_hours))
    # The explode blocks predicate pushdown, so filtering on `reason` never re-parses the body.
    return responses.withColumn("payload", F.explode(F.array(parsed))).withColumn(
        "reason", reason
    )


def _select_valid_responses(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull()).select(
        "gtp", "loadtime", "payload.*"
    )


def get_valid_responses(responses: DataFrame, with_hours: bool = True) -> DataFrame:
    """Return the valid responses, parsed into `gtp, loadtime, tzoffset, days`."""
    return _select_valid_responses(validate_responses(responses, with_hours))


def route_responses(
    responses: DataFrame, with_hours: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split responses into parsed valid responses and failures with their reason.

    The eager checkpoint reads and validates each response once, so it lands in exactly one output.
    """
    is_invalid = F.col("reason").isNotNull()
    validated = validate_responses(responses, with_hours)
    checkpointed = checkpoint_to_shared_folder(
        validated.withColumn("body", F.when(is_invalid, F.col("body")))
    )
    return _select_valid_responses(checkpointed), checkpointed.filter(
        is_invalid
    ).select(*QUARANTINE.names)


def flatten_hours(valid_responses: DataFrame) -> DataFrame:
    """Explode responses into one row per day and hour, leaving the raw API values unchanged."""
    response_cols = ("gtp", "loadtime", "tzoffset")
    days = valid_responses.select(*response_cols, F.inline("days")).withColumnRenamed(
        "datetime", "day"
    )
    return days.select(
        *response_cols, "day", "sunrise", "sunset", F.inline("hours")
    ).select(
        *response_cols,
        "day",
        "sunrise",
        "sunset",
        F.col("datetime").alias("time"),
        *HOURLY_FIELDS
    )


def conform_weather(flat: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Add the market time to flattened hourly rows and conform them to the `WEATHER` schema."""
    typed_cols = {name: finite_or_null(F.col(name)) for name in NUMBER_FIELDS} | {
        "datetime": local_timestamp(F.col("day"), F.col("time")),
        "solarenergy": clean_solarenergy(F.col("solarenergy")),
        "preciptype": flatten_preciptype(F.col("preciptype")),
    }
    market_time = to_market_time(
        F.col("datetime"), F.col("tzoffset"), rules.market_offset
    )
    return (
        flat.withColumns(typed_cols).withColumn("datetime_msc", market_time).to(WEATHER)
    )


def fill_missing(weather: DataFrame) -> DataFrame:
    """Fill nulls with 0 in numeric columns and "0" in string columns."""
    return weather.fillna(0).fillna("0")


def trim_horizon(weather: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Drop rows whose market time is null or falls before the horizon after time zone conversion.

    The horizon is derived from each row's `loadtime`, so a backlog is handled like a fresh load.
    """
    horizon_start = run_bounds(F.col("loadtime"), rules)["horizon_start"]
    return weather.filter(F.col("datetime_msc") >= horizon_start)


def build_weather_rows(valid_responses: DataFrame, rules: Rules = RULES) -> DataFrame:
    """Transform parsed responses into weather history rows."""
    return (
        flatten_hours(valid_responses)
        .transform(conform_weather, rules)
        .transform(trim_horizon, rules)
        .transform(fill_missing)
    )


def build_failure_report(
    failed_responses: DataFrame, valid_responses: DataFrame
) -> DataFrame:
    """List each failure and flag whether its station got a valid response on the same day."""
    load_date = F.to_date("loadtime").alias("load_date")
    success_dates = (
        valid_responses.select("gtp", load_date)
        .distinct()
        .withColumn("recovered", F.lit(True))
    )
    failures = failed_responses.select(
        "gtp",
        "loadtime",
        "status",
        "reason",
        F.length("body").alias("body_chars"),
        load_date,
    )
    return (
        skew_safe_left_join(
            failures, checkpoint_to_shared_folder(success_dates), ["gtp", "load_date"]
        )
        .drop("load_date")
        .fillna(False, ["recovered"])
    )
