"""Post-processing and publication steps, demonstrated on an external model's uncapped values."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybeam.functions import metrics
from daybeam.operators import limits
from daybeam.plans import appends
from daybeam.plans.forecast import apply_limits_to_external_model
from daybeam.queries.snapshot import AS_OF, UNCAPPED_MODEL_ID, open_run
from daybeam.schemas import STATION_HOUR_KEYS


def scoring_stations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the stations in the scoring set with their hour counts."""
    return limits.scoring_stations(open_run(spark, data_dir, as_of).scoring_set())


def cap_lookback(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the labelled station-hours within the cap lookback window."""
    recent_df = limits.filter_cap_lookback(
        open_run(spark, data_dir, as_of).training_set(), as_of
    )
    return recent_df.select(*STATION_HOUR_KEYS, "hour", "fact")


def join_caps(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Join each station-hour in the horizon to its recent maximum, or null if there is none."""
    run = open_run(spark, data_dir, as_of)
    return limits.join_caps(run.scoring_set(), run.caps()).select(
        *STATION_HOUR_KEYS, "hour", "cap"
    )


def _select_limit_columns(
    spark: SparkSession, data_dir: str, as_of: datetime, *columns: str
) -> DataFrame:
    limited_df = apply_limits_to_external_model(
        open_run(spark, data_dir, as_of), UNCAPPED_MODEL_ID
    )
    return limited_df.select(*STATION_HOUR_KEYS, *columns)


def cap_fallback(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each station-hour's recent maximum and capacity with the cap resolved from them."""
    return _select_limit_columns(
        spark, data_dir, as_of, "recent_max", "def_power", "cap"
    )


def apply_uplift(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return hourly values before and after applying the uplift."""
    return _select_limit_columns(spark, data_dir, as_of, "raw_value", "uplifted")


def clamp_upper(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return hourly values before and after clamping to the cap and station capacity."""
    return _select_limit_columns(
        spark, data_dir, as_of, "uplifted", "cap", "def_power", "clamped"
    )


def floor_at_zero(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return hourly values before and after clamping negatives to zero."""
    return _select_limit_columns(spark, data_dir, as_of, "clamped", "floored")


def mask_suspect_zero(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return hourly values before and after masking zeros as gaps where the cap is positive."""
    return _select_limit_columns(spark, data_dir, as_of, "floored", "cap", "masked")


def interpolate_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return hourly values before and after interpolating gaps within each station's series."""
    return _select_limit_columns(spark, data_dir, as_of, "masked", "filled")


def reapply_cap(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return interpolated hourly values before and after reapplying the cap."""
    return _select_limit_columns(spark, data_dir, as_of, "filled", "cap", "value")


def shape_output(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Conform the capped values to the published table's five-column schema."""
    return limits.format_published_output(reapply_cap(spark, data_dir, as_of), as_of)


def append_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Append the forecast rows to the published table and return the write log."""
    run = open_run(spark, data_dir, as_of)
    appends.append_forecast(run.site, shape_output(spark, data_dir, as_of), run.name)
    return run.site.write_log.read()


def r2_score(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Compute each published model's R-squared on nonzero actuals, comparable to tuning scores."""
    errors_df = (
        open_run(spark, data_dir, as_of).day_ahead_errors().filter(F.col("fact") != 0)
    )
    return errors_df.groupBy("id_foreca").agg(
        F.count("*").alias("n_hours"),
        metrics.r2_score(F.col("fact"), F.col("value")).alias("r2"),
    )
