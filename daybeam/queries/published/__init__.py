"""Queries on the published forecasts table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybeam.operators import published, weather_quality
from daybeam.operators.series import union_batches
from daybeam.plans.appends import FORECAST_TARGET, WEATHER_TARGET
from daybeam.queries.snapshot import AS_OF, open_run


def current_published_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping runs and reruns, keeping the current value for consumers."""
    return published.get_current_forecasts(open_run(spark, data_dir).published())


def fill_forecast_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in every published run by linear interpolation."""
    return published.fill_run_gaps(open_run(spark, data_dir).published())


def day_ahead_coverage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report on-time delivery and missing stations and hours per model and day."""
    return published.day_ahead_coverage(
        open_run(spark, data_dir).published(), as_of.date()
    )


def published_limit_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, negative and above-capacity values per station and model."""
    run = open_run(spark, data_dir)
    return published.count_limit_violations(run.published(), run.stations())


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and stations loaded per day for the weather history and our own forecast."""
    run = open_run(spark, data_dir)

    def select_audit_columns(
        target: str, df: DataFrame, timestamp_col: str
    ) -> DataFrame:
        load_date = F.to_date(timestamp_col).alias("load_date")
        return df.select(F.lit(target).alias("target"), load_date, "gtp")

    own_forecasts_df = run.published().filter(F.col("id_foreca") == run.rules.model_id)
    loads_df = union_batches(
        select_audit_columns(
            WEATHER_TARGET, run.site.weather_history.read(), "loadtime"
        ),
        select_audit_columns(FORECAST_TARGET, own_forecasts_df, "load_time"),
    )
    return weather_quality.load_audit(loads_df, "target", "load_date")
