"""Compute live daily forecast errors from the forecast and meter reading streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybeam.operators.accuracy import daily_errors
from daybeam.operators.published import filter_issued_on_time, join_errors
from daybeam.operators.series import union_batches
from daybeam.plans.merges import upsert_latest, merge_readings
from daybeam.schemas import PUBLISHED, READINGS
from daybeam.session import cached, map_concurrently
from daybeam.sources.keyed_table import DELETED, UPDATED, KeyedTable
from daybeam.streaming.feed import Feed
from daybeam.streaming.meters import read_recent_readings

_JOB_NAME = "forecast_errors"


def get_daily_errors_table(feed: Feed) -> KeyedTable:
    """Return the table maintained by `start_forecast_errors`."""
    return feed.table(_JOB_NAME, "daily_errors")


def start_forecast_errors(feed: Feed) -> StreamingQuery:
    """Start a query that maintains forecast errors per model, station and day.

    An hour's forecast and actuals can arrive in either order, and both can be corrected later.
    Each stream is therefore merged into its own hourly table, and the station-days changed by a
    micro-batch are recomputed from both. The streams share one checkpoint, and a replayed batch
    resumes at the first table that has not committed it.
    """
    actuals = feed.table(_JOB_NAME, "hourly_output")
    forecasts = feed.table(_JOB_NAME, "day_ahead_forecasts")
    errors = get_daily_errors_table(feed)
    channels = feed.run.channels()

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if errors.has(batch_id):
            return
        readings_df = batch_df.filter(F.col("id_pp").isNotNull()).select(
            *READINGS.names
        )
        published_df = batch_df.filter(F.col("id_foreca").isNotNull()).select(
            *PUBLISHED.names
        )
        merges = [
            lambda: merge_readings(actuals, channels, readings_df, batch_id),
            lambda: upsert_latest(forecasts, published_df, batch_id, "load_time"),
        ]
        map_concurrently(
            batch_df.sparkSession, lambda merge: merge(), merges, len(merges)
        )

        changes_df = union_batches(
            actuals.changes(batch_id), forecasts.changes(batch_id)
        )
        with cached(
            changes_df.select("gtp", F.to_date("dt").alias("day")).distinct()
        ) as days_df:
            hourly_df = join_errors(
                forecasts.lookup_days(days_df), actuals.lookup_days(days_df), "left"
            )
            # A late reading can shift an hour's timestamp, removing the day's only forecast match.
            action = F.when(F.col("n_hours") == 0, DELETED).otherwise(UPDATED)
            errors.apply(daily_errors(hourly_df).withColumn("action", action), batch_id)

    combined_df = union_batches(
        read_recent_readings(feed),
        filter_issued_on_time(feed.stream("published_forecasts")),
    )
    return feed.start(_JOB_NAME, combined_df, process_batch)
