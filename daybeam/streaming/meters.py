"""Streaming jobs for hourly meter output and the latest readings used to detect stale channels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from daybeam.operators.series import deduplicate_by_key
from daybeam.plans.merges import merge_readings
from daybeam.sources.keyed_table import KeyedTable
from daybeam.streaming.feed import Feed


def read_recent_readings(feed: Feed) -> DataFrame:
    """Stream the readings within the run's lookback window, regardless of how late they arrive."""
    return feed.stream("point_mains").filter(feed.run.lookback("dt").condition())


def get_hourly_output_table(feed: Feed) -> KeyedTable:
    """Return the table maintained by `start_hourly_output`."""
    return feed.table("hourly_output", "hourly_output")


def start_hourly_output(feed: Feed) -> StreamingQuery:
    """Start a query that maintains hourly output per station; late readings update their hour."""
    table = get_hourly_output_table(feed)
    channels = feed.run.channels()
    return feed.start(
        "hourly_output",
        read_recent_readings(feed),
        lambda readings_df, batch_id: merge_readings(
            table, channels, readings_df, batch_id
        ),
    )


def get_last_readings_table(feed: Feed) -> KeyedTable:
    """Return the table maintained by `start_last_readings`."""
    return feed.table("last_readings", "last_readings")


def start_last_readings(feed: Feed) -> StreamingQuery:
    """Start a query that maintains the latest non-null reading per channel.

    Future timestamps from fast meter clocks are ignored. State is bounded to one row per channel.
    """
    table = get_last_readings_table(feed)
    is_valid = F.col("val").isNotNull() & (F.col("dt") <= feed.now())
    latest_df = deduplicate_by_key(
        feed.stream("point_mains").filter(is_valid), ["id_pp"], ["dt"]
    )

    def process_batch(updates_df: DataFrame, batch_id: str) -> None:
        if table.has(batch_id):
            # Force evaluation, since Spark only commits state for a batch that has been consumed.
            updates_df.count()
        else:
            table.apply(updates_df, batch_id)

    return feed.start("last_readings", latest_df, process_batch, mode="update")
