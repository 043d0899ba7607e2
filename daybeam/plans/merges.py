"""Merge operations for keyed tables, shared by batch and streaming jobs.

Merges are idempotent: each has a batch name and is a no-op if that batch was already applied.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeam.functions.output import round_hundreds
from daybeam.operators.joins import fits_broadcast, hint_shuffle_join
from daybeam.operators.meters import aggregate_station_hours
from daybeam.operators.series import deduplicate_by_key, get_ranking_columns
from daybeam.session import cached
from daybeam.sources.keyed_table import (
    DELETED,
    INSERTED,
    UNCHANGED,
    UPDATED,
    KeyedTable,
)


def upsert_latest(
    table: KeyedTable,
    df: DataFrame,
    batch_name: str,
    timestamp_col: str,
    break_ties: bool = True,
    complete: Callable[[DataFrame], DataFrame] = lambda upserts: upserts,
) -> None:
    """Upsert the latest row per key by `timestamp_col`, ignoring late-arriving older rows.

    Args:
        break_ties: on equal timestamps, keep the row with the greater values in the other columns,
            making the result independent of arrival order. If False, keep the stored row.
        complete: adds the table's remaining columns. Applied only to the rows being upserted.
    """
    if table.has(batch_name):
        return
    incoming = deduplicate_by_key(df, table.keys, [timestamp_col])
    if table.is_new():
        table.apply(complete(incoming), batch_name)
        return
    stored_ts = F.col("stored_stamp")
    row_ts = F.struct(timestamp_col)
    action = F.when(stored_ts.isNull(), INSERTED).when(row_ts > stored_ts, UPDATED)
    with cached(df):
        can_broadcast = fits_broadcast(df.select(*table.keys))
        # Timestamps resolve nearly every key, so full stored rows are read only for ties.
        stored = table.covering(df, timestamp_col, small=can_broadcast)
        stored_timestamps = stored.select(*table.keys, row_ts.alias("stored_stamp"))
        candidates = (
            incoming.join(
                hint_shuffle_join(stored_timestamps), list(table.keys), "left"
            )
            .filter(stored_ts.isNull() | (row_ts >= stored_ts))
            .select(*df.columns, action.alias("action"))
        )
        with cached(candidates):
            upserts = candidates.filter(F.isnotnull("action"))
            ties = candidates.filter(F.isnull("action")).drop("action")
            if break_ties and not ties.isEmpty():
                upserts = upserts.unionByName(_find_updates(table, ties, timestamp_col))
            table.apply(complete(upserts), batch_name, can_broadcast)


def _find_updates(table: KeyedTable, df: DataFrame, timestamp_col: str) -> DataFrame:
    rank = F.struct(*get_ranking_columns(df.columns, table.keys, [timestamp_col]))
    stored = table.lookup(df).select(*table.keys, rank.alias("stored_rank"))
    return (
        df.join(hint_shuffle_join(stored), list(table.keys))
        .filter(rank > F.col("stored_rank"))
        .select(*df.columns, F.lit(UPDATED).alias("action"))
    )


def merge_readings(
    table: KeyedTable, channels: DataFrame, readings: DataFrame, batch_name: str
) -> None:
    """Merge readings into the hourly aggregates, deriving rounded `fact` from the exact `total`."""
    if table.has(batch_name):
        return
    incoming = aggregate_station_hours(channels, readings)
    if table.is_new():
        table.apply(incoming, batch_name)
        return
    previous = F.col("before")
    merge_exprs = {
        "dt": F.least("dt", previous["dt"]),
        "total": F.coalesce(
            F.col("total") + previous["total"], "total", previous["total"]
        ),
        "n_readings": F.col("n_readings") + F.zeroifnull(previous["n_readings"]),
    }
    action = (
        F.when(previous.isNull(), INSERTED)
        .when(previous["fact"].eqNullSafe(F.col("fact")), UNCHANGED)
        .otherwise(UPDATED)
    )
    with cached(incoming):
        can_broadcast = fits_broadcast(incoming.select(*table.keys))
        stored_hours = table.covering(
            incoming, "fact", *merge_exprs, small=can_broadcast
        )
        stored = stored_hours.select(
            *table.keys, F.struct("fact", *merge_exprs).alias("before")
        )
        merged = (
            incoming.join(hint_shuffle_join(stored), list(table.keys), "left")
            .withColumns(merge_exprs)
            .withColumn("fact", round_hundreds(F.col("total")))
            .withColumn("action", action)
        )
        table.apply(merged, batch_name, can_broadcast)


def compute_changes(
    stored_df: DataFrame, desired_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the change set that turns `stored_df` into `desired_df`, for `KeyedTable.apply`.

    Each row has the columns of `desired_df` (non-key columns are null for deletes), the `action`,
    and the stored values in the `old` struct.
    """
    values = F.struct(*(name for name in desired_df.columns if name not in keys))
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), INSERTED).when(new.isNull(), DELETED).otherwise(UPDATED)
    )
    return (
        stored_df.select(*keys, values.alias("old"))
        .join(desired_df.select(*keys, values.alias("new")), list(keys), "full")
        .filter(~old.eqNullSafe(new))
        .select(*keys, "new.*", action.alias("action"), old)
    )
