"""A table with one current row per key, stored as a changelog of batches."""

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybeam.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    hint_shuffle_join,
)
from daybeam.operators.series import collect_distinct_dates, deduplicate_by_key
from daybeam.schemas import STRING, build_schema
from daybeam.sources.batch_table import BATCH_COLUMN, BatchTable
from daybeam.sources.scans import Days

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "kept"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: merges append changed rows and reads take the latest row per key.

    A merge is atomic, is idempotent for a given batch name, and writes data in proportion to its
    input. Concurrent merges into the same table are not supported.

    Attributes:
        time_key: optional key column whose date is used for data skipping in lookups.
        max_batches: number of batches at which a merge first compacts the table into one batch.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...]
    time_key: str | None = None
    max_batches: int = 256

    @cached_property
    def batches(self) -> BatchTable:
        """The underlying changelog, with an `action` for each row."""
        time_columns = (self.time_key,) if self.time_key else ()
        schema = build_schema(self.schema, action=STRING)
        return BatchTable(self.spark, self.path, schema, time_columns, gather=True)

    def has(self, batch: str) -> bool:
        """Return whether the merge named `batch` has been applied."""
        return self.batches.has(batch)

    def is_new(self) -> bool:
        """Return whether the table has no committed batches yet."""
        return not self.batches.labels()

    def apply(self, changes_df: DataFrame, batch: str, small: bool = True) -> None:
        """Append changes, at most one row per key. An optional `action` may mark a row `deleted`.

        Only `small` changes are rebalanced into fewer files; others keep their partitioning.
        """
        if "action" not in changes_df.columns:
            changes_df = changes_df.withColumn("action", F.lit(INSERTED))
        if len(self.batches.labels()) >= self.max_batches and not self.has(batch):
            self.compact(f"before-{batch}")
        replace(self.batches, gather=small).append(changes_df, batch)

    def changes(self, batch: str) -> DataFrame:
        """Read the rows written by the merge named `batch`."""
        return self.batches.read_batch(batch)

    def read(self, *date_ranges: Days) -> DataFrame:
        """Read the current rows. `date_ranges` may only filter on key columns."""
        if any(date_range.column not in self.keys for date_range in date_ranges):
            raise ValueError(
                f"{self.path} can only be narrowed by its keys {self.keys}"
            )
        return self._current(self.batches.snapshot(), *date_ranges).drop(
            "action", BATCH_COLUMN
        )

    def read_with_actions(self, batch: str) -> DataFrame:
        """Read the current rows with the `action` that the latest merge, `batch`, applied to each."""
        is_from_merge = F.col(BATCH_COLUMN) == self.batches.labels()[batch]
        action = F.when(is_from_merge, F.col("action")).otherwise(UNCHANGED)
        current_df = self._current(self.batches.snapshot())
        return current_df.withColumn("action", action).drop(BATCH_COLUMN)

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `lookup_df`, scanning only their dates."""
        versions_df = self._on_dates_of(lookup_df, self.time_key)
        keys_df = broadcast_if_small(lookup_df.select(*self.keys))
        matched_df = versions_df.join(keys_df, list(self.keys), "left_semi")
        return self._newest(matched_df).to(self.schema)

    def covering(self, lookup_df: DataFrame, *columns: str, small: bool) -> DataFrame:
        """Return the keys and `columns` of current rows that may match `lookup_df` in a join.

        If `small` is set, the lookup keys are broadcast to filter the rows. Otherwise all rows on
        the lookup dates are returned, since the join drops unmatched rows without an extra shuffle.
        """
        versions_df = self._on_dates_of(lookup_df, self.time_key)
        if small:
            keys_df = F.broadcast(lookup_df.select(*self.keys))
            versions_df = versions_df.join(keys_df, list(self.keys), "left_semi")
        projected_df = versions_df.select(*self.keys, *columns, "action", BATCH_COLUMN)
        return self._newest(projected_df).select(*self.keys, *columns)

    def lookup_days(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows for the station-days (`gtp`, `day`) in `lookup_df`."""
        versions_df = self._on_dates_of(lookup_df, "day").withColumn(
            "day", F.to_date(self.time_key)
        )
        matched_df = versions_df.join(
            broadcast_if_small(lookup_df), ["gtp", "day"], "left_semi"
        )
        return self._newest(matched_df, "gtp", "day").to(self.schema)

    def compact(self, batch: str) -> None:
        """Rewrite the table as one batch of current rows."""
        unchanged = F.lit(UNCHANGED)
        self.batches.rewrite(
            lambda snapshot: self._current(snapshot).withColumn("action", unchanged),
            batch,
        )

    def _on_dates_of(self, lookup_df: DataFrame, column: str | None) -> DataFrame:
        return self.batches.stored_rows(
            on=collect_distinct_dates(lookup_df, column) if column else None
        )

    def _newest(self, versions_df: DataFrame, *partition_columns: str) -> DataFrame:
        """Return the latest version of each key, excluding deleted keys.

        `partition_columns` must derive from the key. Rows already partitioned by them do not move.
        """
        # A key has at most one row per batch, so map-side aggregation would save little.
        partitioned_df = versions_df.repartition(*(partition_columns or self.keys))
        keys = list(dict.fromkeys((*partition_columns, *self.keys)))
        return deduplicate_by_key(partitioned_df, keys, [BATCH_COLUMN]).filter(
            F.col("action") != DELETED
        )

    def _current(self, batches: BatchTable, *date_ranges: Days) -> DataFrame:
        versions_df = batches.stored_rows(*date_ranges)
        labels = batches.labels().values()
        non_deleted_df = versions_df.filter(F.col("action") != DELETED)
        if len(labels) < 2:
            return non_deleted_df
        # The oldest batch holds most rows and is not shuffled as long as later batches are small.
        is_oldest_batch = F.col(BATCH_COLUMN) == min(labels)
        changes_df = versions_df.filter(~is_oldest_batch)
        unchanged_df = self._without(
            non_deleted_df.filter(is_oldest_batch), changes_df.select(*self.keys)
        )
        return self._newest(changes_df).unionByName(unchanged_df)

    def _without(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Anti-join `df` against `keys_df` on the table's keys.

        If the keys are too large to broadcast but span few station-days, only the rows for those
        station-days are shuffled.
        """
        if fits_broadcast(keys_df):
            return df.join(F.broadcast(keys_df), list(self.keys), "left_anti")
        if self.time_key:
            day_expr = {"day": F.to_date(self.time_key)}
            days_df = keys_df.withColumns(day_expr).drop(self.time_key).distinct()
            if fits_broadcast(days_df):
                candidate_df, unaffected_df = (
                    df.withColumns(day_expr)
                    .join(F.broadcast(days_df), days_df.columns, join_type)
                    .drop("day")
                    for join_type in ("left_semi", "left_anti")
                )
                return candidate_df.join(
                    hint_shuffle_join(keys_df), list(self.keys), "left_anti"
                ).unionByName(unaffected_df)
        return df.join(hint_shuffle_join(keys_df), list(self.keys), "left_anti")
