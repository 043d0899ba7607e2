"""Table protocols, scan helpers and a read-only Parquet table."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybeam.config import RULES
from daybeam.functions.times import ntz_literal
from daybeam.schemas import DATE, require_columns, build_schema
from daybeam.session import configure_shuffle_partitions
from daybeam.sources.absence import require_columns_in_all_files, with_sentinel_defaults
from daybeam.sources.folders import read_parquet_column_names


@dataclass(frozen=True)
class Days:
    """An inclusive date range on `column` from `first` to `last`, open-ended if `last` is None."""

    column: str
    first: date
    last: date | None = None

    @classmethod
    def lookback(cls, column: str, as_of: datetime, days: int) -> "Days":
        """Return an open-ended range starting at midnight `days` days before `as_of`."""
        return cls(column, as_of.date() - timedelta(days=days))

    def condition(self) -> Column:
        """Return the range as a predicate that any source can push down."""
        lower_bound = F.col(self.column) >= ntz_literal(self.first)
        if self.last is None:
            return lower_bound
        return lower_bound & (
            F.col(self.column) < ntz_literal(self.last + timedelta(days=1))
        )

    def day_condition(self) -> Column:
        """Return the range as a predicate on the `day_column`."""
        return F.col(day_column(self.column)).between(self.first, self.last or date.max)


def day_column(time_column: str) -> str:
    """Return the name of the optional date or partition column derived from `time_column`.

    Spark supports Parquet data skipping on dates, but not on TIMESTAMP_NTZ columns.
    """
    return f"{time_column}_day"


def filter_time_ranges(df: DataFrame, date_ranges: Iterable[Days]) -> DataFrame:
    """Filter to rows within all date ranges, pruning on the `day_column` where available."""
    columns = df.columns
    for date_range in date_ranges:
        df = df.filter(date_range.condition())
        if day_column(date_range.column) in columns:
            df = df.filter(date_range.day_condition())
    return df


class Table(Protocol):
    """A table with a declared schema."""

    def read(self, *date_ranges: Days) -> DataFrame:
        """Read rows within all `date_ranges`, pruning as much data as the storage allows."""


class AppendableTable(Table, Protocol):
    """A table that supports appends."""

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append the declared columns of `df`. `batch_id` identifies the write."""


@dataclass(frozen=True)
class ParquetTable:
    """A read-only, externally managed Parquet file or directory.

    A read fails if any file it would scan is missing a declared column.
    """

    spark: SparkSession
    path: str
    schema: StructType
    _checked: set[frozenset] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @cached_property
    def _rows(self) -> DataFrame:
        df = self.spark.read.schema(self.schema).parquet(self.path)
        files = df._jdf.inputFiles()
        columns = (
            read_parquet_column_names(self.spark, files[0])
            if len(files)
            else self.schema.names
        )
        require_columns(columns, self.schema, self.path)
        configure_shuffle_partitions(df)
        if len(files) < 2:
            self._checked.add(frozenset())
        if day_cols := {
            col: DATE for col in map(day_column, self.schema.names) if col in columns
        }:
            return self.spark.read.schema(
                build_schema(self.schema, **day_cols)
            ).parquet(self.path)
        return df

    def _check_files(self, date_ranges: Iterable[Days]) -> None:
        day_cols = dict.fromkeys(
            {*map(day_column, self.schema.names)} & {*self._rows.columns}, DATE
        )
        pruning_ranges = frozenset(
            r for r in date_ranges if day_column(r.column) in day_cols
        )
        if self._checked.isdisjoint({pruning_ranges, frozenset()}):
            reader = self.spark.read.schema(
                build_schema(with_sentinel_defaults(self.schema), **day_cols)
            )
            sentinel_df = reader.parquet(self.path)
            for date_range in pruning_ranges:
                sentinel_df = sentinel_df.filter(date_range.day_condition())
            require_columns_in_all_files(sentinel_df, self.schema)
            self._checked.add(pruning_ranges)

    def read(self, *date_ranges: Days) -> DataFrame:
        self._check_files(date_ranges)
        return filter_time_ranges(self._rows, date_ranges).to(self.schema)


def table_scan(table: Table, columns: Sequence[str] = ("*",)) -> DataFrame:
    """Read the given columns from the full table."""
    return table.read().select(*columns)


def lookback_scan(
    table: Table,
    time_col: str,
    as_of: datetime,
    days: int = RULES.history_days,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Read the given columns where `time_col` is at or after midnight `days` days before `as_of`."""
    return table.read(Days.lookback(time_col, as_of, days)).select(*columns)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few partitions to use half of them.

    The shuffle is worthwhile before expensive per-row work. Large scans are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() < cores else df
