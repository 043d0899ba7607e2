"""An append-only Parquet table with atomic, idempotent appends."""

import re
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybeam.functions.times import month_start
from daybeam.operators.series import union_batches
from daybeam.schemas import DATE, STRING, require_columns, build_schema
from daybeam.session import configure_shuffle_partitions, create_small_df
from daybeam.sources.folders import (
    exists,
    list_paths,
    make_folder,
    read_json,
    write_json,
)
from daybeam.sources.scans import Days, Table, day_column, filter_time_ranges

BATCH_COLUMN = "stored_batch"
MONTH_COLUMN = "stored_month"

_BATCH_GROUP_COLUMN = "stored_shelf"
_BATCHES_PER_GROUP = 100
_APPEND = "append"
_REWRITE = "rewrite"


def _is_in_dates(column: str, dates: Collection[date]) -> Column:
    literals = ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))
    return F.expr(f"{column} IN ({literals})") if dates else F.lit(False)


class _Batch(NamedTuple):
    number: int
    kind: str
    name: str

    @classmethod
    def at(cls, path: str) -> "_Batch":
        number, kind, name = (
            path.rsplit(f"{BATCH_COLUMN}=", 1)[1].split("/")[0].split("-", 2)
        )
        return cls(int(number), kind, name)

    @property
    def label(self) -> str:
        return f"{self.number:08d}-{self.kind}-{self.name}"


@dataclass(frozen=True)
class BatchTable:
    """One folder per write, `stored_batch=<number>-<kind>-<name>/`, on shelves of a hundred.

    A batch counts once Spark has put its `_SUCCESS` marker there, so a write that stopped
    midway is invisible, and a write whose name is already present is skipped. Nothing is ever
    overwritten or deleted. Names are looked up in `_names/`, and only the shelves since the last
    rewrite are listed, so neither gets slower with the table's age. Appends may overlap with each
    other and with one rewrite.

    Attributes:
        time_columns: batches are partitioned by the month of the first. Each is stored with
            its `day_column`.
        origin: rows the table starts with. They are read where they are, which makes the table
            a copy of `origin` that costs nothing to take.
        gather: shuffle every append but the first by month, so that a small one that is scattered
            over the year makes a file per month and not one per month and task.
    """

    spark: SparkSession
    path: str
    schema: StructType
    time_columns: tuple[str, ...] = ()
    origin: Table | None = None
    gather: bool = False
    _pinned: tuple[_Batch, ...] | None = None

    def snapshot(self) -> "BatchTable":
        """Return a snapshot of the table whose reads are isolated from concurrent writes."""
        return replace(self, _pinned=tuple(self._live()))

    def has(self, batch: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return bool(self._named(batch))

    def labels(self) -> dict[str, str]:
        """Map each active batch's name to its `stored_batch` value. Later batches sort higher."""
        return {batch.name: batch.label for batch in self._live()}

    def append(self, rows: DataFrame, batch: str) -> None:
        """Append `rows`, unless `batch` is already committed."""
        if not self.has(batch):
            self._write(rows, self._begin(_APPEND, batch))

    def rewrite(
        self, transform: Callable[["BatchTable"], DataFrame], batch: str
    ) -> None:
        """Atomically replace the current snapshot with the result of applying `transform` to it.

        Batches that are appended concurrently or are still being written are retained.
        """
        if self.has(batch):
            return
        snapshot = self.snapshot()
        df = transform(snapshot)
        rewrite_batch = self._begin(_REWRITE, batch)
        concurrent_batches = set(self._since_rewrite(marker="")) - {
            rewrite_batch,
            *snapshot._pinned,
        }
        if any(
            other.kind == _REWRITE and self._is_finished(other)
            for other in concurrent_batches
        ):
            raise RuntimeError(f"{self.path} was rewritten by another job meanwhile")
        retained_batches = sorted(
            other for other in concurrent_batches if other.kind == _APPEND
        )
        write_json(
            self.spark,
            f"{self._folder(rewrite_batch)}/_spared.json",
            {"batches": retained_batches},
        )
        self._write(df, rewrite_batch)

    def read(self, *date_ranges: Days) -> DataFrame:
        active_batches = self._live()
        if self.origin is not None and not active_batches:
            return self.origin.read(*date_ranges)
        stored_df = self._select(active_batches, date_ranges).to(self.schema)
        if self.origin is None or any(
            batch.kind == _REWRITE for batch in active_batches
        ):
            return stored_df
        return union_batches(self.origin.read(*date_ranges), stored_df)

    def read_batch(self, batch: str) -> DataFrame:
        """Read the rows written under the given batch name."""
        return self._scan(self._named(batch)).to(self.schema)

    def stored_rows(
        self, *date_ranges: Days, on: Collection[date] | None = None
    ) -> DataFrame:
        """Read the rows written to this table, excluding `origin`, with their `stored_batch`.

        `on` filters the first time column to specific dates.
        """
        df = self._select(self._live(), date_ranges)
        if on is not None:
            months = {day.replace(day=1) for day in on}
            df = df.filter(
                _is_in_dates(MONTH_COLUMN, months)
                & _is_in_dates(self._day_columns[0], on)
            )
        return df.drop(MONTH_COLUMN, *self._day_columns)

    def superseded_folders(self) -> list[str]:
        """List the folders superseded by a rewrite, whose data a retention job may delete."""
        superseded = set(self._list(f"{self.path}/{_BATCH_GROUP_COLUMN}=*")) - {
            *self._since_rewrite("")
        }
        return list(map(self._folder, sorted(superseded)))

    @property
    def _day_columns(self) -> list[str]:
        return list(map(day_column, self.time_columns))

    def _folder(self, batch: _Batch) -> str:
        group_folder = f"{_BATCH_GROUP_COLUMN}={batch.number // _BATCHES_PER_GROUP:06d}"
        return f"{self.path}/{group_folder}/{BATCH_COLUMN}={batch.label}"

    def _shelves(self) -> list[str]:
        return list_paths(self.spark, f"{self.path}/{_BATCH_GROUP_COLUMN}=*")

    def _list(self, folder: str, marker: str = "") -> list[_Batch]:
        return list(
            map(_Batch.at, list_paths(self.spark, f"{folder}/{BATCH_COLUMN}=*{marker}"))
        )

    def _is_finished(self, batch: _Batch) -> bool:
        return exists(self.spark, f"{self._folder(batch)}/_SUCCESS")

    def _named(self, name: str) -> list[_Batch]:
        if not re.fullmatch(r"[A-Za-z0-9_][A-Za-z0-9_.-]*", name):
            raise ValueError(f"the batch name {name!r} cannot be part of a folder name")
        return list(filter(self._is_finished, self._list(f"{self.path}/_names/{name}")))

    def _since_rewrite(self, marker: str) -> list[_Batch]:
        """List the last committed rewrite and the batches it did not replace, filtered by `marker`."""
        batches: list[_Batch] = []
        for group_folder in reversed(self._shelves()):
            batches += (group_batches := self._list(group_folder, marker))
            rewrites = (batch for batch in group_batches if batch.kind == _REWRITE)
            if last_rewrite := max(filter(self._is_finished, rewrites), default=None):
                entries = read_json(
                    self.spark, f"{self._folder(last_rewrite)}/_spared.json"
                )["batches"]
                retained_batches = (_Batch(*entry) for entry in entries)
                existing = {
                    b
                    for b in retained_batches
                    if exists(self.spark, self._folder(b) + marker)
                }
                return sorted(
                    existing
                    | {
                        batch
                        for batch in batches
                        if batch.number >= last_rewrite.number
                    }
                )
        return sorted(batches)

    def _live(self) -> list[_Batch]:
        return (
            self._since_rewrite("/_SUCCESS")
            if self._pinned is None
            else list(self._pinned)
        )

    def _scan(self, batches: Sequence[_Batch]) -> DataFrame:
        storage_columns = dict.fromkeys(self._day_columns, DATE) | {
            BATCH_COLUMN: STRING,
            MONTH_COLUMN: DATE,
        }
        schema = build_schema(self.schema, **storage_columns)
        if not batches:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*map(self._folder, batches))
        configure_shuffle_partitions(df)
        return df.drop(_BATCH_GROUP_COLUMN)

    def _select(
        self, batches: Sequence[_Batch], date_ranges: Sequence[Days]
    ) -> DataFrame:
        df = filter_time_ranges(self._scan(batches), date_ranges)
        for date_range in date_ranges:
            if date_range.column in self.time_columns[:1]:
                first_month = date_range.first.replace(day=1)
                df = df.filter(
                    F.col(MONTH_COLUMN).between(
                        first_month, date_range.last or date.max
                    )
                )
        return df

    def _begin(self, kind: str, name: str) -> _Batch:
        recent_batches = (
            batch
            for group_folder in self._shelves()[-2:]
            for batch in self._list(group_folder)
        )
        batch = _Batch(
            1 + max((other.number for other in recent_batches), default=0), kind, name
        )
        make_folder(self.spark, self._folder(batch))
        make_folder(
            self.spark, f"{self.path}/_names/{name}/{BATCH_COLUMN}={batch.label}"
        )
        return batch

    def _write(self, rows: DataFrame, batch: _Batch) -> None:
        require_columns(
            rows.columns, self.schema, f"the batch {batch.name} for {self.path}"
        )
        rows = rows.to(self.schema)
        writer = rows.write
        if self.time_columns:
            day_exprs = dict(
                zip(self._day_columns, map(F.to_date, self.time_columns), strict=True)
            )
            rows = rows.withColumns(
                day_exprs | {MONTH_COLUMN: month_start(F.col(self.time_columns[0]))}
            )
            if self.gather and batch.kind == _APPEND and batch.number > 1:
                rows = rows.hint("rebalance", MONTH_COLUMN)
            rows = rows.sortWithinPartitions(MONTH_COLUMN, self._day_columns[0])
            writer = rows.write.partitionBy(MONTH_COLUMN)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.mode("append").parquet(self._folder(batch))
