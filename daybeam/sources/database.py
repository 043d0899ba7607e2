"""Relational database tables accessed through Spark's JDBC data source."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import cached_property
from itertools import pairwise
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybeam.functions.times import ntz_literal
from daybeam.operators.series import union_batches
from daybeam.schemas import require_columns
from daybeam.session import is_local_mode, new_scratch_path
from daybeam.sources.scans import Days, filter_time_ranges

SETTINGS_PREFIX = "spark.daybeam.jdbc"
ROWS_PER_BATCH = 5000

_PARTITION_OPTIONS = ("partitionColumn", "lowerBound", "upperBound")

# The Derby database is disposable, so use table locks and relaxed durability for fast bulk inserts.
_DERBY_BOOT_SETTINGS = {
    "derby.storage.rowLocking": "false",
    "derby.storage.pageCacheSize": 20_000,
    "derby.language.maxMemoryPerTable": 2**16,
    "derby.locks.waitTimeout": -1,
    "derby.system.durability": "test",
    "derby.storage.logBufferSize": 2**20,
    "derby.storage.logSwitchInterval": 2**27,
    "derby.storage.checkpointInterval": 2**27,
}


def get_jdbc_options(spark: SparkSession, name: str) -> dict[str, str]:
    """The JDBC options set as `spark.daybeam.jdbc.<name>.<option>`; empty without a `url`.

    Spark hides options named `url` and `password` in plans and logs.
    """
    prefix = f"{SETTINGS_PREFIX}.{name}."
    if spark.conf.get(f"{prefix}url", None) is None:
        return {}
    settings = spark.conf.getAll
    return {
        key.removeprefix(prefix): settings[key]
        for key in settings
        if key.startswith(prefix)
    }


@contextmanager
def _override_java_properties(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    system = spark.sparkContext._jvm.java.lang.System
    previous_values = {
        name: system.setProperty(name, str(value)) for name, value in settings.items()
    }
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                system.clearProperty(name)
            else:
                system.setProperty(name, value)


def create_embedded_database(spark: SparkSession) -> dict[str, str]:
    """Create an embedded Derby database for testing without a server and return its JDBC options."""
    scratch_uri = urlparse(new_scratch_path(spark))
    if not is_local_mode(spark) or scratch_uri.scheme not in ("", "file"):
        raise ValueError(
            f"executors cannot share an embedded database; set {SETTINGS_PREFIX}.*"
        )
    url = f"jdbc:derby:{scratch_uri.path};create=true"
    # Derby reads JVM-wide system properties when the first connection boots a database.
    log_settings = {"derby.stream.error.file": f"{scratch_uri.path}.log"}
    with _override_java_properties(spark, _DERBY_BOOT_SETTINGS | log_settings):
        spark.read.jdbc(url, "SYS.SYSTABLES").isEmpty()
    return {"url": url}


@dataclass(frozen=True)
class DatabaseTable:
    """A database table, read and written over a bounded number of connections.

    Attributes:
        options: Spark's JDBC options, at least `url` and `dbtable`. Use a subquery as `dbtable`
            to map source column names to those in the schema.
        time_column: the column used to partition reads, ideally an indexed one.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    schema: StructType
    time_column: str | None = None
    connections: int = 8

    @property
    def connection(self) -> dict[str, str]:
        """The JDBC options, excluding the table-specific read partitioning options."""
        return {
            key: value
            for key, value in self.options.items()
            if key not in _PARTITION_OPTIONS
        }

    @cached_property
    def _stored(self) -> DataFrame:
        df = self.load(self.options["dbtable"])
        require_columns(
            df.columns, self.schema, f"the database table {self.options['dbtable']}"
        )
        return df

    def quoted(self, column: str) -> str:
        """Return the database's name for a schema column, quoted for its SQL dialect."""
        dialects = self.spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        db_column = next(
            name for name in self._stored.columns if name.lower() == column
        )
        return dialects.get(self.options["url"]).quoteIdentifier(db_column)

    def read(self, *date_ranges: Days) -> DataFrame:
        """Read the schema's columns, pushing the `date_ranges` filters down to the database.

        Spark cannot partition a JDBC read on a TIMESTAMP_NTZ column, so this method splits
        `time_column` into ranges and fetches each range in a separate task.
        """
        typed_columns = (
            F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema
        )
        df = filter_time_ranges(self._stored.select(*typed_columns), date_ranges)
        if not (bounds := self.cuts(date_ranges)):
            return df
        time = F.col(self.time_column)
        inner_predicates = (
            (time >= ntz_literal(start)) & (time < ntz_literal(end))
            for start, end in pairwise(bounds)
        )
        predicates = [
            time.isNull() | (time < ntz_literal(bounds[0])),
            *inner_predicates,
            time >= ntz_literal(bounds[-1]),
        ]
        return union_batches(*map(df.where, predicates))

    def append(self, rows: DataFrame, batch: str) -> None:
        """Insert `rows`, creating the table if it does not exist.

        Each task commits once, so a failed task leaves no partial writes. A task lost just after
        its commit inserts duplicates on retry, which readers deduplicate as for any rerun.
        """
        require_columns(rows.columns, self.schema, f"the batch {batch}")
        defaults = {"batchsize": ROWS_PER_BATCH, "numPartitions": self.connections}
        writer = rows.to(self.schema).write.format("jdbc").mode("append")
        writer.options(**(defaults | dict(self.options))).save()

    def load(self, dbtable: str) -> DataFrame:
        """Load a table or an aliased subquery from the same database."""
        defaults = {"preferTimestampNTZ": "true", "fetchsize": ROWS_PER_BATCH}
        options = defaults | dict(self.options) | {"dbtable": dbtable}
        return self.spark.read.format("jdbc").options(**options).load()

    def cuts(self, date_ranges: Sequence[Days]) -> list[datetime]:
        """Return partition bounds that split the requested time range evenly across connections."""
        if self.time_column is None or "partitionColumn" in self.options:
            return []
        quoted_column = self.quoted(self.time_column)
        bounds_query = f"SELECT MIN({quoted_column}) AS lo, MAX({quoted_column}) AS hi FROM {self.options['dbtable']}"
        start, end = self.load(f"({bounds_query}) extent").first()
        if start is None:
            return []
        for date_range in date_ranges:
            if date_range.column == self.time_column:
                start = max(
                    start, datetime.combine(date_range.first, datetime.min.time())
                )
                end = min(
                    end,
                    datetime.combine(date_range.last or date.max, datetime.max.time()),
                )
        stride = (end - start) / self.connections
        return [
            start + stride * index
            for index in range(1, self.connections)
            if start < end
        ]
