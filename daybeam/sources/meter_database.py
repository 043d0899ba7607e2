"""Hourly meter output, with channel selection and aggregation pushed down to the database."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeam.config import Rules
from daybeam.functions.output import round_hundreds
from daybeam.functions.stations import CODE_LENGTH
from daybeam.operators.series import union_batches
from daybeam.sources.database import DatabaseTable
from daybeam.sources.scans import Days


@dataclass(frozen=True)
class Dialect:
    """Templates for the SQL syntax that differs between databases."""

    length: str = "CHAR_LENGTH({0})"
    substring: str = "SUBSTRING({0}, {1}, {2})"
    clock_hour: str = "CAST({0} AS DATE), EXTRACT(HOUR FROM {0})"
    midnight: str = "TIMESTAMP '{0} 00:00:00'"
    text: str = "'{0}'"
    case_sensitive: str = "{0}"
    lookup_join: str = "{0} JOIN {1}"


# Keyed by JDBC URL subprotocol.
DIALECTS = {
    "derby": Dialect(
        length="LENGTH({0})",
        substring="CAST(SUBSTR({0}, {1}, {2}) AS VARCHAR({2}))",
        clock_hour="CAST({0} AS DATE), HOUR({0})",
        midnight="TIMESTAMP('{0} 00:00:00')",
        # Without hints, Derby falls back to a nested loop join when a table is too large to hash.
        lookup_join=(
            "--DERBY-PROPERTIES joinOrder=FIXED\n"
            "{0} JOIN {1} --DERBY-PROPERTIES joinStrategy=HASH\n"
        ),
    ),
    "mysql": Dialect(case_sensitive="CONVERT({0} USING utf8mb4) COLLATE utf8mb4_bin"),
    "postgresql": Dialect(),
    "sqlserver": Dialect(
        length="LEN({0})",
        clock_hour="CAST({0} AS DATE), DATEPART(HOUR, {0})",
        midnight="CAST('{0}T00:00:00' AS DATETIME2)",
        text="N'{0}'",
        case_sensitive="CAST({0} AS NVARCHAR(4000)) COLLATE Latin1_General_100_BIN2",
    ),
}


@dataclass(frozen=True)
class MeterDatabase:
    """Read-only access to the three meter tables in one database with a supported dialect."""

    points: DatabaseTable
    params: DatabaseTable
    readings: DatabaseTable
    dialect: Dialect

    @classmethod
    def holding(cls, *tables: object) -> "MeterDatabase | None":
        """Return the database shared by the meter tables, or None if there is no supported one."""
        urls = {
            table.options["url"] if isinstance(table, DatabaseTable) else ""
            for table in tables
        }
        dialect = len(urls) == 1 and DIALECTS.get(
            urls.pop().removeprefix("jdbc:").split(":")[0]
        )
        return cls(*tables, dialect) if dialect else None

    def hourly_actuals(self, rules: Rules, *date_ranges: Days) -> DataFrame:
        """Return `gtp, dt, fact, n_readings` per station-hour, filtered by one or more `dt` ranges.

        Queries are partitioned on day boundaries, so each station-hour is transferred once.
        """
        first = max(date_range.first for date_range in date_ranges)
        last = min(
            (date_range.last for date_range in date_ranges if date_range.last),
            default=None,
        )
        split_dates = {boundary.date() for boundary in self.readings.cuts(date_ranges)}
        bounds = [*sorted({first, *split_dates}), last and last + timedelta(days=1)]
        queries = (self.sums_query(rules, *interval) for interval in pairwise(bounds))
        source = replace(self.readings, options=self.readings.connection)
        totals_df = union_batches(
            *(source.load(f"({query}) sums") for query in queries)
        )
        return totals_df.select(
            F.col("gtp").cast("string").alias("gtp"),
            F.col("first_dt").cast("timestamp_ntz").alias("dt"),
            round_hundreds(F.col("total").cast("double")).alias("fact"),
            F.col("n_readings").cast("long").alias("n_readings"),
        )

    def sums_query(self, rules: Rules, start: date, stop: date | None) -> str:
        """Build the hourly aggregation query for `[start, stop)`, open-ended if `stop` is None."""
        dt, val, channel = (
            f"r.{self.readings.quoted(name)}" for name in ("dt", "val", "id_pp")
        )
        predicates = [f"{dt} >= {self.dialect.midnight.format(start)}"]
        predicates += [f"{dt} < {self.dialect.midnight.format(stop)}"] if stop else []
        readings = self._relation(self.readings)
        channels = self._channels_query(rules)
        return f"""
            SELECT c.gtp, MIN({dt}) AS first_dt, SUM({val}) AS total, COUNT(*) AS n_readings
            FROM {self.dialect.lookup_join.format(f"{readings} r", f"({channels}) c")}
            ON {channel} = c.channel
            WHERE {" AND ".join(predicates)}
            GROUP BY c.gtp, {self.dialect.clock_hour.format(dt)}"""

    def _channels_query(self, rules: Rules) -> str:
        dialect = self.dialect
        name = dialect.case_sensitive.format(f"n.{self.points.quoted('point_name')}")
        start = f"{dialect.length.format(f'RTRIM({name})')} - {CODE_LENGTH}"
        substring = dialect.substring.format(name, start, CODE_LENGTH)
        code = f"CASE WHEN {start} >= 1 THEN {substring} END"
        predicates = [f"p.{self.params.quoted('id_param')} = {rules.energy_param:d}"]
        points = self._relation(self.points)
        params = self._relation(self.params)
        return f"""
            SELECT DISTINCT p.{self.params.quoted("id_pp")} AS channel, {code} AS gtp
            FROM {dialect.lookup_join.format(f"{points} n", f"{params} p")}
            ON p.{self.params.quoted("id_point")} = n.{self.points.quoted("id_point")}
            WHERE {" AND ".join([*predicates, *self._name_conditions(name, rules)])}"""

    def _name_conditions(self, name: str, rules: Rules) -> Sequence[str]:
        def normalize_case(expr: str) -> str:
            return f"UPPER({expr})" if rules.ignore_name_case else expr

        def like(pattern: str) -> str:
            literal = self.dialect.text.format(pattern.replace("'", "''"))
            return f"{normalize_case(name)} LIKE {normalize_case(literal)}"

        escapes = str.maketrans({wildcard: f"!{wildcard}" for wildcard in "!%_"})
        excluded = (
            like(f"%{code.translate(escapes)}%") for code in rules.excluded_stations
        )
        exclusion_predicates = (f"NOT ({match} ESCAPE '!')" for match in excluded)
        return [like(rules.output_point_pattern), *exclusion_predicates]

    @staticmethod
    def _relation(table: DatabaseTable) -> str:
        return f"(SELECT * FROM {table.options['dbtable']})"
