"""Run context: date-bounded reads of a site's tables and the datasets derived from them."""

from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybeam.config import RULES, Rules
from daybeam.functions.times import ntz_literal
from daybeam.operators import datasets, limits, meters, published
from daybeam.operators.joins import fits_broadcast
from daybeam.session import materialized
from daybeam.sources.database import DatabaseTable
from daybeam.sources.meter_database import MeterDatabase
from daybeam.sources.scans import Days, repartition_small_scan, table_scan
from daybeam.sources.site import METER_TABLES, Site

# All common databases support an IN list of this size.
MAX_LISTED_CHANNELS = 1000


@dataclass(frozen=True)
class Run:
    """A pipeline run at market time `as_of`. All date bounds derive from it, not the system clock.

    Attributes:
        replayed: exclude weather loads and readings timestamped after `as_of`, to prevent data
            leakage in backtests.
    """

    site: Site
    as_of: datetime
    rules: Rules = RULES
    replayed: bool = False

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError("as_of is a market time and must not carry a time zone")

    @property
    def name(self) -> str:
        """The batch name for the run's writes, used as an idempotency key on restart."""
        return f"run-{self.as_of:%Y%m%dT%H%M%S}"

    @property
    def model_folder(self) -> str:
        """The directory for the run's ensemble, if it is persisted."""
        return f"{self.site.store}/models/{self.name}"

    def replay(self, as_of: datetime) -> "Run":
        """Return a point-in-time copy of this run at an earlier `as_of`."""
        return replace(self, as_of=as_of, replayed=True)

    def lookback(self, column: str) -> Days:
        """Return the training lookback window as a date range on `column`."""
        return Days.lookback(column, self.as_of, self.rules.history_days)

    def _known(self, rows: DataFrame, timestamp_col: str) -> DataFrame:
        return (
            rows.filter(F.col(timestamp_col) <= ntz_literal(self.as_of))
            if self.replayed
            else rows
        )

    def stations(self) -> DataFrame:
        """Read the full station registry."""
        return table_scan(self.site.source("stations"))

    def responses(self) -> DataFrame:
        """Read the raw responses awaiting ingestion, partitioned for parsing."""
        return repartition_small_scan(table_scan(self.site.source("weather_responses")))

    def weather(self, *date_ranges: Days) -> DataFrame:
        """Read every weather vintage loaded within the lookback window."""
        history = self.site.weather_history.read(
            self.lookback("loadtime"), *date_ranges
        )
        return self._known(history, "loadtime")

    def latest_weather(self, *required_cols: str) -> DataFrame:
        """Return the latest vintage per station-hour. `required_cols` enables column pruning."""
        weather = (
            datasets.prune_trailing_columns(self.weather(), *required_cols)
            if required_cols
            else self.weather()
        )
        return datasets.latest_vintage(weather)

    def meter_layout(self) -> tuple[DataFrame, DataFrame]:
        """Read the metering points and their channels."""
        points = self.site.source("meter_points")
        params = self.site.source("point_params")
        return table_scan(points), table_scan(params)

    def channels(self) -> DataFrame:
        """Return the output channels, each mapped to its station."""
        return meters.output_channels(*self.meter_layout(), self.rules)

    def readings(self, *date_ranges: Days) -> DataFrame:
        """Read the meter readings within the lookback window."""
        return self._known(
            self.site.source("point_mains").read(self.lookback("dt"), *date_ranges),
            "dt",
        )

    @cached_property
    def _has_few_channels(self) -> bool:
        return fits_broadcast(self.channels())

    @cached_property
    def _channel_filter(self) -> Column:
        """A bounded-size predicate covering all output channels: an IN list or an ID range."""
        id_col = F.col("id_pp")
        ids_df = self.channels().select("id_pp")
        channel_ids = sorted(id_pp for (id_pp,) in ids_df.take(MAX_LISTED_CHANNELS + 1))
        if len(channel_ids) <= MAX_LISTED_CHANNELS:
            return id_col.isin(channel_ids)
        return id_col.between(*ids_df.agg(F.min(id_col), F.max(id_col)).first())

    def actuals(self, *date_ranges: Days) -> DataFrame:
        """Return the hourly metered output per station.

        If one database holds all three meter tables, the hourly aggregation is pushed down to it.
        If it holds only the readings, or the run is a replay that must exclude readings after
        `as_of`, the output channel filter is pushed down instead.
        """
        points, params, readings_table = map(self.site.source, METER_TABLES)
        if not self.replayed and (
            database := MeterDatabase.holding(points, params, readings_table)
        ):
            hourly_totals = database.hourly_actuals(
                self.rules, self.lookback("dt"), *date_ranges
            )
            return hourly_totals.drop("n_readings")
        readings = self.readings(*date_ranges)
        if isinstance(readings_table, DatabaseTable):
            readings = readings.filter(self._channel_filter)
        return meters.build_hourly_actuals(
            self.channels(), readings, self._has_few_channels
        )

    def training_set(self) -> DataFrame:
        """Return the labeled historical station-hours."""
        weather = self.weather(self.lookback("datetime_msc"))
        actuals = self.actuals()
        return datasets.training_set(
            weather, self.stations(), actuals, self.as_of, self.rules
        )

    def fitting_rows(self) -> DataFrame:
        """Return the fitting rows, eagerly materialized because training reads them repeatedly."""
        return materialized(datasets.fitting_rows(self.training_set()))

    def scoring_set(self) -> DataFrame:
        """Return the station-hours to forecast."""
        horizon = Days("datetime_msc", *self.rules.horizon_days(self.as_of))
        return datasets.scoring_set(
            self.weather(horizon), self.stations(), self.as_of, self.rules
        )

    def recent_training_set(self) -> DataFrame:
        """Return the training rows used for caps, reading only `cap_days` days of each source."""
        weather = self.weather(
            Days.lookback("datetime_msc", self.as_of, self.rules.cap_days)
        )
        actuals = self.actuals(Days.lookback("dt", self.as_of, self.rules.cap_days))
        return datasets.training_set(
            weather, self.stations(), actuals, self.as_of, self.rules
        )

    def caps(self) -> DataFrame:
        """Return the hourly output caps for the stations in the scoring set."""
        caps = limits.hourly_caps(self.recent_training_set())
        return caps.join(
            limits.scoring_stations(self.scoring_set()), "gtp", "left_semi"
        )

    def published(self, *date_ranges: Days) -> DataFrame:
        """Read the published forecasts of all models and runs."""
        return self.site.published_forecasts.read(*date_ranges)

    def day_ahead_errors(self, *date_ranges: Days) -> DataFrame:
        """Join the published day-ahead forecasts to actuals. Date ranges must be on `dt`."""
        return published.day_ahead_errors(
            self.published(*date_ranges), self.actuals(*date_ranges)
        )
