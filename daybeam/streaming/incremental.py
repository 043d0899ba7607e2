"""An incremental daily run that reads each raw row once instead of rescanning a year of data."""

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from daybeam.operators import datasets
from daybeam.plans.maintenance import update_latest_weather
from daybeam.plans.run import Run
from daybeam.sources.keyed_table import KeyedTable
from daybeam.sources.scans import Days
from daybeam.streaming.feed import Feed
from daybeam.streaming.meters import get_hourly_output_table, start_hourly_output


@dataclass(frozen=True, kw_only=True)
class IncrementalRun(Run):
    """A run that builds the same datasets as `Run` from two tables keyed by station-hour."""

    newest_weather: KeyedTable
    hourly_output: KeyedTable

    def weather(self, *date_ranges: Days) -> DataFrame:
        """Return the latest weather forecasts, limited to those loaded in the lookback window."""
        return self.newest_weather.read(*date_ranges).filter(
            self.lookback("loadtime").condition()
        )

    def actuals(self, *date_ranges: Days) -> DataFrame:
        hour_ranges = (
            replace(r, column="hour_start") for r in (self.lookback("dt"), *date_ranges)
        )
        return self.hourly_output.read(*hour_ranges).select("gtp", "dt", "fact")

    def training_set(self) -> DataFrame:
        # Rows are unique per station-hour, so drop the tie-breaker columns before the shuffle.
        weather = self.weather(self.lookback("datetime_msc")).drop(
            "datetime", "sunrise", "sunset"
        )
        actuals = self.actuals()
        return datasets.training_set(
            weather, self.stations(), actuals, self.as_of, self.rules
        )

    def replay(self, as_of: datetime) -> Run:
        """Return an earlier run on the raw tables, since only they retain point-in-time history."""
        return Run(self.site, self.as_of, self.rules).replay(as_of)


def run_incremental_merge(feed: Feed) -> IncrementalRun:
    """Merge the stored weather and landed readings that are new since the last call.

    The landing directory must have received every reading in the lookback window, including a
    backfill of the first year.
    """
    if feed.every is not None:
        raise ValueError("catching up needs a job that ends")
    run = feed.run
    start_hourly_output(feed).awaitTermination()
    return IncrementalRun(
        run.site,
        run.as_of,
        run.rules,
        newest_weather=update_latest_weather(run),
        hourly_output=get_hourly_output_table(feed),
    )
