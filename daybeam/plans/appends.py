"""Weather and forecast appends for the daily run, each recorded in the write log.

The log entry is written last and acts as a commit marker, so a restarted run needs no other state
to tell that a stage has completed.
"""

import logging

from pyspark.sql import DataFrame

from daybeam.operators.published import FORECAST_HOUR_KEYS
from daybeam.operators.series import collect_distinct_dates
from daybeam.operators.weather_quality import load_audit
from daybeam.schemas import WRITE_LOG
from daybeam.session import checkpoint_to_shared_folder, create_small_df
from daybeam.sources.batch_table import BatchTable
from daybeam.sources.folders import exists, make_folder
from daybeam.sources.scans import AppendableTable, Days
from daybeam.sources.site import Site

log = logging.getLogger(__name__)

WEATHER_TARGET = "weather"
FORECAST_TARGET = "forecast"


def is_appended(site: Site, target: str, batch: str) -> bool:
    """Return whether the write log records `batch` for `target`."""
    return site.write_log.has(f"{target}-{batch}")


def _filter_unwritten_rows(
    target: str, table: AppendableTable, rows: DataFrame
) -> DataFrame:
    """Return the rows that a previous attempt has not already written to the table."""
    load_time_col = "loadtime" if target == WEATHER_TARGET else "load_time"
    if not (load_dates := collect_distinct_dates(rows, load_time_col)):
        return rows
    stored = table.read(Days(load_time_col, min(load_dates), max(load_dates)))
    if target == WEATHER_TARGET:
        return rows.select(*stored.columns).exceptAll(stored)
    # Match on keys only: a restart retrains the model, so values may differ from those written.
    return rows.join(stored, [*FORECAST_HOUR_KEYS, load_time_col], "left_anti")


def _append(
    site: Site, target: str, table: AppendableTable, rows: DataFrame, batch: str
) -> DataFrame:
    if isinstance(table, BatchTable):
        table.append(rows, batch)
        stored = table.read_batch(batch)
    else:
        # Database tables do not track batches, so a marker folder in the store records the attempt.
        marker_path = f"{site.store}/inserts/{target}-{batch}"
        stored = rows
        is_retry = exists(site.spark, marker_path)
        make_folder(site.spark, marker_path)
        table.append(
            (
                checkpoint_to_shared_folder(_filter_unwritten_rows(target, table, rows))
                if is_retry
                else rows
            ),
            batch,
        )
    audit = load_audit(stored).first()
    log_entry = create_small_df(site.spark, [(target, batch, *audit)], WRITE_LOG)
    site.write_log.append(log_entry, f"{target}-{batch}")
    log.info(
        "%s: stored %d %s rows of %d stations",
        batch,
        audit.n_rows,
        target,
        audit.n_stations,
    )
    return stored


def append_weather(site: Site, rows: DataFrame, batch: str) -> DataFrame:
    """Append to the weather history without checking key uniqueness, and return the stored rows."""
    return _append(site, WEATHER_TARGET, site.weather_history, rows, batch)


def append_forecast(site: Site, rows: DataFrame, batch: str) -> DataFrame:
    """Append to the published table, leaving earlier runs unchanged, and return the stored rows."""
    return _append(site, FORECAST_TARGET, site.published_forecasts, rows, batch)
