"""Table maintenance jobs: refresh, backfill and compaction. Each is safe to interrupt and rerun."""

import uuid
from datetime import date
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeam.operators.datasets import (
    daily_vintages,
    drop_superseded,
    build_past_scoring_sets,
)
from daybeam.operators.series import sort_series
from daybeam.plans.merges import compute_changes, upsert_latest
from daybeam.plans.run import Run
from daybeam.schemas import DOUBLE, LONG, STRING, TIMESTAMP_NTZ, build_schema
from daybeam.session import materialized
from daybeam.sources.batch_table import BATCH_COLUMN, BatchTable
from daybeam.sources.keyed_table import KeyedTable
from daybeam.sources.scans import Days, ParquetTable

EXPORTED_SERIES_SCHEMA = build_schema(
    row_position=LONG, station_position=LONG, gtp=STRING, dt=TIMESTAMP_NTZ, fact=DOUBLE
)


def _generate_batch_name(run: Run) -> str:
    """Return a unique batch name for a write derived from the table's current state."""
    return f"{run.name}-{uuid.uuid4().hex}"


def roll_training_set(run: Run) -> DataFrame:
    """Sync the stored training set with this run's, writing and returning only the changes.

    Readings have no arrival timestamp, so detecting late data requires comparing every hour.
    """
    table = run.site.keyed("training_set")
    changes = materialized(
        compute_changes(table.read(), run.training_set(), table.keys)
    )
    table.apply(changes, _generate_batch_name(run))
    return changes.select(
        *table.keys,
        "action",
        F.col("old.fact").alias("old_fact"),
        F.col("fact").alias("new_fact"),
    )


def backfill_scoring_sets(run: Run, first_run_date: date) -> DataFrame:
    """Write and read back the scoring sets from `first_run_date` through the run date.

    Existing rows in that date range are replaced; other dates are left unchanged.
    """
    table = run.site.keyed("scoring_sets")
    run_dates = Days("run_date", first_run_date, run.as_of.date())
    forecast_range = Days(
        "datetime_msc", first_run_date, run.rules.horizon_days(run.as_of)[1]
    )
    weather = run.site.weather_history.read(forecast_range)
    scoring_sets = build_past_scoring_sets(
        weather, run.stations(), first_run_date, run.as_of, run.rules
    )
    table.apply(
        compute_changes(table.read(run_dates), scoring_sets, table.keys),
        _generate_batch_name(run),
    )
    return table.read(run_dates)


def _get_history_table(run: Run) -> BatchTable:
    history = run.site.weather_history
    if not isinstance(history, BatchTable):
        raise TypeError(
            "a history that lives in a database is maintained by that database"
        )
    return history


def update_latest_weather(run: Run) -> KeyedTable:
    """Upsert new weather history batches into the `latest_weather` table and return the table."""
    history = _get_history_table(run)
    table = run.site.keyed("latest_weather")
    if table.is_new():
        initial_df = history.origin.read(run.lookback("loadtime"))
        upsert_latest(table, drop_superseded(initial_df), "inherited", "loadtime")
    # Each merge is named after the latest history batch it includes.
    labels_desc = sorted(history.labels().values(), reverse=True)
    if pending_labels := list(
        takewhile(lambda label: not table.has(label), labels_desc)
    ):
        incremental_df = (
            history.stored_rows()
            .filter(F.col(BATCH_COLUMN) >= pending_labels[-1])
            .drop(BATCH_COLUMN)
        )
        upsert_latest(
            table, drop_superseded(incremental_df), pending_labels[0], "loadtime"
        )
    return table


def compact_weather_history(run: Run) -> None:
    """Compact the weather history, dropping expired loads and same-day reruns.

    The old batches stay in place until the new one is complete, and are never deleted here.
    Concurrent appends are preserved.
    """
    retention_range = run.lookback("loadtime")
    _get_history_table(run).rewrite(
        lambda history: daily_vintages(history.read(retention_range)),
        _generate_batch_name(run),
    )


def export_station_series(run: Run, output_dir: str) -> DataFrame:
    """Export hourly actuals to a new directory, globally sorted when read in file name order."""
    sort_series(run.actuals(), "dt").write.parquet(output_dir)
    return ParquetTable(run.site.spark, output_dir, EXPORTED_SERIES_SCHEMA).read()
