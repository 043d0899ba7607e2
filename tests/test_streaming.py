"""Tests for streaming jobs: late, duplicate and out-of-order input, and crash recovery."""

from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from daybeam.plans.daily import run_daily
from daybeam.plans.run import Run
from daybeam.sources.batch_table import BatchTable
from daybeam.sources.site import Site
from daybeam.streaming import errors, meters
from daybeam.streaming import weather as weather_streams
from daybeam.streaming.feed import Feed
from daybeam.streaming.incremental import run_incremental_merge
from tests.builders import (
    NOW,
    at,
    body,
    write_landing_files,
    make_meter_tables,
    collect_sorted_rows,
    make_run,
    weather,
)
from tests.compare import assert_same_rows

GTP = "GVIE0100"


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(
        make_run(spark, tmp_path, **make_meter_tables(GTP)), str(tmp_path / "landing")
    )


@pytest.fixture
def deliver(feed, monkeypatch):
    """Return a helper that writes landing files and runs a streaming job.

    With `crash=True`, the job fails between its first write and its commit, then restarts.
    """
    original_append = BatchTable.append

    def append_and_crash(table, df, batch):
        original_append(table, df, batch)
        raise InterruptedError("cut off")

    def land_and_run(start_query, crash=False, **tables):
        write_landing_files(feed.landing, **tables)
        if crash:
            expected_failure = pytest.raises(StreamingQueryException, match="cut off")
            with monkeypatch.context() as patch, expected_failure:
                patch.setattr(BatchTable, "append", append_and_crash)
                start_query(feed).awaitTermination()
        start_query(feed).awaitTermination()

    return land_and_run


def test_ingest_deduplicates_responses_within_and_across_batches(feed, deliver):
    noon = {"datetime": "12:00:00"}
    valid = (GTP, at("2024-03-30 08:00"), 200, body(noon, noon))
    valid_later = (GTP, at("2024-03-30 08:00:00.000001"), *valid[2:])
    null_body = (GTP, valid[1], None, None)
    empty_body = (GTP, valid[1], None, "")
    deliver(
        weather_streams.start_ingest,
        crash=True,
        weather_responses=[valid, valid, null_body],
    )
    deliver(
        weather_streams.start_ingest,
        weather_responses=[valid, valid_later, null_body, empty_body],
    )

    load_times = collect_sorted_rows(feed.run.site.weather_history.read(), "loadtime")
    assert load_times == [valid[1:2]] * 2 + [valid_later[1:2]] * 2
    assert collect_sorted_rows(feed.run.site.quarantine.read(), "body") == [
        (None,),
        ("",),
    ]


def test_ingest_with_new_checkpoint_still_appends_to_history(
    feed, tmp_path, monkeypatch
):
    for day in (29, 30):
        new_feed = replace(feed, landing=str(tmp_path / f"landing-{day}"))
        monkeypatch.setattr(Feed, "folder", lambda feed, job: f"{feed.landing}-state")
        response = GTP, at(f"2024-03-{day}"), 200, body({"datetime": "12:00:00"})
        write_landing_files(new_feed.landing, weather_responses=[response])
        weather_streams.start_ingest(new_feed).awaitTermination()
    assert feed.run.site.weather_history.read().count() == 2


def test_latest_weather_ignores_stale_rows_and_breaks_ties_deterministically(
    feed, deliver
):
    def make_row(gtp, temp, load_date="2024-03-30"):
        return weather(gtp, "2024-03-31", load_date, temp=temp)

    first_batch = [make_row("late", None), make_row("up", 1.0), make_row("down", 2.0)]
    second_batch = [
        make_row("late", 5.0, "2024-03-29"),
        make_row("up", 2.0),
        make_row("down", 1.0),
    ]
    start_query = weather_streams.start_latest_weather
    deliver(
        start_query,
        weather_history=[*first_batch, make_row("expired", 1.0, "2023-03-30")],
    )
    deliver(start_query, crash=True, weather_history=second_batch)

    table = weather_streams.get_latest_weather_table(feed)
    assert collect_sorted_rows(table.read(), "gtp", "temp") == [
        ("down", 2),
        ("late", None),
        ("up", 2),
    ]
    assert table.batches.stored_rows().count() == 3 + 1


def test_late_reading_updates_hourly_output_exactly_once(feed, deliver):
    start_query = meters.start_hourly_output
    deliver(
        start_query,
        point_mains=[(1, at("2023-06-01 10:30"), 40.0), (1, at("2024-03-30"), None)],
    )
    deliver(start_query, crash=True, point_mains=[(1, at("2023-06-01 10:00"), 40.0)])
    assert collect_sorted_rows(
        meters.get_hourly_output_table(feed).read(), "dt", "fact", "n_readings"
    ) == [
        (at("2023-06-01 10:00"), 100, 2),
        (at("2024-03-30"), None, 1),
    ]


def test_last_reading_timestamp_is_monotonic_per_channel(feed, deliver):
    eight_am = at("2024-03-30 08:00")
    start_query = meters.start_last_readings
    deliver(
        start_query, crash=True, point_mains=[(1, eight_am, 5.0), (2, eight_am, 5.0)]
    )
    ignored_rows = [
        (1, at("2024-03-01"), 9.0),
        (1, at("2024-03-30 09:00"), None),
        (1, at("2024-04-01"), 9.0),
    ]
    deliver(start_query, point_mains=[*ignored_rows, (2, eight_am, 6.0)])
    assert collect_sorted_rows(meters.get_last_readings_table(feed).read()) == [
        (1, eight_am, 5),
        (2, eight_am, 6),
    ]


def test_long_running_query_uses_current_time_as_cutoff(feed, deliver):
    now = datetime.now(timezone(timedelta(hours=3))).replace(tzinfo=None)
    recent_time = now - timedelta(minutes=5)
    future_time = now + timedelta(hours=2)

    def run_until_idle(feed):
        query = meters.start_last_readings(replace(feed, every="1 second"))
        query.processAllAvailable()
        query.stop()
        return query

    deliver(run_until_idle, point_mains=[(1, recent_time, 1.0), (1, future_time, 2.0)])
    assert collect_sorted_rows(meters.get_last_readings_table(feed).read()) == [
        (1, recent_time, 1)
    ]


def test_daily_errors_reflect_forecast_and_reading_corrections(feed, deliver):
    target_time = at("2024-03-20 12:30")
    start_query = errors.start_forecast_errors

    def make_forecast(load_time, value):
        return GTP, target_time, "18", at(load_time), value

    def read_daily_errors():
        return collect_sorted_rows(
            errors.get_daily_errors_table(feed).read(), "forecast_kwh", "abs_error_kwh"
        )

    deliver(start_query, published_forecasts=[make_forecast("2024-03-18", 500.0)])
    assert read_daily_errors() == []

    reruns = [make_forecast("2024-03-19", 350.0), make_forecast("2024-03-20", 300.0)]
    deliver(
        start_query,
        crash=True,
        point_mains=[(1, target_time, 300.0)],
        published_forecasts=reruns,
    )
    assert read_daily_errors() == [(350, 50)]

    # The late reading moves the hourly timestamp to 12:00, so it no longer joins to a forecast.
    deliver(start_query, point_mains=[(1, at("2024-03-20 12:00"), 300.0)])
    assert read_daily_errors() == []


def test_incremental_run_matches_full_run_without_scanning_raw_tables(
    spark, odd_dir, tmp_path
):
    current_run = Run(Site(spark, odd_dir, str(tmp_path / "store")), NOW)
    landing_dir = str(tmp_path / "landing")
    previous_run = replace(current_run, as_of=NOW - timedelta(days=1))
    readings = pq.read_table(f"{odd_dir}/point_mains.parquet").to_pylist()
    write_landing_files(landing_dir, point_mains=readings[500:])
    run_incremental_merge(Feed(previous_run, landing_dir))

    write_landing_files(landing_dir, point_mains=readings[:500])
    run_daily(current_run, stages=["weather"])
    incremental_run = run_incremental_merge(Feed(current_run, landing_dir))

    for get_dataset in (Run.training_set, Run.scoring_set, Run.caps):
        assert_same_rows(get_dataset(incremental_run), get_dataset(current_run))
    raw_files = [
        file for file in incremental_run.training_set().inputFiles() if odd_dir in file
    ]
    assert [file.rsplit("/", 1)[1] for file in raw_files] == ["stations.parquet"]
