"""Merges into keyed tables avoid unnecessary lookups and shuffles."""

import pytest

from daybeam.operators.joins import BROADCAST_SETTING, DEFAULT_BROADCAST_BYTES
from daybeam.plans.merges import upsert_latest
from daybeam.schemas import PUBLISHED, WEATHER
from daybeam.sources.keyed_table import KeyedTable
from tests.builders import (
    at,
    make_df,
    collect_sorted_rows,
    make_run,
    spark_settings,
    weather,
)
from tests.test_hot_keys import max_shuffle_rows

pytestmark = pytest.mark.usefixtures("no_broadcasts")


def get_executed_plan(df):
    with spark_settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        return df.select("*")._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def site(spark, tmp_path):
    return make_run(spark, tmp_path).site


@pytest.fixture
def looked_up(monkeypatch):
    """Record the stations whose full rows are fetched through `KeyedTable.lookup`."""
    original_lookup, stations = KeyedTable.lookup, []

    def spy_lookup(table, keys_df):
        stations.extend(gtp for (gtp,) in collect_sorted_rows(keys_df, "gtp"))
        return original_lookup(table, keys_df)

    monkeypatch.setattr(KeyedTable, "lookup", spy_lookup)
    return stations


@pytest.mark.parametrize("broadcast_bytes", [-1, DEFAULT_BROADCAST_BYTES])
def test_upsert_fetches_full_rows_only_for_ties(
    spark, site, looked_up, broadcast_bytes
):
    table = site.keyed("latest_weather")
    day = "2024-03-29"
    incoming = {
        "added": (day, 1.0),
        "newer": ("2024-03-30", 1.0),
        "older": ("2024-03-28", 9.0),
        "tied_above": (day, 9.0),
        "tied_below": (day, None),
        "unstamped": (None, 9.0),
    }
    initial_rows = [
        weather(gtp, "2024-03-31", day, temp=5.0) for gtp in incoming if gtp != "added"
    ]
    incoming_rows = [
        weather(gtp, "2024-03-31", load_time, temp=temp)
        for gtp, (load_time, temp) in incoming.items()
    ]
    with spark_settings(spark, {BROADCAST_SETTING: broadcast_bytes}):
        for batch_id, rows in (("first", initial_rows), ("second", incoming_rows)):
            upsert_latest(table, make_df(spark, WEATHER, rows), batch_id, "loadtime")

    assert looked_up == ["tied_above", "tied_below"]
    assert collect_sorted_rows(table.changes("second"), "gtp", "temp", "action") == [
        ("added", 1, "inserted"),
        ("newer", 1, "updated"),
        ("tied_above", 9, "updated"),
    ]


def test_lookup_days_shuffles_hourly_rows_once(spark, site):
    table = site.keyed("day_ahead_forecasts")
    noon = at("2024-03-20 12:00")
    for batch_id, value in (("first", 1.0), ("second", 2.0)):
        forecast_rows = [(gtp, noon, "18", at("2024-03-19"), value) for gtp in "AB"]
        table.apply(make_df(spark, PUBLISHED, forecast_rows), batch_id)
    matched_df = table.lookup_days(
        make_df(spark, "gtp string, day date", [("A", noon.date())])
    )

    assert collect_sorted_rows(matched_df, "gtp", "value") == [("A", 2)]
    # One shuffle for the stored hourly rows and one for the requested days.
    assert get_executed_plan(matched_df).count("Exchange") == 2


def test_read_after_large_merge_shuffles_only_affected_days(spark, site):
    table = site.keyed("latest_weather")
    hours = [f"2024-03-{day} {hour:02d}:00" for day in (10, 11) for hour in range(24)]
    initial_rows = [
        weather(gtp, hour, "2024-03-01") for gtp in "AB" for hour in [None, *hours]
    ]
    updated_rows = [weather("A", hour, "2024-03-09", temp=1.0) for hour in hours[:20]]
    for batch_id, rows in (("first", initial_rows), ("second", updated_rows)):
        table.apply(make_df(spark, WEATHER, rows), batch_id)
    with spark_settings(spark, {BROADCAST_SETTING: 1000}):
        merged_by_day_df = table.read()

    assert max_shuffle_rows(merged_by_day_df) == 24
    assert collect_sorted_rows(merged_by_day_df, "temp") == [(None,)] * 78 + [(1,)] * 20
    assert collect_sorted_rows(merged_by_day_df) == collect_sorted_rows(table.read())
