"""Memory per task and shuffle volume per row must not grow with the number of stations."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame

from daybeam import session
from daybeam.operators import datasets, weather_quality
from daybeam.operators.joins import BROADCAST_SETTING
from daybeam.operators.series import deduplicate_by_key
from daybeam.plans.maintenance import update_latest_weather
from daybeam.plans.run import Run
from daybeam.queries.catalog import QUERIES
from daybeam.schemas import STATION_HOUR_KEYS, WEATHER
from daybeam.sources.keyed_table import KeyedTable
from daybeam.streaming.feed import Feed
from daybeam.streaming.incremental import run_incremental_merge
from tests.builders import (
    at,
    make_df,
    write_landing_files,
    make_meter_tables,
    collect_sorted_rows,
    make_run,
    spark_settings,
    weather,
    write_tables,
)

INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
STATION_CODE = "GVIE0100"
MARCH_START = at("2024-03-01")


def make_weather_load(gtp: str, day: int, **values: object) -> list[dict]:
    """Build weather rows for the 72 hours after the load date, `day` days from March 1."""
    load_time = MARCH_START + timedelta(days=day, hours=6)
    hours = (MARCH_START + timedelta(days=day + 1, hours=hour) for hour in range(72))
    return [weather(gtp, hour, load_time, **values) for hour in hours]


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the plan and count the rows written by shuffles that include `column`."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        shuffles_column = (
            metric.isDefined() and f"{column}:" in node.schema().catalogString()
        )
        return child_total + (metric.get().value() if shuffles_column else 0)

    with spark_settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        replanned_df = df.select("*")
        assert replanned_df.collect()
    return sum_shuffle_records(replanned_df._jdf.queryExecution().executedPlan())


def test_initial_shuffle_partitions_scale_with_table_size(spark, tmp_path, monkeypatch):
    def count_initial_partitions(days):
        rows = [
            row for day in range(days) for row in make_weather_load(STATION_CODE, day)
        ]
        latest_df = make_run(
            spark, tmp_path / str(days), weather_history=rows
        ).latest_weather()
        plan = latest_df._jdf.queryExecution().executedPlan().initialPlan()
        return plan.outputPartitioning().numPartitions()

    monkeypatch.setattr(session, "_STORED_BYTES_PER_PARTITION", 1000, raising=False)
    try:
        assert count_initial_partitions(10) < count_initial_partitions(100)
        spark.conf.set(INITIAL_PARTITIONS_SETTING, 3)
        assert count_initial_partitions(200) == 3
    finally:
        spark.conf.unset(INITIAL_PARTITIONS_SETTING)


def test_worst_forecast_days_shuffles_weather_only_for_selected_days(spark, tmp_path):
    noon_by_day = {
        day: MARCH_START + timedelta(days=day, hours=12) for day in range(1, 11)
    }
    data_dir = write_tables(
        tmp_path,
        **make_meter_tables(STATION_CODE),
        point_mains=[(1, noon, 0.0) for noon in noon_by_day.values()],
        published_forecasts=[
            (STATION_CODE, noon, "18", MARCH_START, day)
            for day, noon in noon_by_day.items()
        ],
        weather_history=[
            row
            for day in range(20)
            for row in make_weather_load(STATION_CODE, day, cloudcover=day)
        ],
    )
    worst_days_df = QUERIES["worst_forecast_days"](spark, data_dir)

    assert collect_sorted_rows(worst_days_df, "abs_error_kwh", "mean_cloudcover") == [
        (n + 1, n) for n in range(5, 10)
    ]
    assert count_shuffled_rows(worst_days_df, "dew") == 5 * 24


@pytest.fixture
def large_history(spark, monkeypatch):
    """Treat any weather history as large, with one input split per file."""
    monkeypatch.setattr(datasets, "_SMALL_HISTORY_BYTES", 0, raising=False)
    with spark_settings(spark, {"spark.sql.files.openCostInBytes": "1g"}):
        yield


@pytest.fixture
def daily_loads(spark, tmp_path, large_history) -> Run:
    """Return a run with four overlapping loads in separate files, covering six days of readings."""
    readings = [
        (1, MARCH_START + timedelta(days=1, hours=hour), 100.0)
        for hour in range(6 * 24)
    ]
    run = make_run(
        spark, tmp_path, **make_meter_tables(STATION_CODE), point_mains=readings
    )
    for day in range(4):
        load_df = make_df(
            spark, WEATHER, make_weather_load(STATION_CODE, day, temp=day)
        ).coalesce(1)
        run.site.weather_history.append(load_df, f"day-{day}")
    return run


def test_training_set_shuffles_one_vintage_per_hour_across_input_splits(daily_loads):
    training_df = daily_loads.training_set()
    assert collect_sorted_rows(training_df, "temp") == [
        (min(hour // 24, 3),) for hour in range(6 * 24)
    ]
    assert count_shuffled_rows(training_df, "dew") == 6 * 24


@pytest.mark.usefixtures("large_history")
def test_dropping_superseded_loads_preserves_latest_rows(spark, tmp_path):
    rng, rows = random.Random(0), []
    for gtp in ("A", "B", None):
        for day in (*range(-19_790, -19_780), *range(-12, -4), *range(52, 60), 55):
            offset = rng.choice(
                [timedelta(0)] * 5 + [timedelta(minutes=30), timedelta.resolution]
            )
            load_rows = make_weather_load(gtp, day, temp=rng.random())
            for row in rng.sample(load_rows, rng.choice([72, 72, 72, 70, 5])):
                null_fields = {
                    name: None
                    for name in ("loadtime", "datetime_msc")
                    if rng.random() < 0.01
                }
                rows.append(
                    row | {"datetime_msc": row["datetime_msc"] + offset} | null_fields
                )
    history_df = make_run(
        spark, tmp_path, weather_history=rows
    ).site.weather_history.read()
    expected = collect_sorted_rows(
        deduplicate_by_key(history_df, STATION_HOUR_KEYS, ["loadtime"])
    )

    assert datasets.drop_superseded(history_df).count() < len(rows)
    assert collect_sorted_rows(datasets.latest_vintage(history_df)) == expected
    with spark_settings(spark, {BROADCAST_SETTING: -1}):
        assert collect_sorted_rows(datasets.latest_vintage(history_df)) == expected


@pytest.mark.parametrize("inherited", [False, True])
def test_latest_weather_initial_load_shuffles_one_vintage_per_hour(
    daily_loads, monkeypatch, inherited
):
    original_apply = KeyedTable.apply
    shuffle_counts = []

    def spy_apply(table, changes, *args):
        if not changes.isEmpty():
            shuffle_counts.append(count_shuffled_rows(changes, "dew"))
            original_apply(table, changes, *args)

    monkeypatch.setattr(KeyedTable, "apply", spy_apply)
    run = (
        Run(daily_loads.site.scratch_copy(), daily_loads.as_of)
        if inherited
        else daily_loads
    )
    assert collect_sorted_rows(
        update_latest_weather(run).read()
    ) == collect_sorted_rows(run.latest_weather())
    assert shuffle_counts == [6 * 24]


def test_incremental_training_set_does_not_shuffle_tiebreak_only_columns(
    spark, tmp_path
):
    noon = at("2024-03-02 12:00")
    tied_rows = [
        weather(STATION_CODE, noon, MARCH_START, sunrise=f"0{hour}:00:00", temp=-hour)
        for hour in (6, 7)
    ]
    run = make_run(
        spark, tmp_path, **make_meter_tables(STATION_CODE), weather_history=tied_rows
    )
    write_landing_files(tmp_path / "landing", point_mains=[(1, noon, 100.0)])
    training_df = run_incremental_merge(
        Feed(run, str(tmp_path / "landing"))
    ).training_set()

    assert collect_sorted_rows(training_df, "temp", "fact") == [(-7, 100)]
    assert [
        count_shuffled_rows(training_df, column) for column in ("dew", "sunrise")
    ] == [1, 0]


@pytest.mark.usefixtures("large_history")
def test_revisions_shuffle_full_rows_only_for_loads_with_duplicate_hours(
    spark, tmp_path
):
    rows = [
        row
        for day in range(4)
        for row in make_weather_load(STATION_CODE, day, dew=0, cloudcover=day)
    ]
    # The row with the higher dew point wins the tie despite its lower cloud cover.
    rows.append(rows[72] | {"dew": 1, "cloudcover": -73})
    history_df = make_run(
        spark, tmp_path, weather_history=rows
    ).site.weather_history.read()
    revisions_df = weather_quality.compute_forecast_revisions(history_df)

    assert collect_sorted_rows(
        revisions_df, "lead_days", "n_pairs", "cloudcover_change"
    ) == [(2, 72, 2), (3, 48, 2)]
    assert count_shuffled_rows(revisions_df, "dew") == 72
    with spark_settings(spark, {BROADCAST_SETTING: -1}):
        assert collect_sorted_rows(
            weather_quality.compute_forecast_revisions(history_df)
        ) == collect_sorted_rows(revisions_df)
