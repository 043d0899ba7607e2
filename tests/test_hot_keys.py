"""Shuffle volume must stay small when a table is skewed toward one station or channel."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeam.operators import datasets, meter_quality, meters, published, registry
from daybeam.operators.joins import BROADCAST_SETTING, DEFAULT_BROADCAST_BYTES
from daybeam.schemas import PUBLISHED, READINGS, STATIONS, WEATHER
from tests.builders import NOW, make_df, spark_settings

HOT_KEY_ROW_COUNT = 300_000

pytestmark = pytest.mark.usefixtures("no_broadcasts")


def generate_skewed_rows(spark, schema, **columns: str) -> DataFrame:
    """Generate rows from SQL expressions over a sequential `id`; unspecified columns are null."""
    column_exprs = (
        F.expr(columns.get(name, "NULL")).alias(name) for name in schema.names
    )
    return (
        spark.range(HOT_KEY_ROW_COUNT, numPartitions=4).select(*column_exprs).to(schema)
    )


def timestamp_offset_sql(day: str, seconds: str) -> str:
    return f"TIMESTAMP_NTZ '{day}' + INTERVAL 1 SECOND * ({seconds})"


def max_shuffle_rows(df: DataFrame) -> int:
    """Execute the plan and return the largest row count written by any shuffle."""

    def collect_shuffle_counts(node) -> list[int]:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_counts = [
            count
            for index in range(children.size())
            for count in collect_shuffle_counts(children.apply(index))
        ]
        return (
            [metric.get().value(), *child_counts]
            if metric.isDefined()
            else child_counts
        )

    with spark_settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        assert df.collect()
    return max(collect_shuffle_counts(df._jdf.queryExecution().executedPlan()))


@pytest.fixture
def stations(spark):
    return make_df(spark, STATIONS, [("GVIE0100", "50", "40", 1.0)])


def test_shuffle_is_bounded_for_per_second_readings(spark):
    dt_sql = timestamp_offset_sql("2024-03-01", "if(id < 9000, id, id + 7200)")
    readings_df = generate_skewed_rows(spark, READINGS, id_pp="1", dt=dt_sql, val="1")
    channels_df = make_df(spark, "id_pp long, gtp string", [(1, "GVIE0100")])
    hourly_df = meters.aggregate_station_hours(channels_df, readings_df)
    assert max_shuffle_rows(hourly_df) < HOT_KEY_ROW_COUNT / 1000
    assert (
        max_shuffle_rows(meter_quality.meter_gaps(readings_df))
        < HOT_KEY_ROW_COUNT / 1000
    )


def test_gap_detection_shuffles_one_row_per_day_for_regular_readings(spark):
    dt_sql = timestamp_offset_sql("2010-01-01", "1800 * if(id < 9000, id, id + 2)")
    readings_df = generate_skewed_rows(spark, READINGS, id_pp="1", dt=dt_sql, val="1")
    assert (
        max_shuffle_rows(meter_quality.meter_gaps(readings_df)) < HOT_KEY_ROW_COUNT / 45
    )


def test_shuffle_is_bounded_for_duplicate_readings(spark):
    duplicates_df = generate_skewed_rows(
        spark,
        READINGS,
        id_pp="1",
        dt=timestamp_offset_sql("2024-03-01", "0"),
        val="id % 3",
    )
    assert max_shuffle_rows(meter_quality.daily_quality(duplicates_df)) < 10


def test_shuffle_is_bounded_for_frequent_weather_loads(spark, stations):
    hour_sql = timestamp_offset_sql("2024-03-31", "3600 * (id % 72)")
    load_time_sql = timestamp_offset_sql("2024-03-30", "id DIV 72")
    weather_df = generate_skewed_rows(
        spark, WEATHER, gtp="'GVIE0100'", datetime_msc=hour_sql, loadtime=load_time_sql
    )
    assert (
        max_shuffle_rows(datasets.scoring_set(weather_df, stations, NOW))
        < HOT_KEY_ROW_COUNT / 1000
    )
    assert (
        max_shuffle_rows(datasets.daily_vintages(weather_df)) < HOT_KEY_ROW_COUNT / 1000
    )


def test_counts_loads_without_shuffling_one_row_per_load(spark):
    hour_sql = timestamp_offset_sql("2024-03-31", "3600 * (id % 50)")
    load_time_sql = timestamp_offset_sql("2024-03-30", "id DIV 100")
    weather_df = generate_skewed_rows(
        spark, WEATHER, gtp="'GVIE0100'", datetime_msc=hour_sql, loadtime=load_time_sql
    )
    latest_df = datasets.latest_vintage_with_loads(weather_df)
    assert max_shuffle_rows(latest_df) < HOT_KEY_ROW_COUNT / 1000
    assert [row.n_loads for row in latest_df.collect()] == [
        HOT_KEY_ROW_COUNT // 100
    ] * 50


def test_shuffle_is_bounded_for_republished_forecasts(spark):
    timestamp_exprs = {
        "dt": timestamp_offset_sql("2024-03-31", "0"),
        "load_time": timestamp_offset_sql("2024-03-01", "id"),
    }
    forecasts_df = generate_skewed_rows(
        spark,
        PUBLISHED,
        gtp="'GVIE0100'",
        id_foreca="'18'",
        value="id",
        **timestamp_exprs,
    )
    assert max_shuffle_rows(published.get_latest_forecasts(forecasts_df)) < 10
    assert max_shuffle_rows(published.day_ahead_coverage(forecasts_df, NOW.date())) < 10


def test_shuffle_is_bounded_for_duplicate_station_codes(spark):
    stations_df = generate_skewed_rows(
        spark, STATIONS, gtp="'GVIE0100'", def_power="id"
    )
    assert max_shuffle_rows(registry.get_station_capacities(stations_df)) < 10


def test_past_scoring_sets_share_one_shuffled_row_per_hour(spark, stations):
    hour_sql = timestamp_offset_sql("2024-03-20", "3600 * (id % 24)")
    load_time_sql = timestamp_offset_sql("2024-03-16", "id DIV 24")
    weather_df = generate_skewed_rows(
        spark, WEATHER, gtp="'GVIE0100'", datetime_msc=hour_sql, loadtime=load_time_sql
    )
    with spark_settings(spark, {BROADCAST_SETTING: DEFAULT_BROADCAST_BYTES}):
        scoring_sets_df = datasets.build_past_scoring_sets(
            weather_df, stations, NOW.date().replace(day=1), NOW
        )
    assert max_shuffle_rows(scoring_sets_df) <= 24 * weather_df.rdd.getNumPartitions()
    assert len(scoring_sets_df.collect()) == 49
