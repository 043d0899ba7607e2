"""Tests for the physical plan properties that scalability depends on."""

import re
from datetime import date

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from daybeam.operators.joins import BROADCAST_SETTING
from daybeam.queries.catalog import QUERIES
from daybeam.schemas import READINGS, WEATHER
from daybeam.sources.scans import Days, ParquetTable
from tests.builders import (
    at,
    make_df,
    collect_sorted_rows,
    make_run,
    spark_settings,
    weather,
    write_tables,
)

REPORTS = [
    "model_features",
    "latest_weather",
    "limit_forecast",
    "backfill_hourly_caps",
    "cap_exceedance",
    "meter_gaps",
    "missing_weather_loads",
    "model_leaderboard",
    "persistence_skill",
    "robust_station_gain",
    "parameter_importance",
    "published_limit_violations",
    "fill_forecast_gaps",
    "day_ahead_coverage",
    "inflated_caps",
    "forecast_intervals",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query_plan(spark, sample_dir, plan_of):
    return lambda name: plan_of(QUERIES[name](spark, sample_dir))


def count_plan_nodes(plan, operator):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("name", REPORTS)
def test_plans_at_scale_have_no_broadcast_cartesian_single_partition_or_python_nodes(
    query_plan, name
):
    assert not re.findall(
        "Broadcast|Cartesian|SinglePartition|Python", query_plan(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "latest_weather",
        "persistence_skill",
        "worst_forecast_days",
        "refresh_hourly_actuals",
    ],
)
def test_hourly_rows_are_not_auto_broadcast_based_on_file_size(spark, query_plan, name):
    auto_broadcast_conf = {
        BROADCAST_SETTING: -1,
        "spark.sql.autoBroadcastJoinThreshold": "1g",
    }
    with spark_settings(spark, auto_broadcast_conf):
        broadcast_join_keys = re.findall(
            r"\) BroadcastHashJoin.*\nLeft keys \[\d+\]: (.*)", query_plan(name)
        )
    assert all(re.fullmatch(r"\[id_point#\w+\]", keys) for keys in broadcast_join_keys)


def test_readings_use_predicate_pushdown_and_one_shuffle(query_plan):
    plan = query_plan("hourly_actuals")
    assert "GreaterThanOrEqual(dt,2023-03-31T00:00)" in plan
    assert "EqualTo(id_param,153)" in plan
    assert count_plan_nodes(plan, "Exchange") == 1


@pytest.mark.usefixtures("no_broadcasts")
def test_raw_readings_are_never_shuffled(query_plan):
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", query_plan("hourly_actuals")
    )
    assert shuffle_inputs and not any("val#" in columns for columns in shuffle_inputs)


def test_responses_are_parsed_once_in_the_jvm(query_plan):
    plan = query_plan("fill_missing")
    assert sum("from_json" in node for node in plan.split("\n\n")) == 1
    assert "Python" not in plan


def test_latest_weather_uses_one_scan_and_no_join(query_plan):
    plan = query_plan("latest_weather")
    assert count_plan_nodes(plan, "Scan") == 1 and "Join" not in plan


def test_hourly_caps_prune_weather_columns_and_push_down_date_filters(query_plan):
    plan = query_plan("hourly_caps")
    assert "solarradiation" not in plan
    assert "GreaterThanOrEqual(dt,2024-03-01T00:00)" in plan
    assert "GreaterThanOrEqual(datetime_msc,2024-03-01T00:00)" in plan


def test_partial_window_group_limit_keeps_two_runs_per_hour(query_plan):
    assert "row_number(), 2, Partial" in query_plan("current_published_forecast")


def test_history_read_uses_partition_pruning_and_predicate_pushdown(
    spark, tmp_path, plan_of
):
    history = make_run(spark, tmp_path).site.weather_history
    history.append(
        make_df(spark, WEATHER, [weather("A", "2024-03-31", "2024-03-30")]), "today"
    )
    date_ranges = Days("loadtime", date(2024, 3, 5)), Days(
        "datetime_msc", date(2024, 3, 31)
    )
    plan = plan_of(history.read(*date_ranges))
    assert re.search(r"PartitionFilters: .*stored_month#\d+ >= 2024-03-01", plan)
    assert "GreaterThanOrEqual(datetime_msc_day,2024-03-31)" in plan


def test_input_partitioned_by_day_is_pruned(spark, tmp_path, plan_of):
    readings_df = make_df(
        spark, READINGS, [(1, at(f"2024-03-0{day} 23:30"), 1.0) for day in (4, 5)]
    )
    table_path = str(tmp_path / "readings")
    readings_df.withColumn("dt_day", F.to_date("dt")).write.partitionBy(
        "dt_day"
    ).parquet(table_path)
    recent_df = ParquetTable(spark, table_path, READINGS).read(
        Days("dt", date(2024, 3, 5))
    )
    assert re.search(
        r"PartitionFilters: .*dt_day#\d+ >= 2024-03-05", plan_of(recent_df)
    )
    assert collect_sorted_rows(recent_df) == [(1, at("2024-03-05 23:30"), 1)]


@pytest.fixture
def fresh_sessions(spark):
    """Yield two sessions with Spark's defaults, then reactivate the shared session."""
    yield spark.newSession(), spark.newSession()
    SparkSession(spark.sparkContext, spark._jsparkSession)


@pytest.mark.parametrize(
    "name",
    [
        "current_published_forecast",
        "weather_revisions",
        "worst_forecast_days",
        "roll_training_set",
        "incremental_training_set",
    ],
)
def test_session_uses_small_partitions_unless_caller_overrides_size(
    fresh_sessions, tmp_path, name
):
    split_size_key = "spark.sql.files.maxPartitionBytes"
    shuffle_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    default_session, tuned_session = fresh_sessions
    tuned_session.conf.set(split_size_key, "64m")
    for session, expected_sizes in (
        (default_session, ["16m", "16m"]),
        (tuned_session, ["64m", "16m"]),
    ):
        QUERIES[name](session, write_tables(tmp_path))
        assert [
            session.conf.get(key) for key in (split_size_key, shuffle_size_key)
        ] == expected_sizes
