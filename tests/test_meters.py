"""Test aggregation of meter readings into hourly output against hand-calculated results."""

import random
from dataclasses import replace
from datetime import timedelta
from itertools import pairwise

import pytest

from daybeam.config import Rules
from daybeam.operators import dataset_quality, meter_quality, meters
from daybeam.operators.joins import BROADCAST_SETTING
from daybeam.plans.merges import merge_readings
from daybeam.schemas import READINGS
from tests.builders import (
    at,
    make_df,
    make_meter_tables,
    collect_sorted_rows,
    make_run,
    spark_settings,
)


def test_hourly_actuals_sum_all_channels_and_use_earliest_timestamp(spark, tmp_path):
    readings = [
        (1, at("2024-03-20 10:00"), 120.0),
        (2, at("2024-03-20 10:30"), 65.0),
        (2, at("2024-03-20 10:30"), 65.0),
        (1, at("2024-03-20 11:30"), 400.0),
        (1, at("2024-03-20 12:00"), None),
        (1, at("2024-03-20 13:00"), None),
        (1, at("2024-03-20 13:30"), 350.0),
        (1, at("2023-03-30 23:59"), 900.0),
        (77, at("2024-03-20 10:00"), 900.0),
    ]
    run = make_run(
        spark,
        tmp_path,
        point_mains=readings,
        **make_meter_tables("GVIE0100", "GVIE0100"),
    )
    assert collect_sorted_rows(run.actuals(), "dt", "fact") == [
        (at("2024-03-20 10:00"), 200),
        (at("2024-03-20 11:30"), 400),
        (at("2024-03-20 12:00"), None),
        (at("2024-03-20 13:00"), 400),
    ]


def test_point_names_are_case_sensitive_unless_ignore_name_case_is_set(spark, tmp_path):
    names = [
        "Генерация {GVIE0100}",
        "генерация {GVIE0101}",
        "Генерация {gvie0001}",
        "Ввод {GVIE0102}",
    ]
    run = make_run(
        spark,
        tmp_path,
        meter_points=list(enumerate(names)),
        point_params=[(point_id, point_id, 153) for point_id in range(4)]
        + [(9, 0, 154)],
    )
    assert collect_sorted_rows(run.channels()) == [(0, "GVIE0100")]
    case_insensitive_run = replace(run, rules=Rules(ignore_name_case=True))
    assert collect_sorted_rows(case_insensitive_run.channels()) == [
        (0, "GVIE0100"),
        (1, "GVIE0101"),
    ]


def test_dedup_actuals_keeps_latest_extract(spark):
    rows = [("A", 1, 500.0, 1), ("A", 1, 300.0, 2), ("A", 2, 100.0, 1)]
    extracts_df = make_df(spark, "gtp string, dt int, fact double, extract int", rows)
    assert (
        collect_sorted_rows(meters.dedup_actuals(extracts_df, ["extract"])) == rows[1:]
    )


def test_merge_readings_rounds_hourly_total_and_is_idempotent(spark, tmp_path):
    run = make_run(spark, tmp_path, **make_meter_tables("GVIE0100"))
    table = run.site.keyed("hourly_output")

    def merge_batch(batch_id, **values):
        readings = [
            (1, at(f"2024-03-20 {time[1:]}"), val) for time, val in values.items()
        ]
        merge_readings(
            table, run.channels(), make_df(spark, READINGS, readings), batch_id
        )

    merge_batch("first", t0930=40.0, t1000=100.0, t1100=None, t1200=700.0)
    for _ in range(2):
        merge_batch("second", t0900=40.0, t1030=10.0, t1130=None, t1300=260.0)

    assert collect_sorted_rows(
        table.read_with_actions("second"), "dt", "fact", "n_readings", "action"
    ) == [
        (at("2024-03-20 09:00"), 100, 2, "updated"),
        (at("2024-03-20 10:00"), 100, 2, "kept"),
        (at("2024-03-20 11:00"), None, 2, "kept"),
        (at("2024-03-20 12:00"), 700, 1, "kept"),
        (at("2024-03-20 13:00"), 300, 1, "inserted"),
    ]


def test_gaps_count_half_hour_slots_strictly_between_non_null_readings(spark):
    values = {
        "10:00": 1,
        "10:30": 1,
        "11:00": None,
        "11:30": 1,
        "11:40": 1,
        "12:11": 1,
        "14:00": 1,
    }
    readings_df = make_df(
        spark, READINGS, [(1, at(f"2024-03-20 {t}"), v) for t, v in values.items()]
    )
    gaps = collect_sorted_rows(
        meter_quality.meter_gaps(readings_df), "gap_start", "gap_end", "missing_slots"
    )
    assert [
        (f"{start:%H:%M}", f"{end:%H:%M}", slots) for start, end, slots in gaps
    ] == [
        ("10:30", "11:30", 1),
        ("11:40", "12:11", 1),
        ("12:11", "14:00", 3),
    ]


def test_gaps_match_pairwise_reference_for_regular_and_irregular_readings(spark):
    rng = random.Random(5)
    start = at("2024-03-29")
    interval = timedelta(minutes=30)
    readings, expected = [], []
    for channel in range(60):
        reporting_rate, irregular_count = rng.choice([0.1, 0.6, 0.98, 1]), rng.choice(
            [0, 5, 200]
        )
        timestamps = [
            start + step * interval
            for step in range(3 * 48)
            if rng.random() < reporting_rate
        ]
        timestamps += [
            start + rng.uniform(0, 3 * 48) * interval for _ in range(irregular_count)
        ]
        readings += [(channel, time, 1.0) for time in timestamps * 2]
        expected += [
            (channel, a, b) for a, b in pairwise(sorted(timestamps)) if b - a > interval
        ]
    gaps_df = meter_quality.meter_gaps(make_df(spark, READINGS, readings))
    assert collect_sorted_rows(gaps_df, "id_pp", "gap_start", "gap_end") == expected


def test_detects_clock_shift_when_daylight_spans_midnight(spark):
    def compute_solar_curve(hour, peak_hour):
        return max(0, 4 - abs((hour - peak_hour + 12) % 24 - 12)) * 100

    peak_hours = {
        "behind": (23, 1),
        "dead": (12, None),
        "early": (12, 11),
        "right": (12, 12),
    }
    rows = [
        (
            gtp,
            at("2024-03-01"),
            hour,
            compute_solar_curve(hour, solar_peak),
            0 if meter_peak is None else compute_solar_curve(hour, meter_peak),
        )
        for gtp, (solar_peak, meter_peak) in peak_hours.items()
        for hour in range(24)
    ]
    schema = "gtp string, datetime_msc timestamp_ntz, hour int, solarradiation double, fact double"
    shifts = collect_sorted_rows(
        dataset_quality.estimate_clock_shift(make_df(spark, schema, rows))
    )
    assert [row[-1] for row in shifts] == pytest.approx([120, None, -60, 0])


@pytest.mark.parametrize("limit", [-1, 2**20])
def test_broadcasting_channels_does_not_change_results(spark, limit):
    channels_df = make_df(spark, "id_pp long, gtp string", [(1, "A"), (2, "A")])
    hour_start = at("2024-03-20 10:00")
    half_past = at("2024-03-20 10:30")
    readings_df = make_df(
        spark,
        READINGS,
        [
            (1, hour_start, 1),
            (1, half_past, 2),
            (2, hour_start, None),
            (3, hour_start, 4),
        ],
    )
    with spark_settings(spark, {BROADCAST_SETTING: limit}):
        joined_rows = collect_sorted_rows(
            meters.join_meter_tables(channels_df, readings_df)
        )
        hourly_rows = collect_sorted_rows(
            meters.aggregate_station_hours(channels_df, readings_df),
            "dt",
            "total",
            "n_readings",
        )
    assert joined_rows == [
        ("A", hour_start, None, 1),
        ("A", hour_start, 1, 1),
        ("A", half_past, 2, 1),
    ]
    assert hourly_rows == [(hour_start, 3, 3)]
