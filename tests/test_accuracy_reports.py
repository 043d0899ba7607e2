"""Test the published forecast reports against hand-calculated results."""

from datetime import date, timedelta

import pytest
from pytest import approx

from daybeam.queries.catalog import QUERIES
from tests.builders import (
    at,
    make_meter_tables,
    collect_sorted_rows,
    weather,
    write_tables,
)

A, B = "GKZ00100", "GVIE0100"
MARCH = date(2024, 3, 1)
TENTH = date(2024, 3, 10)
TWELFTH = date(2024, 3, 12)
NOON = at("2024-03-10 12:00")
ONE = at("2024-03-10 13:00")
LATER = at("2024-03-12 12:00")
EARLY = at("2024-03-08")
EVE = at("2024-03-09 10:00")
LAST_MOMENT = at("2024-03-09 23:59:59.999999")

TABLES = {
    **make_meter_tables(A, B),
    "stations": [(A, "0", "0", 0.3), (A, "0", "0", 0.4), (A, "0", "0", 0.4)],
    "point_mains": [
        *[
            (1, NOON, 300),
            (1, ONE, 100),
            (1, LATER, 500),
            (1, at("2024-03-10 14:00"), None),
        ],
        *[(2, NOON, 200), (2, at("2024-03-10 13:30"), 900), (2, LATER, 200)],
    ],
    "published_forecasts": [
        # An older run, a tie, a duplicate, a null just before the cutoff and a late run.
        *[
            (A, NOON, "18", EARLY, 700),
            (A, NOON, "18", EVE, 350),
            *[(A, NOON, "18", EVE, 400)] * 2,
        ],
        *[(A, NOON, "18", LAST_MOMENT, None), (A, NOON, "18", at("2024-03-10"), 300)],
        *[
            (A, ONE, "18", LAST_MOMENT, -200),
            (A, LATER, "18", EVE, 100),
            (A, NOON, "7", EVE, 200),
        ],
        # One hour has only a null reading, and another has its first reading at half past.
        *[(A, at("2024-03-10 14:00"), "18", EVE, 400.0005), (B, ONE, "18", EVE, 900)],
        *[(B, NOON, "18", EVE, 150), (B, LATER, "18", EVE, 200)],
    ],
    "weather_history": [
        weather(A, NOON, EARLY, cloudcover=99.0, snowdepth=9.0),
        weather(A, NOON, EVE, cloudcover=10.0),
        weather(A, ONE, EVE, snowdepth=2.0),
        weather(A, "2024-03-10 23:00", EVE, cloudcover=30.0, snowdepth=1.0),
    ],
}


@pytest.fixture(scope="module")
def report(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("reports"), **TABLES)
    return lambda name, columns: collect_sorted_rows(
        QUERIES[name](spark, data_dir), *columns.split()
    )


def test_day_ahead_errors(report):
    assert report(
        "day_ahead_errors", "gtp dt id_foreca load_time value fact error"
    ) == [
        (A, NOON, "18", EVE, 400, 300, 100),
        (A, NOON, "7", EVE, 200, 300, -100),
        (A, ONE, "18", LAST_MOMENT, -200, 100, -300),
        (A, LATER, "18", EVE, 100, 500, -400),
        (B, NOON, "18", EVE, 150, 200, -50),
        (B, LATER, "18", EVE, 200, 200, 0),
    ]


def test_forecast_accuracy(report):
    expected = [
        ("fleet", "18", "ALL", 5, -130, 170, 52_500**0.5, 1 - 262_500 / 92_000),
        ("fleet", "7", "ALL", 1, -100, 100, 100, None),
        (
            "station",
            "18",
            A,
            3,
            -200,
            800 / 3,
            (260_000 / 3) ** 0.5,
            1 - 260_000 / 80_000,
        ),
        ("station", "18", B, 2, -25, 25, 1250**0.5, None),
        ("station", "7", A, 1, -100, 100, 100, None),
    ]
    actual = report("forecast_accuracy", "level id_foreca gtp n_hours bias mae rmse r2")
    assert actual == list(map(approx, expected))


def test_accuracy_by_lead_and_hour(report):
    assert report(
        "accuracy_by_lead_and_hour", "id_foreca lead_days hour n bias mae rmse"
    ) == [
        ("18", 1, 12, 2, 25, 75, approx(6250**0.5)),
        ("18", 1, 13, 1, -300, 300, 300),
        ("18", 2, 12, 1, 400, 400, 400),
        ("18", 3, 12, 2, -200, 200, approx(80_000**0.5)),
        ("7", 1, 12, 1, -100, 100, 100),
    ]


def test_model_leaderboard(report):
    assert report(
        "model_leaderboard", "gtp month_start id_foreca n_hours mae model_rank"
    ) == [
        (A, MARCH, "18", 1, 100, 1),
        (A, MARCH, "7", 1, 100, 1),
        (B, MARCH, "18", 2, 25, 1),
    ]


def test_persistence_skill(report):
    assert report(
        "persistence_skill", "gtp id_foreca n_hours model_rmse baseline_rmse skill"
    ) == [
        (A, "18", 1, 400, 200, -1),
        (B, "18", 1, 0, 0, None),
    ]


def test_uplift_sweep(report):
    rows = report(
        "uplift_sweep", "family uplift_percent n_hours over_kwh under_kwh mae"
    )
    assert [row[:2] for row in rows] == [
        (f, p) for f in ("GKZ0", "GVIE") for p in range(-10, 21)
    ]
    assert rows[16] == approx(("GKZ0", 6, 3, 100, 700, 800 / 3))
    assert rows[31] == approx(
        ("GVIE", -10, 2, 0, 400 - 350 * 90 / 106, 200 - 175 * 90 / 106)
    )


def test_fleet_imbalance(report):
    energy_columns = "forecast_kwh actual_kwh gross_error_kwh shortfall_kwh surplus_kwh"
    assert report(
        "fleet_imbalance", f"id_foreca market_date n_stations {energy_columns}"
    ) == [
        ("18", TENTH, 2, 350, 600, 450, 50, 300),
        ("18", TWELFTH, 2, 300, 700, 400, 0, 400),
        ("7", TENTH, 1, 200, 300, 100, 0, 100),
    ]


def test_worst_forecast_days(report):
    metric_columns = (
        "n_hours abs_error_kwh forecast_kwh actual_kwh mean_cloudcover max_snowdepth"
    )
    assert report(
        "worst_forecast_days", f"gtp day_rank market_date {metric_columns}"
    ) == [
        (A, 1, TENTH, 2, 400, 200, 400, 20, 2),
        (A, 2, TWELFTH, 1, 400, 100, 500, None, None),
        (B, 1, TENTH, 1, 50, 150, 200, None, None),
        (B, 2, TWELFTH, 1, 0, 200, 200, None, None),
    ]


def test_worst_forecast_days_returns_top_five(answer):
    timestamps = [NOON + timedelta(days=day) for day in range(7)]
    actual = answer(
        "worst_forecast_days",
        "day_rank abs_error_kwh",
        **make_meter_tables(A),
        point_mains=[(1, ts, 0) for ts in timestamps],
        published_forecasts=[(A, ts, "18", EVE, ts.day) for ts in timestamps],
    )
    assert actual == [(1, 16), (2, 15), (3, 14), (4, 13), (5, 12)]


def test_published_limit_violations(report):
    count_columns = "n_rows n_null n_negative n_above"
    actual = report(
        "published_limit_violations",
        f"gtp id_foreca capacity_kw {count_columns} max_value",
    )
    assert actual == [
        (A, "18", 400, 9, 1, 1, 1, 700),
        (A, "7", 400, 1, 0, 0, 0, 200),
        (B, "18", None, 3, 0, 0, 0, 900),
    ]


def test_current_published_forecast(answer):
    runs = [(EARLY, 9), (EVE, 1), (EVE, 2), (EVE, None), (LATER, None), (LATER, None)]
    rows = [(A, NOON, "18", *run) for run in runs]
    rows += [(A, NOON, "7", EVE, value) for value in (None, -5)]
    columns = "id_foreca load_time value previous_value n_runs"
    assert answer("current_published_forecast", columns, published_forecasts=rows) == [
        ("18", LATER, None, 2, 3),
        ("7", EVE, -5, None, 1),
    ]


def test_coverage_reports_missing_days_stations_and_hours(answer):
    def make_day_rows(gtp, day):
        return [
            (gtp, at(f"2024-03-{day} {hour:02d}:00"), "18", EVE, 1)
            for hour in range(24)
        ]

    rows = [
        *make_day_rows(A, 27),
        *make_day_rows(B, 27),
        *make_day_rows(A, 29),
        *make_day_rows(A, 30)[:20],
    ]
    rows += [(A, at("2024-03-30 20:00"), "18", at("2024-03-30"), 1)]
    rows += [(A, at("2024-03-30 21:00"), "18", EVE, None)]
    count_columns = "n_stations n_complete n_skipped n_in_time n_late n_empty n_absent"
    assert answer(
        "day_ahead_coverage", f"market_date {count_columns}", published_forecasts=rows
    ) == [
        (date(2024, 3, 27), 2, 2, 0, 48, 0, 0, 0),
        (date(2024, 3, 28), 2, 0, 2, 0, 0, 0, 48),
        (date(2024, 3, 29), 2, 1, 1, 24, 0, 0, 24),
        (date(2024, 3, 30), 2, 0, 1, 20, 1, 1, 26),
    ]


def test_intervals_use_errors_at_similar_forecast_levels_and_respect_physical_limits(
    answer,
):
    # Errors at 900 kWh range from -400 to 500; zero-error night hours must not narrow the interval.
    history = (
        [(900, 400 + 100 * step) for step in range(10)] + [(0, 0)] * 50 + [(100, -200)]
    )
    hourly_rows = [
        (NOON + timedelta(hours=offset), *pair) for offset, pair in enumerate(history)
    ]
    upcoming_forecasts = enumerate([0, 150, 500, 850])
    hourly_rows += [
        (at(f"2024-03-25 0{hour}:00"), value, 0) for hour, value in upcoming_forecasts
    ]
    actual = answer(
        "forecast_intervals",
        "value low high n",
        **make_meter_tables(A),
        stations=[(A, "0", "0", 1.0)],
        point_mains=[(1, dt, reading) for dt, _, reading in hourly_rows],
        published_forecasts=[(A, dt, "18", EVE, value) for dt, value, _ in hourly_rows],
    )
    assert actual == [
        (0, 0, 0, 30),
        (150, 0, 0, 1),
        (500, 0, 1000, 0),
        (850, 400, 1000, 10),
    ]


def test_best_trial(answer):
    def make_params(*pairs):
        return [{"name": name, "value": value} for name, value in pairs]

    trials = [
        (1, 1, make_params(("depth", "3")), None, 0.9),
        (
            2,
            1,
            make_params(("rate", "1e-05"), ("Z", "x"), (None, "1"), ("l2", None)),
            0.7,
            None,
        ),
        (3, 1, make_params(("depth", "4")), 0.7, 0.9),
        (4, 2, None, -3.0, -4.0),
        (5, 3, make_params(("depth", "5")), None, None),
    ]
    trial_columns = "best_trial_id train_score score best_params validation_trial_id"
    assert answer(
        "best_trial",
        f"study_id n_trials n_scored {trial_columns}",
        tuning_trials=trials,
    ) == [
        (1, 3, 2, 2, 0.7, None, "Z=x;rate=1e-05", 1),
        (2, 1, 1, 4, -3, -4, "", 4),
        (3, 1, 0, None, None, None, None, None),
    ]
