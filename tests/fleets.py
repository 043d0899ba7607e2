"""Complete input datasets for tests. All stations, readings and responses are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from daybeam.sources.site import SOURCE_SCHEMAS
from tests.builders import NOW, at, body, make_meter_tables, weather, write_tables

SUNNY_CAPACITIES = {"GVIE0100": 4.0, "GKZ00101": 8.0, "GROZ0102": 12.0, "GVIE0102": 6.0}

_NON_NULL_COLUMNS = {
    "stations": {"gtp"},
    "point_mains": {"id_pp", "dt"},
    "weather_responses": {"gtp", "loadtime"},
    "weather_history": {"gtp", "datetime", "tzoffset", "datetime_msc", "loadtime"},
    "published_forecasts": {"gtp", "dt", "id_foreca", "load_time"},
}
_TICK = timedelta(microseconds=1)
_BOUNDARY_TIMES = [
    at(text)
    for text in (
        "2023-03-30",
        "2023-03-31",
        "2023-04-29 10:00",
        "2023-04-30 10:00",
        "2024-03-01",
        "2024-03-27 09:15",
        "2024-03-29 10:00",
        "2024-03-30",
        "2024-03-30 10:00",
        "2024-03-31",
        "2024-04-02",
    )
]


def _random_weather(rng: random.Random, timestamp: datetime) -> dict[str, float]:
    cloud_cover = rng.uniform(0, 100)
    radiation = max(0.0, math.cos((timestamp.hour - 12) * math.pi / 13)) * (
        800 - 6 * cloud_cover
    )
    noise = {
        name: rng.uniform(0, 30)
        for name in ("temp", "windgust", "windspeed", "pressure")
    }
    return {
        "cloudcover": cloud_cover,
        "solarradiation": radiation,
        "visibility": 24.0,
        **noise,
    }


def make_sunny_tables() -> dict[str, list]:
    """Build 20 days of history for four stations. Today's weather request fails for the last."""
    rng, midnight = random.Random(1), at("2024-03-31")
    tables = {name: [] for name in SOURCE_SCHEMAS} | make_meter_tables(
        *SUNNY_CAPACITIES
    )
    for channel, (gtp, capacity_mw) in enumerate(SUNNY_CAPACITIES.items(), start=1):
        tables["stations"].append((gtp, "50,5", "40.25", capacity_mw))
        for hour_offset in range(-20 * 24, 2 * 24):
            hour = midnight + timedelta(hours=hour_offset)
            conditions = _random_weather(rng, hour)
            load_time = min(
                hour.replace(hour=8) - timedelta(days=2), at("2024-03-29 08:00")
            )
            tables["weather_history"].append(
                weather(gtp, hour, load_time, **conditions)
            )
            if hour < NOW:
                reading = float(
                    round(
                        conditions["solarradiation"]
                        * capacity_mw
                        * rng.uniform(0.45, 0.55)
                    )
                )
                tables["point_mains"] += [
                    (channel, hour.replace(minute=m), reading) for m in (0, 30)
                ]
        days = [
            {
                "datetime": f"{day:%Y-%m-%d}",
                "hours": [
                    {
                        "datetime": f"{hour:02d}:00:00",
                        **_random_weather(rng, day.replace(hour=hour)),
                    }
                    for hour in range(24)
                ],
            }
            for day in (midnight + timedelta(days=offset) for offset in range(3))
        ]
        status = 503 if channel == len(SUNNY_CAPACITIES) else 200
        response_body = json.dumps({"tzoffset": 3, "days": days})
        tables["weather_responses"].append(
            (gtp, at("2024-03-30 08:00"), status, response_body)
        )
    tables["published_forecasts"] = [
        ("GVIE0100", midnight, "18", at("2024-03-29 10:00"), 0.0)
    ] * 2
    return tables


def write_sunny_fleet(output_dir: Path) -> str:
    return write_tables(output_dir, **make_sunny_tables())


def _add_duplicates_and_conflicts(
    rows: list[dict], non_null_columns: set[str], rng: random.Random
) -> list[dict]:
    """Add exact duplicates, and rows with an existing key but nulls or another row's values."""
    nullable_columns = sorted(set(rows[0]) - non_null_columns)
    sample_size = max(len(rows) // 10, 5)
    conflicting_rows = []
    for row in rng.choices(rows, k=sample_size):
        changed_columns = rng.sample(
            nullable_columns, rng.randint(1, len(nullable_columns))
        )
        other_row = rng.choice(rows)
        conflicting_rows.append(
            row
            | {name: rng.choice([None, other_row[name]]) for name in changed_columns}
        )
    dirty_rows = rows + conflicting_rows + rng.choices(rows, k=sample_size)
    rng.shuffle(dirty_rows)
    return dirty_rows


def _make_boundary_rows() -> dict[str, list]:
    """Build three stations with rows just before, exactly on and just after each date boundary."""
    tables = {name: [] for name in SOURCE_SCHEMAS}
    for point_id, offset in enumerate((-_TICK, timedelta(0), _TICK), start=9001):
        gtp = f"GROZ{point_id}"
        tables["stations"].append((gtp, "-90", "180,0", 0.7))
        tables["meter_points"].append((point_id, f"Генерация\n☀ {{{gtp}}}  "))
        tables["point_params"].append((point_id, point_id, 153))
        for index, boundary in enumerate(_BOUNDARY_TIMES):
            timestamp = boundary + offset
            conditions = {
                "solarradiation": 200.0,
                "sunrise": "01:00:00",
                "sunset": "10:00:00",
            }
            tables["point_mains"].append((point_id, timestamp, 100.0 * index - 150))
            for load_time in (
                timestamp,
                timestamp - timedelta(days=1),
                timestamp - timedelta(days=3),
            ):
                tables["weather_history"].append(
                    weather(gtp, timestamp, load_time, **conditions)
                )
                for model_id in ("18", "23"):
                    tables["published_forecasts"].append(
                        (gtp, timestamp, model_id, load_time, 700.0 + index)
                    )
    return tables


def _make_malformed_rows() -> dict[str, list]:
    def make_params(*pairs: tuple) -> list:
        return [pair and {"name": pair[0], "value": pair[1]} for pair in pairs]

    params_with_nulls = make_params(
        ("a", "1"), ("a", "1.0"), ("b", "x"), (None, "1"), None
    )
    noon = {"datetime": "12:00:00", "temp": "7.5", "dew": "n/a", "preciptype": "rain"}
    return {
        "stations": [
            ("xGVIE9", " 1", "1e3", -1.0),
            ("GROZ", "91", "", None),
            ("ALL", "", "", 1.0),
        ],
        "meter_points": [
            (9100, None),
            (9101, "Генерация{G"),
            (9102, "Генерация {GVIE1372}"),
        ],
        "point_params": [
            (9100, 9100, 153),
            (9101, 9101, 153),
            (9102, 9102, 154),
            (9103, 99999, 153),
        ],
        "point_mains": [
            (9101, at("2024-03-20 10:30"), None),
            (9101, at("2024-03-20 12:00"), -30.0),
            (9101, at("2024-03-20 12:30:00.000001"), 0.0),
            (9999, at("1969-12-31 23:10"), 1.0),
            (9999, at("1970-01-01 01:00"), 1.0),
        ],
        "weather_responses": [
            ("GROZ", at("2024-03-30 07:00"), 202, None),
            ("GROZ", at("2024-03-30 07:00"), 202, None),
            ("GROZ", at("2024-03-30 07:01"), 304, ""),
            ("xGVIE9", at("2024-03-30 07:00"), 500, "late"),
            ("xGVIE9", at("2024-03-30 07:00"), 102, None),
            (
                "xGVIE9",
                at("2024-03-30 07:00"),
                200,
                body(noon, noon, None, 5, tzoffset=-3.75),
            ),
            ("xGVIE9", at("2024-03-29 23:59"), 200, body(noon, tzoffset="3")),
            ("xGVIE9", at("2024-03-28 07:00"), 200, body(noon) + " trailing"),
            ("xGVIE9", at("2024-03-27 07:00"), 200, f"[{body(noon)}]"),
            ("xGVIE9", at("2024-02-01 07:00"), 200, body(noon, day="2024-02-30")),
        ],
        "tuning_trials": [
            (9001, 90, params_with_nulls, 0.5, None),
            (
                9002,
                90,
                make_params(("a", "+1e0"), ("b", "x"), ("c", None), ("a", "NaN")),
                0.5,
                0.1,
            ),
            (
                9003,
                90,
                make_params(("a", "-0"), ("a", "0"), ("a", " 2"), ("b", "x")),
                -0.25,
                0.1,
            ),
            (
                9004,
                90,
                make_params(("a", "1.0001"), ("a", "1.0002"), ("a", "-7")),
                0.125,
                None,
            ),
            (9005, 91, None, 0.3, 0.3),
            (9006, 92, make_params(("a", "1")), None, 0.2),
        ],
    }


def write_dirty_copy(source_dir: str, output_dir: Path) -> str:
    rng = random.Random(7)
    boundary_rows = _make_boundary_rows()
    malformed_rows = _make_malformed_rows()
    tables = {}
    for name in SOURCE_SCHEMAS:
        rows = pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        if name in _NON_NULL_COLUMNS:
            rows = _add_duplicates_and_conflicts(rows, _NON_NULL_COLUMNS[name], rng)
        tables[name] = rows + boundary_rows[name] + malformed_rows.get(name, [])
    return write_tables(output_dir, **tables)
