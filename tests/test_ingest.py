"""Test ingesting raw responses into weather history. Valid and malformed bodies are synthetic."""

import json

from daybeam.operators.responses import (
    validate_responses,
    route_responses,
    build_weather_rows,
)
from daybeam.plans.ingest import ingest_weather
from daybeam.schemas import MEASURES, RESPONSES, WEATHER
from tests.builders import at, body, make_df, collect_sorted_rows, make_run, weather

LOAD_TIME = at("2024-03-30 08:00")
NOON_RECORD = {"datetime": "12:00:00", "temp": 7.5}


def ingest_bodies(spark, *bodies):
    valid_df, _ = route_responses(
        make_df(spark, RESPONSES, [("A", LOAD_TIME, 200, b) for b in bodies])
    )
    return build_weather_rows(valid_df)


def test_validation_requires_complete_json_object_with_offset_and_days(spark):
    valid_body = body(NOON_RECORD)
    cases = {
        (200, valid_body): None,
        (200, f"\n {json.dumps(json.loads(valid_body), indent=2)}\n"): None,
        (200, '{"tzoffset": 3, "days": [null, 5, {"hours": "none"}]}'): None,
        (None, valid_body): "no_answer",
        (503, valid_body): "bad_status",
        (202, None): "bad_status",
    }
    malformed_bodies = [
        None,
        "",
        "Service is being updated.",
        valid_body[:-1],
        valid_body + "}",
        valid_body + valid_body,
        valid_body + " trailing",
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
        body(NOON_RECORD, tzoffset="3"),
        body(NOON_RECORD, tzoffset=None),
        body(NOON_RECORD, tzoffset=True),
        body(NOON_RECORD, tzoffset=float("nan")),
        '{"tzoffset": 3, "days": []}',
        '{"tzoffset": 3, "days": {"hours": []}}',
    ]
    cases |= {(200, text): "bad_body" for text in malformed_bodies}
    validated_df = validate_responses(
        make_df(spark, RESPONSES, [("A", LOAD_TIME, *case) for case in cases])
    )
    assert {
        (row.status, row.body): row.reason for row in validated_df.collect()
    } == cases


def test_fills_missing_and_unparseable_values_with_defaults(spark):
    dirty_record = NOON_RECORD | {
        "dew": "1.5",
        "snow": {"cm": 1},
        "precip": None,
        "solarenergy": " ",
        "extra": 1,
    }
    (row,) = ingest_bodies(
        spark, body(dirty_record | {"preciptype": " "}, sunrise="06:00:00")
    ).collect()
    assert list(row.asDict()) == WEATHER.names
    assert {name: row[name] for name in MEASURES if row[name] != 0} == {
        "temp": 7.5,
        "dew": 1.5,
    }
    assert (row.sunrise, row.sunset) == ("06:00:00", "0")
    assert (row.preciptype, row.conditions) == ("None", "0")


def test_type_mismatch_in_body_does_not_affect_other_values(spark):
    hours = [
        NOON_RECORD
        | {"preciptype": ["snow", "rain"], "dew": 0.1234567890123456789, "snow": 3},
        NOON_RECORD | {"preciptype": [], "solarenergy": 2.5e-3, "conditions": "Ясно"},
    ]
    valid_body, malformed_body = (
        json.dumps(json.loads(body(*hours, *extra)), indent=1).replace("[]", "[ ]")
        for extra in ([], ["not an hour"])
    )
    assert collect_sorted_rows(ingest_bodies(spark, valid_body), "preciptype") == [
        ("None",),
        ("snow,rain",),
    ]
    assert collect_sorted_rows(
        ingest_bodies(spark, malformed_body)
    ) == collect_sorted_rows(ingest_bodies(spark, valid_body))


def test_drops_only_malformed_hours_and_keeps_duplicates(spark):
    weather_df = ingest_bodies(
        spark,
        body(NOON_RECORD, 5, None, {"datetime": "--:--:--"}, {"temp": 1}, NOON_RECORD),
    )
    assert (
        collect_sorted_rows(weather_df, "datetime", "temp")
        == [(at("2024-03-31 12:00"), 7.5)] * 2
    )


def test_drops_hours_before_horizon_after_timezone_conversion(spark):
    midnight = {"datetime": "00:00:00"}
    half_past_two = {"datetime": "02:30:00"}
    weather_df = ingest_bodies(
        spark,
        body(midnight, half_past_two, tzoffset=5.5),
        body(midnight, tzoffset=2),
        body(midnight, day="2024-04-14"),
    )
    assert collect_sorted_rows(weather_df, "datetime_msc", "tzoffset") == [
        (at("2024-03-31 00:00"), 5.5),
        (at("2024-03-31 01:00"), 2),
        (at("2024-04-14 00:00"), 3),
    ]


def test_ingest_appends_quarantines_and_logs_idempotently(spark, tmp_path):
    run = make_run(
        spark,
        tmp_path,
        weather_history=[
            weather("A", "2024-03-31 12:00", "2024-03-29 08:00", temp=1.0)
        ],
        weather_responses=[
            ("A", LOAD_TIME, 200, body(*[NOON_RECORD] * 73)),
            ("B", LOAD_TIME, 429, "later"),
        ],
    )
    for _ in range(2):
        assert ingest_weather(run.site, run.responses(), "today").count() == 73

    assert (
        collect_sorted_rows(run.site.weather_history.read(), "gtp", "temp")
        == [("A", 1)] + [("A", 7.5)] * 73
    )
    assert collect_sorted_rows(run.site.quarantine.read()) == [
        ("B", LOAD_TIME, 429, "later", "bad_status")
    ]
    assert collect_sorted_rows(run.site.write_log.read()) == [
        ("weather", "today", 73, 1, 1)
    ]
