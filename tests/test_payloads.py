"""Tests for response body parsing, using Python's JSON parser as the reference.

All bodies are synthetic and include deliberate truncations and values of the wrong type.
"""

import json
import math
import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from daybeam.operators.responses import route_responses, build_weather_rows
from daybeam.plans.ingest import ingest_weather
from daybeam.schemas import RESPONSES
from tests.builders import at, body, make_df, collect_sorted_rows, make_run

LOADED = at("2024-03-30 08:00")
HORIZON_START = at("2024-03-31")
ABSENT = object()
EDGE_CASE_VALUES = [
    ABSENT,
    None,
    "",
    " ",
    "n/a",
    "NaN",
    "2.5",
    7,
    -0.5,
    True,
    [],
    ["x"],
    {},
    "[1]",
]
MALFORMED_SUFFIXES = [
    "}",
    "]",
    "}]}",
    ', "more": 1',
    '}, {"body": 1',
    " x",
    '],"x":[1',
    '],"end":true} junk',
]
COLUMNS = ("gtp", "datetime", "datetime_msc", "temp", "solarenergy", "preciptype")


def random_body(rng: random.Random) -> str:
    def maybe_corrupt(value):
        return rng.choice(EDGE_CASE_VALUES) if rng.random() < 0.08 else value

    def make_record(**fields):
        fuzzed_fields = {name: maybe_corrupt(value) for name, value in fields.items()}
        return {
            name: value for name, value in fuzzed_fields.items() if value is not ABSENT
        }

    def make_array(values):
        return [value for value in map(maybe_corrupt, values) if value is not ABSENT]

    def make_hour(time):
        return make_record(
            datetime=time, temp=1.25, solarenergy=0.5, preciptype=["rain", "snow"]
        )

    def make_day(date):
        return make_record(
            datetime=date,
            hours=make_array(map(make_hour, ["01:00:00", "23:00:00"])),
            extra=[{}],
        )

    days = make_array(map(make_day, ["2024-03-31", "2024-04-01"]))
    payload = make_record(tzoffset=rng.choice([2, 5.5, 9.0]), days=days)
    text = json.dumps(payload, indent=rng.choice([None, 2]))
    suffix = rng.choice([*MALFORMED_SUFFIXES, text, f",{text}"])
    mutations = [
        text[: rng.randrange(len(text))],
        text[:-1],
        text + suffix,
        f"[{text}]",
        f" {text}\n",
    ]
    return rng.choice(mutations) if rng.random() < 0.3 else text


def decode(body: str) -> dict | None:
    try:
        payload = json.loads(body)
        is_valid = type(payload["tzoffset"]) in (int, float) and isinstance(
            payload["days"], list
        )
    except (ValueError, KeyError, TypeError):
        return None
    return payload if is_valid and payload["days"] else None


def get_dict_records(value: object) -> list[dict]:
    return (
        [item for item in value if isinstance(item, dict)]
        if isinstance(value, list)
        else []
    )


def number(value: object) -> float:
    try:
        parsed = float(str(value))
    except ValueError:
        return 0.0
    return parsed if math.isfinite(parsed) else 0.0


def get_expected_hours(gtp: str, payload: dict):
    for day in get_dict_records(payload["days"]):
        for hour in get_dict_records(day.get("hours")):
            timestamp = f"{day.get('datetime')} {hour.get('datetime')}"
            if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", timestamp):
                continue
            local_time = datetime.fromisoformat(timestamp)
            precip_types = hour.get("preciptype")
            market_time = local_time - timedelta(hours=payload["tzoffset"] - 3)
            precip_types = (
                ",".join(precip_types)
                if isinstance(precip_types, list) and precip_types
                else "None"
            )
            measurements = number(hour.get("temp")), number(hour.get("solarenergy"))
            if market_time >= HORIZON_START:
                yield gtp, local_time, market_time, *measurements, precip_types


@pytest.fixture(scope="module")
def bodies() -> dict[str, str]:
    rng = random.Random(11)
    return {f"S{index:04d}": random_body(rng) for index in range(1500)}


@pytest.fixture(scope="module")
def routed(spark, bodies):
    responses = [(gtp, LOADED, 200, text) for gtp, text in bodies.items()]
    return route_responses(make_df(spark, RESPONSES, responses))


def test_every_body_is_either_valid_or_quarantined(bodies, routed):
    valid_bodies, quarantined_bodies = (
        {bodies[gtp] for (gtp,) in collect_sorted_rows(df, "gtp")} for df in routed
    )
    assert valid_bodies == set(filter(decode, bodies.values()))
    assert quarantined_bodies == set(bodies.values()) - valid_bodies


def test_invalid_value_does_not_affect_rest_of_payload(bodies, routed):
    payloads = {
        gtp: payload for gtp, text in bodies.items() if (payload := decode(text))
    }
    expected = [row for item in payloads.items() for row in get_expected_hours(*item)]
    assert set(collect_sorted_rows(build_weather_rows(routed[0]), *COLUMNS)) == set(
        expected
    )


def test_ingestion_reads_each_response_once_and_stores_or_quarantines_it(
    spark, tmp_path
):
    valid_body = body({"datetime": "12:00:00", "temp": " ", "dew": 1})
    bodies = {"repeated keys": valid_body.replace('"dew": 1', '"dew": 1, "dew": 2')}
    bodies |= {suffix: valid_body + suffix for suffix in MALFORMED_SUFFIXES}
    read_count = spark.sparkContext.accumulator(0)
    site = make_run(spark, tmp_path).site
    count_reads_udf = F.udf(lambda text: read_count.add(1) or text).asNondeterministic()
    responses_df = make_df(
        spark, RESPONSES, [(gtp, LOADED, 200, text) for gtp, text in bodies.items()]
    )

    stored_df = ingest_weather(
        site, responses_df.withColumn("body", count_reads_udf("body")), "today"
    )
    assert collect_sorted_rows(stored_df, "gtp", "temp", "dew") == [
        ("repeated keys", 0, 2)
    ]
    assert collect_sorted_rows(site.quarantine.read(), "gtp") == sorted(
        zip(MALFORMED_SUFFIXES)
    )
    assert read_count.value == len(bodies)
