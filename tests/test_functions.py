"""Unit tests for column expressions using literal inputs."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybeam.config import RULES, Rules
from daybeam.functions import metrics, output, payload, sampling, stations, times
from tests.builders import at, make_df


@pytest.fixture
def evaluate(spark):
    def apply(column_fn, data_type, values):
        df = make_df(spark, f"x {data_type}", [(value,) for value in values])
        return [result for (result,) in df.select(column_fn(F.col("x"))).collect()]

    return apply


@pytest.fixture
def check(evaluate):
    def assert_outputs(column_fn, data_type, cases):
        assert dict(zip(cases, evaluate(column_fn, data_type, cases))) == cases

    return assert_outputs


def test_families_match_as_literal_substrings(check):
    cases = {
        "GVIE0123": True,
        "GKZ00005": True,
        "xGROZ": True,
        "GKZV0004": False,
        "gvie01": False,
    }
    check(lambda gtp: stations.contains_any(gtp, RULES.families), "string", cases)


def test_station_code_is_extracted_by_position(check):
    cases = {
        "Генерация А {GVIE0123}": "GVIE0123",
        "Генерация А {GVIE0123}   ": "GVIE0123",
        "Генерация А {GVIE0123} Б": "IE0123} ",
    }
    check(stations.extract_station_code, "string", cases)


def test_station_codes_are_encoded_as_integers(check):
    valid = {
        "GVIE0123": 10123,
        "GKZV0004": 40004,
        "GKZ00005": 200005,
        "GROZ0003": 30003,
    }
    invalid = dict.fromkeys(
        ["GXXX0001", "GVIE0005 ", "GVIE0005\n", "-5", "", "GVIE123456789"]
    )
    check(stations.encode_station, "string", valid | invalid)


def test_parse_coordinate_accepts_decimal_comma_and_rejects_malformed_values(check):
    invalid = dict.fromkeys(["54,13°", " 1", "1.", "1,2,3", "1e2", "", None])
    check(
        stations.parse_coordinate,
        "string",
        {"51,5": 51.5, "-51.5": -51.5, "7": 7} | invalid,
    )


def test_round_hundreds_rounds_half_to_even(check):
    cases = {
        49.0: 0,
        50.0: 0,
        50.125: 100,
        150.0: 200,
        250.0: 200,
        350.0: 400,
        -150.0: -200,
    }
    check(output.round_hundreds, "double", cases | {None: None})


def test_only_finite_numbers_are_parsed(check):
    invalid = dict.fromkeys([" ", "", "n/a", "NaN", "Infinity", "1e400", "true", None])
    check(payload.parse_number, "string", {"0.4": 0.4, "-2e1": -20} | invalid)
    check(payload.clean_solarenergy, "string", {"0.4": 0.4, " ": 0, None: 0})


def test_flatten_preciptype_preserves_order(check):
    valid = {'["rain"]': "rain", '["snow","rain"]': "snow,rain"}
    empty_or_invalid = dict.fromkeys(["[]", " ", "rain", "[rain", None], "None")
    check(
        lambda text: payload.flatten_preciptype(F.try_parse_json(text)),
        "string",
        valid | empty_or_invalid,
    )


def test_local_timestamp_requires_complete_valid_time_string(check):
    invalid = dict.fromkeys(
        ["24:00:00", "--:--:--", "2:00:00", "02:00", "02:00:00Z", "", None]
    )
    valid = {"02:30:00": at("2024-03-31 02:30")}
    check(
        lambda time: times.local_timestamp(F.lit("2024-03-31"), time),
        "string",
        valid | invalid,
    )


def test_market_time_supports_fractional_hour_offsets(check):
    cases = {
        5.0: at("2024-01-27 22:00"),
        5.5: at("2024-01-27 21:30"),
        2.0: at("2024-01-28 01:00"),
        1e300: None,
    }
    midnight = times.ntz_literal(date(2024, 1, 28))
    check(lambda offset: times.to_market_time(midnight, offset), "double", cases)


def test_hour_truncation_ignores_session_time_zone(check):
    cases = {
        at("2024-03-31 02:59:59.999999"): at("2024-03-31 02:00"),
        at("1969-12-31 23:30"): at("1969-12-31 23:00"),
    }
    check(lambda ts: times.period_start(ts, "1 hour"), "timestamp_ntz", cases)


def test_run_bounds_are_aligned_to_midnight(evaluate):
    (bounds,) = evaluate(times.run_bounds, "timestamp_ntz", [at("2024-01-27 10:00")])
    assert bounds.asDict() == {
        "history_start": at("2023-01-27"),
        "cap_start": at("2023-12-29"),
        "horizon_start": at("2024-01-28"),
        "horizon_end": at("2024-01-30"),
    }


def test_r2_is_null_for_constant_labels(spark):
    def compute_r2(*pairs):
        df = make_df(spark, "label double, prediction double", pairs)
        return df.agg(metrics.r2_score(F.col("label"), F.col("prediction"))).first()[0]

    assert compute_r2((1.0, 2.0), (3.0, 3.0), (5.0, 4.0)) == pytest.approx(0.75)
    assert compute_r2((0.1, 1.0), (0.1, 2.0), (0.1, 3.0)) is None


def test_bootstrap_counts_are_poisson_and_independent_across_salts(spark):
    counts = (
        sampling.bootstrap_count(sampling.keyed_uniform(["id"], 118, salt))
        for salt in "ab"
    )
    counts_a, counts_b = np.array(spark.range(40_000).select(*counts).collect()).T
    frequencies = np.bincount(counts_a)[:4] / len(counts_a)
    assert frequencies == pytest.approx([0.368, 0.368, 0.184, 0.061], abs=0.01)
    assert counts_a.mean() == pytest.approx(1, abs=0.02)
    assert abs(np.corrcoef(counts_a, counts_b)[0, 1]) < 0.02


def test_rules_reject_invalid_values():
    with pytest.raises(ValueError, match="leading_gap"):
        Rules(leading_gap="mean")
    with pytest.raises(ValueError, match="horizon"):
        Rules(first_horizon_day=4)
