"""Tests for weather downloads, using stubbed HTTP calls."""

import io
from dataclasses import replace
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlparse

import pytest
from pyspark.errors import PySparkException

from daybeam.plans.daily import run_daily
from daybeam.plans.ingest import WAVE_SETTING, download_weather, build_weather_requests
from daybeam.schemas import RESPONSES
from daybeam.sources import weather_service
from daybeam.sources.weather_service import (
    HttpService,
    RecordedService,
    get_configured_service,
)
from tests.builders import (
    NOW,
    at,
    make_df,
    collect_sorted_rows,
    make_run,
    spark_settings,
)

# Dummy URL and access key for these tests.
BASE_URL = "https://weather.invalid/timeline/"
ACCESS_KEY = "made/up+key"


def make_station_registry(*codes):
    """Build station rows, using the list index as latitude so stubs can identify each station."""
    return [(code, str(index), "0", 1.0) for index, code in enumerate(codes)]


def make_http_service(get, **options):
    return HttpService(
        BASE_URL, ACCESS_KEY, NOW, pause_seconds=0, connections=2, get=get, **options
    )


def test_request_includes_coordinates_dates_units_and_elements(spark, tmp_path):
    stations = [
        ("GVIE0100", "51,5", "-40.25", 1.0),
        ("GVIE0100", "99,5", None, 2.0),
        ("GM000001", "1", "1", 1.0),
    ]
    ((gtp, request),) = collect_sorted_rows(
        build_weather_requests(make_run(spark, tmp_path, stations=stations))
    )
    query = parse_qs(urlparse(request).query)
    assert (gtp, urlparse(request).path) == (
        "GVIE0100",
        "51.5,-40.25/2024-03-31/2024-04-02",
    )
    assert query["unitGroup"] == ["metric"]
    assert len(set(query["elements"][0].split(","))) == 21


def test_retries_pending_responses_and_isolates_failures_per_station(spark, tmp_path):
    statuses_by_station = [[202, 202, 200, 500], [429, 200], [202] * 9, [None, 200]]

    def fake_get(url, timeout):
        status = statuses_by_station[int(urlparse(url).path.split("/")[2][0])].pop(0)
        if status is None:
            raise TimeoutError(url)
        return status, "text"

    run = make_run(
        spark,
        tmp_path,
        stations=make_station_registry("GVIE0", "GVIE1", "GVIE2", "GVIE3"),
    )
    responses_df = download_weather(run, make_http_service(fake_get, max_attempts=4))
    assert collect_sorted_rows(
        responses_df, "gtp", "attempts", "status", "body", "fetched"
    ) == [
        ("GVIE0", 3, 200, "text", True),
        ("GVIE1", 1, 429, "text", False),
        ("GVIE2", 4, 202, "text", False),
        ("GVIE3", 1, None, None, False),
    ]


def test_access_key_is_sent_but_redacted_from_output(spark, tmp_path):
    def echo_key(url, timeout):
        (key,) = parse_qs(urlparse(url).query)["key"]
        return 401, f"{key} is not valid in {url}"

    run = make_run(spark, tmp_path, stations=make_station_registry("GVIE0"))
    ((body,),) = collect_sorted_rows(
        download_weather(run, make_http_service(echo_key)), "body"
    )
    assert body.startswith("*** is not valid") and body.endswith("&key=***")
    assert ACCESS_KEY not in repr(make_http_service(echo_key))


def test_restart_requests_only_stations_without_a_stored_response(spark, tmp_path):
    def make_stub_service(status):
        return make_http_service(lambda url, timeout: (status, ""))

    first_run = make_run(
        spark, tmp_path / "first", stations=make_station_registry("GVIE0")
    )
    download_weather(first_run, make_stub_service(503))
    expanded_run = make_run(
        spark,
        tmp_path / "second",
        stations=make_station_registry("GVIE0", "GVIE1", "GVIE2"),
    )
    second_run = replace(
        expanded_run, site=replace(expanded_run.site, store=first_run.site.store)
    )

    expected = [("GVIE0", 503), ("GVIE1", 200), ("GVIE2", 200)]
    assert (
        collect_sorted_rows(
            download_weather(second_run, make_stub_service(200)), "gtp", "status"
        )
        == expected
    )
    retried_df = download_weather(second_run, make_stub_service(200), retry_failed=True)
    assert collect_sorted_rows(retried_df, "gtp", "status") == [
        ("GVIE0", 200),
        *expected,
    ]


def test_interrupted_daily_run_repeats_at_most_one_request_batch(spark, tmp_path):
    def fail_on_sixth_station(url, timeout):
        if "/5,0/" in url:
            raise RuntimeError("the run is stopped")
        return 200, "first start"

    run = make_run(
        spark, tmp_path, stations=make_station_registry(*(f"GVIE{i}" for i in range(7)))
    )
    with spark_settings(spark, {WAVE_SETTING: 2}):
        with pytest.raises(PySparkException, match="the run is stopped"):
            run_daily(
                run, ["weather"], service=make_http_service(fail_on_sixth_station)
            )
        run_daily(
            run,
            ["weather"],
            service=make_http_service(lambda url, timeout: (200, "second start")),
        )
    bodies = [
        body
        for _, body in collect_sorted_rows(run.site.downloads.read(), "gtp", "body")
    ]
    assert bodies == ["first start"] * 4 + ["second start"] * 3


def test_invalid_coordinates_record_a_failure_without_sending_a_request(
    spark, tmp_path
):
    coordinates = [("1", "2"), ("54.13°", "2"), ("1", None), ("91", "2")]
    run = make_run(
        spark,
        tmp_path,
        stations=[(f"GVIE{i}", *lat_lon) for i, lat_lon in enumerate(coordinates)],
    )
    responses_df = download_weather(
        run, make_http_service(lambda url, timeout: (200, "asked"))
    )
    assert [
        status for _, status in collect_sorted_rows(responses_df, "gtp", "status")
    ] == [200, None, None, None]


def test_recorded_responses_replay_in_order_across_arrow_batches(spark, tmp_path):
    statuses = [202] * 7 + [200, 200]
    recorded_responses = [
        ("GVIE0", at(f"2024-03-30 07:0{minute}"), status, str(minute))
        for minute, status in enumerate(statuses)
    ]
    run = make_run(spark, tmp_path, stations=make_station_registry("GVIE0", "GVIE1"))
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        responses_df = download_weather(
            run,
            RecordedService(make_df(spark, RESPONSES, recorded_responses[::-1] * 2)),
        )
    assert collect_sorted_rows(responses_df) == [
        ("GVIE0", 8, at("2024-03-30 07:07"), 200, "7", True),
        ("GVIE1", 0, None, None, None, False),
    ]


def test_http_get_returns_error_status_instead_of_raising(monkeypatch):
    def raise_http_error(url, timeout):
        raise HTTPError(url, 429, "Too Many Requests", {}, io.BytesIO("позже".encode()))

    monkeypatch.setattr(weather_service, "urlopen", raise_http_error)
    assert weather_service.http_get(BASE_URL, 1) == (429, "позже")


@pytest.mark.parametrize("configured", [False, True])
def test_service_is_built_from_spark_config(spark, configured):
    settings = {
        "spark.daybeam.weather.url": BASE_URL,
        "spark.daybeam.weather.secret": ACCESS_KEY,
    }
    settings["spark.daybeam.weather.connections"] = 3
    with spark_settings(spark, settings if configured else {}):
        service = get_configured_service(spark, NOW)
    assert service == (
        HttpService(BASE_URL, ACCESS_KEY, NOW, 3) if configured else None
    )
