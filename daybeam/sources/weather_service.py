"""Fetch each station's forecast from a weather service, making the requests on the executors."""

import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from http.client import HTTPException
from itertools import groupby, islice
from operator import itemgetter
from typing import Any, NamedTuple, Protocol
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from daybeam.functions.stations import is_valid_location, normalize_coordinate
from daybeam.operators.joins import skew_safe_left_join
from daybeam.operators.responses import HTTP_OK
from daybeam.operators.series import deduplicate_by_key
from daybeam.schemas import FETCH_RESULTS, REQUESTED_ELEMENTS

FIRST_ERROR_STATUS = 400

# Response bodies can reach 100 KB, so keep the output Arrow batches small.
_RESULTS_PER_BATCH = 128

Record = Mapping[str, Any]


class FetchResult(NamedTuple):
    """The result of one request. `status` is None if no response was received."""

    loadtime: datetime | None = None
    status: int | None = None
    body: str | None = None

    @property
    def is_final(self) -> bool:
        """Whether the result is terminal, as opposed to a pending response that needs a retry."""
        return self.status in (None, HTTP_OK) or self.status >= FIRST_ERROR_STATUS


class WeatherService(Protocol):
    """A pluggable source of weather responses."""

    def dispatch(self, requests: DataFrame) -> DataFrame:
        """Partition the requests across tasks, keeping each station's rows contiguous."""

    def answers(self, rows: Iterator[Record]) -> Iterator[FetchResult]:
        """Lazily yield the response to each attempt for one station. Runs inside a task."""


def build_request_paths(
    stations: DataFrame,
    first_day: date,
    last_day: date,
    elements: Sequence[str] = REQUESTED_ELEMENTS,
) -> DataFrame:
    """Build one `request` path per station code, for hourly forecasts in metric units.

    Registry rows are deduplicated by code, preferring valid coordinates. The request is null for
    stations with no valid coordinates.
    """
    locations_df = stations.select(
        "gtp",
        "lat",
        "lng",
        is_valid_location(F.col("lat"), F.col("lng")).alias("usable"),
    )
    coords = F.concat_ws(
        ",",
        *(F.url_encode(normalize_coordinate(F.col(name))) for name in ("lat", "lng")),
    )
    query = urlencode(
        {"unitGroup": "metric", "include": "fcst,hours", "elements": ",".join(elements)}
    )
    request = F.when(
        F.col("usable"), F.concat(coords, F.lit(f"/{first_day}/{last_day}?{query}"))
    )
    return deduplicate_by_key(locations_df, ["gtp"], ["usable"]).select(
        "gtp", request.alias("request")
    )


def _fetch_with_retries(gtp: str, responses: Iterable[FetchResult]) -> Record:
    attempts, last = 0, FetchResult()
    for last in responses:
        attempts += 1
        if last.is_final:
            break
    return {
        "gtp": gtp,
        "attempts": attempts,
        **last._asdict(),
        "fetched": last.status == HTTP_OK,
    }


def fetch_weather_responses(requests: DataFrame, service: WeatherService) -> DataFrame:
    """Poll until each station's response is terminal and return the last response per station.

    Every action on the result resends the requests, so write it out before any other use.
    """
    get_responses = service.answers
    schema = to_arrow_schema(FETCH_RESULTS)

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            _fetch_with_retries(gtp, get_responses(station_rows))
            for gtp, station_rows in groupby(rows, itemgetter("gtp"))
        )
        while chunk := list(islice(results, _RESULTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return service.dispatch(requests).mapInArrow(fetch_partition, FETCH_RESULTS)


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return its status and body, even for HTTP errors. TLS is verified."""
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class HttpService:
    """A live HTTP service. The access key is added inside the task and never stored in a column.

    Attributes:
        loadtime: the timestamp assigned to all responses, normally the run's `as_of`.
        connections: the number of concurrent tasks, and therefore of concurrent requests.
    """

    base_url: str
    access_key: str = field(repr=False)
    loadtime: datetime
    connections: int = 8
    max_attempts: int = 10
    pause_seconds: float = 20.0
    timeout_seconds: float = 60.0
    get: Callable[[str, float], tuple[int, str]] = http_get

    def dispatch(self, requests: DataFrame) -> DataFrame:
        return requests.repartition(self.connections, "gtp")

    def answers(self, rows: Iterator[Record]) -> Iterator[FetchResult]:
        request = next(rows)["request"]
        encoded_key = quote(self.access_key, safe="")
        if request is None:
            yield FetchResult(
                self.loadtime, body="not asked: the station has no usable coordinates"
            )
            return
        url = f"{self.base_url.rstrip('/')}/{request}&key={encoded_key}"
        for attempt in range(self.max_attempts):
            if attempt:
                time.sleep(self.pause_seconds)
            try:
                status, body = self.get(url, self.timeout_seconds)
            except (OSError, HTTPException):
                yield FetchResult(self.loadtime)
                return
            if encoded_key:
                # Redact the access key, since error pages often echo the request URL.
                body = body.replace(encoded_key, "***").replace(self.access_key, "***")
            yield FetchResult(self.loadtime, status, body)


def get_configured_service(
    spark: SparkSession, loadtime: datetime
) -> HttpService | None:
    """The service at `spark.daybeam.weather.url`, if set, with `.secret` and `.connections`."""
    base_url = spark.conf.get("spark.daybeam.weather.url", None)
    if base_url is None:
        return None
    secret = spark.conf.get("spark.daybeam.weather.secret")
    connections = spark.conf.get(
        "spark.daybeam.weather.connections", str(HttpService.connections)
    )
    return HttpService(base_url, secret, loadtime, int(connections))


@dataclass(frozen=True)
class RecordedService:
    """Replays recorded responses in arrival order, to rerun a day without using API quota."""

    responses: DataFrame

    def dispatch(self, requests: DataFrame) -> DataFrame:
        status = F.col("status")
        loadtime = F.col("loadtime")
        is_final = (
            status.isNull() | (status == HTTP_OK) | (status >= FIRST_ERROR_STATUS)
        )
        cutoffs_df = (
            self.responses.where(is_final)
            .groupBy("gtp")
            .agg(F.min(loadtime).alias("asked_until"))
        )
        # Polling stops at the first terminal response, so a station polled all day keeps few rows.
        replay_df = (
            skew_safe_left_join(self.responses, cutoffs_df, ["gtp"])
            .where(loadtime <= F.coalesce("asked_until", loadtime))
            .drop("asked_until")
            .distinct()
        )
        return (
            requests.join(replay_df, "gtp", "left")
            .repartition("gtp")
            .sortWithinPartitions("gtp", *FetchResult._fields)
        )

    @staticmethod
    def answers(rows: Iterator[Record]) -> Iterator[FetchResult]:
        recorded = (row for row in rows if row["loadtime"] is not None)
        return (
            FetchResult(row["loadtime"], row["status"], row["body"]) for row in recorded
        )
