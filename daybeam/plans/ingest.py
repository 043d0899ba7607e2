"""Weather ingestion: land the raw responses first, then parse and append them to the history."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeam.config import RULES, Rules
from daybeam.operators.registry import filter_station_families
from daybeam.operators.responses import route_responses, build_weather_rows
from daybeam.plans.appends import append_weather
from daybeam.plans.run import Run
from daybeam.schemas import RESPONSES
from daybeam.session import checkpoint_to_shared_folder
from daybeam.sources.scans import Days
from daybeam.sources.site import Site
from daybeam.sources.weather_service import (
    WeatherService,
    fetch_weather_responses,
    build_request_paths,
)

WAVE_SETTING = "spark.daybeam.weather.waveSize"
DEFAULT_WAVE_SIZE = 500


def build_weather_requests(run: Run) -> DataFrame:
    """Build one weather request per forecast station, covering the run's horizon."""
    stations = filter_station_families(run.stations(), run.rules.families)
    return build_request_paths(stations, *run.rules.horizon_days(run.as_of))


def read_landed_fetch_results(run: Run) -> DataFrame:
    """Read the result of every request made on the run date."""
    run_date = run.as_of.date()
    return run.site.downloads.read(Days("run_date", run_date, run_date)).drop(
        "run_date"
    )


def read_landed_responses(run: Run) -> DataFrame:
    """Read the responses landed on the run date, in the schema `ingest_weather` expects."""
    return (
        read_landed_fetch_results(run)
        .filter(F.col("attempts") > 0)
        .select(*RESPONSES.names)
    )


def download_weather(
    run: Run, service: WeatherService, retry_failed: bool = False
) -> DataFrame:
    """Fetch and land raw responses for stations with no landed result on the run date.

    Requests are sent in batches of `spark.daybeam.weather.waveSize` stations. Each batch is
    written as it completes, so an interruption wastes at most one batch of request quota.

    Args:
        retry_failed: also retry stations whose landed results are all failures.

    Returns:
        All fetch results for the run date, read back from storage.
    """
    landed = read_landed_fetch_results(run)
    completed = landed.filter("fetched") if retry_failed else landed
    pending = all_requests = checkpoint_to_shared_folder(
        build_weather_requests(run).join(completed, "gtp", "left_anti")
    )
    batch_size = int(run.site.spark.conf.get(WAVE_SETTING, str(DEFAULT_WAVE_SIZE)))
    for _ in range(0, all_requests.count(), batch_size):
        max_gtp = pending.orderBy("gtp").limit(batch_size).agg(F.max("gtp")).first()[0]
        requests = pending.filter(F.col("gtp") <= max_gtp)
        pending = all_requests.filter(F.col("gtp") > max_gtp)
        responses = fetch_weather_responses(requests, service).withColumn(
            "run_date", F.lit(run.as_of.date())
        )
        run.site.downloads.append(responses, f"{run.name}-{uuid.uuid4().hex}")
    return read_landed_fetch_results(run)


def ingest_weather(
    site: Site, responses: DataFrame, batch_name: str, rules: Rules = RULES
) -> DataFrame:
    """Quarantine invalid responses, then append and return the hourly rows of the valid ones."""
    valid_df, invalid_df = route_responses(responses)
    site.quarantine.append(invalid_df, batch_name)
    return append_weather(site, build_weather_rows(valid_df, rules), batch_name)
