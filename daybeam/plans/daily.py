"""Daily pipeline: download and ingest weather data, then publish the generation forecast."""

import logging
from collections.abc import Collection

from daybeam.models.ensemble import EnsembleParams
from daybeam.plans.appends import FORECAST_TARGET, WEATHER_TARGET, is_appended
from daybeam.plans.forecast import forecast_generation
from daybeam.plans.ingest import download_weather, ingest_weather, read_landed_responses
from daybeam.plans.release import load_released_params
from daybeam.plans.run import Run
from daybeam.sources.site import METER_TABLES, TIMESTAMP_COLUMNS
from daybeam.sources.weather_service import WeatherService

log = logging.getLogger(__name__)

STAGES = (WEATHER_TARGET, FORECAST_TARGET)


def _validate_inputs(run: Run, stages: Collection[str], downloads: bool) -> None:
    """Open every table the stages read or append to, failing fast on a missing column."""
    tables_by_stage = {
        WEATHER_TARGET: (
            "stations" if downloads else "weather_responses",
            "weather_history",
        ),
        FORECAST_TARGET: (
            "stations",
            "weather_history",
            *METER_TABLES,
            "published_forecasts",
        ),
    }
    for name in sorted({name for stage in stages for name in tables_by_stage[stage]}):
        if name in ("weather_history", "point_mains", "published_forecasts"):
            run.site.source(name).read(run.lookback(TIMESTAMP_COLUMNS[name]))
        else:
            run.site.source(name).read()


def _store_weather(run: Run, service: WeatherService | None) -> None:
    if service is None:
        responses = run.responses()
    else:
        download_weather(run, service)
        responses = read_landed_responses(run)
    ingest_weather(run.site, responses, run.name, run.rules)


def run_daily(
    run: Run,
    stages: Collection[str] = STAGES,
    params: EnsembleParams | None = None,
    service: WeatherService | None = None,
    keep_model: bool = False,
) -> list[str]:
    """Execute the requested stages that this run has not yet completed and return their names.

    The stages share only the stored weather history. To resume an interrupted run, call this
    again with the same `as_of`; downloads and writes are not repeated.
    The run fails before its first write if an input is missing a column, and publishes nothing
    if there are hours to forecast but no training labels.

    Args:
        stages: `weather` ingests the day's responses; `forecast` fits, predicts and publishes.
        params: model hyperparameters. Defaults to the most recently released ones.
        service: weather service to download from. If omitted, responses are read from the site's
            `weather_responses` table.
        keep_model: persist the ensemble to the store, so a restart fits only the missing members.
    """
    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"unknown stage(s) {sorted(unknown)}; the stages are {STAGES}")
    stage_handlers = {
        WEATHER_TARGET: lambda: _store_weather(run, service),
        FORECAST_TARGET: lambda: forecast_generation(
            run, params or load_released_params(run.site), keep_model
        ),
    }
    requested_stages = (stage for stage in STAGES if stage in stages)
    pending_stages = [
        stage
        for stage in requested_stages
        if not is_appended(run.site, stage, run.name)
    ]
    _validate_inputs(run, pending_stages, downloads=service is not None)
    for stage in pending_stages:
        log.info("%s: starting the %s stage", run.name, stage)
        stage_handlers[stage]()
    return pending_stages
