"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from daybeam.queries import (
    accuracy,
    datasets,
    forecast,
    meters,
    models,
    published,
    stations,
    streams,
    tuning,
    weather,
)
from daybeam.queries.steps import ingestion, inputs, preparation, publication

_JOB_MODULES = (
    forecast,
    weather,
    meters,
    stations,
    datasets,
    models,
    tuning,
    published,
    accuracy,
)
_STEP_MODULES = (inputs, ingestion, preparation, publication)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_JOB_MODULES, streams, *_STEP_MODULES)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
