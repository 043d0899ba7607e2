"""Queries on the station registry."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from daybeam.operators import registry
from daybeam.queries.snapshot import AS_OF, open_run


def validate_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the registry and flag rows that would break a weather request or capacity limit."""
    return registry.validate_registry(open_run(spark, data_dir).stations())


def reconcile_stations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Reconcile station codes across registry, weather, meters and forecasts to find omissions."""
    run = open_run(spark, data_dir, as_of)
    history_df = run.site.weather_history.read()
    return registry.reconcile_stations(
        run.stations(), history_df, run.actuals(), run.published()
    )
