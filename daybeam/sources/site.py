"""The table catalog for a deployment."""

from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from daybeam import schemas
from daybeam.session import new_scratch_path, configure_partition_sizes
from daybeam.sources.batch_table import BatchTable
from daybeam.sources.database import DatabaseTable, get_jdbc_options
from daybeam.sources.keyed_table import KeyedTable
from daybeam.sources.scans import AppendableTable, ParquetTable, Table

SOURCE_SCHEMAS = {
    "stations": schemas.STATIONS,
    "meter_points": schemas.METER_POINTS,
    "point_params": schemas.POINT_PARAMS,
    "point_mains": schemas.READINGS,
    "weather_responses": schemas.RESPONSES,
    "weather_history": schemas.WEATHER,
    "published_forecasts": schemas.PUBLISHED,
    "tuning_trials": schemas.TRIALS,
}

METER_TABLES = ("meter_points", "point_params", "point_mains")

# The timestamp column along which each large input table grows.
TIMESTAMP_COLUMNS = {
    "point_mains": "dt",
    "weather_responses": "loadtime",
    "weather_history": "loadtime",
    "published_forecasts": "load_time",
}

# Tables maintained by merges and streaming jobs: (schema, key columns, time key column).
KEYED_TABLES = {
    "latest_weather": (schemas.WEATHER, schemas.STATION_HOUR_KEYS, "datetime_msc"),
    "live_predictions": (
        schemas.SCORED_WEATHER,
        schemas.STATION_HOUR_KEYS,
        "datetime_msc",
    ),
    "training_set": (schemas.TRAINING_SET, schemas.STATION_HOUR_KEYS, "datetime_msc"),
    "scoring_sets": (
        schemas.PAST_SCORING_SETS,
        ("run_date", *schemas.STATION_HOUR_KEYS),
        "run_date",
    ),
    "hourly_output": (schemas.HOURLY_OUTPUT, ("gtp", "hour_start"), "hour_start"),
    "last_readings": (schemas.READINGS, ("id_pp",), None),
    "day_ahead_forecasts": (schemas.PUBLISHED, ("gtp", "dt", "id_foreca"), "dt"),
    "daily_errors": (
        schemas.DAILY_ERRORS,
        ("gtp", "id_foreca", "market_date"),
        "market_date",
    ),
}


@dataclass(frozen=True)
class Site:
    """The input and output locations of a deployment.

    Creating a site applies `configure_partition_sizes` to its session.

    Attributes:
        data_dir: read-only directory of inputs, stored as `<table>.parquet`. An input with
            `spark.daybeam.jdbc.<table>.*` settings is read from that database instead.
        store: the root directory for all job output. Rows appended to an input also go here,
            unless that input is a database table.
        original: the site this one was copied from; see `scratch_copy`.
    """

    spark: SparkSession
    data_dir: str
    store: str
    original: "Site | None" = None
    _sources: dict[str, Table] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        configure_partition_sizes(self.spark)

    def scratch_copy(self) -> "Site":
        """Return a site that reads this site's data but writes to a new scratch store."""
        return Site(
            self.spark, self.data_dir, new_scratch_path(self.spark), original=self
        )

    def source(self, name: str) -> Table:
        """Return an upstream input table, backed by JDBC if configured and Parquet otherwise."""
        if name not in self._sources:
            schema = SOURCE_SCHEMAS[name]
            options = get_jdbc_options(self.spark, name)
            self._sources[name] = (
                DatabaseTable(
                    self.spark,
                    {"dbtable": name} | options,
                    schema,
                    TIMESTAMP_COLUMNS.get(name),
                )
                if options
                else ParquetTable(self.spark, f"{self.data_dir}/{name}.parquet", schema)
            )
        return self._sources[name]

    def keyed(self, name: str, base_dir: str | None = None) -> KeyedTable:
        """Return one of `KEYED_TABLES` under `base_dir`, defaulting to the batch jobs' location."""
        path = f"{base_dir}/{name}" if base_dir else self._path(name)
        return KeyedTable(self.spark, path, *KEYED_TABLES[name])

    @property
    def weather_history(self) -> AppendableTable:
        """All downloaded weather forecast versions for each station-hour."""
        return self._extended("weather_history", "loadtime", "datetime_msc")

    @property
    def published_forecasts(self) -> AppendableTable:
        """Published forecasts from all model runs."""
        return self._extended("published_forecasts", "load_time", "dt")

    @property
    def tuning_trials(self) -> AppendableTable:
        """Trials from all hyperparameter searches."""
        return self._extended("tuning_trials")

    @property
    def downloads(self) -> BatchTable:
        """Raw weather service responses, stored before parsing."""
        return BatchTable(
            self.spark, self._path("downloads"), schemas.DOWNLOADS, ("run_date",)
        )

    @property
    def quarantine(self) -> BatchTable:
        """Invalid responses, with their body and rejection reason."""
        return BatchTable(self.spark, self._path("quarantine"), schemas.QUARANTINE)

    @property
    def write_log(self) -> BatchTable:
        """Row and station counts for each append to the weather history and published forecasts."""
        return BatchTable(self.spark, self._path("write_log"), schemas.WRITE_LOG)

    @property
    def model_tests(self) -> BatchTable:
        """Settings, training time and errors of each model evaluated against the published one."""
        return BatchTable(self.spark, self._path("model_tests"), schemas.MODEL_TESTS)

    def _path(self, name: str) -> str:
        return f"{self.store}/tables/{name}"

    def _extended(self, name: str, *time_columns: str) -> AppendableTable:
        if self.original is not None:
            base = self.original._extended(name, *time_columns)
        else:
            base = self.source(name)
            if isinstance(base, DatabaseTable):
                return base
        return BatchTable(
            self.spark, self._path(name), SOURCE_SCHEMAS[name], time_columns, base
        )
