"""Explicit schemas for all tables. The package never uses schema inference.

`gtp` is a station's code, `fact` its metered output in kWh and `def_power` its installed
capacity. Timestamps are timezone-naive and in market time, except the weather `datetime` column,
which is in local time.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(
    base: Iterable[StructField] = (), /, **columns: DataType
) -> StructType:
    """Build a schema with the fields of `base` followed by `columns`."""
    return StructType(
        [*base, *(StructField(name, data_type) for name, data_type in columns.items())]
    )


def require_columns(
    columns: Iterable[str], schema: StructType, source_name: str
) -> None:
    """Raise ValueError if any schema field is missing from `columns`, ignoring case."""
    available = {name.lower() for name in columns}
    missing = [name for name in schema.names if name.lower() not in available]
    if missing:
        raise ValueError(f"{source_name} lacks the column(s) {', '.join(missing)}")


STATIONS = build_schema(gtp=STRING, lat=STRING, lng=STRING, def_power=DOUBLE)
METER_POINTS = build_schema(id_point=LONG, point_name=STRING)
POINT_PARAMS = build_schema(id_pp=LONG, id_point=LONG, id_param=INT)
READINGS = build_schema(id_pp=LONG, dt=TIMESTAMP_NTZ, val=DOUBLE)
RESPONSES = build_schema(gtp=STRING, loadtime=TIMESTAMP_NTZ, status=INT, body=STRING)
PUBLISHED = build_schema(
    gtp=STRING,
    dt=TIMESTAMP_NTZ,
    id_foreca=STRING,
    load_time=TIMESTAMP_NTZ,
    value=DOUBLE,
)
TRIALS = build_schema(
    trial_id=LONG,
    study_id=LONG,
    params=ArrayType(build_schema(name=STRING, value=STRING)),
    train_score=DOUBLE,
    score=DOUBLE,
)

# Weather history columns, in storage order.
WEATHER = build_schema(
    gtp=STRING,
    datetime=TIMESTAMP_NTZ,
    tzoffset=DOUBLE,
    datetime_msc=TIMESTAMP_NTZ,
    loadtime=TIMESTAMP_NTZ,
    sunrise=STRING,
    sunset=STRING,
    temp=DOUBLE,
    dew=DOUBLE,
    humidity=DOUBLE,
    precip=DOUBLE,
    precipprob=DOUBLE,
    preciptype=STRING,
    snow=DOUBLE,
    snowdepth=DOUBLE,
    windgust=DOUBLE,
    windspeed=DOUBLE,
    pressure=DOUBLE,
    cloudcover=DOUBLE,
    visibility=DOUBLE,
    solarradiation=DOUBLE,
    solarenergy=DOUBLE,
    uvindex=DOUBLE,
    severerisk=DOUBLE,
    conditions=STRING,
)

STATION_HOUR_KEYS = ("gtp", "datetime_msc")

# Hourly fields returned by the weather service. MEASURES is the numeric subset.
HOURLY_FIELDS = tuple(WEATHER.names[WEATHER.names.index("temp") :])
MEASURES = tuple(name for name in HOURLY_FIELDS if WEATHER[name].dataType == DOUBLE)
REQUESTED_ELEMENTS = ("datetime", "sunrise", "sunset", *HOURLY_FIELDS)

MODEL_MEASURES = tuple(name for name in MEASURES if name != "severerisk")
FEATURES = ("station_number", *MODEL_MEASURES, "hour", "month", "def_power")

TRAINING_SET = build_schema(
    (WEATHER[name] for name in ("gtp", "tzoffset", "datetime_msc", *HOURLY_FIELDS)),
    hour=INT,
    month=INT,
    def_power=DOUBLE,
    fact=DOUBLE,
)
SCORING_SET = build_schema(
    (field for field in WEATHER if field.name != "datetime"),
    hour=INT,
    month=INT,
    def_power=DOUBLE,
)
PAST_SCORING_SETS = build_schema(
    run_date=DATE,
    gtp=STRING,
    datetime_msc=TIMESTAMP_NTZ,
    loadtime=TIMESTAMP_NTZ,
    **dict.fromkeys(MODEL_MEASURES, DOUBLE),
    hour=INT,
    month=INT,
    def_power=DOUBLE,
)

FETCH_RESULTS = build_schema(
    gtp=STRING,
    attempts=INT,
    loadtime=TIMESTAMP_NTZ,
    status=INT,
    body=STRING,
    fetched=BOOLEAN,
)
DOWNLOADS = build_schema(FETCH_RESULTS, run_date=DATE)
DIGESTS = build_schema(loadtime=TIMESTAMP_NTZ, digest=BinaryType())
QUARANTINE = build_schema(RESPONSES, reason=STRING)
WRITE_LOG = build_schema(
    target=STRING, batch=STRING, n_rows=LONG, n_stations_estimated=LONG, n_stations=LONG
)
MODEL_TESTS = build_schema(
    candidate=STRING,
    settings=STRING,
    fit_seconds=DOUBLE,
    n_hours=LONG,
    mae=DOUBLE,
    published_mae=DOUBLE,
    released=BOOLEAN,
)

HOURLY_OUTPUT = build_schema(
    gtp=STRING,
    hour_start=TIMESTAMP_NTZ,
    dt=TIMESTAMP_NTZ,
    fact=DOUBLE,
    total=DOUBLE,
    n_readings=LONG,
)
DAILY_ERRORS = build_schema(
    gtp=STRING,
    id_foreca=STRING,
    market_date=DATE,
    n_hours=LONG,
    forecast_kwh=DOUBLE,
    actual_kwh=DOUBLE,
    abs_error_kwh=DOUBLE,
)
SCORED_WEATHER = build_schema(WEATHER, prediction=DOUBLE)
