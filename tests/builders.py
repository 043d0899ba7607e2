"""Test helpers for building small inputs and collecting results."""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybeam.plans.run import Run
from daybeam.sources.site import SOURCE_SCHEMAS, Site

at = datetime.fromisoformat

NOW = at("2024-03-30 10:00")


def make_arrow_table(
    schema: StructType, rows: Iterable[Mapping | Sequence]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_tables(folder: Path, **tables: Iterable) -> str:
    """Write all input tables as Parquet, leaving unspecified tables empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def write_landing_files(landing: str | Path, **tables: Iterable) -> None:
    """Write one new Parquet file per table to a stream's landing directory."""
    for name, rows in tables.items():
        folder = Path(landing, name)
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(SOURCE_SCHEMAS[name], rows),
            folder / f"{uuid.uuid4()}.parquet",
        )


def make_run(spark: SparkSession, folder: Path, **tables: Iterable) -> Run:
    """Create a run as of `NOW` from the given rows, with its inputs and store under `folder`."""
    return Run(
        Site(spark, write_tables(folder / "data", **tables), str(folder / "store")), NOW
    )


def weather(
    gtp: str, hour: str | datetime, loadtime: str | datetime, **values: object
) -> dict:
    """Build a weather history row for a station in the market time zone."""
    hour, loadtime = (
        at(time) if isinstance(time, str) else time for time in (hour, loadtime)
    )
    time_fields = {
        "datetime": hour,
        "tzoffset": 3.0,
        "datetime_msc": hour,
        "loadtime": loadtime,
    }
    return {"gtp": gtp, **time_fields, **values}


def body(
    *hours: object, day: str = "2024-03-31", tzoffset: object = 3, **fields: object
) -> str:
    """Build a JSON response body for a single day."""
    return json.dumps(
        {"tzoffset": tzoffset, "days": [{"datetime": day, "hours": hours, **fields}]}
    )


def make_meter_tables(*codes: str) -> dict[str, list]:
    """Build one output point and channel per station, with channel IDs starting at 1."""
    points = list(enumerate(codes, start=1))
    return {
        "meter_points": [
            (point_id, f"Генерация СЭС {{{code}}}") for point_id, code in points
        ],
        "point_params": [(point_id, point_id, 153) for point_id, _ in points],
    }


@contextmanager
def spark_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
