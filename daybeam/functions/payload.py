"""Column expressions that parse the weather service's JSON responses."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from daybeam.schemas import (
    BOOLEAN,
    DOUBLE,
    HOURLY_FIELDS,
    MEASURES,
    STRING,
    build_schema,
)

# Measures parsed as numbers. Excludes `solarenergy`, which the service leaves blank at night.
NUMBER_FIELDS = tuple(name for name in MEASURES if name != "solarenergy")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}

# Randomized so that it cannot collide with a key in a response body.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"

_DAY_SCHEMA = build_schema(datetime=STRING, sunrise=STRING, sunset=STRING)


def _hour_schema(numeric_type: DataType) -> StructType:
    fields = {
        name: numeric_type if name in NUMBER_FIELDS else STRING
        for name in HOURLY_FIELDS
    }
    return build_schema(datetime=STRING, **fields | {"preciptype": VariantType()})


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_number(text: Column) -> Column:
    """Parse a string as a finite double, returning null if it is blank or invalid."""
    return finite_or_null(text.try_cast("double"))


def _parse_strict_json(body: Column, schema: StructType) -> Column:
    """Parse `body`, returning null unless it is exactly one JSON object that matches `schema`.

    The parser ignores trailing content after the first value. To detect it, the body is wrapped
    in an array and followed by a sentinel, which is the second element only if the body is a
    single value.
    """
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL_FIELD}":['),
        body,
        F.lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    envelope_fields = {
        _SENTINEL_FIELD: ArrayType(build_schema(schema, **{_SENTINEL_FIELD: BOOLEAN})),
        "rejected": STRING,
    }

    def unwrap(parsed: Column) -> Column:
        is_valid = (
            parsed["rejected"].isNull()
            & F.get(parsed[_SENTINEL_FIELD], 1)[_SENTINEL_FIELD]
        )
        return F.when(
            is_valid, F.get(parsed[_SENTINEL_FIELD], 0).dropFields(_SENTINEL_FIELD)
        )

    return _bind_once(
        F.from_json(envelope, build_schema(**envelope_fields), _STRICT_JSON_OPTIONS),
        unwrap,
    )


def _parse_by_level(body: Column, with_hours: bool) -> Column:
    """Parse a well-formed body level by level, first reading each day and hour as a string."""

    def parse_hour(text: Column) -> Column:
        return F.from_json(text, _hour_schema(STRING)).try_cast(_hour_schema(DOUBLE))

    def parse_day(text: Column) -> Column:
        if not with_hours:
            return F.from_json(text, _DAY_SCHEMA)
        day = F.from_json(text, build_schema(_DAY_SCHEMA, hours=ArrayType(STRING)))
        return _bind_once(
            day,
            lambda day: day.withField("hours", F.transform(day["hours"], parse_hour)),
        )

    top_level = F.from_json(
        body,
        build_schema(tzoffset=DOUBLE, days=ArrayType(STRING)),
        _STRICT_JSON_OPTIONS,
    )
    return _bind_once(
        top_level,
        lambda root: root.withField("days", F.transform(root["days"], parse_day)),
    )


def parse_payload(body: Column, with_hours: bool = True) -> Column:
    """Parse a response body into a struct of `tzoffset` and `days`.

    Both fields are null unless the body is one complete JSON object. `tzoffset` is also null if
    it is not a JSON number. For duplicate keys, the last value is used. Passing
    `with_hours=False` is several times faster and is sufficient to validate a body.

    `from_json` discards all days if a single value has the wrong type. Such bodies fall back to
    level-by-level parsing, which is slower but loses only the invalid value.
    """
    day_schema = (
        build_schema(_DAY_SCHEMA, hours=ArrayType(_hour_schema(DOUBLE)))
        if with_hours
        else _DAY_SCHEMA
    )
    parsed = _parse_strict_json(
        body, build_schema(tzoffset=DOUBLE, days=ArrayType(day_schema))
    )
    is_well_formed = _parse_strict_json(body, build_schema(tzoffset=STRING)).isNotNull()
    return F.coalesce(parsed, F.when(is_well_formed, _parse_by_level(body, with_hours)))


def flatten_preciptype(preciptype: Column) -> Column:
    """Join a variant array of precipitation types into a string such as `rain,snow`.

    Returns the string `None` for anything other than a non-empty array.
    """
    type_array = preciptype.try_cast(ArrayType(STRING))
    return F.when(F.size(type_array) > 0, F.array_join(type_array, ",")).otherwise(
        "None"
    )


def clean_solarenergy(text: Column) -> Column:
    """Parse solar energy as a double, defaulting to 0 if it is blank or invalid."""
    return F.coalesce(parse_number(text), F.lit(0.0))
