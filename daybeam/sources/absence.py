"""Distinguish columns missing from a Parquet file from columns that contain nulls.

With an explicit schema, both are read as null. Setting a sentinel as the field's `EXISTS_DEFAULT`
makes a missing column read as that sentinel instead.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from daybeam.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP_NTZ

# Extreme values of each type that never occur in real data.
_MISSING_COLUMN_SENTINELS = {
    INT: "-2147483641",
    LONG: "-9223372036854775801L",
    DOUBLE: "-1.797693134862301E308D",
    STRING: "'\U0010ffff absent'",
    TIMESTAMP_NTZ: "TIMESTAMP_NTZ '9999-12-31 23:59:59.999901'",
}


def _get_sentinel(field: StructField) -> str:
    if isinstance(field.dataType, ArrayType):
        struct_args = (
            f"'{subfield.name}', {_get_sentinel(subfield)}"
            for subfield in field.dataType.elementType
        )
        return f"array(named_struct({', '.join(struct_args)}))"
    return _MISSING_COLUMN_SENTINELS[field.dataType]


def with_sentinel_defaults(schema: StructType) -> StructType:
    """Return a copy of `schema` that reads missing columns as sentinel values."""
    return StructType(
        [
            StructField(
                f.name, f.dataType, metadata={"EXISTS_DEFAULT": _get_sentinel(f)}
            )
            for f in schema
        ]
    )


def is_absent(field: StructField) -> Column:
    """Return a predicate matching rows whose source file is missing this column.

    The rows must have been read with a schema from `with_sentinel_defaults`.
    """
    return F.col(field.name) == F.expr(_get_sentinel(field))


def require_columns_in_all_files(df: DataFrame, schema: StructType) -> None:
    """Check all files in one job and raise ValueError if a non-empty file is missing a column.

    `df` must have been read with a schema from `with_sentinel_defaults`.

    Parquet footer statistics rule out a sentinel without reading the data. Spark does not use them
    for TIMESTAMP_NTZ, so those columns are checked separately and are the only ones scanned.
    """

    def find_missing_columns(fields: list[StructField]) -> DataFrame:
        missing_names = F.concat_ws(
            ", ", *(F.when(is_absent(field), field.name) for field in fields)
        )
        message = F.concat(
            "_metadata.file_path", F.lit(" lacks the column(s) "), missing_names
        )
        return df.filter(reduce(or_, map(is_absent, fields))).select(
            message.alias("fault")
        )

    timestamp_fields = [field for field in schema if field.dataType == TIMESTAMP_NTZ]
    other_fields = [field for field in schema if field.dataType != TIMESTAMP_NTZ]
    check_dfs = (
        find_missing_columns(fields)
        for fields in (timestamp_fields, other_fields)
        if fields
    )
    errors_df = reduce(lambda left, right: left.union(right), check_dfs)
    if error_message := errors_df.agg(F.min("fault")).first()[0]:
        raise ValueError(error_message)
