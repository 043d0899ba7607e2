"""Join helpers that choose a strategy from known or measured sizes instead of Spark's estimates.

Spark estimates table size from file size. Time series compress to a few bytes per row, so files
that look small enough to broadcast can hold millions of rows and expand to hundreds of megabytes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

BROADCAST_SETTING = "spark.daybeam.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
NUM_SALTS = 32

# Size of a row in a broadcast hash table, excluding variable-width data.
_BYTES_PER_ROW = 80
_BYTES_PER_FIELD = 8
_VARIABLE_WIDTH_TYPES = (ArrayType, BinaryType, StringType, StructType)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether `df` fits within `spark.daybeam.broadcastBytes`. Triggers one Spark job."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    var_width_cols = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES)
    )
    row_bytes = sum(
        (
            F.zeroifnull(F.octet_length(F.col(name).cast("string")))
            for name in var_width_cols
        ),
        F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)),
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that grows over time, so neither side is broadcast."""
    return df.hint("merge")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast `df` if it fits, else hint a sort-merge join. For small but unbounded inputs."""
    return F.broadcast(df) if fits_broadcast(df) else hint_shuffle_join(df)


def skew_safe_left_join(
    df: DataFrame, dimension_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join `dimension_df`, which has one row per key, without skewing tasks on hot keys.

    The dimension is broadcast if its measured size fits. Otherwise `df` is salted and the dimension
    is replicated `NUM_SALTS` times. The salt is a hash of the row, so it is deterministic across
    task retries. Skew from many identical rows is left to adaptive query execution, which splits
    the skewed partitions.
    """
    if fits_broadcast(dimension_df):
        return df.join(F.broadcast(dimension_df), list(keys), "left")
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), F.lit(NUM_SALTS)))
    replicated_df = dimension_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    return salted_df.join(
        hint_shuffle_join(replicated_df), [*keys, "_salt"], "left"
    ).drop("_salt")
