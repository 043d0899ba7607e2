"""Reusable DataFrame operators for grouped time series."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybeam.schemas import INT, LONG, build_schema
from daybeam.session import checkpoint_to_shared_folder, create_small_df


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def get_ranking_columns(
    columns: Sequence[str], keys: Sequence[str], order: Sequence[str]
) -> list[str]:
    """Return `order` followed by the remaining non-key columns, which act as tiebreakers."""
    return [*order, *(name for name in columns if name not in (*keys, *order))]


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Keep the greatest row per key by `order`, then by the other columns, with nulls lowest.

    Using an aggregation drops duplicates before the shuffle, however many rows a key has.
    `extra_aggs` are additional aggregates computed over all rows of each key.
    """
    ranking_sql = ", ".join(
        f"`{name}`" for name in get_ranking_columns(df.columns, keys, order)
    )
    deduplicated = df.groupBy(*keys).agg(
        F.expr(f"max(struct({ranking_sql})) AS _last"),
        *(agg.alias(name) for name, agg in extra_aggs.items()),
    )
    output_cols = (f"`{name}`" for name in (*df.columns, *extra_aggs))
    return deduplicated.select(*keys, "_last.*", *extra_aggs).selectExpr(*output_cols)


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct dates for pruning another scan. Dates are low-cardinality."""
    return [day for (day,) in df.select(F.to_date(column)).distinct().collect()]


def explode_dates(
    df: DataFrame, date_col: str, start: Column, end: Column
) -> DataFrame:
    """Repeat each row for every date from `start` to `end` inclusive; drop it if `end < start`."""
    # A sequence of epoch days is far cheaper than one of dates, which needs calendar arithmetic.
    epoch_days = F.when(start <= end, F.sequence(F.unix_date(start), F.unix_date(end)))
    return df.withColumn(date_col, F.explode(epoch_days)).withColumn(
        date_col, F.date_from_unix_date(date_col)
    )


def interpolate_gaps(
    df: DataFrame, value: str, keys: Sequence[str], order: str
) -> DataFrame:
    """Linearly interpolate nulls in `value` within each series, by row position.

    Trailing nulls are forward-filled; leading nulls stay null. `order` must be unique within a
    series.
    """
    series_window = Window.partitionBy(*keys).orderBy(order)
    point_sql = f"nvl2({value}, struct(_place AS place, {value} AS value), NULL)"
    neighbours = {
        "_before": F.expr(f"lag({point_sql}) IGNORE NULLS").over(series_window),
        "_after": F.expr(f"lead({point_sql}) IGNORE NULLS").over(series_window),
    }
    fraction_sql = "try_divide(_place - _before.place, _after.place - _before.place)"
    interpolated_sql = (
        f"_before.value + (_after.value - _before.value) * {fraction_sql}"
    )
    return (
        df.withColumn("_place", F.row_number().over(series_window))
        .withColumns(neighbours)
        .withColumn(
            value, F.expr(f"coalesce({value}, {interpolated_sql}, _before.value)")
        )
        .drop("_place", *neighbours)
    )


def sort_series(df: DataFrame, time_col: str) -> DataFrame:
    """Sort hourly rows by station and time, adding global and per-station row numbers.

    Rows are range-partitioned by station and numbered within each partition. Only per-partition
    sizes and first IDs are collected, to convert those local numbers into global positions.
    """
    station_row_number = F.row_number().over(
        Window.partitionBy("gtp").orderBy(time_col)
    )
    # Range bounds are sampled, so checkpoint to give the count and the join the same partitioning.
    ordered = checkpoint_to_shared_folder(
        df.repartitionByRange("gtp")
        .withColumn("station_position", station_row_number.cast("long"))
        .sortWithinPartitions("gtp", time_col)
        .withColumns(
            {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        ordered.groupBy("_part").agg(F.min("_id"), F.count("*")).collect()
    )
    start_positions = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = create_small_df(
        df.sparkSession,
        [
            (part_id, start - first_id)
            for (part_id, first_id, _), start in zip(partition_stats, start_positions)
        ],
        build_schema(_part=INT, _shift=LONG),
    )
    return ordered.join(F.broadcast(offsets), "_part").select(
        (F.col("_id") + F.col("_shift")).alias("row_position"),
        "station_position",
        *df.columns,
    )


def aggregate_each(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    cases: Iterable[str | int],
    aggregates: Callable[..., Mapping[str, str]],
) -> DataFrame:
    """Aggregate to one row per key and case, storing the case in the `label` column.

    `aggregates(case)` maps output column names to SQL expressions. All cases are aggregated in a
    single pass and only the result is unpivoted, so input rows are never duplicated per case.
    """

    def build_struct_sql(case: str | int) -> str:
        fields_sql = ", ".join(
            f"{sql} AS {name}" for name, sql in aggregates(case).items()
        )
        return f"struct({case!r} AS {label}, {fields_sql})"

    wide = df.groupBy(*keys).agg(
        F.expr(f"array({', '.join(map(build_struct_sql, cases))}) AS _cases")
    )
    return wide.select(*keys, F.inline_outer("_cases"))
