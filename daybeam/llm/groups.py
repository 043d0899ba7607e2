"""Aggregates, rankings and running totals that tolerate heavily skewed keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybeam.operators.joins import fits_broadcast
from daybeam.session import checkpoint_to_shared_folder

# The salts used by each key are tracked as a bitmask in a single long.
_NUM_SALTS = 64


def hint_text_join(keys_df: DataFrame) -> DataFrame:
    """Add a join hint to the narrow side of a join with a text table, based on its measured size.

    A small side is broadcast so the texts are not shuffled. Otherwise a shuffle hash join avoids
    sorting them.
    """
    return keys_df.hint("broadcast" if fits_broadcast(keys_df) else "shuffle_hash")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    salt_by: str,
    having: Column | None = None,
) -> DataFrame:
    """Add each group's aggregates to its rows, keeping only the groups that satisfy `having`.

    Unlike a window function, this never moves a whole group to one task. Aggregates are combined
    map-side and rows are salted by `salt_by`; a group's aggregates are replicated only to the salts
    it uses.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(salt_by), F.lit(_NUM_SALTS)))
    groups = salted.groupBy(*keys).agg(
        F.expr("bit_or(shiftleft(1L, _salt)) AS _used"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    used_salts = (
        f"filter(sequence(0, {_NUM_SALTS - 1}), salt -> getbit(_used, salt) = 1)"
    )
    filtered_groups = groups if having is None else groups.filter(having)
    replicated = filtered_groups.withColumn("_salt", F.explode(F.expr(used_salts)))
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt", "_used")


def with_running_totals(
    df: DataFrame,
    totals: Mapping[str, Column],
    order_by: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add inclusive cumulative sums of `totals`, grouped by the non-null keys in `within`.

    Rows are range-partitioned, so a large group spans many tasks. Each partition computes its local
    sums, then adds an offset from a table with one row per partition and group that holds the
    totals of the preceding partitions.
    """
    # Range bounds are sampled, so checkpoint to give both reads below the same partitioning.
    partitioned = checkpoint_to_shared_folder(
        df.withColumns(dict(totals))
        .repartitionByRange(*within, *order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    partition_keys = ["_range", *within]
    frame = (Window.unboundedPreceding, Window.currentRow)
    offset_window = Window.partitionBy(*within).orderBy("_range").rowsBetween(*frame)
    local_window = (
        Window.partitionBy(*partition_keys).orderBy(*order_by).rowsBetween(*frame)
    )
    subtotals = partitioned.groupBy(*partition_keys).agg(
        *(F.sum(name).alias(name) for name in totals)
    )
    offsets = F.struct(
        *(
            (F.sum(name).over(offset_window) - F.col(name)).alias(name)
            for name in totals
        )
    )
    return (
        partitioned.join(
            subtotals.select(*partition_keys, offsets.alias("_before")), partition_keys
        )
        .withColumns(
            {
                name: F.col("_before")[name] + F.sum(name).over(local_window)
                for name in totals
            }
        )
        .drop("_range", "_before")
    )


def top_k_rows(
    df: DataFrame, value_col: str, tie_break_col: str, limit: int
) -> DataFrame:
    """Return the top `limit` rows by positive `value_col`, in descending order. Scans `df` twice.

    A log-scale histogram with eight buckets per doubling first finds a cutoff, so the final merge
    receives about `limit` rows in total rather than that many from every partition.
    """
    bucket = F.floor(8 * F.log2(value_col))
    cutoff, cumulative_count = None, 0
    for cutoff, count in sorted(df.groupBy(bucket).count().collect(), reverse=True):
        cumulative_count += count
        if cumulative_count >= limit:
            break
    return (
        df.filter(bucket >= F.lit(cutoff))
        .orderBy(F.desc(value_col), tie_break_col)
        .limit(limit)
    )
