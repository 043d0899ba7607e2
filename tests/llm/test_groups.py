"""Test the helpers that handle data skew by distributing large groups across tasks."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybeam.llm.blocks import split_ranges
from daybeam.llm.components import connected_components
from daybeam.llm.groups import top_k_rows, with_group_aggregates, with_running_totals
from tests.builders import make_df, collect_sorted_rows, spark_settings


def test_split_ranges_bounds_block_size_without_splitting_values():
    assert list(split_ranges(np.array([4, 4, 4, 50, 0, 1]), 10)) == [
        (0, 3),
        (3, 4),
        (4, 6),
    ]
    assert list(split_ranges(np.array([], int), 10)) == []


@pytest.mark.usefixtures("no_broadcasts")
def test_group_aggregates_spread_skewed_key_across_partitions(spark):
    df = spark.range(6000).withColumn("key", F.greatest(F.col("id") - 5989, F.lit(0)))
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        result_df = with_group_aggregates(
            df, ["key"], {"n": F.count("*")}, "id", F.col("n") > 1
        )
        partition_counts = collect_sorted_rows(
            result_df.groupBy("n", F.spark_partition_id()).count(), "n", "count"
        )
    assert (
        {n for n, _ in partition_counts}
        == {sum(count for _, count in partition_counts)}
        == {5990}
    )
    assert max(count for _, count in partition_counts) < 1800


def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(3000).withColumns(
        {"key": F.col("id") % 10 > 0, "turn": -F.col("id")}
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        result_df = with_running_totals(df, {"total": F.col("id")}, ["turn"], ["key"])
        totals = collect_sorted_rows(result_df, "id", "total")
    for key in (False, True):
        ids = [row_id for row_id in reversed(range(3000)) if (row_id % 10 > 0) == key]
        assert [totals[row_id][1] for row_id in ids] == list(accumulate(ids))


@pytest.mark.parametrize("limit", [0, 1, 30, 5000])
def test_top_k_rows_matches_full_sort(spark, limit):
    rows = [(row_id, 1 + 900 // (1 + row_id % 200)) for row_id in range(1000)]
    actual = top_k_rows(
        make_df(spark, "id long, n long", rows), "n", "id", limit
    ).collect()
    assert (
        list(map(tuple, actual))
        == sorted(rows, key=lambda row: (-row[1], row[0]))[:limit]
    )


def test_connected_components_handles_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (50, 50),
    ]
    components = connected_components(
        make_df(spark, "a long, b long", edges * 2), "a", "b"
    )
    expected = [(node, -20) for node in range(-19, 20)] + [
        (node, 100) for node in range(101, 200)
    ]
    assert collect_sorted_rows(components) == expected
