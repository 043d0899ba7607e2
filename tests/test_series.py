"""Tests for the generic series and join operators against brute-force reference results."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybeam.operators import joins, series
from tests.builders import make_df, collect_sorted_rows, spark_settings

optional_floats = st.none() | st.integers(-5, 5).map(float)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.lists(optional_floats, max_size=10), min_size=4, max_size=12))
def test_interpolation_matches_numpy_for_each_series(spark, all_series):
    input_rows, expected = [], []
    for key, values in enumerate(all_series):
        known_values = {
            index: value for index, value in enumerate(values) if value is not None
        }
        for index, value in enumerate(values):
            # Squaring the index gives uneven time steps, which must not affect the result.
            input_rows.append((key, index**2, value))
            has_started = known_values and index >= min(known_values)
            expected.append(
                np.interp(index, list(known_values), list(known_values.values()))
                if has_started
                else None
            )

    df = make_df(spark, "key int, time int, value double", reversed(input_rows))
    interpolated_rows = collect_sorted_rows(
        series.interpolate_gaps(df, "value", ["key"], "time")
    )
    assert [value for _, _, value in interpolated_rows] == pytest.approx(expected)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            optional_floats,
            st.integers(0, 3),
            st.sampled_from([None, "Z", "a", "я"]),
            st.integers(0, 1),
        ),
        min_size=15,
    )
)
def test_deduplicate_by_key_keeps_whole_rows_and_is_idempotent(spark, rows):
    def sort_key(row):
        number, _, text, timestamp = row
        return timestamp, number is not None, number or 0, text is not None, text or ""

    expected = {
        max((row for row in rows if row[1] == key), key=sort_key)
        for _, key, _, _ in rows
    }
    df = make_df(spark, "number double, key int, text string, stamp int", rows)
    deduplicated_df = series.deduplicate_by_key(df, ["key"], ["stamp"])
    assert set(collect_sorted_rows(deduplicated_df)) == expected
    assert collect_sorted_rows(
        series.deduplicate_by_key(deduplicated_df.union(df), ["key"], ["stamp"])
    ) == collect_sorted_rows(deduplicated_df)


def test_union_batches_matches_columns_by_name(spark):
    first_df = make_df(spark, "a int, b string", [(1, "x"), (1, "x")])
    second_df = make_df(spark, "c int, a int", [(9, 2)])
    assert collect_sorted_rows(series.union_batches(first_df, second_df)) == [
        (1, "x", None)
    ] * 2 + [(2, None, 9)]


def test_sorted_series_is_numbered_and_written_in_order_across_many_files(
    spark, tmp_path
):
    rows = [
        (gtp, time)
        for gtp in [*"zyéЯBA", *map(str, range(30))]
        for time in range(9, 0, -1)
    ]
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        sorted_df = series.sort_series(make_df(spark, "gtp string, dt int", rows), "dt")
        sorted_df.write.parquet(str(tmp_path / "out"))

    files = sorted((tmp_path / "out").glob("part-*"))
    written_rows = [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 4
    assert written_rows == [
        (row_number, dt, gtp, dt)
        for row_number, (gtp, dt) in enumerate(sorted(rows), 1)
    ]


def test_broadcast_check_accounts_for_string_size(spark):
    with spark_settings(spark, {joins.BROADCAST_SETTING: 1000}):
        assert joins.fits_broadcast(make_df(spark, "gtp string", [("short",), (None,)]))
        assert not joins.fits_broadcast(make_df(spark, "gtp string", [("long" * 250,)]))


@pytest.mark.usefixtures("no_broadcasts")
def test_skew_safe_left_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(8000).withColumn(
        "key", F.when(F.col("id") > 0, "hot").otherwise("unknown")
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        joined_df = joins.skew_safe_left_join(
            skewed_df, make_df(spark, "key string, size int", [("hot", 7)]), ["key"]
        )
        rows_per_partition = collect_sorted_rows(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )
    assert collect_sorted_rows(joined_df.groupBy("size").count()) == [
        (None, 1),
        (7, 7999),
    ]
    assert max(rows_per_partition) < (8000 / 3,)
