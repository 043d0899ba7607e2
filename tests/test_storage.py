"""Tests for storage: Parquet inputs, batch and keyed tables, and JDBC tables."""

from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from daybeam.plans import appends
from daybeam.schemas import PUBLISHED, READINGS, WEATHER
from daybeam.session import new_scratch_path
from daybeam.sources import batch_table as batch_module
from daybeam.sources.batch_table import BatchTable
from daybeam.sources.database import DatabaseTable, create_embedded_database
from daybeam.sources.folders import list_paths
from daybeam.sources.keyed_table import KeyedTable
from daybeam.sources.scans import Days, ParquetTable, lookback_scan
from daybeam.sources.site import SOURCE_SCHEMAS
from tests.builders import (
    NOW,
    make_arrow_table,
    at,
    make_df,
    collect_sorted_rows,
    make_run,
    spark_settings,
    weather,
)
from tests.compare import assert_same_rows

JANUARY = at("2024-01-31 23:59")
FEBRUARY = at("2024-02-01")
MARCH = at("2024-03-01")


@pytest.fixture
def readings(spark):
    return lambda *rows: make_df(spark, READINGS, rows)


@pytest.fixture
def batch_table(spark, tmp_path):
    return BatchTable(spark, str(tmp_path / "table"), READINGS, ("dt",))


@pytest.fixture
def keyed_table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), READINGS, ("id_pp", "dt"), "dt")


def make_partially_failing_readings(spark):
    """Return a readings DataFrame whose first partition succeeds and whose second fails."""
    val = F.when(F.col("id") == 0, 9.0).otherwise(F.raise_error("the executor is lost"))
    df = spark.range(2, numPartitions=2).withColumns({"id_pp": F.col("id"), "val": val})
    return df.withColumn("dt", F.lit("2024-03-01").cast("timestamp_ntz"))


def test_read_fails_on_missing_input_column(spark, tmp_path, readings):
    readings((1, MARCH, 1.0)).drop("val").write.parquet(str(tmp_path / "short table"))
    with pytest.raises(ValueError, match="lacks the column.* val"):
        ParquetTable(spark, str(tmp_path / "short table"), READINGS).read()


@pytest.mark.parametrize(
    ("table", "column"),
    [
        *(("point_mains", name) for name in READINGS.names),
        ("weather_responses", "status"),
        ("weather_responses", "body"),
        ("tuning_trials", "params"),
    ],
)
def test_read_fails_when_one_file_is_missing_a_column(spark, tmp_path, table, column):
    null_table = make_arrow_table(SOURCE_SCHEMAS[table], [{}])
    for i in range(6):
        pq.write_table(null_table, tmp_path / f"{i}.parquet")
    valid_df = ParquetTable(spark, str(tmp_path), SOURCE_SCHEMAS[table]).read()
    assert valid_df.count() == 6
    last_file = valid_df.inputFiles()[-1].rsplit("/", 1)[1]
    pq.write_table(null_table.drop_columns(column), tmp_path / last_file)
    with pytest.raises(ValueError, match=f"{last_file} lacks the column.* {column}"):
        ParquetTable(spark, str(tmp_path), SOURCE_SCHEMAS[table]).read()


def test_reads_partitioned_input_with_extra_columns(spark, tmp_path, readings):
    df = readings((1, at("2023-03-30 23:59"), 1.0), (2, at("2023-03-31"), 2.0))
    df.withColumn("note", F.lit("x")).write.partitionBy("id_pp").parquet(
        str(tmp_path / "t")
    )
    table = ParquetTable(spark, str(tmp_path / "t"), READINGS)
    assert collect_sorted_rows(lookback_scan(table, "dt", NOW)) == [
        (2, at("2023-03-31"), 2)
    ]


def test_append_is_idempotent_and_preserves_duplicate_rows(batch_table, readings):
    assert batch_table.read().count() == 0
    for batch in ("monday", "monday", "tuesday"):
        batch_table.append(readings((1, MARCH, 1.0), (1, MARCH, 1.0)), batch)
    batch_table.append(readings(), "wednesday")
    assert collect_sorted_rows(batch_table.read()) == [(1, MARCH, 1)] * 4
    assert (
        batch_table.has("wednesday")
        and batch_table.read_batch("wednesday").count() == 0
    )


def test_partial_write_is_not_visible_and_can_be_retried(spark, batch_table, readings):
    batch_table.append(readings((1, MARCH, 1.0)), "first")
    with pytest.raises(PySparkException, match="executor is lost"):
        batch_table.append(make_partially_failing_readings(spark), "second")
    with pytest.raises(PySparkException, match="executor is lost"):
        batch_table.rewrite(
            lambda snapshot: make_partially_failing_readings(spark), "second"
        )
    assert not batch_table.has("second")
    batch_table.append(readings((2, MARCH, 2.0)), "second")
    assert collect_sorted_rows(batch_table.read(), "val") == [(1,), (2,)]


def test_snapshot_ignores_later_writes(batch_table, readings):
    batch_table.append(readings((1, MARCH, 1.0)), "first")
    snapshot = batch_table.snapshot()
    batch_table.rewrite(lambda _: readings((2, MARCH, 2.0)), "second")
    assert (list(snapshot.labels()), collect_sorted_rows(snapshot.read(), "val")) == (
        ["first"],
        [(1,)],
    )


def test_append_rejects_missing_columns_and_invalid_batch_name(batch_table, readings):
    with pytest.raises(ValueError, match="lacks the column.* val"):
        batch_table.append(readings().drop("val"), "first")
    with pytest.raises(ValueError, match="batch name"):
        batch_table.append(readings(), "../elsewhere")


def test_date_range_bounds_are_inclusive(batch_table, readings):
    batch_table.append(
        readings((1, JANUARY, 1.0), (1, FEBRUARY, 2.0), (1, MARCH, 3.0)), "all"
    )

    def read_values(*bounds):
        return [
            val
            for (val,) in collect_sorted_rows(
                batch_table.read(Days("dt", *bounds)), "val"
            )
        ]

    assert read_values(date(2024, 2, 1)) == [2, 3]
    assert read_values(date(2024, 1, 31), date(2024, 1, 31)) == [1]
    assert read_values(date(2024, 1, 31), date(2024, 2, 29)) == [1, 2]


def test_rewrite_supersedes_origin_and_batches_without_deleting_files(
    spark, tmp_path, batch_table, readings
):
    readings((1, MARCH, 1.0)).write.parquet(str(tmp_path / "origin"))
    table = replace(
        batch_table, origin=ParquetTable(spark, str(tmp_path / "origin"), READINGS)
    )
    table.append(readings((1, MARCH, 2.0)), "added")
    before_df = table.read()
    table.rewrite(
        lambda snapshot: snapshot.read().withColumn("val", F.col("val") * 10), "scaled"
    )
    table.append(readings((1, MARCH, 3.0)), "later")

    assert collect_sorted_rows(table.read(), "val") == [(3,), (10,), (20,)]
    assert collect_sorted_rows(before_df, "val") == [(1,), (2,)]
    assert [folder.rsplit("-", 1)[1] for folder in table.superseded_folders()] == [
        "added"
    ]
    assert table.has("added")


def test_rewrite_preserves_concurrent_appends(batch_table, readings, monkeypatch):
    def compact_with_concurrent_append(snapshot):
        df = snapshot.read()
        batch_table.append(readings((3, MARCH, 3.0)), "during")
        return df

    def write_after_compaction(table, df, batch):
        monkeypatch.undo()
        table.rewrite(compact_with_concurrent_append, "compacted")
        table._write(df, batch)

    batch_table.append(readings((1, MARCH, 1.0)), "before")
    monkeypatch.setattr(BatchTable, "_write", write_after_compaction)
    batch_table.append(readings((2, MARCH, 2.0)), "slow")
    assert [
        folder.rsplit("-", 1)[1] for folder in batch_table.superseded_folders()
    ] == ["before"]
    for _ in range(2):
        assert collect_sorted_rows(batch_table.read(), "val") == [(1,), (2,), (3,)]
        batch_table.rewrite(BatchTable.read, "again")
    assert list(batch_table.labels()) == ["again"]


def test_compacted_table_lists_only_recent_partitions(
    batch_table, readings, tmp_path, monkeypatch
):
    for i in range(1, 10_000):
        partition_dir = tmp_path / "table" / f"stored_shelf={i // 100:06d}"
        (batch_dir := partition_dir / f"stored_batch={i:08d}-append-old{i}").mkdir(
            parents=True
        )
        (batch_dir / "_SUCCESS").touch()
    batch_table.rewrite(lambda snapshot: readings((1, MARCH, 1.0)), "compacted")
    listed_paths = []

    def spy_list_paths(spark, pattern):
        listed_paths.extend(paths := list_paths(spark, pattern))
        return paths

    monkeypatch.setattr(batch_module, "list_paths", spy_list_paths)
    assert (
        batch_table.has("compacted")
        and not batch_table.has("new")
        and len(listed_paths) == 1
    )
    batch_table.append(readings((2, MARCH, 2.0)), "new")
    assert (
        collect_sorted_rows(batch_table.read(), "val") == [(1,), (2,)]
        and len(listed_paths) < 400
    )


def test_keyed_table_returns_latest_row_per_key(keyed_table, readings):
    def apply_changes(batch, action, *rows):
        keyed_table.apply(readings(*rows).withColumn("action", F.lit(action)), batch)

    apply_changes(
        "one",
        "inserted",
        (1, JANUARY, 9.0),
        (2, MARCH, 9.0),
        (3, MARCH, 9.0),
        (4, MARCH, 9.0),
    )
    apply_changes("two", "updated", (1, JANUARY, None))
    apply_changes("three", "deleted", (2, MARCH, None), (3, MARCH, None))
    apply_changes("four", "inserted", (3, MARCH, 1.0))

    expected = [(1, JANUARY, None), (3, MARCH, 1), (4, MARCH, 9)]
    keys_df = readings(
        (1, JANUARY, 0.0), (2, MARCH, 0.0), (3, MARCH, 0.0), (4, FEBRUARY, 0.0)
    )
    for _ in range(2):
        assert collect_sorted_rows(keyed_table.read()) == expected
        assert collect_sorted_rows(keyed_table.lookup(keys_df)) == expected[:2]
        keyed_table.compact("compacted")
    assert keyed_table.batches.stored_rows().count() == len(expected)
    assert keyed_table.lookup(readings()).count() == 0


def test_keyed_table_compacts_to_stay_within_max_batches(keyed_table, readings):
    table = replace(keyed_table, max_batches=3)
    for batch_id in [*range(6), 0]:
        table.apply(readings((batch_id % 4, MARCH, batch_id)), f"merge-{batch_id}")
        assert len(table.batches.labels()) <= 3
    assert collect_sorted_rows(table.read(), "id_pp", "val") == [
        (0, 4),
        (1, 5),
        (2, 2),
        (3, 3),
    ]


def test_database_round_trips_edge_case_values(spark):
    options = create_embedded_database(spark) | {"dbtable": "history"}
    table = DatabaseTable(spark, options, WEATHER, "loadtime")
    edge_values = {
        "temp": 0.1 + 0.2,
        "dew": -1e-300,
        "conditions": " Ясно ☀ '; --" * 99,
        "sunrise": "",
    }
    recent_rows = [
        weather("GVIE0100 ", "2024-03-31 02:30", "2023-03-31 00:00", **edge_values),
        *[weather("GVIE0100", "2024-03-31", "2031-01-01 08:00:00.123456")] * 2,
    ]
    expired_row = weather("GVIE0100", "2024-03-31", "2023-03-30 23:59:59.999999")
    table.append(make_df(spark, WEATHER, [expired_row, recent_rows[0]]), "first")
    table.append(make_df(spark, WEATHER, recent_rows[1:]), "second")

    recent_df = lookback_scan(table, "loadtime", NOW)
    assert_same_rows(recent_df, make_df(spark, WEATHER, recent_rows))
    assert_same_rows(table.read(), make_df(spark, WEATHER, [expired_row, *recent_rows]))
    assert (
        recent_df.rdd.getNumPartitions()
        == table.read().rdd.getNumPartitions()
        == table.connections
    )
    assert table.read(Days("loadtime", date(2040, 1, 1))).count() == 0


def test_scratch_copy_reads_configured_jdbc_table_without_modifying_it(
    spark, tmp_path, capsys
):
    # Dummy credentials for this test.
    options = create_embedded_database(spark) | {
        "user": "app",
        "password": "made-up-password",
    }
    settings = {
        f"spark.daybeam.jdbc.weather_history.{name}": options[name] for name in options
    }
    df = make_df(spark, WEATHER, [weather("GVIE0100", "2024-03-31", "2024-03-30")])
    with spark_settings(spark, settings):
        site = make_run(spark, tmp_path).site
        scratch_site = site.scratch_copy()
        site.weather_history.append(df, "real")
        scratch_site.weather_history.append(df, "trial")
        assert (
            site.weather_history.read().count(),
            scratch_site.weather_history.read().count(),
        ) == (1, 2)
        site.weather_history.read().explain("extended")
        assert options["password"] not in capsys.readouterr().out + repr(
            site.weather_history
        )


@pytest.mark.parametrize("table", ["weather_history", "published_forecasts"])
def test_crash_between_insert_and_audit_adds_no_duplicates(
    spark, tmp_path, monkeypatch, table
):
    def simulate_crash(df):
        raise InterruptedError

    if table == "weather_history":
        append, schema = appends.append_weather, WEATHER
        rows = [weather(code, "2024-03-31", NOW) for code in "AAAB"]
    else:
        append = appends.append_forecast
        schema = PUBLISHED
        rows = [(code, MARCH, "18", NOW, None) for code in "ABCD"]
    url = create_embedded_database(spark)["url"]
    with spark_settings(spark, {f"spark.daybeam.jdbc.{table}.url": url}):
        site = make_run(spark, tmp_path).site
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(appends, "load_audit", simulate_crash)
            append(site, make_df(spark, schema, rows[:2]), "today")
        for _ in range(2):
            append(site, make_df(spark, schema, rows), "today")
        assert_same_rows(site.source(table).read(), make_df(spark, schema, rows))


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    first_path = new_scratch_path(spark)
    second_path = new_scratch_path(spark)
    assert first_path != second_path
    assert second_path.startswith(
        checkpoint_dir or spark.sparkContext.getCheckpointDir()
    )
