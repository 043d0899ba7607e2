"""Reading hourly output over JDBC must use pushdown to minimize data transfer."""

import re
from contextlib import closing
from dataclasses import replace
from datetime import date

import pytest

from daybeam.config import Rules
from daybeam.plans import run as run_module
from daybeam.sources.database import (
    _DERBY_BOOT_SETTINGS,
    DatabaseTable,
    create_embedded_database,
)
from daybeam.sources.meter_database import MeterDatabase
from daybeam.sources.scans import Days
from daybeam.sources.site import METER_TABLES, SOURCE_SCHEMAS
from tests.builders import (
    NOW,
    at,
    make_df,
    collect_sorted_rows,
    make_run,
    spark_settings,
)

POINT_NAMES = [
    "Генерация д'Арк {GVIE0100}  ",
    f"Генерация {'длинное имя ' * 40}{{GVIE0100}}",
    "Генерация {GROZ0200} резерв",
    "генерация {GVIE0300}",
    "Генерация {GVIE0007}",
    None,
]
TABLES = {
    "meter_points": list(enumerate(POINT_NAMES, start=1)),
    "point_params": [(number, number, 153) for number in range(1, 8)] + [(8, 1, 154)],
    "point_mains": [
        *[(1, at("2023-03-30 23:59:59.999999"), 900), (1, at("2023-03-31"), 350)],
        *[
            (1, at("2024-03-31 02:10:00.123456"), None),
            (3, at("2024-03-01 12:59"), None),
        ],
        *[(channel, at("2024-03-31 02:30"), 62.5) for channel in range(1, 10)] * 2,
    ],
}
EXPECTED_ROWS = [
    ("0} резер", at("2024-03-01 12:59"), None),
    ("0} резер", at("2024-03-31 02:30"), 100),
    ("GVIE0100", at("2023-03-31"), 400),
    ("GVIE0100", at("2024-03-31 02:10:00.123456"), 200),
]


@pytest.fixture(scope="module")
def url(spark):
    connection = create_embedded_database(spark)
    for name, rows in TABLES.items():
        schema = SOURCE_SCHEMAS[name]
        table = DatabaseTable(spark, connection | {"dbtable": name}, schema)
        table.append(make_df(spark, schema, rows), name)
    return connection["url"]


def use_jdbc_tables(spark, url, *tables):
    return spark_settings(
        spark, {f"spark.daybeam.jdbc.{name}.url": url for name in tables}
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_scans_by_table(spark, url, query):
    """Return the number of times Derby scans each table when executing `query`."""
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        statement = connection.createStatement()
        statement.execute("CALL SYSCS_UTIL.SYSCS_SET_RUNTIMESTATISTICS(1)")
        with closing(statement.executeQuery(query)) as result_set:
            result_set.next()
        runtime_stats = statement.executeQuery(
            "VALUES SYSCS_UTIL.SYSCS_GET_RUNTIMESTATISTICS()"
        )
        runtime_stats.next()
        plan = runtime_stats.getString(1)
    scans = re.findall(r"Scan ResultSet for (\w+).*\s+Number of opens = (\d+)", plan)
    return {table.lower(): int(scan_count) for table, scan_count in scans}


def test_pushes_down_hourly_aggregation_when_all_meter_tables_share_database(
    spark, tmp_path, url
):
    with use_jdbc_tables(spark, url, *METER_TABLES):
        run = make_run(spark, tmp_path)
        first_of_march = Days("dt", date(2024, 3, 1), date(2024, 3, 1))
        actuals_df = run.actuals()
        single_day_df = run.actuals(first_of_march)
    assert "Aggregate" not in get_executed_plan(
        actuals_df
    ) and "Filter " not in get_executed_plan(actuals_df)
    assert (collect_sorted_rows(actuals_df), collect_sorted_rows(single_day_df)) == (
        EXPECTED_ROWS,
        EXPECTED_ROWS[:1],
    )


@pytest.mark.parametrize(
    "rules", [Rules(), Rules(ignore_name_case=True, excluded_stations=("_", "д'А"))]
)
def test_database_sums_match_spark_regardless_of_read_partitioning(
    spark, tmp_path, url, rules
):
    file_run = replace(make_run(spark, tmp_path / "files", **TABLES), rules=rules)
    expected = collect_sorted_rows(file_run.actuals())
    with use_jdbc_tables(spark, url, *METER_TABLES):
        points, params, readings = map(
            make_run(spark, tmp_path).site.source, METER_TABLES
        )
    for connections in (1, 3):
        database = MeterDatabase.holding(
            points, params, replace(readings, connections=connections)
        )
        hourly_df = database.hourly_actuals(rules, file_run.lookback("dt"))
        assert collect_sorted_rows(hourly_df, "gtp", "dt", "fact") == expected


def test_tables_exceeding_database_memory_are_scanned_once(spark, monkeypatch):
    monkeypatch.setitem(_DERBY_BOOT_SETTINGS, "derby.language.maxMemoryPerTable", 0)
    connection = create_embedded_database(spark)
    station_codes = {point_id: f"GROZ{point_id:04}" for point_id in range(40)}
    timestamps = [at("2024-03-01 12:00"), at("2024-03-01 12:30")]
    rows_by_table = {
        "meter_points": [
            (point_id, f"Генерация {{{code}}}")
            for point_id, code in station_codes.items()
        ],
        "point_params": [(point_id, point_id, 153) for point_id in station_codes],
        "point_mains": [
            (point_id, time, 150) for point_id in station_codes for time in timestamps
        ],
    }
    tables = {
        name: DatabaseTable(spark, connection | {"dbtable": name}, SOURCE_SCHEMAS[name])
        for name in METER_TABLES
    }
    for name, table in tables.items():
        table.append(make_df(spark, table.schema, rows_by_table[name]), name)
    database = MeterDatabase.holding(*tables.values())
    date_range = Days("dt", date(2024, 3, 1))

    hourly_df = database.hourly_actuals(Rules(), date_range)
    assert collect_sorted_rows(hourly_df) == [
        (code, timestamps[0], 300, 2) for code in station_codes.values()
    ]
    query = database.sums_query(Rules(), date_range.first, None)
    assert count_scans_by_table(spark, connection["url"], query) == dict.fromkeys(
        METER_TABLES, 1
    )


@pytest.mark.parametrize(
    ("limit", "pushed"), [(3, "In(id_pp, [1,2,3])"), (2, "LessThanOrEqual(id_pp,3)")]
)
def test_pushes_down_bounded_channel_filter_when_database_has_only_readings(
    spark, tmp_path, url, monkeypatch, capsys, limit, pushed
):
    monkeypatch.setattr(run_module, "MAX_LISTED_CHANNELS", limit)
    with use_jdbc_tables(spark, url, "point_mains"):
        actuals_df = make_run(spark, tmp_path, **TABLES | {"point_mains": []}).actuals()
    actuals_df.explain("formatted")
    assert (
        pushed in capsys.readouterr().out
        and collect_sorted_rows(actuals_df) == EXPECTED_ROWS
    )


def test_replayed_run_excludes_later_database_readings(spark, tmp_path, url):
    with use_jdbc_tables(spark, url, *METER_TABLES):
        assert (
            collect_sorted_rows(make_run(spark, tmp_path).replay(NOW).actuals())
            == EXPECTED_ROWS[::2]
        )


def test_run_checks_channel_broadcast_size_once(spark, tmp_path, monkeypatch):
    size_checks = []
    monkeypatch.setattr(
        run_module, "fits_broadcast", lambda df: size_checks.append(df) or True
    )
    run = make_run(spark, tmp_path, **TABLES)
    assert (
        collect_sorted_rows(run.actuals())
        == collect_sorted_rows(run.actuals())
        == EXPECTED_ROWS
        and len(size_checks) == 1
    )
