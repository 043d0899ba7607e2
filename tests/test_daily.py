"""End-to-end tests for the daily run: outputs, restarts and backtests without data leakage."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daybeam.models.boosting import BoostingParams
from daybeam.models.ensemble import EnsembleParams
from daybeam.plans import appends
from daybeam.plans.daily import run_daily
from daybeam.plans.forecast import backtest
from daybeam.plans.run import Run
from daybeam.queries import forecast
from daybeam.queries.statements import build_statement
from daybeam.schemas import PUBLISHED
from daybeam.sources.site import Site
from daybeam.sources.weather_service import RecordedService
from tests.builders import NOW, at, collect_sorted_rows, make_run, weather, write_tables
from tests.compare import assert_same_rows, connect
from tests.fleets import make_sunny_tables

TINY_ENSEMBLE_PARAMS = EnsembleParams(
    members=2, boosting=BoostingParams(rounds=2, depth=3, feature_share=1.0)
)


def read_appended_forecasts(run):
    return run.site.published_forecasts.stored_rows().select(*PUBLISHED.names)


@pytest.fixture(scope="module")
def finished_run(spark, sunny_dir, tmp_path_factory):
    run = Run(Site(spark, sunny_dir, str(tmp_path_factory.mktemp("store"))), NOW)
    service = RecordedService(run.site.source("weather_responses").read())
    assert run_daily(run, params=TINY_ENSEMBLE_PARAMS, service=service) == [
        "weather",
        "forecast",
    ]
    return run


def test_failed_download_falls_back_to_hours_covered_by_earlier_loads(finished_run):
    hours_by_station = dict(
        collect_sorted_rows(
            read_appended_forecasts(finished_run).groupBy("gtp").count()
        )
    )
    assert hours_by_station == {
        "GVIE0100": 49,
        "GKZ00101": 49,
        "GROZ0102": 49,
        "GVIE0102": 48,
    }
    assert collect_sorted_rows(
        finished_run.site.quarantine.read(), "gtp", "status"
    ) == [("GVIE0102", 503)]


def test_forecast_has_run_metadata_and_is_zero_at_night_and_positive_by_day(
    finished_run,
):
    for row in read_appended_forecasts(finished_run).collect():
        assert (row.id_foreca, row.load_time) == ("18", NOW)
        assert row.value > 0 if 6 <= row.dt.hour <= 18 else row.value == 0


def test_both_writes_are_logged_and_rerun_is_idempotent(finished_run):
    assert run_daily(finished_run, params=TINY_ENSEMBLE_PARAMS) == []
    log_rows = collect_sorted_rows(
        finished_run.site.write_log.read(), "target", "n_rows", "n_stations"
    )
    assert log_rows == [("forecast", 195, 4), ("weather", 216, 3)]
    assert finished_run.published().count() == 2 + 195


def test_restart_matches_uninterrupted_run_without_rereading_responses(
    spark, sunny_dir, tmp_path, finished_run, monkeypatch
):
    def raise_interrupted(df):
        raise InterruptedError

    initial_run = Run(Site(spark, sunny_dir, str(tmp_path / "store")), NOW)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        # Interrupt the run after the weather data is written but before the write is logged.
        patch.setattr(appends, "load_audit", raise_interrupted)
        run_daily(initial_run, params=TINY_ENSEMBLE_PARAMS)
    assert run_daily(initial_run, stages=["weather"]) == ["weather"]

    data_dir = write_tables(tmp_path / "data", **make_sunny_tables())
    # Deliberately not Parquet, so that any read of the responses would fail.
    (tmp_path / "data" / "weather_responses.parquet").write_text("unreadable")
    restarted_run = Run(Site(spark, data_dir, initial_run.site.store), NOW)

    assert run_daily(restarted_run, params=TINY_ENSEMBLE_PARAMS) == ["forecast"]
    assert_same_rows(
        read_appended_forecasts(restarted_run), read_appended_forecasts(finished_run)
    )
    assert_same_rows(
        restarted_run.site.weather_history.read(),
        finished_run.site.weather_history.read(),
    )


def test_missing_column_or_unknown_stage_fails_before_publishing(spark, tmp_path):
    run = make_run(spark, tmp_path, **make_sunny_tables())
    stations_path = f"{run.site.data_dir}/stations.parquet"
    pq.write_table(
        pq.read_table(stations_path).drop_columns("def_power"), stations_path
    )
    with pytest.raises(ValueError, match="lacks the column.* def_power"):
        run_daily(run, stages=["forecast"], params=TINY_ENSEMBLE_PARAMS)
    with pytest.raises(ValueError, match="unknown stage"):
        run_daily(run, stages=["publish"])
    assert read_appended_forecasts(run).count() == 0


@pytest.mark.parametrize(
    ("table", "column"), [("point_mains", "val"), ("published_forecasts", "value")]
)
def test_column_missing_from_one_file_fails_before_any_write(
    spark, tmp_path, table, column
):
    run = make_run(spark, tmp_path, **make_sunny_tables())
    table_path = tmp_path / "data" / f"{table}.parquet"
    full_table = pq.read_table(table_path)
    table_path.unlink()
    table_path.mkdir()
    for i, part in enumerate(
        [full_table, full_table, full_table.drop_columns(column), full_table]
    ):
        pq.write_table(part, table_path / f"{i}.parquet")
    with pytest.raises(ValueError, match=f"lacks the column.* {column}"):
        run_daily(run, params=TINY_ENSEMBLE_PARAMS)
    assert not (tmp_path / "store").exists()


def test_forecast_is_not_published_without_training_labels(spark, tmp_path):
    run = make_run(spark, tmp_path, **make_sunny_tables() | {"point_mains": []})
    with pytest.raises(ValueError, match="no rows to fit on"):
        run_daily(run, params=TINY_ENSEMBLE_PARAMS)
    with pytest.raises(ValueError, match="no rows to fit on"):
        forecast.forecast_generation(spark, run.site.data_dir)
    assert read_appended_forecasts(run).count() == 0


def test_published_values_equal_predictions_with_limits_applied(spark, odd_dir):
    result = forecast.forecast_generation(spark, odd_dir).toArrow()
    database = connect(odd_dir)
    database.register("result", result)
    database.execute(
        """
        CREATE OR REPLACE VIEW published_forecasts AS
        SELECT gtp, dt, '23' AS id_foreca, load_time, prediction AS value FROM result"""
    )
    expected = database.sql(build_statement("limit_forecast")).to_arrow_table()
    assert_same_rows(
        *(table.select(["gtp", "dt", "value"]) for table in (result, expected))
    )


def test_resumed_run_reports_appended_rows_per_station(spark, sunny_dir):
    report_df = forecast.resume_daily_run(spark, sunny_dir)
    assert collect_sorted_rows(report_df.filter(F.col("gtp").contains("GVIE"))) == [
        ("GVIE0100", 72, 49, at("2024-03-31"), at("2024-04-02")),
        ("GVIE0102", 0, 48, at("2024-03-31"), at("2024-04-01 23:00")),
    ]


def test_empty_tables_produce_empty_forecast(spark, tmp_path):
    result_df = forecast.daily_forecast_run(spark, write_tables(tmp_path))
    assert (result_df.schema, result_df.count()) == (PUBLISHED, 0)


def test_backtest_does_not_leak_future_data(spark, tmp_path):
    as_of = at("2024-03-20 10:00")
    tables = make_sunny_tables()
    modified_tables = tables | {
        "point_mains": [
            (channel, dt, val * 3 if dt > as_of else val)
            for channel, dt, val in tables["point_mains"]
        ],
        "weather_history": [
            *tables["weather_history"],
            weather("GVIE0100", "2024-03-21 12:00", "2024-03-20 10:00:01"),
            weather("GVIE0100", "2024-03-15 12:00", "2024-03-20 10:00:01"),
        ],
    }
    baseline, modified = (
        backtest(
            make_run(spark, tmp_path / name, **inputs),
            [date(2024, 3, 20)],
            TINY_ENSEMBLE_PARAMS,
        ).toArrow()
        for name, inputs in (("honest", tables), ("tampered", modified_tables))
    )
    assert baseline.num_rows == 4 * 48
    assert_same_rows(baseline.drop_columns("fact"), modified.drop_columns("fact"))
    assert sum(modified["fact"].to_pylist()) > 2.9 * sum(baseline["fact"].to_pylist())
