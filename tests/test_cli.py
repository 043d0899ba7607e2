"""End-to-end tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from daybeam.cli import main
from daybeam.models.ensemble import Ensemble
from daybeam.queries.catalog import QUERIES
from daybeam.queries.snapshot import STORE_SETTING
from tests.builders import write_landing_files, write_tables
from tests.fleets import make_sunny_tables

SITE_ARGS = ["--data", "in", "--store", "out", "--as-of", "2024-03-30T10:00"]


def make_site_args(data_dir, base_dir):
    return [
        "--data",
        data_dir,
        "--store",
        str(base_dir / "store"),
        "--as-of",
        "2024-03-30T10:00",
    ]


def test_queries_read_job_output_from_store(spark, sunny_dir, tmp_path, capsys):
    site_args = make_site_args(sunny_dir, tmp_path)
    main(["daily", *site_args, "--members", "2", "--rounds", "1", "--depth", "2"])
    main(["compact", *site_args])
    assert capsys.readouterr().out.strip().endswith("append-run-20240330T100000")
    try:
        main(["query", "load_audit", *site_args, "--out", str(tmp_path / "audit")])
    finally:
        spark.conf.unset(STORE_SETTING)

    audit_rows = pq.read_table(tmp_path / "audit").to_pylist()
    run_day_counts = {
        row["target"]: row["n_rows"] for row in audit_rows if row["load_date"].day == 30
    }
    assert run_day_counts == {"weather": 216, "forecast": 195}


def test_incremental_run_saves_model_usable_by_scoring_stream(spark, tmp_path):
    tables = make_sunny_tables()
    store_dir = tmp_path / "store"
    landing_dir = str(tmp_path / "landing")
    write_landing_files(
        landing_dir,
        **{name: tables.pop(name) for name in ("point_mains", "weather_responses")}
    )
    data_dir = write_tables(tmp_path / "data", **tables)
    site_args = [*make_site_args(data_dir, tmp_path), "--landing", landing_dir]
    main(
        [
            "daily",
            *site_args,
            "--keep-model",
            "--members",
            "2",
            "--rounds",
            "1",
            "--depth",
            "2",
        ]
    )
    main(["score", str(store_dir / "models" / "run-20240330T100000"), *site_args])

    published_values = pq.read_table(store_dir / "tables" / "published_forecasts")[
        "value"
    ].to_pylist()
    assert len(published_values) == 4 * 48 and max(published_values) > 0
    assert (
        pq.read_table(store_dir / "streams" / "scoring" / "live_predictions").num_rows
        == 3 * 72
    )


def test_backtest_and_fit_accept_best_tuned_params(spark, sunny_dir, tmp_path):
    site_args = [*make_site_args(sunny_dir, tmp_path), "--rounds", "1"]
    model_args = [*site_args, "--members", "1", "--study", "7"]
    main(["tune", "7", *site_args, "--trials", "1", "--out", str(tmp_path / "trials")])
    main(["backtest", "2024-03-25", *model_args, "--out", str(tmp_path / "backtest")])
    main(["fit", str(tmp_path / "model"), *model_args])

    (trial,) = pq.read_table(tmp_path / "trials").to_pylist()
    fitted_params = Ensemble.load(spark, str(tmp_path / "model")).params.boosting
    assert (fitted_params.depth, fitted_params.learning_rate) == (
        trial["depth"],
        trial["learning_rate"],
    )
    assert pq.read_table(tmp_path / "backtest").num_rows == 4 * 48


def test_maintenance_commands_populate_tables(spark, sunny_dir, tmp_path):
    site_args = make_site_args(sunny_dir, tmp_path)
    landing_dir = str(tmp_path / "landing")
    write_landing_files(landing_dir, point_mains=make_sunny_tables()["point_mains"])
    main(["roll", *site_args])
    main(["backfill", "2024-03-28", *site_args])
    main(["export", str(tmp_path / "store" / "series"), *site_args])
    main(["stream", "last-readings", *site_args, "--landing", landing_dir])
    batch_tables = ["tables/training_set", "tables/scoring_sets", "series"]
    for table in [*batch_tables, "streams/last_readings/last_readings"]:
        assert pq.read_table(tmp_path / "store" / table).num_rows > 0


def test_download_requires_weather_service_url(spark):
    with pytest.raises(SystemExit, match="spark.daybeam.weather.url"):
        main(["download", *SITE_ARGS])


def test_daily_run_defaults_to_production_model(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        "daybeam.plans.daily.run_daily", lambda *args: calls.append(args)
    )
    main(["daily", *SITE_ARGS])
    ((run, _, params, *_),) = calls
    model_size = params.members, params.boosting.rounds, params.boosting.depth
    assert (*model_size, run.rules.uplift) == (50, 1000, 10, 1.06)


def test_fit_and_release_record_model_evaluations(spark, sunny_dir, tmp_path):
    site_args = make_site_args(sunny_dir, tmp_path)
    model_args = [*site_args, "--members", "1", "--rounds", "1", "--depth", "1"]
    main(["fit", str(tmp_path / "model"), *model_args, "--test-days", "7"])
    main(["release", '{"deeper": {"depth": 2}}', "2024-03-25", *model_args])
    main(["actuals", *site_args, "--out", str(tmp_path / "actuals")])

    recorded_settings = pq.read_table(tmp_path / "store" / "tables" / "model_tests")[
        "settings"
    ].to_pylist()
    assert [
        json.loads(settings)["boosting"]["depth"] for settings in recorded_settings
    ] == [1, 2]
    assert pq.read_table(tmp_path / "actuals").column_names == ["gtp", "dt", "fact"]


def test_job_requires_as_of_argument(capsys):
    with pytest.raises(SystemExit):
        main(["daily", *SITE_ARGS[:4]])
    assert "--as-of" in capsys.readouterr().err


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)
