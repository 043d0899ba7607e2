"""Tests for resumable training, backtests against the published forecast, and model releases."""

import json
import threading
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest

from daybeam.models.boosting import BoostingParams
from daybeam.models.ensemble import EnsembleParams, fit_bagged
from daybeam.plans import daily
from daybeam.plans.release import fit_and_test, release_best, load_released_params
from tests.builders import collect_sorted_rows, make_run
from tests.fleets import make_sunny_tables

SHALLOW_ENSEMBLE_PARAMS = EnsembleParams(
    2, BoostingParams(rounds=1, depth=1, feature_share=1.0)
)
DEEP_ENSEMBLE_PARAMS = EnsembleParams(
    2, BoostingParams(rounds=2, depth=6, feature_share=1.0)
)
RUN_DATES = [date(2024, 3, 27)]


def run_with_published_error(spark, base_dir, error):
    """Build a run from the sunny tables with published forecasts offset from actuals by `error`."""
    actuals = collect_sorted_rows(
        make_run(spark, base_dir / "bare", **make_sunny_tables()).actuals()
    )
    published = [
        (gtp, dt, "18", dt - timedelta(days=1), actual + error)
        for gtp, dt, actual in actuals
    ]
    return make_run(
        spark, base_dir, **make_sunny_tables() | {"published_forecasts": published}
    )


def test_daily_run_uses_best_candidate_only_if_it_beats_published_forecast(
    spark, tmp_path, monkeypatch
):
    run = run_with_published_error(spark, tmp_path / "weak", 5000)
    assert load_released_params(run.site) == EnsembleParams()
    results_df = release_best(
        run,
        {
            "stump": SHALLOW_ENSEMBLE_PARAMS,
            "twin": DEEP_ENSEMBLE_PARAMS,
            "deep": DEEP_ENSEMBLE_PARAMS,
        },
        RUN_DATES,
    )
    deep, stump, deep_duplicate = results_df.orderBy("candidate").collect()
    assert [row.released for row in (deep, stump, deep_duplicate)] == [
        True,
        False,
        False,
    ]
    assert deep.mae == deep_duplicate.mae < stump.mae and deep.fit_seconds > 0
    assert (deep.n_hours, deep.published_mae) == (4 * 24, 5000)
    actuals = [
        actual
        for _, dt, actual in collect_sorted_rows(run.actuals())
        if dt.date() == date(2024, 3, 28)
    ]
    assert deep.mae < 0.15 * np.mean(actuals)

    zero_error_run = run_with_published_error(spark, tmp_path / "strong", 0)
    later_run = replace(
        zero_error_run, site=replace(zero_error_run.site, store=run.site.store)
    )
    assert collect_sorted_rows(
        release_best(later_run, {"stump": SHALLOW_ENSEMBLE_PARAMS}, RUN_DATES),
        "released",
    ) == [(False,)]
    captured_params = []
    monkeypatch.setattr(
        daily,
        "forecast_generation",
        lambda run, params, keep: captured_params.append(params),
    )
    daily.run_daily(later_run, ["forecast"])
    assert captured_params == [DEEP_ENSEMBLE_PARAMS]


def test_candidates_for_large_fleet_are_fitted_sequentially(
    spark, tmp_path, monkeypatch
):
    thread_ids = []

    def record_thread_id(train_df, params):
        thread_ids.append(threading.get_ident())
        return fit_bagged(train_df, params)

    monkeypatch.setattr("daybeam.models.boosting._ROWS_PER_CORE", 1)
    monkeypatch.setattr("daybeam.plans.release.fit_bagged", record_thread_id)
    run = make_run(spark, tmp_path, **make_sunny_tables())
    results_df = release_best(
        run,
        {"stump": SHALLOW_ENSEMBLE_PARAMS, "twin": SHALLOW_ENSEMBLE_PARAMS},
        RUN_DATES,
    )
    assert collect_sorted_rows(results_df, "candidate") == [("stump",), ("twin",)]
    assert len(thread_ids) == 2 and len(set(thread_ids)) == 1


def test_no_candidate_is_released_without_evaluation_data(spark, tmp_path):
    results_df = release_best(
        make_run(spark, tmp_path), {"stump": SHALLOW_ENSEMBLE_PARAMS}, RUN_DATES
    )
    assert collect_sorted_rows(
        results_df, "n_hours", "mae", "published_mae", "released"
    ) == [(0, None, None, False)]


def test_resumed_fit_matches_uninterrupted_fit_and_records_metrics(spark, tmp_path):
    run = run_with_published_error(spark, tmp_path, 100)
    params = replace(SHALLOW_ENSEMBLE_PARAMS, members=3)
    interrupted_dir = tmp_path / "stopped"
    uninterrupted_dir = tmp_path / "unbroken"
    assert fit_and_test(run, params, str(interrupted_dir), at_most=2) is None
    member_mtimes = {
        path: path.stat().st_mtime_ns
        for path in interrupted_dir.glob("member-*/model.json")
    }
    (interrupted_dir / "member-002.draft-cut-off").mkdir()

    resumed_df, uninterrupted_df = (
        fit_and_test(run, params, str(model_dir))
        for model_dir in (interrupted_dir, uninterrupted_dir)
    )
    assert len(member_mtimes) == 2 and all(
        path.stat().st_mtime_ns == mtime for path, mtime in member_mtimes.items()
    )
    assert collect_sorted_rows(resumed_df) == collect_sorted_rows(uninterrupted_df)
    predictions_pdf = resumed_df.toPandas()
    assert predictions_pdf["datetime_msc"].min().date() == date(2024, 3, 23)
    for record in run.site.model_tests.read().collect():
        assert EnsembleParams.from_dict(json.loads(record.settings)) == params
        assert (record.n_hours, record.published_mae) == (len(predictions_pdf), 100)
        assert record.mae == pytest.approx(
            predictions_pdf.eval("prediction - fact").abs().mean()
        )
