"""Tests for the per-station models against brute-force reference results."""

from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql import functions as F

from daybeam.functions.metrics import r2_score
from daybeam.functions.times import ntz_literal
from daybeam.models.blending import solve_blend_weights, blend_models
from daybeam.models.station_models import (
    fit_station_models,
    predict_with_station_models,
    fit_huber_gain,
    yield_trend,
)
from daybeam.queries.snapshot import open_run
from tests.builders import at, make_df, collect_sorted_rows
from tests.compare import assert_same_rows
from tests.optima import huber_loss, min_blend_error, min_huber_loss


@settings(max_examples=300, deadline=None, database=None)
@given(
    arrays(
        float,
        array_shapes(min_dims=2, max_dims=2, max_side=6),
        elements=st.integers(-9, 9),
    )
)
def test_blend_weights_match_exhaustive_subset_search(errors):
    weights = solve_blend_weights(errors)
    assert (weights >= 0).all() and weights.sum() == pytest.approx(1)
    assert np.linalg.norm(errors @ weights) == pytest.approx(
        min_blend_error(errors), abs=1e-7
    )


def test_blends_use_only_hours_covered_by_all_models_of_a_station(spark):
    errors_by_station = {
        "opposed": {"a": [10, 20, 900], "b": [-30, -60, None]},
        "lone": {"a": [3, -3, 3]},
        "disjoint": {"a": [1, None, None], "b": [None, 1, 1]},
    }
    rows = [
        (gtp, at("2024-01-20") + timedelta(days=30 * step), model, error)
        for gtp, errors_by_model in errors_by_station.items()
        for model, errors in errors_by_model.items()
        for step, error in enumerate(errors)
        if error is not None
    ]
    errors_df = make_df(
        spark, "gtp string, dt timestamp_ntz, id_foreca string, error double", rows
    )
    assert collect_sorted_rows(blend_models(errors_df)) == [
        pytest.approx(("lone", "a", 3, 3, 1, 3)),
        pytest.approx(("opposed", "a", 2, 250**0.5, 0.75, 0), abs=1e-9),
        pytest.approx(("opposed", "b", 2, 2250**0.5, 0.25, 0), abs=1e-9),
    ]


def test_robust_gain_minimizes_huber_loss(spark):
    rng = np.random.default_rng(0)
    radiation = rng.uniform(1, 900, 300)
    actuals_with_outliers = np.where(
        rng.random(300) < 0.2, rng.choice([0, 60_000], 300), 10 * radiation
    ).round(-2)
    stations = {
        "spoilt": (radiation, actuals_with_outliers),
        "single": ([50.0], [-100.0]),
        "flat": ([10.0, 10.0], [0.0, 5000.0]),
        "tied": ([5.0] * 4, [300.0] * 4),
        "dawn": ([1e-9, 0.1, 700.0, 800.0], [9000.0, 9000.0, 700.0, 900.0]),
    }
    rows = [
        (gtp, None, x, y)
        for gtp, observations in stations.items()
        for x, y in zip(*observations)
    ]
    rows += [("dark", 1.0, 0.0, 100.0), ("single", None, None, 100.0)]
    train_df = make_df(
        spark, "gtp string, def_power double, solarradiation double, fact double", rows
    )

    fits_by_station = {row.gtp: row for row in fit_huber_gain(train_df).collect()}
    assert fits_by_station.keys() == stations.keys()
    assert fits_by_station["spoilt"].gain == pytest.approx(10, abs=0.05)
    for gtp, observations in stations.items():
        assert fits_by_station[gtp].n_hours == len(observations[0])
        assert fits_by_station[gtp].mean_loss == pytest.approx(
            huber_loss(fits_by_station[gtp].gain, *observations), abs=1e-6
        )
        assert fits_by_station[gtp].mean_loss == pytest.approx(
            min_huber_loss(*observations), abs=1e-6
        )


def test_station_model_requires_enough_rows_and_ignores_other_stations(
    spark, sunny_dir
):
    df = open_run(spark, sunny_dir).fitting_rows()
    is_train = F.col("datetime_msc") < ntz_literal(at("2024-03-23"))
    in_short_history = (F.col("gtp") == "GKZ00101") & (
        F.dayofmonth("datetime_msc") == 22
    )

    def fit_and_predict(train_df):
        return predict_with_station_models(
            df.filter(~is_train), fit_station_models(train_df)
        )

    full_predictions_df = fit_and_predict(df.filter(is_train))
    subset_predictions_df = fit_and_predict(
        df.filter(is_train & ((F.col("gtp") == "GVIE0100") | in_short_history))
    )

    assert (
        full_predictions_df.agg(r2_score(F.col("fact"), F.col("prediction"))).first()[0]
        > 0.95
    )
    assert_same_rows(
        *(
            predictions_df.filter("gtp = 'GVIE0100'")
            for predictions_df in (full_predictions_df, subset_predictions_df)
        )
    )
    other_stations_df = subset_predictions_df.filter("gtp <> 'GVIE0100'")
    assert set(collect_sorted_rows(other_stations_df, "n_fitted", "prediction")) == {
        (0, None),
        (13, None),
    }


def test_yield_trend_distinguishes_failing_station_from_fleet_wide_decline(spark):
    actuals_by_station = {
        "small": (200, 100),
        "large": (2000, 1000),
        "failing": (2000, 200),
    }
    rows = [
        (gtp, at(f"2023-{month}-01"), 100, actual)
        for gtp, actuals in actuals_by_station.items()
        for month, actual in zip((10, 11), actuals)
    ]
    schema = (
        "gtp string, datetime_msc timestamp_ntz, solarradiation double, fact double"
    )
    november_df = yield_trend(make_df(spark, schema, rows)).filter(
        "month(month_start) = 11"
    )
    assert all(
        gain < 1 for (gain,) in collect_sorted_rows(november_df, "relative_gain")
    )
    assert collect_sorted_rows(november_df.filter("fleet_index < 1"), "gtp") == [
        ("failing",)
    ]
