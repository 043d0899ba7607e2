"""Evaluate hyperparameters against the published forecast and release them to the daily run."""

import json
import time
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybeam.models.boosting import max_concurrent_fits
from daybeam.models.ensemble import EnsembleParams, fit_bagged, score
from daybeam.operators.datasets import fitting_rows
from daybeam.operators.joins import hint_shuffle_join
from daybeam.operators.series import union_batches
from daybeam.plans.forecast import build_datasets, predict_with_limits
from daybeam.plans.run import Run
from daybeam.schemas import MODEL_TESTS, STATION_HOUR_KEYS
from daybeam.session import (
    checkpoint_to_shared_folder,
    map_concurrently,
    create_small_df,
)
from daybeam.sources.batch_table import BATCH_COLUMN
from daybeam.sources.scans import Days
from daybeam.sources.site import Site


def load_released_params(site: Site) -> EnsembleParams:
    """Load the most recently released hyperparameters, or the defaults if there is no release."""
    releases = site.model_tests.stored_rows().filter("released")
    params_json = releases.agg(F.max_by("settings", BATCH_COLUMN)).first()[0]
    return (
        EnsembleParams.from_dict(json.loads(params_json))
        if params_json
        else EnsembleParams()
    )


def _get_published_day_ahead(run: Run, date_range: Days) -> DataFrame:
    model_errors = run.day_ahead_errors(date_range).filter(
        F.col("id_foreca") == run.rules.model_id
    )
    return model_errors.selectExpr(
        "gtp", "dt AS datetime_msc", "value AS published_value", "fact"
    )


def _error_comparison_columns(prediction_col: str) -> list[Column]:
    matched_actual = F.when(F.isnotnull("published_value"), F.col("fact"))
    mae_exprs = (
        F.avg(F.abs(F.col(name) - matched_actual))
        for name in (prediction_col, "published_value")
    )
    return [F.count(matched_actual), *mae_exprs]


def _record_model_tests(run: Run, results: Sequence[tuple]) -> DataFrame:
    """Append (name, params, fit seconds, hours, MAE, published MAE, released) to `model_tests`."""
    batch_name = f"{run.name}-{uuid.uuid4().hex}"
    rows = [
        (name, json.dumps(asdict(params)), *metrics)
        for name, params, *metrics in results
    ]
    run.site.model_tests.append(
        create_small_df(run.site.spark, rows, MODEL_TESTS), batch_name
    )
    return run.site.model_tests.read_batch(batch_name)


def fit_and_test(
    run: Run,
    params: EnsembleParams,
    model_dir: str,
    test_days: int = 7,
    at_most: int | None = None,
) -> DataFrame | None:
    """Fit an ensemble into `model_dir` and evaluate the saved model on the last `test_days` days.

    The test days are held out from training. Each call fits only the members missing from
    `model_dir`, up to `at_most`, and returns None while the ensemble is incomplete. Once complete,
    it records the metrics in the site's `model_tests` table and returns the holdout rows with
    their predictions and the day-ahead `published_value`.
    """
    labeled_df = run.fitting_rows()
    test_range = Days.lookback("datetime_msc", run.as_of, test_days)
    ensemble = fit_bagged(
        labeled_df.filter(~test_range.condition()), params, model_dir, at_most
    )
    if len(ensemble.members) < params.members:
        return None
    published_df = _get_published_day_ahead(run, Days("dt", test_range.first)).drop(
        "fact"
    )
    scored_df = score(ensemble, labeled_df.filter(test_range.condition()))
    result = checkpoint_to_shared_folder(
        scored_df.join(hint_shuffle_join(published_df), list(STATION_HOUR_KEYS), "left")
    )
    fit_seconds = sum(member.fit_seconds for member in ensemble.members)
    metrics = result.agg(*_error_comparison_columns("prediction")).first()
    _record_model_tests(run, [(model_dir, params, fit_seconds, *metrics, False)])
    return result


def release_best(
    run: Run,
    candidates: Mapping[str, EnsembleParams],
    run_dates: Sequence[date],
    parallel_runs: int = 2,
) -> DataFrame:
    """Backtest candidate hyperparameters and release the best if it beats the published forecast.

    Each candidate is refitted for each run date on point-in-time data. Its predictions, after
    limits, are evaluated on the next-day hours (nights included) for which our model published a
    forecast on time. The lowest MAE is selected, with ties broken by name in ascending order.
    Returns the recorded test results.
    """
    if not (candidates and run_dates):
        raise ValueError("a release needs candidates and run dates")
    spark = run.site.spark
    sorted_dates = sorted(set(run_dates))
    fit_seconds: dict[str, list[float]] = {name: [] for name in candidates}

    def backtest_date(run_date: date) -> DataFrame:
        replayed_run = run.replay(datetime.combine(run_date, run.as_of.time()))
        train_df, scoring_df = build_datasets(replayed_run)

        def fit_and_predict(name: str) -> DataFrame:
            start_time = time.monotonic()
            ensemble = fit_bagged(fitting_rows(train_df), candidates[name])
            fit_seconds[name].append(time.monotonic() - start_time)
            predictions = predict_with_limits(
                replayed_run, ensemble, train_df, scoring_df
            )
            next_day_df = predictions.filter(
                F.to_date("datetime_msc") == run_date + timedelta(days=1)
            )
            return checkpoint_to_shared_folder(
                next_day_df.select(
                    F.lit(name).alias("name"), *STATION_HOUR_KEYS, "value"
                )
            )

        # Split the concurrent fit limit across the dates being replayed in parallel.
        parallelism = max(
            1,
            max_concurrent_fits(fitting_rows(train_df), parallel_runs**2)
            // parallel_runs,
        )
        return union_batches(
            *map_concurrently(spark, fit_and_predict, candidates, parallelism)
        )

    backtest_df = union_batches(
        *map_concurrently(spark, backtest_date, sorted_dates, parallel_runs)
    )
    published_df = _get_published_day_ahead(
        run, Days("dt", sorted_dates[0], sorted_dates[-1] + timedelta(days=1))
    )
    by_candidate = backtest_df.join(
        hint_shuffle_join(published_df), list(STATION_HOUR_KEYS)
    ).groupBy("name")
    summary = by_candidate.agg(*_error_comparison_columns("value")).collect()
    metrics_by_name = {name: metrics for name, *metrics in summary}
    eligible = [
        (mae, name) for name, _, mae, published_mae in summary if mae < published_mae
    ]
    _, best_name = min(eligible, default=(None, None))
    results = [
        (
            name,
            params,
            sum(fit_seconds[name]),
            *metrics_by_name.get(name, (0, None, None)),
            name == best_name,
        )
        for name, params in candidates.items()
    ]
    return _record_model_tests(run, results)
