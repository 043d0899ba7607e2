"""Build and publish generation forecasts from stored tables, and backtest them on past dates."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybeam.models.ensemble import Ensemble, EnsembleParams, fit_bagged, score
from daybeam.operators.datasets import fitting_rows, select_features
from daybeam.operators.joins import hint_shuffle_join
from daybeam.operators.limits import (
    apply_limits,
    filter_cap_lookback,
    hourly_caps,
    format_published_output,
)
from daybeam.operators.published import get_latest_forecasts
from daybeam.operators.series import union_batches
from daybeam.plans.appends import append_forecast
from daybeam.plans.run import Run
from daybeam.schemas import STATION_HOUR_KEYS
from daybeam.session import checkpoint_to_shared_folder, map_concurrently, materialized
from daybeam.sources.scans import Days


def build_datasets(run: Run) -> tuple[DataFrame, DataFrame]:
    """Return the training and scoring sets, each materialized once to survive executor loss."""
    lazy_dfs = [run.training_set(), run.scoring_set()]
    train_df, scoring_df = map_concurrently(
        run.site.spark, materialized, lazy_dfs, len(lazy_dfs)
    )
    return train_df, scoring_df


def predict_with_limits(
    run: Run, ensemble: Ensemble, train_df: DataFrame, scoring_df: DataFrame
) -> DataFrame:
    """Add the raw `prediction`, the `cap` and the `value` after limits to each scoring row."""
    scored_df = score(ensemble, select_features(scoring_df))
    caps = hourly_caps(filter_cap_lookback(train_df, run.as_of, run.rules))
    return apply_limits(scored_df, caps, rules=run.rules)


def predict_horizon(
    run: Run, params: EnsembleParams, keep_model: bool = False
) -> DataFrame:
    """Build both datasets, fit the ensemble and return the result of `predict_with_limits`.

    Args:
        keep_model: save each member to `run.model_folder` as it is fitted, for reuse by a
            restarted run and by the scoring stream.
    """
    train_df, scoring_df = build_datasets(run)
    ensemble = fit_bagged(
        fitting_rows(train_df), params, run.model_folder if keep_model else None
    )
    return predict_with_limits(run, ensemble, train_df, scoring_df)


def forecast_generation(
    run: Run, params: EnsembleParams = EnsembleParams(), keep_model: bool = False
) -> DataFrame:
    """Fit, predict, apply limits and publish. Return the published rows with raw `prediction`."""
    predictions = predict_horizon(run, params, keep_model)
    forecast = checkpoint_to_shared_folder(
        format_published_output(
            predictions, run.as_of, run.rules, carried=("prediction",)
        )
    )
    append_forecast(run.site, forecast, run.name)
    return forecast


def apply_limits_to_external_model(run: Run, model_id: str) -> DataFrame:
    """Apply the limits to an external model's latest `raw_value`, filling missing hours with 0."""
    horizon_forecasts = run.published(Days("dt", *run.rules.horizon_days(run.as_of)))
    raw_forecasts = get_latest_forecasts(
        horizon_forecasts.filter(F.col("id_foreca") == model_id)
    ).select(
        "gtp", F.col("dt").alias("datetime_msc"), F.col("value").alias("raw_value")
    )
    scored_df = run.scoring_set().join(
        hint_shuffle_join(raw_forecasts), list(STATION_HOUR_KEYS), "left"
    )
    caps = hourly_caps(run.recent_training_set())
    return apply_limits(
        scored_df.fillna(0, ["raw_value"]), caps, "raw_value", run.rules
    )


def backtest(
    run: Run, run_dates: Sequence[date], params: EnsembleParams, parallel_runs: int = 2
) -> DataFrame:
    """Refit and forecast on past dates using point-in-time data, then join the actuals (`fact`).

    Each replay uses the same time of day as `run`. Nothing is published.
    """

    def replay_forecast(as_of: datetime) -> DataFrame:
        predictions = predict_horizon(run.replay(as_of), params).withColumnRenamed(
            "datetime_msc", "dt"
        )
        return predictions.select(
            F.lit(as_of.date()).alias("run_date"), "gtp", "dt", "cap", "value"
        )

    run_times = [
        datetime.combine(run_date, run.as_of.time())
        for run_date in sorted(set(run_dates))
    ]
    forecasts = map_concurrently(
        run.site.spark, replay_forecast, run_times, parallel_runs
    )
    actuals = run.actuals(
        Days("dt", run_times[0].date(), run.rules.horizon_days(run_times[-1])[1])
    )
    joined_df = union_batches(*forecasts).join(
        hint_shuffle_join(actuals), ["gtp", "dt"], "left"
    )
    return joined_df.select("run_date", "gtp", "dt", "cap", "value", "fact")
