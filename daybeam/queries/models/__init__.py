"""Queries that fit and evaluate models. None of them applies the uplift or the output limits."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybeam.functions.times import ntz_literal
from daybeam.models import blending, boosting, station_models
from daybeam.models.boosting import BoostingParams
from daybeam.models.early_stopping import fit_early_stopping
from daybeam.models.ensemble import (
    Ensemble,
    EnsembleParams,
    fit_bagged,
    predict_out_of_bag,
    score,
)
from daybeam.models.explanation import explain
from daybeam.models.validation import cross_validate_stations
from daybeam.operators import datasets
from daybeam.plans.release import fit_and_test
from daybeam.queries.snapshot import (
    AS_OF,
    SMALL_ENSEMBLE_PARAMS,
    SMALL_MODEL_PARAMS,
    TEST_DAYS,
    is_in_test_week,
    open_run,
)
from daybeam.schemas import STATION_HOUR_KEYS
from daybeam.session import materialized, create_temp_folder


def fit_boosted_model(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    params: BoostingParams = SMALL_MODEL_PARAMS,
) -> DataFrame:
    """Fit one boosted model across all stations and predict the held-out last week."""
    labelled_df = open_run(spark, data_dir, as_of).fitting_rows()
    is_test = is_in_test_week("datetime_msc", as_of)
    model = boosting.fit_boosted(labelled_df.filter(~is_test), params)
    return model.predict(labelled_df.filter(is_test)).select(
        *STATION_HOUR_KEYS, "fact", "prediction"
    )


def fit_bagged_ensemble(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    params: EnsembleParams = replace(SMALL_ENSEMBLE_PARAMS, members=3),
) -> DataFrame:
    """Return each member's predictions for the horizon, their mean and spread (uncertainty)."""
    run = open_run(spark, data_dir, as_of)
    ensemble = fit_bagged(run.fitting_rows(), params)
    return (
        score(ensemble, datasets.select_features(run.scoring_set()))
        .withColumn("n_members", F.lit(params.members))
        .select(
            *STATION_HOUR_KEYS,
            "n_members",
            "member_predictions",
            "prediction",
            "spread",
        )
    )


def fit_production_ensemble(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    params: EnsembleParams = EnsembleParams(boosting=BoostingParams(rounds=3)),
    folder: str | None = None,
) -> DataFrame:
    """Fit all 50 members, stopping and resuming halfway, and predict the held-out last week."""
    folder = folder or create_temp_folder(spark)
    for max_members in (params.members // 2, None):
        predictions_df = fit_and_test(
            open_run(spark, data_dir, as_of), params, folder, TEST_DAYS, max_members
        )
    return predictions_df.withColumn("n_rounds", F.lit(params.boosting.rounds)).select(
        *STATION_HOUR_KEYS,
        "fact",
        "published_value",
        "n_rounds",
        "member_predictions",
        "prediction",
    )


def explain_predictions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    params: EnsembleParams = SMALL_ENSEMBLE_PARAMS,
) -> DataFrame:
    """Decompose each horizon prediction into the mean output plus 19 feature contributions."""
    run = open_run(spark, data_dir, as_of)
    ensemble = fit_bagged(run.fitting_rows(), params, create_temp_folder(spark))
    return explain(ensemble, materialized(datasets.select_features(run.scoring_set())))


def early_stopping_fit(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    params: BoostingParams = replace(SMALL_MODEL_PARAMS, rounds=20, depth=3),
    patience: int = 3,
) -> DataFrame:
    """Fit with early stopping, save the best model, and return the learning curve."""
    run = open_run(spark, data_dir, as_of)
    model, curve = fit_early_stopping(
        datasets.holdout_split(run.fitting_rows()), params, patience
    )
    best_params = EnsembleParams(
        members=1, boosting=replace(params, rounds=curve.best_round)
    )
    Ensemble(best_params, (model,)).save(spark, f"{run.site.store}/model")
    return curve.to_frame(spark)


def score_saved_ensemble(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    params: EnsembleParams = SMALL_ENSEMBLE_PARAMS,
) -> DataFrame:
    """Score every station-hour of the year before and after an ensemble's save/load round trip."""
    run = open_run(spark, data_dir, as_of)
    actuals_df = run.actuals().filter(F.col("dt") <= ntz_literal(as_of))
    features_df = materialized(
        datasets.join_actuals(run.latest_weather(), actuals_df)
        .transform(datasets.describe_hours, run.stations())
        .transform(datasets.select_features, "fact")
    )
    ensemble = fit_bagged(datasets.drop_zero_labels(features_df), params)
    model_dir = f"{run.site.store}/model"
    ensemble.save(spark, model_dir)

    reloaded_df = score(Ensemble.load(spark, model_dir), features_df).select(
        *features_df.columns, F.col("prediction").alias("reloaded_prediction")
    )
    comparison_df = score(ensemble, reloaded_df)
    return comparison_df.select(
        *STATION_HOUR_KEYS, "fact", "prediction", "reloaded_prediction"
    )


def out_of_bag_predictions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    params: EnsembleParams = replace(SMALL_ENSEMBLE_PARAMS, members=10),
) -> DataFrame:
    """Return out-of-bag predictions for every training row, for validation without an extra fit.

    A row sampled by every member has no prediction; with ten members that is about 1% of rows.
    """
    train_df = open_run(spark, data_dir, as_of).fitting_rows()
    ensemble = fit_bagged(train_df, params)
    return predict_out_of_bag(ensemble, train_df).select(
        *STATION_HOUR_KEYS, "fact", "n_members", "prediction"
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    params: BoostingParams = SMALL_MODEL_PARAMS,
) -> DataFrame:
    """Rank the 19 features by their share of a fitted model's error reduction."""
    train_df = open_run(spark, data_dir, as_of).fitting_rows()
    return boosting.feature_importance(boosting.fit_boosted(train_df, params), train_df)


def unseen_station_validation(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    params: BoostingParams = SMALL_MODEL_PARAMS,
) -> DataFrame:
    """Return out-of-fold predictions, with folds grouped by station to simulate new stations."""
    labelled_df = open_run(spark, data_dir, as_of).fitting_rows()
    predictions_df = cross_validate_stations(labelled_df, params)
    return predictions_df.select(*STATION_HOUR_KEYS, "fold", "fact", "prediction")


def per_station_models(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Fit one regression per station and predict the held-out last week."""
    labelled_df = open_run(spark, data_dir, as_of).fitting_rows()
    is_test = is_in_test_week("datetime_msc", as_of)
    fitted_models = station_models.fit_station_models(labelled_df.filter(~is_test))
    predictions_df = station_models.predict_with_station_models(
        labelled_df.filter(is_test), fitted_models
    )
    return predictions_df.select(*STATION_HOUR_KEYS, "fact", "n_fitted", "prediction")


def robust_station_gain(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each station's capacity and output per unit of solar radiation, robust to outages."""
    return station_models.fit_huber_gain(
        open_run(spark, data_dir, as_of).training_set()
    )


def station_yield_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare each station's monthly output per unit of radiation with its year and the fleet."""
    return station_models.yield_trend(open_run(spark, data_dir, as_of).training_set())


def blend_models(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find the blend of published models that minimizes each station's day-ahead error."""
    return blending.blend_models(open_run(spark, data_dir, as_of).day_ahead_errors())
