"""Tests for the pooled models: holdout accuracy, determinism and data leakage."""

import json
import threading
import weakref
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybeam.functions.metrics import r2_score
from daybeam.functions.times import ntz_literal
from daybeam.models.boosting import (
    BoostingParams,
    SavedModel,
    feature_importance,
    fit_arranged,
    fit_boosted,
)
from daybeam.models.early_stopping import best_round, fit_early_stopping
from daybeam.models.ensemble import (
    MANIFEST_FILE,
    Ensemble,
    EnsembleParams,
    bootstrap_sample,
    fit_bagged,
    predict_out_of_bag,
    score,
)
from daybeam.models.validation import cross_validate_stations
from daybeam.operators.datasets import holdout_split
from daybeam.queries.snapshot import open_run
from daybeam.schemas import FEATURES, STATION_HOUR_KEYS
from tests.builders import at, collect_sorted_rows
from tests.compare import assert_same_rows

TINY_MODEL_PARAMS = BoostingParams(rounds=3, depth=3, feature_share=1.0)


@pytest.fixture(scope="module")
def rows(spark, sunny_dir):
    return open_run(spark, sunny_dir).fitting_rows()


@pytest.fixture(scope="module")
def ensemble(rows):
    return fit_bagged(rows, EnsembleParams(members=3, boosting=TINY_MODEL_PARAMS))


def compute_r2(predictions_df):
    return predictions_df.agg(r2_score(F.col("fact"), F.col("prediction"))).first()[0]


@pytest.mark.parametrize("loss", ["RMSE", "MAE"])
def test_each_round_reduces_error_and_model_generalizes_to_later_week(rows, loss):
    is_train = F.col("datetime_msc") < ntz_literal(at("2024-03-23"))
    model = fit_boosted(
        rows.where(is_train), replace(TINY_MODEL_PARAMS, loss_function=loss)
    )
    first, second, third = model.error_curve(rows.where(is_train))
    assert third < 0.95 * second < 0.95**2 * first
    assert compute_r2(model.predict(rows.where(~is_train))) > 0.8


def test_boosting_round_scales_residual_by_learning_rate(rows):
    # Use two independent binary features so the first stump leaves the second effect intact.
    binary_features_df = (
        rows.withColumn("temp", F.explode(F.lit([0.0, 1.0])))
        .withColumn("dew", F.explode(F.lit([-1.0, 1.0])))
        .withColumn("fact", 1000 * F.col("temp") + 100 * F.col("dew"))
    )
    model = fit_boosted(
        binary_features_df,
        replace(TINY_MODEL_PARAMS, rounds=2, depth=1, learning_rate=0.3),
    )
    predictions = collect_sorted_rows(
        model.predict(binary_features_df).select("prediction").distinct()
    )
    assert [value for (value,) in predictions] == pytest.approx([-30, 30, 970, 1030])


def test_fit_is_independent_of_partitioning_and_row_order(rows):
    params = replace(TINY_MODEL_PARAMS, subsample=0.5, feature_share=0.5)
    shuffled_df = rows.repartition(5).sortWithinPartitions("temp")
    first_df, second_df = (
        fit_boosted(df, params).predict(rows) for df in (rows, shuffled_df)
    )
    assert_same_rows(first_df, second_df)


def test_bootstrap_samples_differ_and_approximate_input_size(rows):
    row_count = rows.count()
    samples = [
        collect_sorted_rows(
            bootstrap_sample(rows, member, 118), *STATION_HOUR_KEYS, "draws"
        )
        for member in (0, 1)
    ]
    assert samples[0] != samples[1]
    for sample in samples:
        assert sum(draws for *_, draws in sample) == pytest.approx(
            row_count, abs=4 * row_count**0.5
        )
        assert len(sample) == pytest.approx(0.632 * row_count, abs=2 * row_count**0.5)


def test_ensemble_returns_mean_and_stddev_of_distinct_members(rows, ensemble):
    scored_pdf = score(ensemble, rows).toPandas()
    member_predictions = np.stack(scored_pdf["member_predictions"])
    assert len({tuple(member) for member in member_predictions.T}) == 3
    np.testing.assert_allclose(
        scored_pdf["prediction"], member_predictions.mean(axis=1)
    )
    np.testing.assert_allclose(scored_pdf["spread"], member_predictions.std(axis=1))


def test_multi_pass_scoring_matches_single_pass(rows, ensemble):
    multi_pass_df = score(ensemble, rows, nodes_per_pass=1)
    assert multi_pass_df.inputFiles() != rows.inputFiles()
    assert collect_sorted_rows(multi_pass_df) == collect_sorted_rows(
        score(ensemble, rows)
    )


def test_out_of_bag_predictions_use_only_members_not_trained_on_the_row(rows, ensemble):
    seed = ensemble.params.boosting.seed
    in_bag_keys = [
        set(
            collect_sorted_rows(
                bootstrap_sample(rows, member, seed), *STATION_HOUR_KEYS
            )
        )
        for member in range(3)
    ]
    expected = []
    for gtp, time, member_predictions in collect_sorted_rows(
        score(ensemble, rows), *STATION_HOUR_KEYS, "member_predictions"
    ):
        oob_predictions = [
            value
            for value, keys in zip(member_predictions, in_bag_keys)
            if (gtp, time) not in keys
        ]
        expected.append(np.mean(oob_predictions) if oob_predictions else None)
    actual = collect_sorted_rows(
        predict_out_of_bag(ensemble, rows), *STATION_HOUR_KEYS, "prediction"
    )
    assert None in expected
    assert [prediction for *_, prediction in actual] == pytest.approx(expected)


def test_saved_ensemble_round_trips_and_rejects_feature_mismatch(
    spark, rows, ensemble, tmp_path
):
    ensemble.save(spark, str(tmp_path / "model"))
    loaded = Ensemble.load(spark, str(tmp_path / "model"))
    assert loaded.params == ensemble.params
    assert collect_sorted_rows(score(loaded, rows)) == collect_sorted_rows(
        score(ensemble, rows)
    )

    (tmp_path / "other").mkdir()
    (tmp_path / "other" / MANIFEST_FILE).write_text(
        json.dumps({"features": FEATURES[::-1]})
    )
    with pytest.raises(ValueError, match="expects the features"):
        Ensemble.load(spark, str(tmp_path / "other"))


def test_interrupted_fit_resumes_with_missing_members(
    rows, ensemble, tmp_path, monkeypatch
):
    params = replace(ensemble.params, parallel_fits=1)
    model_dir = str(tmp_path / "model")
    seeds = []

    def interrupt_third_fit(sample, member_params, weight):
        seeds.append(member_params.seed)
        if len(seeds) == 3:
            raise InterruptedError
        return fit_arranged(sample, member_params, weight)

    monkeypatch.setattr("daybeam.models.ensemble.fit_arranged", interrupt_third_fit)
    with pytest.raises(InterruptedError):
        fit_bagged(rows, params, model_dir)
    fit_bagged(rows, params, model_dir)

    assert len(seeds) == 4 and seeds[2] == seeds[3]
    resumed = Ensemble.load(rows.sparkSession, model_dir)
    assert collect_sorted_rows(score(resumed, rows)) == collect_sorted_rows(
        score(ensemble, rows)
    )
    with pytest.raises(ValueError, match="other settings"):
        fit_bagged(
            rows,
            replace(params, boosting=replace(TINY_MODEL_PARAMS, depth=2)),
            model_dir,
        )


def test_model_fitted_on_empty_data_raises_on_non_empty_input(spark, rows, tmp_path):
    empty_df = rows.where("fact IS NULL")
    for model_dir in (None, str(tmp_path / "model")):
        untrained = fit_bagged(
            empty_df, EnsembleParams(2, TINY_MODEL_PARAMS), model_dir
        )
        assert score(untrained, empty_df).count() == 0
        with pytest.raises(ValueError, match="no rows to fit on"):
            score(untrained, rows)


def test_large_ensemble_keeps_only_current_pass_members_in_memory(
    rows, ensemble, monkeypatch
):
    original_load = SavedModel.load
    model_refs = []
    live_model_counts = []

    def load_spy(member, spark):
        live_model_counts.append(
            sum(model_ref() is not None for model_ref in model_refs)
        )
        model_refs.append(weakref.ref(model := original_load(member, spark)))
        return model

    monkeypatch.setattr("daybeam.models.ensemble.NODES_PER_PASS", 1)
    monkeypatch.setattr(SavedModel, "load", load_spy)
    scored_df = score(fit_bagged(rows, ensemble.params), rows, nodes_per_pass=1)
    assert live_model_counts == [0, 0, 0] and collect_sorted_rows(
        scored_df
    ) == collect_sorted_rows(score(ensemble, rows))


def test_feature_importance_ranks_solar_radiation_first_and_ignores_constants(rows):
    ranking = (
        feature_importance(fit_boosted(rows, TINY_MODEL_PARAMS), rows)
        .orderBy("importance_rank")
        .collect()
    )
    importances = {row.feature: row.importance for row in ranking}
    assert list(importances) == sorted(
        FEATURES, key=lambda name: (-importances[name], name)
    )
    assert sum(importances.values()) == pytest.approx(100)
    assert importances["solarradiation"] > 50 and importances["visibility"] == 0


def test_holdout_split_is_proportional_and_determined_by_key_and_seed(rows):
    split_pdf = (
        holdout_split(rows)
        .toPandas()
        .assign(train=lambda pdf: pdf["split"] == "train", all=0)
    )
    for key in ("all", "gtp", "hour"):
        groups = split_pdf.groupby(key)["train"]
        assert (
            abs(groups.sum() - 0.8 * groups.size()) <= 2.4 * groups.size() ** 0.5 + 1
        ).all()
    assert collect_sorted_rows(
        holdout_split(rows.repartition(7))
    ) == collect_sorted_rows(holdout_split(rows))
    assert collect_sorted_rows(holdout_split(rows, seed=1)) != collect_sorted_rows(
        holdout_split(rows)
    )


@pytest.mark.parametrize(
    ("errors", "best"),
    [
        ([5], 1),
        ([5, 4, 3], 3),
        ([5, 5, 5, 5, 1], 1),
        ([5, 6, 7, 4, 4], 4),
        ([5, 4, 6, 6, 6, 1], 2),
    ],
)
def test_best_round_ignores_improvements_after_patience_is_exhausted(errors, best):
    assert best_round(errors, patience=3) == best


def test_boosting_on_noise_stops_early_and_keeps_the_best_round(spark, rows, tmp_path):
    noise_df = holdout_split(rows.withColumn("fact", F.hash(*STATION_HOUR_KEYS) / 1e6))
    best_model, curve = fit_early_stopping(
        noise_df, replace(TINY_MODEL_PARAMS, rounds=1000), patience=2
    )
    model = best_model.save(spark, str(tmp_path / "model")).load(spark)

    assert len(curve.validation_mse) == curve.best_round + 2
    assert model.trees.getNumTrees == curve.best_round
    errors = (
        model.predict(noise_df.where("split = 'validation'"))
        .toPandas()
        .eval("prediction - fact")
    )
    assert (errors**2).mean() == pytest.approx(min(curve.validation_mse))


@pytest.mark.parametrize("loss", ["RMSE", "MAE"])
def test_early_stopping_resumes_from_residuals_without_refitting_rounds(
    rows, monkeypatch, loss
):
    split_df, rounds_per_fit = holdout_split(rows), []

    def record_rounds(sample, params):
        rounds_per_fit.append(params.rounds)
        return fit_arranged(sample, params)

    monkeypatch.setattr("daybeam.models.early_stopping.fit_arranged", record_rounds)
    monkeypatch.setattr("daybeam.models.early_stopping.MIN_STRETCH", 1)
    model, curve = fit_early_stopping(
        split_df, replace(TINY_MODEL_PARAMS, rounds=5, loss_function=loss), 2
    )

    assert rounds_per_fit == [3, 2] and model.trees.getNumTrees == curve.best_round == 5
    errors = (
        model.predict(split_df.where("split = 'validation'"))
        .toPandas()
        .eval("prediction - fact")
    )
    assert (errors**2).mean() == pytest.approx(curve.validation_mse[-1])


def test_validation_rows_do_not_leak_into_training(rows):
    split_df = holdout_split(rows)
    params = replace(TINY_MODEL_PARAMS, depth=2)
    perturbed_label = F.when(F.col("split") == "train", F.col("fact")).otherwise(
        F.col("fact") * 1.05
    )
    _, baseline_curve = fit_early_stopping(split_df, params, patience=1)
    _, perturbed_curve = fit_early_stopping(
        split_df.withColumn("fact", perturbed_label), params, patience=3
    )
    assert baseline_curve.train_mse == pytest.approx(perturbed_curve.train_mse)
    assert baseline_curve.validation_mse != pytest.approx(
        perturbed_curve.validation_mse
    )


def test_cross_validation_does_not_leak_held_out_labels(rows):
    in_first_fold = F.col("station_number") % 3 == 0
    perturbed_df = rows.withColumn(
        "fact", F.when(in_first_fold, -1.0).otherwise(F.col("fact"))
    )
    baseline_cv_df, perturbed_cv_df = (
        cross_validate_stations(df, TINY_MODEL_PARAMS) for df in (rows, perturbed_df)
    )

    assert baseline_cv_df.count() == rows.count() and compute_r2(baseline_cv_df) > 0.3
    assert baseline_cv_df.where(in_first_fold).count() > 0
    assert_same_rows(
        *(
            df.where(in_first_fold).drop("fact")
            for df in (baseline_cv_df, perturbed_cv_df)
        )
    )


def test_single_fold_yields_null_predictions(rows):
    predictions_df = cross_validate_stations(
        rows.where("gtp = 'GVIE0100'"), replace(TINY_MODEL_PARAMS, rounds=1)
    )
    assert set(collect_sorted_rows(predictions_df, "fold", "prediction")) == {
        (10100 % 3, None)
    }


def test_large_dataset_fits_members_sequentially_with_same_result(
    rows, ensemble, monkeypatch
):
    thread_ids = set()

    def record_thread_id(*args):
        thread_ids.add(threading.get_ident())
        return fit_arranged(*args)

    monkeypatch.setattr("daybeam.models.boosting._ROWS_PER_CORE", 1)
    monkeypatch.setattr("daybeam.models.ensemble.fit_arranged", record_thread_id)
    sequential_ensemble = fit_bagged(rows, ensemble.params)
    assert len(thread_ids) == 1
    assert collect_sorted_rows(score(sequential_ensemble, rows)) == collect_sorted_rows(
        score(ensemble, rows)
    )
