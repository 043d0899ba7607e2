"""Tests for hyperparameter search: search space, adaptive sampling, budgets and resuming."""

from dataclasses import replace
from itertools import count

import numpy as np
import pytest

from daybeam.models.boosting import BoostingParams
from daybeam.models.search import (
    SearchParams,
    Trial,
    search_hyperparameters,
    trial_report,
)
from daybeam.models.search_space import SEARCH_SPACE, Experience, Range, draw_at_random
from daybeam.operators.datasets import holdout_split
from daybeam.operators.trials import compute_param_importance
from daybeam.plans.tuning import get_tuned_params
from daybeam.queries.snapshot import open_run
from daybeam.schemas import TRIALS
from daybeam.sources.batch_table import BatchTable
from tests.builders import make_df, collect_sorted_rows

FAST_SEARCH_PARAMS = SearchParams(
    trials=2,
    parallel_trials=2,
    base=BoostingParams(rounds=2),
    space=SEARCH_SPACE | {"depth": Range("depth", 1, 3, whole=True)},
)


@pytest.fixture(scope="module")
def split_rows(spark, sunny_dir):
    return holdout_split(open_run(spark, sunny_dir).fitting_rows())


def make_trial_log_row(trial_id, score, **settings):
    entries = [{"name": name, "value": str(value)} for name, value in settings.items()]
    return trial_id, 1, entries, score, score


def assert_within_search_space(samples):
    def get_values(name):
        return [sample[name] for sample in samples]

    assert set(get_values("loss_function")) <= {"RMSE", "MAE"}
    assert set(get_values("depth")) <= set(range(1, 11))
    assert set(get_values("min_data_in_leaf")) <= set(range(2, 21))
    assert all(1e-5 <= rate <= 1 for rate in get_values("learning_rate"))
    assert all(0.01 <= fraction <= 0.1 for fraction in get_values("feature_share"))
    assert all(
        fraction is None or 0.1 <= fraction <= 1 for fraction in get_values("subsample")
    )


def test_random_sampling_covers_search_space_with_log_uniform_learning_rate():
    rng = np.random.default_rng(0)
    samples = [draw_at_random(SEARCH_SPACE, rng) for _ in range(2000)]
    assert_within_search_space(samples)
    assert {sample["min_data_in_leaf"] for sample in samples} == set(range(2, 21))
    exponents = [np.log10(sample["learning_rate"]) for sample in samples]
    assert np.mean(exponents) == pytest.approx(-2.5, abs=0.1)
    assert np.mean(
        [sample["subsample"] is None for sample in samples]
    ) == pytest.approx(2 / 3, abs=0.05)


def test_adaptive_sampling_favors_high_scoring_regions(spark):
    def objective(settings):
        return settings["depth"] / 10 - abs(np.log10(settings["learning_rate"]) + 1) / 4

    rng = np.random.default_rng(0)
    random_samples = [draw_at_random(SEARCH_SPACE, rng) for _ in range(300)]
    invalid_rows = [
        (900, 1, None, None, 9.0),
        make_trial_log_row(901, None, depth=1),
        make_trial_log_row(902, 9.0, depth="deep"),
    ]
    trial_rows = [
        make_trial_log_row(trial_id, objective(settings), **settings)
        for trial_id, settings in enumerate(random_samples)
    ]
    sampler = Experience.from_trials(
        make_df(spark, TRIALS, trial_rows + invalid_rows), SEARCH_SPACE
    )

    adaptive_samples = [sampler.draw(rng) for _ in range(100)]
    assert_within_search_space(adaptive_samples)
    assert np.mean(list(map(objective, adaptive_samples))) > np.quantile(
        list(map(objective, random_samples)), 0.8
    )


def test_study_without_scores_still_samples_varied_hyperparameters(spark):
    sampler = Experience.from_trials(
        make_df(spark, TRIALS, [make_trial_log_row(1, None)]), SEARCH_SPACE
    )
    samples = [sampler.draw(np.random.default_rng(seed)) for seed in range(100)]
    assert_within_search_space(samples)
    assert len({settings["depth"] for settings in samples}) == 10


def test_search_resumed_after_timeout_matches_uninterrupted_search(
    spark, split_rows, tmp_path
):
    uninterrupted_log, resumed_log = (
        BatchTable(spark, str(tmp_path / name), TRIALS) for name in ("a", "b")
    )
    uninterrupted_trials = search_hyperparameters(
        split_rows, uninterrupted_log, 1, replace(FAST_SEARCH_PARAMS, trials=4)
    )

    ticks = count(step=40)
    time_limited_params = replace(FAST_SEARCH_PARAMS, trials=1000, seconds=60)
    initial_trials = search_hyperparameters(
        split_rows, resumed_log, 1, time_limited_params, clock=lambda: next(ticks)
    )
    resumed_trials = search_hyperparameters(
        split_rows, resumed_log, 1, FAST_SEARCH_PARAMS
    )

    assert [trial.trial_id for trial in initial_trials] == [0, 1]
    assert initial_trials + resumed_trials == uninterrupted_trials
    assert collect_sorted_rows(
        resumed_log.read(), "trial_id", "train_score", "score"
    ) == [
        (trial.trial_id, trial.train_score, trial.score)
        for trial in uninterrupted_trials
    ]


def test_trial_report_breaks_ties_by_earliest_trial(spark):
    scores = [(0.9, 0.1), (0.9, 0.5), (0.2, 0.5)]
    trials = [
        Trial(trial_id, BoostingParams(), *score_pair)
        for trial_id, score_pair in enumerate(scores)
    ]
    report_df = trial_report(spark, trials)
    assert collect_sorted_rows(
        report_df, "trial_id", "best_on_train", "best_on_validation"
    ) == [
        (0, True, False),
        (1, False, True),
        (2, False, False),
    ]


def test_param_importance_is_fraction_of_variance_between_bins(spark):
    trial_rows = [
        make_trial_log_row(
            trial_id,
            float(trial_id // 4),
            decisive=trial_id,
            idle="ab"[trial_id % 2],
            fixed=7,
        )
        for trial_id in range(8)
    ]
    report = collect_sorted_rows(
        compute_param_importance(make_df(spark, TRIALS, trial_rows)),
        "param",
        "n_bins",
        "importance",
    )
    assert report == [("decisive", 4, 1), ("fixed", 1, 0), ("idle", 2, 0)]


def test_tuned_params_come_from_trial_with_best_validation_score(spark):
    def make_param_entries(**settings):
        return [
            None,
            *({"name": name, "value": value} for name, value in settings.items()),
        ]

    best_params = make_param_entries(
        depth="7", colsample_bylevel="2.1e-02", subsample=None, l2_leaf_reg="0.5"
    )
    trial_rows = [
        (1, 1, make_param_entries(depth="9"), 0.9, 0.5),
        (2, 1, best_params, 0.7, 0.6),
        (3, 2, None, 1.0, None),
    ]
    trials_df = make_df(spark, TRIALS, trial_rows)
    base_params = BoostingParams(rounds=40)
    assert get_tuned_params(trials_df, 1, base_params) == replace(
        base_params, depth=7, feature_share=0.021
    )
    with pytest.raises(ValueError, match="no scored trial"):
        get_tuned_params(trials_df, 2, base_params)
