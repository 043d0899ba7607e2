"""Test model-based and approximate queries: keys must match exactly, values within bounds."""

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from daybeam.functions.times import ntz_literal
from daybeam.operators.weather_quality import compute_monthly_quantiles
from daybeam.queries.catalog import QUERIES
from daybeam.queries.statements import build_statement
from daybeam.schemas import MEASURES
from tests.builders import NOW
from tests.compare import assert_same_rows, connect
from tests.optima import min_blend_error, min_huber_loss

BEATS_MEAN_BASELINE_SQL = """
    SELECT avg((prediction - fact) ** 2) < var_pop(fact) FROM result WHERE prediction NOT NULL"""


def sample(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


class QueryResult:
    """Query output exposed as the DuckDB table `result`, alongside input and reference tables."""

    def __init__(self, database: duckdb.DuckDBPyConnection) -> None:
        self.sql = database.sql

    def holds(self, check_sql: str) -> bool:
        """Return whether the SQL check yields at least one row and every value is true."""
        return {value for row in self.sql(check_sql).fetchall() for value in row} == {
            True
        }

    def assert_covers(self, columns: str, expected: str) -> None:
        """Assert that `result` matches the table expression `expected` on the given columns."""
        relations = (
            self.sql(f"SELECT {columns} FROM {table}") for table in ("result", expected)
        )
        assert_same_rows(*(relation.to_arrow_table() for relation in relations))


@pytest.fixture
def outcome_of(spark, odd_dir):
    def run_query(
        name: str, *statement_names: str, data_dir: str = odd_dir
    ) -> QueryResult:
        database = connect(data_dir)
        database.register("result", QUERIES[name](spark, data_dir).toArrow())
        for statement_name in statement_names:
            database.execute(
                f"CREATE TABLE {statement_name} AS {build_statement(statement_name)}"
            )
        return QueryResult(database)

    return run_query


def test_weather_quantiles_are_within_rank_error_bound(outcome_of):
    result = outcome_of("approx_weather_quantiles", "weather_values")
    result.assert_covers(
        "measure, month::INT, pct, n",
        """(SELECT measure, month(datetime_msc) AS month, count(*) AS n,
                   unnest([1, 5, 25, 50, 75, 95, 99]) AS pct
            FROM weather_values WHERE value IS NOT NULL GROUP BY measure, month) AS result""",
    )
    assert result.holds("""
        SELECT bool_or(value = quantile_value),
               count_if(value < quantile_value) <= (pct / 100 + 0.002) * n + 1,
               count_if(value <= quantile_value) >= (pct / 100 - 0.002) * n - 1
        FROM result JOIN weather_values USING (measure)
        WHERE month = month(datetime_msc) GROUP BY measure, month, pct, n""")


def test_quantiles_are_within_rank_error_bound_when_input_exceeds_sketch_size(spark):
    n_rows = 400_000
    columns = dict.fromkeys(MEASURES, F.lit(None).cast("double"))
    columns |= {
        "datetime_msc": ntz_literal(NOW),
        "temp": (F.col("id") * 7919 % n_rows).cast("double"),
    }
    weather_df = spark.range(n_rows, numPartitions=5).withColumns(columns)
    quantiles = compute_monthly_quantiles(weather_df).collect()
    assert [(row.measure, row.n) for row in quantiles] == [("temp", n_rows)] * 7
    for row in quantiles:
        assert row.quantile_value == pytest.approx(
            row.pct / 100 * n_rows, abs=0.002 * n_rows
        )


def test_error_bands_are_within_rank_error_bound(outcome_of):
    result = outcome_of("approx_error_bands", "day_ahead_errors", "station_capacities")
    for band, quantile in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
        assert result.holds(f"""
            SELECT count(*) = n, bool_or(miss = {band}),
                   count_if(miss < {band}) <= ({quantile} + 0.01) * n + 1,
                   count_if(miss <= {band}) >= ({quantile} - 0.01) * n - 1
            FROM (SELECT id_foreca, hour(dt) AS hour, error / capacity_kw AS miss
                  FROM day_ahead_errors JOIN station_capacities USING (gtp) WHERE capacity_kw > 0)
            FULL JOIN result USING (id_foreca, hour) GROUP BY id_foreca, hour, n""")


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_intervals_reach_target_coverage_on_holdout_daylight_hours(outcome_of, scale):
    result = outcome_of(
        "forecast_intervals", "station_capacities", data_dir=sample(scale)
    )
    assert result.holds("""
        SELECT bool_and(0 <= low AND low <= high),
               bool_and(high <= capacity_kw) FILTER (capacity_kw > 0),
               avg((fact BETWEEN low AND high)::INT) FILTER (fact > 0) BETWEEN 0.75 AND 0.85
        FROM result LEFT JOIN station_capacities USING (gtp)""")


def test_every_hour_has_interval_despite_sparse_error_history(outcome_of):
    result = outcome_of("forecast_intervals", "day_ahead_errors")
    result.assert_covers(
        "gtp, dt, id_foreca, value", "day_ahead_errors WHERE dt >= '2024-03-23'"
    )
    assert result.holds("SELECT low <= high, n > 0 OR low = 0 FROM result")


def test_contributions_are_additive_track_irradiance_and_ignore_constant_features(
    outcome_of, sunny_dir
):
    result = outcome_of("explain_predictions", "model_features", data_dir=sunny_dir)
    assert result.holds("""
        SELECT count(DISTINCT feature) = 19,
               abs(base_value + sum(contribution) - prediction) < 1e-6
        FROM result GROUP BY gtp, datetime_msc, base_value, prediction""")
    assert result.holds("""
        SELECT count(DISTINCT base_value) = 1,
               abs(max(base_value) / (SELECT avg(fact) FROM model_features) - 1) < 0.1,
               corr(contribution, feature_value) FILTER (feature = 'solarradiation') > 0.8,
               bool_and(contribution = 0) FILTER (feature = 'visibility')
        FROM result""")


def test_history_size_is_within_five_percent(outcome_of):
    assert outcome_of("approx_history_size").holds("""
        SELECT n_rows = true_rows,
               abs(station_hours - true_hours) <= greatest(2, 0.05 * true_hours),
               abs(n_stations - true_stations) <= greatest(2, 0.05 * true_stations)
        FROM (SELECT period, count(*) AS true_rows, count(DISTINCT gtp) AS true_stations,
                     count(DISTINCT (gtp, datetime_msc)) AS true_hours
              FROM (SELECT *, unnest([strftime(loadtime, '%Y-%m'), 'ALL']) AS period
                    FROM weather_history)
              GROUP BY period)
        FULL JOIN result USING (period)""")


def test_robust_gains_are_optimal(outcome_of):
    result = outcome_of("robust_station_gain", "build_training_set")
    daylight_sql = """(SELECT gtp, def_power, count(*) AS n_hours, list([solarradiation, fact]) AS hours
                FROM build_training_set WHERE solarradiation > 0 GROUP BY ALL)"""
    result.assert_covers("gtp, n_hours, def_power", daylight_sql)
    stations = result.sql(
        f"SELECT mean_loss, hours FROM result JOIN {daylight_sql} USING (gtp)"
    )
    for mean_loss, observations in stations.fetchall():
        assert mean_loss == pytest.approx(
            min_huber_loss(*np.array(observations).T), rel=1e-9
        )


def test_blends_are_optimal(outcome_of):
    result = outcome_of("blend_models", "day_ahead_errors")
    common_hours_sql = """(
        SELECT gtp, id_foreca, count(*) AS n_hours, sqrt(avg(error ** 2)) AS model_rmse,
               list(error ORDER BY dt) AS errors
        FROM (FROM day_ahead_errors QUALIFY count(*) OVER (PARTITION BY gtp, dt)
                                            = count(DISTINCT id_foreca) OVER (PARTITION BY gtp))
        GROUP BY ALL)"""
    result.assert_covers("gtp, id_foreca, n_hours, model_rmse", common_hours_sql)
    stations = result.sql(f"""
        SELECT max(blend_rmse), list(weight ORDER BY id_foreca), list(errors ORDER BY id_foreca)
        FROM result JOIN {common_hours_sql} USING (gtp, id_foreca) GROUP BY gtp""")
    for blend_rmse, weights, errors in stations.fetchall():
        scaled_errors = np.array(errors).T / len(errors[0]) ** 0.5
        assert blend_rmse == pytest.approx(np.linalg.norm(scaled_errors @ weights))
        assert blend_rmse == pytest.approx(min_blend_error(scaled_errors))


@pytest.mark.parametrize("name", ["fit_boosted_model", "per_station_models"])
def test_holdout_week_predictions_beat_mean_baseline(outcome_of, name):
    result = outcome_of(name, "model_features")
    expected = "model_features WHERE dataset = 'train' AND datetime_msc >= '2024-03-23'"
    result.assert_covers("gtp, datetime_msc, fact", expected)
    assert result.holds(BEATS_MEAN_BASELINE_SQL)


def test_unseen_station_predictions_beat_mean_baseline(outcome_of):
    # Generalizing to new stations needs a large fleet; small datasets train on only four per fold.
    fleet_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    result = outcome_of(
        "unseen_station_validation", "model_features", data_dir=fleet_dir
    )
    expected = "(SELECT *, station_number % 3 AS fold FROM model_features WHERE dataset = 'train')"
    result.assert_covers("gtp, datetime_msc, fold, fact", expected)
    assert result.holds(BEATS_MEAN_BASELINE_SQL)


def test_holdout_split_covers_training_rows(outcome_of):
    result = outcome_of("holdout_split", "model_features")
    result.assert_covers(
        "gtp, datetime_msc, fact", "model_features WHERE dataset = 'train'"
    )
    assert result.holds("""
        SELECT abs(count_if(split = 'train') - 0.8 * count(*)) <= 2.4 * sqrt(count(*)) + 1
        FROM result GROUP BY GROUPING SETS ((), (gtp), (hour(datetime_msc)))""")


def test_ensemble_covers_forecast_horizon(outcome_of):
    result = outcome_of("fit_bagged_ensemble", "build_scoring_set")
    result.assert_covers("gtp, datetime_msc", "build_scoring_set")
    assert result.holds(
        "SELECT len(member_predictions) = n_members, isfinite(spread) FROM result"
    )


def test_out_of_bag_predictions_cover_nearly_all_rows_and_beat_mean_baseline(
    outcome_of,
):
    result = outcome_of("out_of_bag_predictions", "model_features")
    result.assert_covers(
        "gtp, datetime_msc, fact", "model_features WHERE dataset = 'train'"
    )
    assert result.holds("SELECT count(prediction) / count(*) > 0.98 FROM result")
    assert result.holds(BEATS_MEAN_BASELINE_SQL)


def test_reloaded_ensemble_scores_full_year(outcome_of):
    result = outcome_of("score_saved_ensemble", "newest_weather", "build_training_set")
    expected = "newest_weather LEFT JOIN build_training_set USING (gtp, datetime_msc)"
    result.assert_covers("gtp, datetime_msc, fact", expected)
    assert result.holds(
        "SELECT isfinite(prediction), prediction = reloaded_prediction FROM result"
    )


def test_training_stops_at_patience_or_max_rounds(outcome_of):
    assert outcome_of("early_stopping_fit").holds("""
        SELECT max(boost_round) = count(*), count_if(is_best) = 1,
               arg_min(is_best, validation_rmse),
               count(*) = least(20, max(boost_round) FILTER (is_best) + 3),
               arg_max(train_rmse, boost_round) <= arg_min(train_rmse, boost_round)
        FROM result""")


def test_solar_feature_importance_exceeds_wind_and_pressure(outcome_of):
    assert outcome_of("feature_importance").holds("""
        SELECT count(*) = 19,
               sum(importance) FILTER (feature IN ('solarradiation', 'solarenergy', 'uvindex'))
                   > sum(importance) FILTER (feature IN ('windgust', 'windspeed', 'pressure'))
        FROM result""")


def test_new_search_starts_trial_ids_at_zero(outcome_of):
    assert outcome_of("tune_parameters").holds("""
        SELECT list(trial_id ORDER BY trial_id) = [0, 1, 2, 3], count(DISTINCT learning_rate) = 4,
               max(train_score) <= 1, max(score) BETWEEN 0 AND 1,
               arg_max(best_on_train, train_score), arg_max(best_on_validation, score)
        FROM result""")


def test_resumed_search_extends_latest_study(outcome_of):
    assert outcome_of("adaptive_parameter_search").holds("""
        SELECT study_id = (SELECT arg_max(study_id, trial_id) FROM tuning_trials),
               min(trial_id) > (SELECT max(trial_id) FROM tuning_trials), count(score) = 4
        FROM result GROUP BY study_id""")
