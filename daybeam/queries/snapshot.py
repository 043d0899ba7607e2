"""Defaults and helpers for running the named queries with only a data directory."""

from datetime import date, datetime

from pyspark.sql import Column, SparkSession

from daybeam.models.boosting import BoostingParams
from daybeam.models.ensemble import EnsembleParams
from daybeam.plans.run import Run
from daybeam.session import new_scratch_path
from daybeam.sources.scans import Days
from daybeam.sources.site import Site

STORE_SETTING = "spark.daybeam.store"

# Default run timestamp for queries.
AS_OF = datetime(2024, 3, 30, 10, 0)

# Number of days before the run date that queries hold out as a test set.
TEST_DAYS = 7

# Default run dates for backtests.
BACKTEST_DATES = (date(2024, 3, 20), date(2024, 3, 27))

# External model whose values are published without any physical limits.
UNCAPPED_MODEL_ID = "23"

# Queries are interactive, so they fit small models. With so few boosting rounds, trees need all
# the features rather than the 10% subsample that the production model uses.
SMALL_MODEL_PARAMS = BoostingParams(rounds=4, depth=8, feature_share=1.0)
SMALL_ENSEMBLE_PARAMS = EnsembleParams(members=2, boosting=SMALL_MODEL_PARAMS)


def is_in_test_week(column: str, as_of: datetime) -> Column:
    """Return a predicate that is true for timestamps in the holdout period."""
    return Days.lookback(column, as_of, TEST_DAYS).condition()


def open_run(spark: SparkSession, data_dir: str, as_of: datetime = AS_OF) -> Run:
    """Create a run on a scratch copy of the tables in `data_dir`.

    If `spark.daybeam.store` points to a deployment's store, the copy includes the rows appended
    by that deployment's jobs.
    """
    store = spark.conf.get(STORE_SETTING, None) or new_scratch_path(spark)
    return Run(Site(spark, str(data_dir), store).scratch_copy(), as_of)
