"""Jobs produce the same results under repeated executor loss."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from daybeam.queries.catalog import QUERIES
from tests.compare import assert_same_rows

JOBS_BETWEEN_LOSSES = 5


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[list[int]]:
    """Drop all shuffle output and cached blocks every few jobs; yield the job count at each loss."""
    java_context = spark.sparkContext._jsc
    stop_event = threading.Event()
    loss_job_counts = []
    scheduler = java_context.sc().dagScheduler()
    spark_env = java_context.sc().env()

    def simulate_executor_losses() -> None:
        next_loss_at = scheduler.numTotalJobs() + JOBS_BETWEEN_LOSSES
        while not stop_event.wait(0.02):
            if (job_count := scheduler.numTotalJobs()) >= next_loss_at:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for rdd_id in list(java_context.getPersistentRDDs()):
                    spark_env.blockManager().master().removeRdd(rdd_id, False)
                loss_job_counts.append(job_count)
                next_loss_at = job_count + JOBS_BETWEEN_LOSSES

    fault_injector = threading.Thread(target=simulate_executor_losses)
    fault_injector.start()
    try:
        yield loss_job_counts
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    "name", ["daily_forecast_run", "export_station_series", "stream_hourly_actuals"]
)
def test_executor_loss_does_not_change_query_result(spark, sunny_dir, name):
    expected = QUERIES[name](spark, sunny_dir).toArrow()
    with losing_executors(spark) as loss_job_counts:
        actual = QUERIES[name](spark, sunny_dir).toArrow()
    assert loss_job_counts
    assert_same_rows(actual, expected)
