import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from daybeam.operators.joins import BROADCAST_SETTING
from daybeam.queries.catalog import QUERIES
from daybeam.session import build_session
from tests.builders import collect_sorted_rows, spark_settings, write_tables
from tests.fleets import write_dirty_copy, write_sunny_fleet


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            # Allow four attempts per task, matching the cluster default.
            "spark.master": "local[*,4]",
            "spark.driver.memory": "4g",
            # Fast JIT compilation and a small young generation suit thousands of tiny jobs.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn384m"
            ),
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # This zone has a DST transition in the forecast horizon, which must not affect results.
            "spark.sql.session.timeZone": "Europe/Berlin",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the sample tables, adding nulls, duplicates, ties and rows on date boundaries."""
    return write_dirty_copy(sample_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def sunny_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small, clean fleet dataset whose generation tracks solar radiation."""
    return write_sunny_fleet(tmp_path_factory.mktemp("sunny"))


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins, as if every table exceeded the size threshold."""
    threshold_keys = (
        BROADCAST_SETTING,
        "spark.sql.autoBroadcastJoinThreshold",
        "spark.sql.adaptive.autoBroadcastJoinThreshold",
    )
    with spark_settings(spark, dict.fromkeys(threshold_keys, -1)):
        yield


@pytest.fixture
def answer(spark: SparkSession, tmp_path: Path) -> Callable[..., list[tuple]]:
    """Run a named query on the given tables and return the selected columns as sorted rows."""

    def run_query(name: str, columns: str, **tables: list) -> list[tuple]:
        return collect_sorted_rows(
            QUERIES[name](spark, write_tables(tmp_path, **tables)), *columns.split()
        )

    return run_query
