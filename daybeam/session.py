"""Spark session setup, shared scratch storage, and caching and checkpointing helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daybeam.sources.folders import resolve_hadoop_path

Item = TypeVar("Item")
Result = TypeVar("Result")

# Settings that must be in place when the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Spark sizes partitions by compressed bytes, and each task sorts or hashes its entire input.
# Weather data expands nearly 40x in memory, so Spark's default of 128 MB would grow to 5 GB.
_PARTITION_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}

# AQE coalesces aggregation partitions but never splits them, so a shuffle must start with enough
# partitions: two for every full input split of the largest table.
_STORED_BYTES_PER_PARTITION = 8 * 2**20
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)
_DERIVED_PARTITIONS_SETTING = "spark.daybeam.derivedPartitions"

# Defaults, applied only when neither the cluster nor the caller has set a value.
_DEFAULT_SETTINGS = {
    **_PARTITION_SIZE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.openCostInBytes": "256k",
    # Keep the static threshold low: compressed file sizes are less reliable than shuffle statistics.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def _set_conf_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the tuned job defaults, overridden by `settings`."""
    startup_settings = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("daybeam")
        .config(map=startup_settings)
        .getOrCreate()
    )
    _set_conf_defaults(spark, _DEFAULT_SETTINGS)
    return spark


def configure_partition_sizes(spark: SparkSession) -> None:
    """Set partition sizes so that time series tasks fit in memory, unless already configured."""
    _set_conf_defaults(spark, _PARTITION_SIZE_SETTINGS)


def estimate_scan_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a file scan, or 0 if `df` is streaming or reads no files."""
    if df.isStreaming or not len(df._jdf.inputFiles()):
        return 0
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def configure_shuffle_partitions(df: DataFrame) -> None:
    """Increase the initial shuffle partition count to fit `df`, unless it was set explicitly."""
    conf = df.sparkSession.conf
    initial_partitions = conf.get(_INITIAL_PARTITIONS_SETTING, None)
    if initial_partitions not in (None, conf.get(_DERIVED_PARTITIONS_SETTING, None)):
        return
    required_partitions = estimate_scan_bytes(df) // _STORED_BYTES_PER_PARTITION
    if required_partitions > max(
        int(initial_partitions or 0), int(conf.get("spark.sql.shuffle.partitions"))
    ):
        for name in (_INITIAL_PARTITIONS_SETTING, _DERIVED_PARTITIONS_SETTING):
            conf.set(name, required_partitions)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a single-process session may leave it unset, and is then given a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="daybeam-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique folder path in shared storage. The first write creates the folder."""
    return f"{get_shared_folder(spark)}/daybeam-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession) -> str:
    """Create a folder in shared storage that is deleted when the application exits."""
    folder = new_scratch_path(spark)
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def checkpoint_to_shared_folder(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialized(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in a folder from `create_temp_folder` and read it back.

    Prefer this to `checkpoint_to_shared_folder` for large results that are read several times:
    the copy is compressed, gives the planner size statistics and supports column pruning.
    """
    spark = df.sparkSession
    folder = f"{create_temp_folder(spark)}/rows"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` within a `with` block. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as a learning curve, without starting a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int,
) -> list[Result]:
    """Apply `work`, which submits Spark jobs, to `items` in a thread pool, preserving order.

    Fitting a tree model runs many short jobs in sequence, so concurrent fits keep executors busy.
    """
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
