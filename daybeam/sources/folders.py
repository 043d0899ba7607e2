"""Hadoop file system helpers for operations that Spark's DataFrame API does not provide."""

import json
from contextlib import closing

from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark.sparkContext._jvm, name)


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern, sorted by name."""
    file_system, glob_path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(glob_path) or ()
    )


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to `target`, which must not already exist."""
    file_system, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        source_path, target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and any missing parent folders."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file, failing if it already exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(content, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON file written by `write_json`."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def read_parquet_column_names(spark: SparkSession, uri: str) -> list[str]:
    """Return a Parquet file's footer and partition column names without running a Spark job."""
    file_system, hadoop_path = resolve_hadoop_path(
        spark, _get_java_class(spark, "java.net.URI")(uri)
    )
    reader = _get_java_class(spark, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = (
        reader.readFooter(file_system.getConf(), hadoop_path)
        .getFileMetaData()
        .getSchema()
    )
    footer_columns = [
        schema.getFieldName(index) for index in range(schema.getFieldCount())
    ]
    return footer_columns + [
        segment.split("=")[0] for segment in uri.split("/") if "=" in segment
    ]
