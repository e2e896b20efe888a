"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


def resolve_path(
    spark: SparkSession | SparkContext, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_bytes(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def remove_own_folder(spark: SparkSession | SparkContext, folder: str) -> None:
    """Recursively delete a folder that the caller created in this run. Never pass an externally supplied path."""
    fs, hadoop_path = resolve_path(spark, folder)
    fs.delete(hadoop_path, True)


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file. The path must not already exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not publish {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
