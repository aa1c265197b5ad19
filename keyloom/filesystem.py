"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from contextlib import closing
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI from ``DataFrame.inputFiles``."""
    fs, hadoop_path = resolve_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def get_parquet_row_count(spark: SparkSession, uri: str) -> int:
    """Read the row count from a Parquet file's footer, given its URI from ``DataFrame.inputFiles``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(unquote(uri))
    reader_class = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    with closing(
        reader_class.open(spark._jsc.hadoopConfiguration(), hadoop_path)
    ) as reader:
        return reader.getRecordCount()


def create_empty_directory(spark: SparkSession, path: str) -> str:
    """Create a directory, or reuse an empty one, and return its fully qualified URI."""
    if list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.create(hadoop_path, False).close()
