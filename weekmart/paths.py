"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as the catalog stores it."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.isFile(hadoop_path)


def list_matching_entries(
    spark: SparkSession, directory: str, pattern: str
) -> list[str]:
    """Return the paths of the directory entries whose names match a glob pattern."""
    return [status.getPath().toString() for status in _list(spark, directory, pattern)]


def all_entries_match(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether every entry name in a directory matches a glob pattern."""
    return len(_list(spark, directory, pattern)) == len(_list(spark, directory, "*"))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = resolve(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    file_system, hadoop_source = resolve(spark, source)
    if not file_system.rename(hadoop_source, resolve(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def remove_owned_path(spark: SparkSession, owned_path: str) -> None:
    """Recursively delete a file or directory created by this run. Never pass an externally supplied path."""
    file_system, hadoop_path = resolve(spark, owned_path)
    file_system.delete(hadoop_path, True)


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _list(spark: SparkSession, directory: str, pattern: str) -> JavaArray:
    file_system, hadoop_path = resolve(spark, directory)
    return file_system.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
