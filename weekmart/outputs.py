"""Staged writes that replace an output directory only after the new output is complete."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from weekmart.paths import (
    list_matching_entries,
    move,
    path_exists,
    qualified_path,
    remove_owned_path,
)

_STATIC_OVERWRITE_NO_MARKER_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path next to ``path``, and replace ``path`` with its contents on success.

    Spark's overwrite mode clears the target before computing anything, so a failed job would lose the old output.
    Here the target is overwritten only after the staged write completes, and ``_SUCCESS`` is moved in last.
    """
    path = qualified_path(spark, path)
    staging_path = posixpath.join(posixpath.dirname(path), f".draft-{uuid.uuid4().hex}")
    try:
        yield staging_path
    except BaseException:
        remove_owned_path(spark, staging_path)
        raise
    if not path_exists(spark, path):
        move(spark, staging_path, path)
        return

    # An empty partitioned write clears the target without creating any files.
    empty_writer = (
        spark.range(0)
        .selectExpr("id", "id AS part")
        .write.options(**_STATIC_OVERWRITE_NO_MARKER_OPTIONS)
    )
    empty_writer.parquet(path, mode="overwrite", partitionBy="part")
    for file in list_matching_entries(
        spark, staging_path, "part-*"
    ) + list_matching_entries(spark, staging_path, "_SUCCESS"):
        move(spark, file, posixpath.join(path, posixpath.basename(file)))
    remove_owned_path(spark, staging_path)
