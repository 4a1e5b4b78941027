"""Scratch space on shared storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from weekmart.paths import remove_owned_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's checkpoint directory."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(_shared_folder(spark))
    return f"{context.getCheckpointDir()}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics for
    planning broadcast joins. The table is not deleted because results are read from it lazily;
    apply the same retention policy as for any checkpoint directory.
    """
    return _stored_at(rows, scratch_path(rows.sparkSession, label), rows.sparkSession)


class Workspace(AbstractContextManager):
    """Context manager that deletes its scratch tables on exit, so loops and long-running jobs do not leak files."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._own_folder = scratch_path(spark, "work")
        self._latest: dict[str, str] = {}

    def new_path(self, label: str) -> str:
        """Return a unique path in the workspace."""
        return f"{self._own_folder}/{label}-{uuid.uuid4().hex}"

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        """Materialize ``rows`` in the workspace and delete the previous table with the same label."""
        previous_path, self._latest[label] = self._latest.get(label), self.new_path(
            label
        )
        materialized_df = _stored_at(rows, self._latest[label], self._spark)
        if previous_path:
            remove_owned_path(self._spark, previous_path)
        return materialized_df

    def __exit__(self, *_: object) -> None:
        remove_owned_path(self._spark, self._own_folder)


@contextmanager
def temporary_table(
    rows: DataFrame, label: str, reader: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Yield ``rows`` as a temporary table, read in the ``reader`` session (default: ``rows.sparkSession``)."""
    with Workspace(reader or rows.sparkSession) as workspace:
        yield workspace.store(rows, label)


def _stored_at(rows: DataFrame, path: str, reader: SparkSession) -> DataFrame:
    rows.write.parquet(path)
    return reader.read.schema(rows.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if configured_dir:
        return configured_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.mkdtemp(prefix="weekmart-")
