"""Savepoints for rolling back a job's table writes when a later step fails."""

from __future__ import annotations

import posixpath
from collections.abc import Collection
from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.sql import DataFrame

from weekmart.operators.tables import Table
from weekmart.paths import (
    make_folder,
    list_matching_entries,
    move,
    path_exists,
    remove_owned_path,
)


class Savepoint(AbstractContextManager):
    """Context manager that rolls back table partitions if its block fails. None selects all partitions.

    On rollback, files added to the ``watched`` partitions are deleted. The ``at_risk`` partitions, which may
    be overwritten, are first backed up to a hidden directory. The backup also makes other applications reject
    the table until the block exits. Overwriting any other partition acts as a commit: nothing is rolled back
    after that.
    """

    def __init__(
        self, table: Table, watched: Collection | None, at_risk: Collection | None
    ) -> None:
        self._table, self._watched = table, watched
        self._own_folder = table.new_undo_path()
        self._files_before = self._files()
        table.read(at_risk).write.parquet(
            self._own_folder, partitionBy=table.spec.partition_by
        )

    def added_rows(self) -> DataFrame:
        """Return the rows in files written since the savepoint was created."""
        table = self._table
        added_files = self._files() - self._files_before
        reader = table.spark.read.schema(table.spec.schema).option(
            "basePath", table.location
        )
        return reader.parquet(*added_files) if added_files else table.read([])

    def __exit__(self, exc_type: type | None, *_: object) -> None:
        if exc_type:
            self._undo()
        remove_owned_path(self._table.spark, self._own_folder)

    def _undo(self) -> None:
        spark = self._table.spark
        current_files = self._files()
        overwritten = {
            posixpath.basename(posixpath.dirname(file))
            for file in self._files_before - current_files
        }
        if not all(
            path_exists(spark, f"{self._own_folder}/{partition}")
            for partition in overwritten
        ):
            return
        for added_file in current_files - self._files_before:
            remove_owned_path(spark, added_file)
        for partition in overwritten:
            make_folder(spark, partition_dir := f"{self._table.location}/{partition}")
            for backup_file in list_matching_entries(
                spark, f"{self._own_folder}/{partition}", "part-*"
            ):
                move(
                    spark,
                    backup_file,
                    f"{partition_dir}/{posixpath.basename(backup_file)}",
                )
        spark.catalog.recoverPartitions(self._table.name)

    def _files(self) -> set[str]:
        self._table.spark.catalog.refreshTable(self._table.name)
        return set(map(unquote, self._table.read(self._watched).inputFiles()))
