"""A keyed merge-on-read table in which each micro-batch writes only its changed rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from weekmart.operators.changes import get_latest_per_key
from weekmart.streaming.runner import append_batch, define_batch_log
from weekmart.warehouse import Warehouse

BATCHES_PER_COMPACTION = 50


class ChangeLog:
    """Change log that appends each batch's changed rows and resolves the latest row per key on read.

    A row with ``is_listed`` false is a tombstone for its key. Earlier batches are periodically compacted into one.
    """

    def __init__(
        self, name: str, columns: Mapping[str, str], key: Sequence[str]
    ) -> None:
        self.spec = define_batch_log(name, {**columns, "is_listed": "boolean"})
        self._key = key

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        latest = get_latest_per_key(
            warehouse.table(self.spec).read(), self._key, ["batch_id"]
        )
        return latest.filter("is_listed").drop("is_listed", "batch_id")

    def append(self, warehouse: Warehouse, changes: DataFrame, batch_id: int) -> None:
        """Append a batch, which must have at most one row per key. Replaying the batch overwrites it."""
        if batch_id and batch_id % BATCHES_PER_COMPACTION == 0:
            self._compact(warehouse, batch_id - 1)
        append_batch(warehouse.table(self.spec), changes, batch_id)

    def _compact(self, warehouse: Warehouse, last_batch_id: int) -> None:
        """Compact all batches through ``last_batch_id`` into that batch's partition.

        Its own tombstones are retained and earlier partitions are deleted oldest first, so an interrupted
        compaction does not change read results.
        """
        log = warehouse.table(self.spec)
        committed = log.read().filter(col("batch_id") <= last_batch_id)
        superseded = log.partitions_of(committed) - {last_batch_id}
        latest = get_latest_per_key(committed, self._key, ["batch_id"])
        append_batch(
            log,
            latest.filter(col("is_listed") | (col("batch_id") == last_batch_id)),
            last_batch_id,
        )
        log.delete_partitions(superseded)
