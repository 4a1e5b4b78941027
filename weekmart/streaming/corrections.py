"""Apply a stream of corrections to the raw table.

A merge rewrites every affected weekly partition, however few rows change. Each batch therefore logs its
corrections first, making them immediately visible through ``read_corrected_attempts``, and a long-running
stream merges the log periodically.
"""

from __future__ import annotations

import time
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from weekmart.plans.maintenance import (
    MERGED_CORRECTIONS,
    get_applied_corrections,
    merge_corrections,
    get_unmerged_corrections,
)
from weekmart.schemas import RAW_STATS
from weekmart.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    append_batch,
    define_batch_log,
    start_stream,
)
from weekmart.warehouse import Warehouse

PENDING_CORRECTIONS = define_batch_log(
    "pending_corrections", {**RAW_STATS.columns, "correction_id": "bigint"}
)


def start_correction_merge(
    warehouse: Warehouse,
    corrections: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
    merge_every: timedelta = timedelta(hours=1),
) -> list[StreamingQuery]:
    """Upsert corrections into the raw table, ignoring those superseded by one that any job has already merged.

    A long-running stream merges on its first batch, then on the first batch after each ``merge_every``
    interval. An ``AVAILABLE_NOW`` run merges every batch and leaves nothing pending.
    """
    pending_table, next_merge_at = (
        warehouse.table(PENDING_CORRECTIONS),
        time.monotonic(),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal next_merge_at
        append_batch(pending_table, batch, batch_id)
        if trigger == AVAILABLE_NOW or time.monotonic() >= next_merge_at:
            merge_pending_corrections(warehouse)
            next_merge_at = time.monotonic() + merge_every.total_seconds()

    return [
        start_stream(warehouse, "correction_merge", corrections, process_batch, trigger)
    ]


def merge_pending_corrections(warehouse: Warehouse) -> None:
    """Merge pending corrections and clear the log. Call this after permanently stopping a long-running stream."""
    pending_table = warehouse.table(PENDING_CORRECTIONS)
    if batch_ids := pending_table.partitions_of(pending_table.read()):
        merge_corrections(warehouse, pending_table.read(batch_ids))
        pending_table.delete_partitions(batch_ids)


def read_corrected_attempts(warehouse: Warehouse) -> DataFrame:
    """Read the raw table with merged and pending corrections applied, and each row's current ``correction_id``."""
    pending = warehouse.table(PENDING_CORRECTIONS).read().drop("batch_id")
    unmerged = get_unmerged_corrections(warehouse.table(MERGED_CORRECTIONS), pending)
    stored = (
        warehouse.table(RAW_STATS)
        .read()
        .join(get_applied_corrections(warehouse), "id", "left")
    )
    return stored.join(unmerged, "id", "left_anti").unionByName(unmerged)
