"""Helpers for running streaming queries against a warehouse.

On restart, Spark replays the uncommitted micro-batch. Every sink in this package is therefore idempotent:
processing a batch twice has the same effect as processing it once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from weekmart.operators.tables import Table, TableSpec
from weekmart.session import temporary_settings
from weekmart.warehouse import Warehouse

# Arguments for DataStreamWriter.trigger. Pass {"processingTime": "5 minutes"} to keep a job running.
Trigger = Mapping[str, object]
AVAILABLE_NOW: Trigger = {"availableNow": True}

# For per-learner state: RocksDB keeps it off-heap, and changelog checkpointing uploads only each batch's changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# For per-type or per-hour state: use few partitions, since each batch commits every state store, even empty ones.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    sink: Callable[[DataFrame, int], None],
    trigger: Trigger,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that passes each batch's new or updated rows to ``sink``, resuming from its checkpoint.

    Spark clones the session when a query starts, so ``settings`` apply only to this query.
    """
    with temporary_settings(warehouse.spark, settings or {}):
        return (
            stream.writeStream.queryName(f"{warehouse.namespace}_{name}")
            .option("checkpointLocation", warehouse.checkpoint_path(name))
            .outputMode("update")
            .trigger(**trigger)
            .foreachBatch(sink)
            .start()
        )


def drain(streams: Iterable[StreamingQuery]) -> None:
    """Wait for streams to finish. If one fails, stop the others and raise its error."""
    active_queries = list(streams)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def define_batch_log(name: str, columns: Mapping[str, str]) -> TableSpec:
    """Define a table partitioned by ``batch_id``, for use with ``append_batch``."""
    return TableSpec(name, {**columns, "batch_id": "bigint"}, partition_by="batch_id")


def append_batch(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a batch exactly once by writing it to its own partition, which a replay overwrites."""
    table.overwrite_partitions(rows.withColumn("batch_id", lit(batch_id)))
