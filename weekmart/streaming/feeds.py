"""Streaming jobs that ingest JSON chunks and deduplicate attempts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from weekmart.analytics.audits import ATTEMPT_KEY_COLUMNS
from weekmart.functions.json_text import parse_json_objects
from weekmart.functions.times import parse_timestamp
from weekmart.functions.weeks import week_start
from weekmart.operators.changes import insert_missing
from weekmart.operators.tables import TableSpec
from weekmart.sources.payloads import (
    RECORD_KEYS,
    drop_placeholder_rows,
    parse_chunks,
    is_successful_fetch,
)
from weekmart.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    append_batch,
    define_batch_log,
    start_stream,
)
from weekmart.warehouse import Warehouse

_CHUNK_COLUMNS = {"fetch_id": "bigint", "upload_period": "date", "chunk_id": "bigint"}

# Values are stored raw: the flag as JSON text, and the timestamp unparsed.
LANDED_RECORDS = define_batch_log(
    "landed_records",
    {**_CHUNK_COLUMNS, "record_no": "int", **dict.fromkeys(RECORD_KEYS, "string")},
)
QUARANTINED_CHUNKS = define_batch_log(
    "quarantined_chunks", {**_CHUNK_COLUMNS, "http_status": "int", "body": "string"}
)

# Duplicates share a timestamp, so a batch is only compared with the partitions for its own event weeks.
UNIQUE_ATTEMPTS = TableSpec(
    "unique_attempts",
    {**dict.fromkeys(ATTEMPT_KEY_COLUMNS, "string"), "event_week": "date"},
    partition_by="event_week",
)
UNDATED_WEEK = date(1900, 1, 1)


def start_payload_ingest(
    warehouse: Warehouse,
    payloads: DataFrame,
    fetches: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
) -> list[StreamingQuery]:
    """Append the records of each chunk to ``LANDED_RECORDS``, exactly once.

    A chunk is routed to ``QUARANTINED_CHUNKS`` instead if its fetch failed or is missing from ``fetches``,
    or if its body is not a JSON array of objects.
    """
    landing_table = warehouse.table(LANDED_RECORDS)
    quarantine_table = warehouse.table(QUARANTINED_CHUNKS)
    fetch_lookup = fetches.select(
        "fetch_id", week_start("ds").alias("upload_period"), "http_status"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        records = drop_placeholder_rows(parse_chunks(batch)).join(
            fetch_lookup.filter(is_successful_fetch()), "fetch_id"
        )
        append_batch(landing_table, records, batch_id)
        is_rejected = ~is_successful_fetch() | parse_json_objects(col("body")).isNull()
        append_batch(
            quarantine_table,
            batch.join(fetch_lookup, "fetch_id", "left").filter(is_rejected),
            batch_id,
        )

    return [start_stream(warehouse, "payload_ingest", payloads, process_batch, trigger)]


def start_attempt_dedupe(
    warehouse: Warehouse, staged: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Deduplicate attempts, appending only the first occurrence of each to ``UNIQUE_ATTEMPTS``.

    Batches are checked against the target table, so there is no streaming state to grow or expire.
    """
    target = warehouse.table(UNIQUE_ATTEMPTS)
    event_week = coalesce(
        week_start(parse_timestamp(col("created_at")).cast("date")), lit(UNDATED_WEEK)
    )
    attempts = staged.select(*ATTEMPT_KEY_COLUMNS, event_week.alias("event_week"))
    return [
        start_stream(
            warehouse,
            "attempt_dedupe",
            attempts,
            lambda batch, _: insert_missing(target, batch),
            trigger,
        )
    ]
