"""Incremental sessionization that handles arbitrarily late attempts.

Spark's session windows require a watermark, and a single timestamp a year ahead would cause all other rows to
be dropped as late. Instead, the sessions table serves as state, and each batch is merged with nearby sessions.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from weekmart.analytics.pace import SESSION_GAP, filter_timed_attempts
from weekmart.functions.weeks import mondays_between, week_start
from weekmart.operators.changes import replace_matching
from weekmart.operators.sequences import (
    build_activity_spans,
    merge_sessions,
    number_sessions,
)
from weekmart.operators.tables import Table, TableSpec
from weekmart.streaming.runner import AVAILABLE_NOW, Trigger, start_stream
from weekmart.warehouse import Warehouse

# Sessions are partitioned by start week, so a batch only needs a one-week lookback. The few longer sessions,
# such as those from a shared login, go to a dedicated partition that every batch reads.
LOOK_BACK = timedelta(days=7)
LONG_SESSIONS_PARTITION = date(1900, 1, 1)

STUDY_SESSIONS = TableSpec(
    "study_sessions",
    {
        "lti_user_id": "string",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "attempts": "bigint",
        "filed_under": "date",
    },
    partition_by="filed_under",
    key=("lti_user_id", "started_at"),
)

# Staging table for the latest batch's sessions and the stored sessions that each replaces. The partition
# column is constant, so every batch overwrites the previous one.
PENDING_SESSIONS = TableSpec(
    "pending_study_sessions",
    {
        **STUDY_SESSIONS.columns,
        "replaces": "array<struct<started_at: timestamp_ntz, filed_under: date>>",
        "batch_id": "bigint",
        "stream": "string",
    },
    partition_by="stream",
)


def start_study_sessions(
    warehouse: Warehouse,
    attempts: DataFrame,
    trigger: Trigger = AVAILABLE_NOW,
    gap: timedelta = SESSION_GAP,
) -> list[StreamingQuery]:
    """Maintain ``STUDY_SESSIONS`` incrementally. A late attempt may extend a session or merge two into one.

    Merging sums attempt counts, so it is not idempotent. Its result is staged in ``PENDING_SESSIONS`` first,
    and a replayed batch reapplies that result instead of merging again.
    """
    sessions_table = warehouse.table(STUDY_SESSIONS)
    pending_table = warehouse.table(PENDING_SESSIONS)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        is_current_batch = col("batch_id") == batch_id
        if (
            pending_table.is_new()
            or pending_table.read().filter(is_current_batch).isEmpty()
        ):
            metadata = {"batch_id": lit(batch_id), "stream": lit(STUDY_SESSIONS.name)}
            pending_table.overwrite_partitions(
                _compute_changed_sessions(batch, sessions_table, gap).withColumns(
                    metadata
                )
            )
        updates = pending_table.read().filter(is_current_batch)
        # Also match each session's own key, in case a previous run of this batch already wrote it.
        superseded = updates.select("lti_user_id", inline("replaces"))
        replace_matching(
            sessions_table,
            superseded.union(updates.select(*superseded.columns)),
            updates,
        )

    events = filter_timed_attempts(attempts).select("lti_user_id", "created_at")
    return [
        start_stream(warehouse, STUDY_SESSIONS.name, events, process_batch, trigger)
    ]


def _compute_changed_sessions(
    batch: DataFrame, sessions_table: Table, gap: timedelta
) -> DataFrame:
    """Merge the batch with the stored sessions and return those that are new or updated."""
    batch_spans = build_activity_spans(
        batch, "lti_user_id", "created_at", gap, attempts=count("*")
    )
    all_spans = batch_spans.unionByName(
        _read_candidate_sessions(batch, sessions_table, gap), allowMissingColumns=True
    )
    is_stored = col("filed_under").isNotNull()
    merged = merge_sessions(
        number_sessions(all_spans, "lti_user_id", gap),
        "lti_user_id",
        attempts=F.sum("attempts"),
        is_changed=bool_or(~is_stored),
        replaces=collect_list(when(is_stored, struct("started_at", "filed_under"))),
    )
    is_long = col("ended_at") - col("started_at") > lit(LOOK_BACK)
    partition_date = when(is_long, LONG_SESSIONS_PARTITION).otherwise(
        week_start(col("started_at").cast("date"))
    )
    return merged.filter("is_changed").withColumn("filed_under", partition_date)


def _read_candidate_sessions(
    batch: DataFrame, sessions_table: Table, gap: timedelta
) -> DataFrame:
    """Read the stored sessions of the batch's learners, scanning only the partitions that it could affect."""
    if sessions_table.is_new():
        return sessions_table.read([])
    earliest = (col("created_at") - lit(LOOK_BACK + gap)).cast("date")
    latest = (col("created_at") + lit(gap)).cast("date")
    weeks = batch.select(explode(mondays_between(earliest, latest)).alias("week"))
    # Collect epoch days, since the weeks around an extreme timestamp may fall outside Python's date range.
    epoch_days = [
        day for (day,) in weeks.select(unix_date("week")).distinct().collect()
    ]
    is_candidate = unix_date("filed_under").isin(epoch_days) | (
        col("filed_under") == LONG_SESSIONS_PARTITION
    )
    return (
        sessions_table.read()
        .filter(is_candidate)
        .join(batch.select("lti_user_id").distinct(), "lti_user_id", "left_semi")
    )
