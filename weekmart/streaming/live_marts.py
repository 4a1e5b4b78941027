"""Data marts that are updated incrementally as attempts arrive.

Late data is always accepted, so there are no watermarks. Spark keeps each group's running totals in state,
and each batch writes the new totals of the groups that it changed, which makes the writes idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    date_add,
    datediff,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from weekmart.analytics.tasks import filter_task_attempts
from weekmart.functions.flags import correct_ratio, is_correct, is_submit
from weekmart.functions.times import truncate_to_hour
from weekmart.functions.weeks import week_start
from weekmart.operators.changes import replace_matching
from weekmart.operators.tables import TableSpec
from weekmart.plans.marts import AGG_USER_ATTEMPTS
from weekmart.schemas import RAW_STATS
from weekmart.scratch import temporary_table
from weekmart.streaming.change_log import ChangeLog
from weekmart.streaming.runner import (
    AVAILABLE_NOW,
    LARGE_STATE_SETTINGS,
    SMALL_STATE_SETTINGS,
    Trigger,
    append_batch,
    define_batch_log,
    start_stream,
)
from weekmart.warehouse import Warehouse

STUCK_WRONG_SUBMITS_THRESHOLD = 3

# ``TYPE_METRICS`` has one row per type and no date to partition by, so it is hash-partitioned into shards.
NUM_SHARDS = 8

TYPE_METRICS = TableSpec(
    "live_type_metrics",
    {
        "attempt_type": "string",
        "attempts": "bigint",
        "correct_ratio": "double",
        "latest_week": "date",
        "shard": "int",
    },
    partition_by="shard",
    key=("attempt_type",),
)
HOURLY_ACTIVITY = TableSpec(
    "hourly_activity",
    {
        "hour_start": "timestamp_ntz",
        "attempts": "bigint",
        "correct_ratio": "double",
        "event_week": "date",
    },
    partition_by="event_week",
    key=("hour_start",),
)
STUCK_LEARNERS = ChangeLog(
    "stuck_learners",
    {
        "lti_user_id": "string",
        "task": "string",
        "wrong_submits": "bigint",
        "last_tried_at": "timestamp_ntz",
    },
    key=("lti_user_id", "task"),
)
ATTEMPTS_WITHOUT_USER = define_batch_log("attempts_without_user", RAW_STATS.columns)
ATTEMPTS_OUTSIDE_WEEK = define_batch_log("attempts_outside_week", RAW_STATS.columns)


def start_user_attempts(
    warehouse: Warehouse, attempts: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Maintain weekly attempt counts per learner in ``AGG_USER_ATTEMPTS``, dated to the week's last day.

    The user ID is part of the key, so rows without one are quarantined in ``ATTEMPTS_WITHOUT_USER``.
    """
    has_user = col("lti_user_id").isNotNull()
    counts = (
        attempts.filter(has_user)
        .groupBy(date_add("upload_period", 6).alias("report_date"), "lti_user_id")
        .agg(count("*").alias("attempts_count"))
    )
    return [
        _start_upsert_stream(
            warehouse, AGG_USER_ATTEMPTS, counts, trigger, LARGE_STATE_SETTINGS
        ),
        _start_quarantine_stream(
            warehouse, ATTEMPTS_WITHOUT_USER, attempts.filter(~has_user), trigger
        ),
    ]


def start_type_metrics(
    warehouse: Warehouse, attempts: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Maintain the all-time correct ratio per attempt type in ``TYPE_METRICS``, without rescanning history."""
    metrics = attempts.groupBy("attempt_type").agg(
        count("*").alias("attempts"),
        correct_ratio().alias("correct_ratio"),
        F.max("upload_period").alias("latest_week"),
    )
    sharded = metrics.withColumn(
        "shard", pmod(xxhash64("attempt_type"), lit(NUM_SHARDS)).cast("int")
    )
    return [
        _start_upsert_stream(
            warehouse, TYPE_METRICS, sharded, trigger, SMALL_STATE_SETTINGS
        )
    ]


def start_hourly_activity(
    warehouse: Warehouse, attempts: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Maintain the hourly attempt count and correct ratio in ``HOURLY_ACTIVITY``.

    Rows whose timestamp is null or outside their upload week are quarantined in ``ATTEMPTS_OUTSIDE_WEEK``.
    """
    is_in_week = (
        datediff(col("created_at").cast("date"), "upload_period")
        .between(0, 6)
        .eqNullSafe(True)
    )
    hourly_metrics = (
        attempts.filter(is_in_week)
        .groupBy(truncate_to_hour(col("created_at")).alias("hour_start"))
        .agg(count("*").alias("attempts"), correct_ratio().alias("correct_ratio"))
        .withColumn("event_week", week_start(col("hour_start").cast("date")))
    )
    return [
        _start_upsert_stream(
            warehouse, HOURLY_ACTIVITY, hourly_metrics, trigger, SMALL_STATE_SETTINGS
        ),
        _start_quarantine_stream(
            warehouse, ATTEMPTS_OUTSIDE_WEEK, attempts.filter(~is_in_week), trigger
        ),
    ]


def start_stuck_learners(
    warehouse: Warehouse, attempts: DataFrame, trigger: Trigger = AVAILABLE_NOW
) -> list[StreamingQuery]:
    """Track learners who repeatedly fail a task in ``STUCK_LEARNERS``. Solving it removes the entry permanently."""
    progress = (
        filter_task_attempts(attempts.filter(is_submit()))
        .groupBy("lti_user_id", "task")
        .agg(
            count_if(~is_correct()).alias("wrong_submits"),
            F.max("created_at").alias("last_tried_at"),
            (~bool_or(is_correct())).alias("is_listed"),
        )
    )
    # Counts never decrease, so keys below the threshold were never listed and need no tombstone.
    changes = progress.filter(col("wrong_submits") >= STUCK_WRONG_SUBMITS_THRESHOLD)
    sink = partial(STUCK_LEARNERS.append, warehouse)
    return [
        start_stream(
            warehouse,
            STUCK_LEARNERS.spec.name,
            changes,
            sink,
            trigger,
            LARGE_STATE_SETTINGS,
        )
    ]


def _start_upsert_stream(
    warehouse: Warehouse,
    spec: TableSpec,
    aggregates: DataFrame,
    trigger: Trigger,
    state_settings: Mapping[str, str],
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table. Each batch rewrites only the partitions with changed groups."""
    table = warehouse.table(spec)
    key_columns = list(dict.fromkeys([spec.partition_by, *spec.key]))

    def upsert_batch(batch: DataFrame, _batch_id: int) -> None:
        # Adaptive query execution is disabled in a stateful stream's session, so merge in the warehouse's session.
        with temporary_table(batch, "totals", reader=warehouse.spark) as updates:
            replace_matching(table, updates.select(*key_columns), updates)

    return start_stream(
        warehouse, spec.name, aggregates, upsert_batch, trigger, state_settings
    )


def _start_quarantine_stream(
    warehouse: Warehouse, spec: TableSpec, rows: DataFrame, trigger: Trigger
) -> StreamingQuery:
    return start_stream(
        warehouse,
        spec.name,
        rows,
        partial(append_batch, warehouse.table(spec)),
        trigger,
    )
