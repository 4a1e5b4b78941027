"""Attempt timing analytics: sessionization, burst detection and time between attempts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    min_by,
    percentile_approx,
    struct,
)

from weekmart.functions.flags import is_correct, is_submit
from weekmart.functions.times import seconds_between
from weekmart.operators.sequences import (
    build_activity_spans,
    merge_sessions,
    number_sessions,
    slice_sequences,
    sum_preceding,
    with_previous_row,
)

SESSION_GAP = timedelta(minutes=30)
BURST_WINDOW = timedelta(minutes=5)

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def filter_timed_attempts(raw: DataFrame) -> DataFrame:
    """Return attempts with a non-null user ID and timestamp."""
    return raw.filter(col("lti_user_id").isNotNull() & col("created_at").isNotNull())


def study_sessions(raw: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Sessionize each learner's attempts, starting a new session after inactivity longer than ``gap``."""
    span_aggs = {
        "attempts": count("*"),
        "correct_submits": count_if(is_submit() & is_correct()),
    }
    spans = build_activity_spans(
        filter_timed_attempts(raw), "lti_user_id", "created_at", gap, **span_aggs
    )
    session_aggs = {name: F.sum(name) for name in span_aggs}
    return merge_sessions(
        number_sessions(spans, "lti_user_id", gap), "lti_user_id", **session_aggs
    )


def attempt_bursts(raw: DataFrame, window: timedelta = BURST_WINDOW) -> DataFrame:
    """Return each learner's peak attempt count in any trailing ``window``, and when it was first reached.

    Uses a sweep line: each attempt increments a running count and decrements it one window later. Unlike
    a sliding frame, the cost per row stays constant even when scripted traffic fills a single window.
    """
    created_at = col("created_at")
    start_event = struct(created_at.alias("at"), lit(1).alias("step"))
    end_event = struct((created_at + lit(window)).alias("at"), lit(-1).alias("step"))
    events = filter_timed_attempts(raw).select(
        "lti_user_id", inline(array(start_event, end_event)), "id"
    )

    partition_cols = ["lti_user_id"]
    order_cols = ["at", "step", "id"]
    peak_aggs = [
        F.max("level").alias("level"),
        min_by("at", struct(-col("level"), "at")).alias("at"),
        F.sum("attempts").alias("attempts"),
    ]
    slice_peaks = (
        slice_sequences(events, partition_cols, order_cols)
        .withColumn(
            "level",
            sum_preceding("step", [*partition_cols, "slice"], order_cols) + col("step"),
        )
        .withColumn("attempts", greatest("step", lit(0)))
        .groupBy(*partition_cols, "slice")
        .agg(*peak_aggs, F.sum("step").alias("step"))
    )
    return (
        slice_peaks.withColumn(
            "level", sum_preceding("step", partition_cols, ["slice"]) + col("level")
        )
        .groupBy(*partition_cols)
        .agg(*peak_aggs)
        .withColumnsRenamed({"level": "peak_attempts", "at": "peak_at"})
    )


def pause_quantiles(
    raw: DataFrame, percentiles: Sequence[int] = (25, 50, 90, 99)
) -> DataFrame:
    """Compute approximate weekly quantiles of the seconds between a learner's consecutive attempts."""
    partition_cols = ["lti_user_id", "upload_period"]
    order_cols = ["created_at", "id"]
    pause_seconds = seconds_between(col("previous.created_at"), col("created_at")).cast(
        "double"
    )
    quantiles = percentile_approx(
        pause_seconds, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        with_previous_row(
            filter_timed_attempts(raw).select(*partition_cols, *order_cols),
            partition_cols,
            order_cols,
        )
        .filter(col("previous").isNotNull())
        .groupBy("upload_period")
        .agg(count("*").alias("pauses"), quantiles.alias("pause_seconds"))
        .withColumn("quantile_pct", lit(list(percentiles)))
        .select(
            "upload_period",
            "pauses",
            inline(arrays_zip("quantile_pct", "pause_seconds")),
        )
        .select("upload_period", "quantile_pct", "pauses", "pause_seconds")
    )
