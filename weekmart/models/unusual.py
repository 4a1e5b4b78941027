"""Detect logins with anomalous weekly behaviour, such as scripts and shared accounts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    greatest,
    lit,
    log1p,
    nullif,
    percentile_approx,
    when,
)

from weekmart.functions.passback import extract_task_id
from weekmart.functions.times import seconds_between, time_bucket
from weekmart.scratch import materialize

# Attempt volume and rate identify scripts; active hours and distinct tasks identify shared logins.
BEHAVIOUR_METRICS = ("attempts", "active_hours", "tasks", "peak_per_minute")

# The usual cut-off for robust z-scores (Iglewicz and Hoaglin, 1993).
THRESHOLD = 3.5

# The 90th percentile of a normal distribution lies this many standard deviations above its median.
_NORMAL_P90 = 1.2816

# Lower bound on the log-scale spread, for metrics with almost no variance.
_MIN_SPREAD = 0.35


def compute_weekly_behaviour(raw_df: DataFrame) -> DataFrame:
    """Compute the ``BEHAVIOUR_METRICS`` for each learner and active week.

    Attempts are first grouped by learner, task and clock hour. A group's pace is its attempts per minute
    between its first and last attempt, with a minimum duration of one minute.
    """
    learner_week_keys = ["lti_user_id", "upload_period"]
    hour = time_bucket(col("created_at"), timedelta(hours=1)).alias("hour")
    minutes = (
        seconds_between(F.min("created_at"), F.max("created_at")).cast("double") / 60
    )
    return (
        raw_df.filter(col("lti_user_id").isNotNull())
        .groupBy(*learner_week_keys, extract_task_id().alias("task"), hour)
        .agg(
            count("*").alias("attempts"),
            (count("created_at") / greatest(minutes, lit(1))).alias("pace"),
        )
        .groupBy(*learner_week_keys)
        .agg(
            F.sum("attempts").alias("attempts"),
            count_distinct("hour").alias("active_hours"),
            count_distinct("task").alias("tasks"),
            F.max("pace").alias("peak_per_minute"),
        )
    )


def flag_unusual_learners(raw_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score each learner-week against all learner-weeks and flag those with any z-score above ``threshold``.

    Z-scores use each metric's median and upper spread on a log scale, both of which are robust to
    outliers. ``score`` is the maximum z-score, and ``reasons`` lists the metrics above the threshold.
    """
    behaviour_df = materialize(compute_weekly_behaviour(raw_df), "behaviour")
    baselines = behaviour_df.agg(
        *(percentile_approx(log1p(metric), [0.5, 0.9]) for metric in BEHAVIOUR_METRICS)
    ).first()
    z_scores = {}
    for metric, quantiles in zip(BEHAVIOUR_METRICS, baselines, strict=True):
        median, p90 = quantiles or (0.0, 0.0)
        z_scores[metric] = (log1p(metric) - median) / max(
            (p90 - median) / _NORMAL_P90, _MIN_SPREAD
        )
    max_z_score = greatest(*z_scores.values())
    reasons = concat_ws(
        ",",
        *(when(z_score > threshold, metric) for metric, z_score in z_scores.items()),
    )
    return behaviour_df.withColumns(
        {
            "score": max_z_score,
            "is_unusual": max_z_score > threshold,
            "reasons": nullif(reasons, lit("")),
        }
    )
