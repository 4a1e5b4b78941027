"""Estimates, samples and fitted models. Results are validated against error bounds instead of exact SQL."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weekmart.analytics import activity, pace, sketches
from weekmart.models import (
    dropout,
    mastery,
    next_tasks,
    ratings,
    segments,
    submit_outcome,
    task_load,
    unusual,
)
from weekmart.queries.sandbox import create_sandbox
from weekmart.sources.dataset import read_table

# Models train on earlier weeks and score from this week onward.
HOLDOUT_WEEK = date(2024, 1, 15)


def approx_active_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per week and use the sketches to estimate weekly, four-week and all-time active learners."""
    sketch_table = create_sandbox(spark, data_dir).table(sketches.WEEKLY_SKETCHES)
    sketch_table.overwrite_partitions(
        sketches.build_weekly_sketches(read_table(spark, data_dir, "raw_stats"))
    )
    return sketches.active_learners(sketch_table.read())


def approx_week_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of the union and intersection of active learners for each pair of weeks."""
    return sketches.week_overlap(
        sketches.build_weekly_sketches(read_table(spark, data_dir, "raw_stats"))
    )


def approx_pause_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly quantiles of the time between a learner's attempts."""
    return pace.pause_quantiles(read_table(spark, data_dir, "raw_stats"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and tasks that account for roughly 1% or more of all attempts."""
    return sketches.heavy_hitters(read_table(spark, data_dir, "raw_stats"))


def sample_attempts_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 20 attempts per week and type for manual review of the grader."""
    return activity.sample_attempts(read_table(spark, data_dir, "raw_stats"))


def rate_learners_and_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate learner ability and task difficulty jointly to control for task selection bias."""
    return ratings.rate_learners_and_tasks(read_table(spark, data_dir, "raw_stats"))


def predict_dropout(
    spark: SparkSession, data_dir: str, week: date = HOLDOUT_WEEK
) -> DataFrame:
    """Predict dropout risk for learners active in the three weeks starting at ``week``."""
    inactivity_window = timedelta(days=dropout.LAPSE_DAYS)
    return dropout.predict_dropout(
        read_table(spark, data_dir, "raw_stats"),
        week - inactivity_window,
        week,
        week + inactivity_window,
    )


def predict_submit_outcome(
    spark: SparkSession, data_dir: str, week: date = HOLDOUT_WEEK
) -> DataFrame:
    """Predict the probability that each graded submit from ``week`` onward is correct, training on earlier weeks."""
    return submit_outcome.predict_submit_outcome(
        read_table(spark, data_dir, "raw_stats"), week
    )


def segment_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group learners into four segments by effort, persistence and success."""
    return segments.segment_learners(read_table(spark, data_dir, "raw_stats"))


def forecast_task_load(
    spark: SparkSession, data_dir: str, week: date = date(2024, 2, 5)
) -> DataFrame:
    """Forecast attempts per task for ``week``, alongside the previous week's count and the actual count."""
    return task_load.forecast_task_load(read_table(spark, data_dir, "raw_stats"), week)


def recommend_next_tasks(
    spark: SparkSession, data_dir: str, week: date = HOLDOUT_WEEK
) -> DataFrame:
    """Recommend five unattempted tasks per learner based on the history before ``week``."""
    history_df = read_table(spark, data_dir, "raw_stats").filter(
        col("upload_period") < week
    )
    return next_tasks.recommend_next_tasks(history_df)


def fit_course_mastery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how quickly learners reach mastery in each course."""
    return mastery.fit_course_mastery(read_table(spark, data_dir, "raw_stats"))


def flag_unusual_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per learner and week, flagging scripted activity and shared accounts."""
    return unusual.flag_unusual_learners(read_table(spark, data_dir, "raw_stats"))
