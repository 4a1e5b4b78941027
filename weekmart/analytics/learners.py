"""Learner profile, cohort retention and lifecycle reports.

Every report first reduces to one row per learner and week, so per-learner windows are bounded by the number of weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lag,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
)

from weekmart.analytics.activity import loaded_weeks_subquery
from weekmart.functions.flags import is_correct, is_submit


def aggregate_learner_weeks(raw: DataFrame) -> DataFrame:
    """Aggregate attempts by learner and week, excluding null user IDs."""
    return (
        raw.filter(col("lti_user_id").isNotNull())
        .groupBy("lti_user_id", "upload_period")
        .agg(
            count("*").alias("attempts"),
            count_if(is_correct()).alias("correct"),
            count_if(is_submit()).alias("submits"),
            count_if(is_submit() & is_correct()).alias("correct_submits"),
            F.max("created_at").alias("last_attempt_at"),
        )
    )


def learner_profiles(raw: DataFrame) -> DataFrame:
    """Return each learner's activity totals, submit success rate and longest streak of consecutive weeks."""
    # Gaps and islands: the date minus 7 * row_number is constant within a streak of consecutive weeks.
    learner_window = Window.partitionBy("lti_user_id").orderBy(
        weekday("upload_period"), "upload_period"
    )
    streak_id = unix_date("upload_period") - 7 * row_number().over(learner_window)
    return (
        aggregate_learner_weeks(raw)
        .withColumn("streak", streak_id)
        .withColumn(
            "streak_weeks", count("*").over(Window.partitionBy("lti_user_id", "streak"))
        )
        .groupBy("lti_user_id")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("submits").alias("submits"),
            try_divide(F.sum("correct_submits"), F.sum("submits")).alias(
                "submit_ratio"
            ),
            F.min("upload_period").alias("first_week"),
            F.max("upload_period").alias("last_week"),
            count("*").cast("int").alias("active_weeks"),
            F.max("streak_weeks").cast("int").alias("longest_streak"),
        )
    )


def cohort_retention(raw: DataFrame) -> DataFrame:
    """Compute retention for each weekly cohort of new learners, in its first and every later loaded week."""
    first_week = F.min("upload_period").over(Window.partitionBy("lti_user_id"))
    cohorts = (
        aggregate_learner_weeks(raw)
        .withColumn("cohort_week", first_week)
        .groupBy("cohort_week", "upload_period")
        .count()
        .groupBy("cohort_week")
        .agg(
            map_from_entries(collect_list(struct("upload_period", "count"))).alias(
                "active_by_week"
            )
        )
    )
    active_by_week = col("active_by_week")
    return (
        cohorts.withColumn("weeks", loaded_weeks_subquery(raw))
        .withColumn(
            "upload_period",
            explode(F.filter("weeks", lambda week: week >= col("cohort_week"))),
        )
        .select(
            "cohort_week",
            "upload_period",
            active_by_week[col("cohort_week")].alias("cohort_size"),
            coalesce(active_by_week[col("upload_period")], lit(0)).alias(
                "active_learners"
            ),
        )
        .withColumn("retention", col("active_learners") / col("cohort_size"))
    )


def learner_lifecycle(raw: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed learners per week, relative to the previous loaded week."""
    # Null user IDs are kept but not counted, so a week containing only such rows still appears.
    last_seen = lag("upload_period").over(
        Window.partitionBy("lti_user_id").orderBy("upload_period")
    )
    transitions = (
        raw.select("lti_user_id", "upload_period")
        .distinct()
        .withColumn("last_seen", last_seen)
        .groupBy("upload_period", "last_seen")
        .agg(count("lti_user_id").alias("learners"))
    )
    is_new = col("last_seen").isNull()
    weekly_counts = transitions.groupBy("upload_period").agg(
        F.sum("learners").alias("active"),
        F.sum(when(is_new, col("learners")).otherwise(0)).alias("new_learners"),
        map_from_entries(
            collect_list(when(~is_new, struct("last_seen", "learners")))
        ).alias("seen_in"),
    )
    week_window = Window.orderBy("upload_period")
    retained = coalesce(col("seen_in")[lag("upload_period").over(week_window)], lit(0))
    return weekly_counts.select(
        "upload_period",
        "new_learners",
        retained.alias("retained_learners"),
        (col("active") - col("new_learners") - retained).alias("returning_learners"),
        (lag("active", default=0).over(week_window) - retained).alias(
            "lapsed_learners"
        ),
    )
