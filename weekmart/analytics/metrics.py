"""Metrics published by each weekly run."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, explode, lead, lit

from weekmart.analytics.activity import loaded_weeks_subquery, aggregate_attempt_counts
from weekmart.functions.flags import correct_ratio
from weekmart.functions.times import refresh_timestamp
from weekmart.functions.weeks import get_week_start, week_start


def filter_to_run_weeks(raw: DataFrame, *run_dates: date) -> DataFrame:
    """Filter attempts to the upload periods containing ``run_dates``. Other partitions are pruned."""
    return raw.filter(
        col("upload_period").isin(*{get_week_start(ds) for ds in run_dates})
    )


def user_attempts(raw: DataFrame, *run_dates: date) -> DataFrame:
    """Count attempts per learner in each run date's week, using the run date as ``report_date``."""
    report_dates = F.filter(
        lit(sorted(set(run_dates))), lambda ds: week_start(ds) == col("upload_period")
    )
    return (
        filter_to_run_weeks(raw, *run_dates)
        .groupBy("upload_period", "lti_user_id")
        .agg(count("*").alias("attempts_count"))
        .select(
            explode(report_dates).alias("report_date"), "lti_user_id", "attempts_count"
        )
    )


def type_correct_ratio(raw: DataFrame, ds: date) -> DataFrame:
    """Compute the correct ratio per attempt type over all loaded data. ``ds`` only sets ``report_date``."""
    ratios = raw.groupBy("attempt_type").agg(correct_ratio().alias("correct_ratio"))
    return ratios.select(lit(ds).alias("report_date"), "attempt_type", "correct_ratio")


def weekly_summary(raw: DataFrame, refreshed_at: datetime | None = None) -> DataFrame:
    """Return the attempt count, correct ratio and refresh timestamp for each week that has rows."""
    return (
        raw.groupBy(col("upload_period").alias("period"))
        .agg(count("*").alias("total_attempts"), correct_ratio().alias("correct_ratio"))
        .withColumn("last_updated", refresh_timestamp(refreshed_at))
    )


def type_metrics_as_of(raw: DataFrame) -> DataFrame:
    """Compute the point-in-time correct ratio per attempt type for each loaded week, excluding later weeks."""
    type_window = Window.partitionBy("attempt_type").orderBy("upload_period")
    totals = aggregate_attempt_counts(
        raw.filter(col("attempt_type").isNotNull()), "attempt_type", "upload_period"
    ).select(
        "attempt_type",
        col("upload_period").alias("valid_from"),
        lead("upload_period").over(type_window).alias("valid_until"),
        F.sum("attempts").over(type_window).alias("attempts"),
        (
            F.sum("correct").over(type_window) / F.sum("attempts").over(type_window)
        ).alias("correct_ratio"),
    )

    def is_valid_at(week: Column) -> Column:
        return (week >= col("valid_from")) & ~(week >= col("valid_until")).eqNullSafe(
            True
        )

    return (
        totals.withColumn("weeks", loaded_weeks_subquery(raw))
        .withColumn("week", explode(F.filter("weeks", is_valid_at)))
        .select(
            date_add("week", 6).alias("report_date"),
            "attempt_type",
            "attempts",
            "correct_ratio",
        )
    )
