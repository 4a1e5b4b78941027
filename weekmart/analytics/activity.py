"""Weekly learner activity metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    get,
    greatest,
    grouping_id,
    hour,
    least,
    lit,
    pmod,
    row_number,
    unix_date,
    weekday,
    when,
    xxhash64,
)

from weekmart.functions.flags import is_correct
from weekmart.operators.sequences import sum_preceding


def aggregate_attempt_counts(raw: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count total ``attempts`` and ``correct`` attempts per group."""
    return raw.groupBy(*group_cols).agg(
        count("*").alias("attempts"), count_if(is_correct()).alias("correct")
    )


def loaded_weeks_subquery(raw: DataFrame) -> Column:
    """Return an array of all weeks that have rows, as a scalar subquery that is evaluated once."""
    return (
        raw.select("upload_period")
        .distinct()
        .agg(collect_list("upload_period"))
        .scalar()
    )


def lookback_window(start_days_ago: int, end_days_ago: int = 0) -> WindowSpec:
    """Return a window from ``start_days_ago`` to ``end_days_ago`` days before each row's week.

    Expects one row per week. The frame is range-based, so missing weeks do not shift its bounds.
    """
    return Window.orderBy(unix_date("upload_period")).rangeBetween(
        -start_days_ago, -end_days_ago
    )


def weekly_type_totals(raw: DataFrame) -> DataFrame:
    """Aggregate attempts, learners and correct ratio by week and type, with subtotals and a grand total."""
    level = get(lit(["week_type", "week", "type", "all"]), grouping_id().cast("int"))
    return (
        aggregate_attempt_counts(raw, "upload_period", "attempt_type", "lti_user_id")
        .cube("upload_period", "attempt_type")
        .agg(
            level.alias("level"),
            F.sum("attempts").alias("attempts"),
            count_distinct("lti_user_id").alias("learners"),
            (F.sum("correct") / F.sum("attempts")).alias("correct_ratio"),
        )
        .select(
            "level",
            "upload_period",
            "attempt_type",
            "attempts",
            "learners",
            "correct_ratio",
        )
    )


def weekly_trend(raw: DataFrame) -> DataFrame:
    """Compute weekly metrics, the week-over-week change in attempts and the pooled four-week correct ratio."""
    return aggregate_attempt_counts(raw, "upload_period").select(
        "upload_period",
        col("attempts").alias("total_attempts"),
        (col("correct") / col("attempts")).alias("correct_ratio"),
        (col("attempts") - F.sum("attempts").over(lookback_window(7, 7))).alias(
            "attempts_change"
        ),
        (
            F.sum("correct").over(lookback_window(21))
            / F.sum("attempts").over(lookback_window(21))
        ).alias("ratio_4w"),
    )


def top_learners_weekly(raw: DataFrame, places: int = 10) -> DataFrame:
    """Return each week's top learners by attempt count, with their share of that week's attempts."""
    # Spark turns the rank filter into a per-task top-k, so few rows are shuffled.
    rank_window = Window.partitionBy("upload_period").orderBy(
        desc("attempts"), "lti_user_id"
    )
    top_learners_df = (
        aggregate_attempt_counts(
            raw.filter(col("lti_user_id").isNotNull()), "upload_period", "lti_user_id"
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
    )
    week_share = (col("attempts") / col("count")).alias("week_share")
    return top_learners_df.join(
        raw.groupBy("upload_period").count(), "upload_period"
    ).select("upload_period", "place", "lti_user_id", "attempts", week_share)


def attempts_per_learner_spread(raw: DataFrame) -> DataFrame:
    """Compute exact order statistics of attempts per learner for each week.

    The statistics are derived from a histogram. A week with n attempts has at most sqrt(2n) distinct counts,
    so no task has to sort all of a week's learners.
    """
    attempts, frequency, learners_below, learners = map(
        col, ("attempts", "holders", "below", "learners")
    )
    histogram_df = (
        aggregate_attempt_counts(
            raw.filter(col("lti_user_id").isNotNull()), "upload_period", "lti_user_id"
        )
        .groupBy("upload_period", "attempts")
        .agg(count("*").alias("holders"))
        .withColumn("below", sum_preceding(frequency, ["upload_period"], ["attempts"]))
        .withColumn(
            "learners", F.sum(frequency).over(Window.partitionBy("upload_period"))
        )
    )

    def quantile(probability: float) -> Column:
        position = probability * (learners - 1)
        low, high = (
            F.max(when(learners_below <= round_fn(position), attempts))
            for round_fn in (floor, ceil)
        )
        return low + (high - low) * (position - floor(position))

    top_decile_count = greatest(
        least(frequency, learners_below + frequency - learners + ceil(learners / 10)),
        lit(0),
    )
    total_attempts = F.sum(attempts * frequency)
    return histogram_df.groupBy("upload_period", "learners").agg(
        F.min(attempts).alias("min_attempts"),
        quantile(0.5).alias("median_attempts"),
        quantile(0.9).alias("p90_attempts"),
        F.max(attempts).alias("max_attempts"),
        (total_attempts / learners).alias("mean_attempts"),
        (F.sum(attempts * top_decile_count) / total_attempts).alias("top_tenth_share"),
    )


def activity_by_weekday_hour(raw: DataFrame) -> DataFrame:
    """Aggregate attempts, learners and correct ratio for each of the week's 168 hours. Monday is day 0."""
    hour_of_week = (
        weekday(col("created_at").cast("date")) * 24 + hour("created_at")
    ).alias("slot")
    hourly_df = (
        aggregate_attempt_counts(
            raw.filter(col("created_at").isNotNull()), hour_of_week, "lti_user_id"
        )
        .groupBy("slot")
        .agg(
            F.sum("attempts").alias("attempts"),
            count("lti_user_id").alias("learners"),
            (F.sum("correct") / F.sum("attempts")).alias("correct_ratio"),
        )
    )
    # ``hourly_df`` has at most one row per hour of the week, so it is safe to broadcast.
    all_hours_df = raw.sparkSession.range(7 * 24, numPartitions=1).select(
        col("id").cast("int").alias("slot")
    )
    return (
        all_hours_df.join(broadcast(hourly_df), "slot", "left")
        .fillna(0, ["attempts", "learners"])
        .select(
            floor(col("slot") / 24).cast("int").alias("weekday_index"),
            pmod("slot", lit(24)).alias("hour_of_day"),
            "attempts",
            "learners",
            "correct_ratio",
        )
    )


def sample_attempts(raw: DataFrame, draws: int = 20, seed: int = 42) -> DataFrame:
    """Return a uniform sample of attempts, stratified by week and type, for manual review of the grader.

    Rows are selected by a seeded hash of their id, so the sample is independent of row order and partitioning.
    """
    strata_cols = ["upload_period", "attempt_type"]
    eligible_df = raw.filter(col("attempt_type").isNotNull())
    sample_window = Window.partitionBy(*strata_cols).orderBy(
        xxhash64(lit(seed), "id"), "id"
    )
    return (
        eligible_df.select(
            *strata_cols, row_number().over(sample_window).alias("pick_no"), "id"
        )
        .filter(col("pick_no") <= draws)
        .join(
            eligible_df.groupBy(*strata_cols).agg(count("*").alias("stratum_rows")),
            strata_cols,
        )
    )
