"""Data quality audits for missing, stale, late-arriving, duplicate and invalid data in the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    lead,
    length,
    lit,
    struct,
    when,
)

from weekmart.functions.flags import correct_ratio
from weekmart.functions.weeks import (
    get_week_start,
    mondays_between,
    week_end,
    week_start,
)
from weekmart.session import create_local_dataframe

RATIO_TOLERANCE = 1e-9

# Values expected from the source service: user IDs of 32 lowercase hex digits, and two attempt types.
EXPECTED_USER_ID_PATTERN = r"\A[0-9a-f]{32}\z"
EXPECTED_ATTEMPT_TYPES = ("run", "submit")

# Deduplication key: rows that match on these columns represent the same attempt.
ATTEMPT_KEY_COLUMNS = ("lti_user_id", "passback_params", "attempt_type", "created_at")


def week_coverage(
    raw: DataFrame, summary: DataFrame, user_mart: DataFrame, type_mart: DataFrame
) -> DataFrame:
    """Report each table's coverage for every week from the earliest to the latest across all tables."""
    dates_by_source = {
        "raw": raw.select("upload_period"),
        "summary": summary.select("period"),
        "user": user_mart.select("report_date"),
        "type": type_mart.select("report_date"),
    }
    all_dates = reduce(
        DataFrame.union,
        (df.select("*", lit(name)) for name, df in dates_by_source.items()),
    )
    source = col("source")
    observed_weeks = (
        all_dates.toDF("day", "source")
        .groupBy("day", "source")
        .count()
        .groupBy(week_start("day").alias("week"))
        .agg(
            F.sum(when(source == "raw", col("count")).otherwise(0)).alias("raw_rows"),
            bool_or(source == "summary").alias("has_summary"),
            count_if(source == "user").alias("user_snapshots"),
            count_if(source == "type").alias("type_snapshots"),
        )
    )
    # Fill gaps by generating the missing weeks between each observed week and the next.
    last_day = coalesce(lead("week").over(Window.orderBy("week")) - 1, "week")
    all_weeks = observed_weeks.withColumn("last_day", last_day).withColumn(
        "week_start", explode(mondays_between("week", "last_day"))
    )
    defaults = {
        "raw_rows": 0,
        "has_summary": False,
        "user_snapshots": 0,
        "type_snapshots": 0,
    }
    is_observed = col("week_start") == col("week")
    return all_weeks.select(
        "week_start",
        week_end("week_start").alias("week_end"),
        *(
            when(is_observed, col(name)).otherwise(default).alias(name)
            for name, default in defaults.items()
        ),
    ).withColumn("is_ready", (col("raw_rows") > 0) & col("has_summary"))


def reconcile_weekly_summary(raw: DataFrame, summary: DataFrame) -> DataFrame:
    """Compare stored and recomputed metrics, marking each week as ok, stale, missing or orphaned."""
    actual = raw.groupBy(col("upload_period").alias("period")).agg(
        count("*").alias("actual_attempts"), correct_ratio().alias("actual_ratio")
    )
    stored = summary.select(
        "period",
        col("total_attempts").alias("stored_attempts"),
        col("correct_ratio").alias("stored_ratio"),
        lit(True).alias("is_stored"),
    )
    counts_match = col("stored_attempts") == col("actual_attempts")
    ratios_match = F.abs(col("stored_ratio") - col("actual_ratio")) <= RATIO_TOLERANCE
    status = (
        when(col("is_stored").isNull(), "missing")
        .when(col("actual_attempts").isNull(), "orphaned")
        .when(counts_match & ratios_match, "ok")
        .otherwise("stale")
    )
    return stored.join(actual, "period", "full").select(
        "period",
        "stored_attempts",
        "actual_attempts",
        "stored_ratio",
        "actual_ratio",
        status.alias("status"),
    )


def reconcile_user_snapshots(raw: DataFrame, user_mart: DataFrame) -> DataFrame:
    """Return learners whose published count is missing, extra or different, for weeks that have raw rows."""
    date_week_pairs = [
        (day, get_week_start(day))
        for (day,) in user_mart.select("report_date").distinct().collect()
    ]
    filtered_raw = raw.filter(
        col("upload_period").isin([week for _, week in date_week_pairs])
    )
    loaded_weeks = {
        week for (week,) in filtered_raw.select("upload_period").distinct().collect()
    }
    audit_dates = create_local_dataframe(
        raw.sparkSession,
        [pair for pair in date_week_pairs if pair[1] in loaded_weeks],
        "report_date date, upload_period date",
    )
    actual = (
        filtered_raw.filter(col("lti_user_id").isNotNull())
        .join(audit_dates, "upload_period")
        .groupBy("report_date", "lti_user_id")
        .agg(count("*").alias("actual_count"))
    )
    stored = user_mart.join(audit_dates, "report_date").withColumnRenamed(
        "attempts_count", "stored_count"
    )
    status = (
        when(col("upload_period").isNull(), "missing")
        .when(col("actual_count").isNull(), "extra")
        .when(~col("stored_count").eqNullSafe(col("actual_count")), "different")
    )
    return (
        stored.join(actual, ["report_date", "lti_user_id"], "full")
        .select(
            "report_date",
            "lti_user_id",
            "stored_count",
            "actual_count",
            status.alias("status"),
        )
        .filter(col("status").isNotNull())
    )


def dedupe_attempts(raw: DataFrame) -> DataFrame:
    """Deduplicate attempts, keeping the first-loaded row and recording the original row count in ``copies``.

    Rows with a null user ID or timestamp cannot be matched reliably, so they are never treated as duplicates.
    """
    fallback_key = when(
        col("lti_user_id").isNull() | col("created_at").isNull(), col("id")
    )
    return (
        raw.groupBy(*ATTEMPT_KEY_COLUMNS, fallback_key)
        .agg(
            F.min(struct("upload_period", "id", "is_correct")).alias("first"),
            count("*").alias("copies"),
        )
        .select(*ATTEMPT_KEY_COLUMNS, "first.*", "copies")
        .select(*raw.columns, "copies")
    )


def late_arrival_audit(raw: DataFrame) -> DataFrame:
    """Break down each upload period's attempts by event week to show late-arriving data."""
    event_week = week_start(col("created_at").cast("date")).alias("event_week")
    week_total = F.sum("attempts").over(Window.partitionBy("upload_period"))
    return (
        raw.groupBy("upload_period", event_week)
        .agg(count("*").alias("attempts"))
        .select(
            "upload_period",
            "event_week",
            datediff("upload_period", "event_week").alias("days_late"),
            "attempts",
            (col("attempts") / week_total).alias("share"),
        )
    )


def profile_raw_weeks(raw: DataFrame) -> DataFrame:
    """Profile nulls, unexpected values and skew per week, and flag weeks with nulls in a mart key column."""
    aggs = {
        "attempts": count("*"),
        "null_types": count_if(col("attempt_type").isNull()),
        "null_flags": count_if(col("is_correct").isNull()),
        "null_times": count_if(col("created_at").isNull()),
        "odd_types": count_if(~col("attempt_type").isin(*EXPECTED_ATTEMPT_TYPES)),
        "longest_params": F.max(length("passback_params")),
    }
    per_user = raw.groupBy("upload_period", "lti_user_id").agg(
        *(c.alias(name) for name, c in aggs.items())
    )
    user_id = col("lti_user_id")
    attempts = col("attempts")
    profile = per_user.groupBy("upload_period").agg(
        F.sum(attempts).alias("attempts"),
        F.sum(when(user_id.isNull(), attempts).otherwise(0)).alias("null_users"),
        *(
            F.sum(name).alias(name)
            for name in ("null_types", "null_flags", "null_times")
        ),
        F.sum(
            when(~user_id.rlike(EXPECTED_USER_ID_PATTERN), attempts).otherwise(0)
        ).alias("odd_users"),
        F.sum("odd_types").alias("odd_types"),
        count(user_id).alias("learners"),
        (
            F.max(when(user_id.isNotNull(), attempts).otherwise(0)) / F.sum(attempts)
        ).alias("top_user_share"),
        F.max("longest_params").alias("longest_params"),
    )
    return profile.withColumn("breaks_marts", col("null_users") + col("null_types") > 0)


def snapshot_changes(user_mart: DataFrame) -> DataFrame:
    """Diff consecutive snapshots, classifying each learner as added, dropped, same or changed."""
    dates = sorted(
        day for (day,) in user_mart.select("report_date").distinct().collect()
    )
    date_pairs = create_local_dataframe(
        user_mart.sparkSession,
        zip(dates[1:], dates),
        "report_date date, previous_date date",
    )
    counts = user_mart.select("report_date", "lti_user_id", "attempts_count", lit(True))
    current = counts.toDF("report_date", "lti_user_id", "current_count", "is_current")
    previous = counts.toDF(
        "previous_date", "lti_user_id", "previous_count", "is_previous"
    )
    change_kind = (
        when(col("is_previous").isNull(), "added")
        .when(col("is_current").isNull(), "dropped")
        .when(col("previous_count").eqNullSafe(col("current_count")), "same")
        .otherwise("changed")
    )
    join_keys = ["report_date", "lti_user_id", "previous_date"]
    return (
        current.join(date_pairs, "report_date")
        .join(previous.join(date_pairs, "previous_date"), join_keys, "full")
        .select(
            *join_keys,
            "previous_count",
            "current_count",
            change_kind.alias("change_kind"),
        )
    )
