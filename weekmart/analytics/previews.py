"""Dry-run previews of how a load would affect the raw table and its metrics. Nothing is written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    stack,
    struct,
    try_divide,
    when,
)

from weekmart.functions.flags import flag_from_number, is_correct
from weekmart.schemas import RAW_STATS
from weekmart.sources.staged import (
    as_attempts,
    deliveries_in_force,
    judge_deliveries,
    newest_deliveries,
    records_of,
)

# All raw table columns except the ID.
ATTEMPT_VALUE_COLUMNS = tuple(name for name in RAW_STATS.columns if name != "id")


def redelivery_diff(staged: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the attempts that loading each week's latest delivery would add, remove or regrade."""
    latest_deliveries = newest_deliveries(staged)
    delivered = as_attempts(records_of(staged, latest_deliveries))
    stored = raw.filter(
        col("upload_period").isin([week for week, _ in latest_deliveries])
    )

    # Union and aggregate rather than join, so null keys match and duplicates do not fan out.
    match_keys = ["upload_period", "lti_user_id", "attempt_type", "created_at"]
    is_stored = col("is_stored")
    counts = (
        stored.select(*match_keys, "is_correct", lit(True).alias("is_stored"))
        .union(delivered.select(*match_keys, "is_correct", lit(False)))
        .groupBy(*match_keys)
        .agg(
            count_if(is_stored).alias("stored_rows"),
            count_if(~is_stored).alias("delivered_rows"),
            count_if(is_stored & is_correct()).alias("stored_correct"),
            count_if(~is_stored & is_correct()).alias("delivered_correct"),
        )
    )
    return counts.filter(
        "stored_rows != delivered_rows OR stored_correct != delivered_correct"
    )


def ungraded_bias(staged: DataFrame) -> DataFrame:
    """Measure how much loading ungraded attempts as correct inflates the correct ratio per week and type.

    Ungraded and correct attempts are indistinguishable once loaded, so this reads the staged deliveries that
    the load uses: each week's latest with no invalid records. ``graded_ratio`` and ``bias`` are null for
    groups with no graded attempts.
    """
    effective_deliveries = deliveries_in_force(judge_deliveries(staged).collect())
    grade = flag_from_number(col("is_correct"), null_as=None)
    return (
        records_of(staged, effective_deliveries)
        .groupBy(col("week_start").alias("upload_period"), "attempt_type")
        .agg(
            count("*").alias("attempts"),
            count_if(grade.isNull()).alias("ungraded"),
            (count_if(flag_from_number(col("is_correct"))) / count("*")).alias(
                "loaded_ratio"
            ),
            try_divide(count_if(grade), count(grade)).alias("graded_ratio"),
        )
        .withColumn("bias", col("loaded_ratio") - col("graded_ratio"))
    )


def preview_reload(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the rows per week that replacing ``stored`` with ``incoming`` would add and remove, including duplicates.

    ``status`` is missing if nothing is stored, current if a reload would change only IDs, and outdated otherwise.
    """
    row_counts = (
        stored.select(*ATTEMPT_VALUE_COLUMNS, lit(True).alias("is_stored"))
        .union(incoming.select(*ATTEMPT_VALUE_COLUMNS, lit(False)))
        .groupBy(*ATTEMPT_VALUE_COLUMNS)
        .agg(
            count_if("is_stored").alias("stored"),
            count_if(~col("is_stored")).alias("incoming"),
        )
    )
    count_delta = col("incoming") - col("stored")
    weekly_diff = row_counts.groupBy("upload_period").agg(
        F.sum("stored").alias("stored_rows"),
        F.sum(greatest(count_delta, lit(0))).alias("rows_added"),
        F.sum(greatest(-count_delta, lit(0))).alias("rows_removed"),
    )
    status = (
        when(col("stored_rows") == 0, "missing")
        .when(col("rows_added") + col("rows_removed") == 0, "current")
        .otherwise("outdated")
    )
    return weekly_diff.withColumn("status", status)


def correction_impact(corrections: DataFrame, raw: DataFrame) -> DataFrame:
    """Summarize how upserting ``corrections`` (one row per ID) would change each affected week's rows and metrics."""
    # Semi-join first so that only the few corrected rows reach the second join, which carries the wide text columns.
    existing = raw.join(corrections.select("id"), "id", "left_semi").select(
        "id", struct(*ATTEMPT_VALUE_COLUMNS).alias("old")
    )
    row_pairs = corrections.select(
        "id", struct(*ATTEMPT_VALUE_COLUMNS).alias("new")
    ).join(existing, "id", "left")
    change_expr = (
        when(col("old").isNull(), "inserted")
        .when(col("old") == col("new"), "unchanged")
        .when(col("old.upload_period") == col("new.upload_period"), "rewritten")
        .otherwise("moved")
    )
    # Each correction adds its new row (+1) and retracts its old row (-1), possibly in a different week.
    deltas = row_pairs.select(
        change_expr.alias("change"),
        stack(lit(2), lit(1), col("new"), lit(-1), col("old")).alias("sign", "row"),
    ).select("change", "sign", "row.upload_period", "row.is_correct")
    change = col("change")
    is_added = col("sign") > 0
    return (
        deltas.dropna(subset="upload_period")
        .groupBy("upload_period")
        .agg(
            *(
                count_if(is_added & (change == name)).alias(name)
                for name in ("inserted", "unchanged", "rewritten")
            ),
            count_if(is_added & (change == "moved")).alias("moved_in"),
            count_if(~is_added & (change == "moved")).alias("moved_out"),
            F.sum("sign").alias("attempts_change"),
            F.sum(when(is_correct(), col("sign")).otherwise(0)).alias("correct_change"),
        )
    )
