"""Approximate distinct counts and heavy hitters using mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    stack,
    when,
    xxhash64,
)

from weekmart.analytics.activity import lookback_window
from weekmart.functions.passback import extract_task_id
from weekmart.operators.tables import TableSpec

# HyperLogLog with 2^15 registers: at most 32 KB per week, with a standard error of about 0.6%.
REGISTER_BITS = 15

# With this many counters, the frequent-items sketch error is below 0.05% of the total count.
MAX_TRACKED_ITEMS = 4_000

# Per-partition sketches are first merged into this many groups, so no single Spark task merges them all.
MERGE_GROUPS = 256

WEEKLY_SKETCHES = TableSpec(
    "weekly_learner_sketches",
    {"upload_period": "date", "attempts": "bigint", "learners": "binary"},
    partition_by="upload_period",
    key=("upload_period",),
)


def build_weekly_sketches(raw: DataFrame) -> DataFrame:
    """Build one ``WEEKLY_SKETCHES`` row per week. Only new or reloaded weeks need to be recomputed."""
    # Hash the user ID because the sketch ignores empty strings.
    user_hash = when(col("lti_user_id").isNotNull(), xxhash64("lti_user_id"))
    return (
        raw.withColumn("merge_group", pmod(spark_partition_id(), lit(MERGE_GROUPS)))
        .groupBy("upload_period", "merge_group")
        .agg(
            count("*").alias("attempts"),
            hll_sketch_agg(user_hash, REGISTER_BITS).alias("learners"),
        )
        .groupBy("upload_period")
        .agg(
            F.sum("attempts").alias("attempts"),
            hll_union_agg("learners").alias("learners"),
        )
    )


def active_learners(sketches: DataFrame) -> DataFrame:
    """Estimate weekly, rolling four-week and cumulative distinct learner counts."""
    merged_sketch = hll_union_agg("learners")
    return sketches.select(
        "upload_period",
        "attempts",
        hll_sketch_estimate("learners").alias("week_learners"),
        hll_sketch_estimate(merged_sketch.over(lookback_window(21))).alias(
            "four_week_learners"
        ),
        hll_sketch_estimate(merged_sketch.over(Window.orderBy("upload_period"))).alias(
            "total_learners"
        ),
    )


def week_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate learner union and intersection sizes for each pair of weeks, joining sketches rather than learners."""
    weeks = sketches.select(
        row_number().over(Window.orderBy("upload_period")), "upload_period", "learners"
    )
    earlier = weeks.toDF("earlier_no", "earlier_week", "earlier")
    later = (
        weeks.toDF("later_no", "later_week", "later")
        .filter(col("later_no") > 1)
        .withColumn("earlier_no", explode(sequence(lit(1), col("later_no") - 1)))
    )
    union_size = col("either_learners")
    intersection_size = (
        hll_sketch_estimate("earlier") + hll_sketch_estimate("later") - union_size
    )
    return (
        later.join(earlier, "earlier_no")
        .withColumn(
            "either_learners", hll_sketch_estimate(hll_union("earlier", "later"))
        )
        .withColumn(
            "both_learners", greatest(least(intersection_size, union_size), lit(0))
        )
        .select("earlier_week", "later_week", "either_learners", "both_learners")
    )


def heavy_hitters(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find users and tasks with at least ``min_share`` of the attempts, in one pass with bounded memory.

    The threshold is lowered by 25% so that sketch error cannot cause false negatives.
    """
    values = raw.select(
        pmod(spark_partition_id(), lit(MERGE_GROUPS)).alias("merge_group"),
        stack(
            lit(2), lit("user"), col("lti_user_id"), lit("task"), extract_task_id()
        ).alias("kind", "value"),
    ).dropna(subset="value")
    threshold = 0.75 * min_share
    max_items = max(MAX_TRACKED_ITEMS, int(40 / min_share))
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items}), {int(2 / threshold)})"
    )
    return (
        values.groupBy("kind", "merge_group")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate(value, {max_items})").alias("sketch"),
        )
        .groupBy("kind")
        .agg(F.sum("total").alias("total"), top_items.alias("top"))
        .select("kind", inline("top").alias("value", "attempts"), "total")
        .filter(col("attempts") >= threshold * col("total"))
    )
