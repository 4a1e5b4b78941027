"""Recommend unattempted tasks to each learner.

Every task has a ranked list of the tasks that learners started soon after it. An additional global list
ranks all tasks by popularity. Recommendations are drawn from these lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
)

from weekmart.analytics.tasks import filter_task_attempts
from weekmart.scratch import materialize

# Number of subsequently started tasks that count as transitions from a task. The weight halves with each step.
STEPS_AHEAD = 3

# Number of a learner's latest tasks that seed recommendations. The weight halves with each older task.
LATEST_TASKS = 2

# Smoothing term that prevents overconfident probabilities for tasks with transitions from only a few learners.
PRIOR_WEIGHT = 2.0

# Key of the global popularity list. It cannot collide with a task, because task names are never empty.
_ALL_TASKS = ""


def recommend_next_tasks(history_df: DataFrame, top_k: int = 5) -> DataFrame:
    """Recommend the unattempted tasks that others most often started after each learner's latest tasks.

    Any remaining slots are filled with the most popular tasks. ``place`` 1 is the top recommendation.
    """
    attempted_df = materialize(_get_attempted_tasks(history_df), "tried")
    candidates_df = _generate_candidates(
        attempted_df, materialize(_build_ranked_lists(attempted_df), "lists"), top_k
    )
    rank_window = Window.partitionBy("lti_user_id").orderBy(desc("score"), "task")
    return (
        candidates_df.unionByName(
            attempted_df.select("lti_user_id", "task", "recency"),
            allowMissingColumns=True,
        )
        .repartition("lti_user_id")
        .groupBy("lti_user_id", "task")
        .agg(F.max("score").alias("score"), (count("recency") == 0).alias("is_untried"))
        .filter("is_untried")
        .select("lti_user_id", row_number().over(rank_window).alias("place"), "task")
        .filter(col("place") <= top_k)
    )


def _get_attempted_tasks(history_df: DataFrame) -> DataFrame:
    """Return one row per learner and task, with the tasks started ``next`` and a ``recency`` rank (1 is latest)."""
    # Order by upload period first, because some learners' clocks are off by years.
    grouped_by_week = filter_task_attempts(history_df).groupBy(
        "lti_user_id", "task", "upload_period"
    )
    learner_window = Window.partitionBy("lti_user_id")
    start_window = learner_window.orderBy("first_at", "task")
    return (
        grouped_by_week.agg(
            F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")
        )
        .groupBy("lti_user_id", "task")
        .agg(
            F.min(struct("upload_period", "first_at")).alias("first_at"),
            F.max(struct("upload_period", "last_at")).alias("last_at"),
        )
        .select(
            "lti_user_id",
            "task",
            array(
                *(
                    lead("task", step + 1).over(start_window)
                    for step in range(STEPS_AHEAD)
                )
            ).alias("next"),
            row_number()
            .over(learner_window.orderBy(desc("last_at"), "task"))
            .alias("recency"),
            count("*").over(learner_window).cast("int").alias("tasks_tried"),
        )
    )


def _build_ranked_lists(attempted_df: DataFrame) -> DataFrame:
    """Rank each ``list``'s tasks. Scores are transition probabilities; the global list's are negative to sort last."""
    transitions_df = attempted_df.select(
        col("task").alias("list"), posexplode("next").alias("skipped", "task")
    )
    all_tasks_df = attempted_df.select(lit(_ALL_TASKS), lit(0), "task")
    list_window = Window.partitionBy("list")
    probability = col("weight") / (F.sum("weight").over(list_window) + PRIOR_WEIGHT)
    return (
        transitions_df.dropna(subset="task")
        .union(all_tasks_df)
        .groupBy("list", "task")
        .agg(F.sum(F.pow(0.5, "skipped")).alias("weight"))
        .withColumn(
            "rank", row_number().over(list_window.orderBy(desc("weight"), "task"))
        )
        .withColumn(
            "score",
            when(col("list") == _ALL_TASKS, -col("rank")).otherwise(probability),
        )
    )


def _generate_candidates(
    attempted_df: DataFrame, ranked_lists_df: DataFrame, top_k: int
) -> DataFrame:
    """Return scored candidates from the top of each list that applies to a learner.

    Each list is truncated to the learner's attempted task count plus ``top_k``. This leaves enough
    unattempted tasks that no lower-ranked entry could be recommended.
    """
    latest_df = attempted_df.filter(col("recency") <= LATEST_TASKS).withColumnRenamed(
        "task", "list"
    )
    fallback_df = latest_df.filter(col("recency") == 1).withColumn(
        "list", lit(_ALL_TASKS)
    )
    return (
        latest_df.union(fallback_df)
        .withColumn("rank", explode(sequence(lit(1), col("tasks_tried") + top_k)))
        .join(ranked_lists_df, ["list", "rank"])
        .select(
            "lti_user_id", "task", (col("score") * F.pow(0.5, "recency")).alias("score")
        )
    )
