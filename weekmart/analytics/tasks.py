"""Courses and tasks, as named in each attempt's passback text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    min_by,
    struct,
    try_divide,
    when,
)

from weekmart.analytics.pace import filter_timed_attempts
from weekmart.functions.flags import is_correct, is_submit
from weekmart.functions.passback import (
    course,
    extract_passback_value,
    extract_task_id,
    with_required_passback_fields,
)
from weekmart.operators.graphs import page_rank
from weekmart.operators.sequences import (
    preceding_rows_window,
    slice_sequences,
    sum_preceding,
    with_previous_row,
)
from weekmart.scratch import materialize

# A learner's attempts in the order in which they were made.
ATTEMPT_ORDER = ("created_at", "id")


def filter_task_attempts(raw: DataFrame) -> DataFrame:
    """The attempts of a known learner on a known ``task``."""
    return with_required_passback_fields(
        raw.filter(col("lti_user_id").isNotNull()), task=extract_task_id()
    )


def parse_passback_params(raw: DataFrame) -> DataFrame:
    """Each attempt's course, task and grade-return address, and whether it has all of them."""
    fields = {
        "course": course(),
        "task": extract_task_id(),
        "sourced_id": extract_passback_value("lis_result_sourcedid"),
        "outcome_url": extract_passback_value("lis_outcome_service_url"),
    }
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in fields))
    return raw.withColumns(fields).select(
        "id", *fields, is_complete.alias("is_complete")
    )


def attempts_until_solved(raw: DataFrame) -> DataFrame:
    """When each learner started and solved each task, and the runs and submits that it took."""
    keys = ["lti_user_id", "task"]
    attempts = filter_task_attempts(filter_timed_attempts(raw)).select(
        *keys,
        col("created_at").alias("started_at"),
        "id",
        when(is_submit() & is_correct(), col("created_at")).alias("solved_at"),
        col("attempt_type").eqNullSafe("run").cast("int").alias("runs"),
        is_submit().cast("int").alias("submits"),
    )
    order = ["started_at", "id"]
    slices = _aggregate_until_solved(
        slice_sequences(attempts, keys, order), [*keys, "slice"], order
    )
    return _aggregate_until_solved(slices, keys, ["slice"])


def _aggregate_until_solved(
    efforts: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add up each key's efforts, be they attempts or whole slices, as far as the first that solves."""
    return (
        efforts.withColumn(
            "earlier_solves",
            count("solved_at").over(preceding_rows_window(keys, order)),
        )
        .filter(col("earlier_solves") == 0)
        .groupBy(*keys)
        .agg(
            F.min("started_at").alias("started_at"),
            F.min("solved_at").alias("solved_at"),
            F.sum("runs").alias("runs"),
            F.sum("submits").alias("submits"),
        )
    )


def aggregate_learner_tasks(raw: DataFrame) -> DataFrame:
    """Each learner's submits on each task that they touched, and whether the first one was correct."""
    undated_last = struct(col("created_at").isNull(), *ATTEMPT_ORDER)
    return (
        filter_task_attempts(raw)
        .groupBy("lti_user_id", "task")
        .agg(
            count_if(is_submit()).alias("submits"),
            count_if(is_submit() & is_correct()).alias("correct_submits"),
            min_by(is_correct(), when(is_submit(), undated_last)).alias(
                "first_is_correct"
            ),
        )
    )


def task_funnel(raw: DataFrame) -> DataFrame:
    """How many learners open each task, submit, solve it, and solve it at the first try."""
    return (
        aggregate_learner_tasks(raw)
        .groupBy("task")
        .agg(
            count("*").alias("learners"),
            count_if(col("submits") > 0).alias("submitters"),
            count_if(col("correct_submits") > 0).alias("solvers"),
            count_if("first_is_correct").alias("first_try_solvers"),
            try_divide(F.sum("correct_submits"), F.sum("submits")).alias(
                "correct_ratio"
            ),
        )
    )


def course_gradebook(raw: DataFrame) -> DataFrame:
    """Each learner's tried and solved tasks in each course, and their standing in it; ties share one.

    Standings come from a histogram of scores, so no task has to sort all the learners of a course.
    """
    grades = materialize(
        with_required_passback_fields(filter_task_attempts(raw), course=course())
        .groupBy("course", "lti_user_id", "task")
        .agg(
            bool_or(is_submit() & is_correct()).alias("is_solved"),
            F.max("created_at").alias("last_at"),
        )
        .groupBy("course", "lti_user_id")
        .agg(
            count("*").alias("tasks_tried"),
            count_if("is_solved").alias("tasks_solved"),
            F.max("last_at").alias("last_attempt_at"),
        ),
        "grades",
    )
    ahead = sum_preceding("count", ["course"], [desc("tasks_solved")])
    standings = (
        grades.groupBy("course", "tasks_solved")
        .count()
        .withColumn("standing", ahead + 1)
    )
    return grades.join(
        materialize(standings, "standings"), ["course", "tasks_solved"]
    ).select(*grades.columns, "standing")


def extract_task_transitions(raw: DataFrame) -> DataFrame:
    """Every time that a learner turned to another task. ``from_task`` is null for their first one."""
    attempts = filter_task_attempts(filter_timed_attempts(raw)).select(
        "lti_user_id", *ATTEMPT_ORDER, "task"
    )
    return (
        with_previous_row(attempts, ["lti_user_id"], ATTEMPT_ORDER)
        .select(
            "lti_user_id",
            col("previous.task").alias("from_task"),
            col("task").alias("to_task"),
        )
        .filter(~col("from_task").eqNullSafe(col("to_task")))
    )


def task_transitions(raw: DataFrame) -> DataFrame:
    """How often, and by how many learners, each task is followed directly by each other task."""
    return (
        extract_task_transitions(raw)
        .filter(col("from_task").isNotNull())
        .groupBy("from_task", "to_task")
        .agg(count("*").alias("moves"), count_distinct("lti_user_id").alias("learners"))
        .withColumn(
            "share", col("moves") / F.sum("moves").over(Window.partitionBy("from_task"))
        )
    )


def task_flow_rank(raw: DataFrame) -> DataFrame:
    """How central each task is to learners' paths: its PageRank in the graph of moves between tasks."""
    steps = (
        extract_task_transitions(raw)
        .groupBy("from_task", "to_task")
        .count()
        .toDF("source", "target", "weight")
    )
    steps = materialize(steps, "steps")
    is_move = col("source").isNotNull()
    tasks = steps.groupBy(col("target").alias("node")).agg(
        F.sum(when(is_move, col("weight")).otherwise(0)).alias("moves_in")
    )
    return tasks.join(
        page_rank(tasks, steps.filter(is_move)), "node"
    ).withColumnRenamed("node", "task")
