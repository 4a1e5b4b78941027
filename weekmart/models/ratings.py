"""Jointly estimate learner ability and task difficulty with a Rasch model.

A learner's first graded submit on a task is correct with probability ``1 / (1 + exp(difficulty - ability))``,
and every rating has a standard normal prior. Both kinds of rating stay in DataFrames. Each iteration joins the
difficulties to the observations, solves each ability exactly within the learner's partition, and aggregates a
Newton step per task. Anderson acceleration (Walker and Ni, 2011) then combines the latest steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    exp,
    inline,
    lit,
    log1p,
    signum,
    size,
    struct,
    zeroifnull,
)

from weekmart.analytics.tasks import aggregate_learner_tasks
from weekmart.functions.flags import is_submit
from weekmart.operators.sizing import split_count
from weekmart.scratch import Workspace, materialize
from weekmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum distance between a rating and its optimum at convergence.
TOLERANCE = 2e-3

MAX_ITERATIONS = 1_000
ANDERSON_HISTORY_SIZE = 4


def rate_learners_and_tasks(raw_df: DataFrame) -> DataFrame:
    """Return one row per observed user or task, with its ``observations`` count and ``strength``, exp(rating)."""
    first_submits_df = aggregate_learner_tasks(
        raw_df.filter(is_submit() & col("is_correct").isNotNull())
    )
    correct = col("first_is_correct").cast("double").alias("correct")
    with Workspace(raw_df.sparkSession) as workspace:
        stored_df = workspace.store(
            first_submits_df.select("lti_user_id", "task", correct), "observations"
        )
        # Partition by learner to avoid a shuffle per iteration. Lost partitions are re-read from the stored table.
        observations_df = stored_df.repartition(
            max(split_count(stored_df), 1), "lti_user_id"
        ).persist()
        try:
            tasks_df = _fit_difficulties(observations_df, workspace)
            learners_df = _fit_abilities(observations_df, tasks_df)
            ratings_df = learners_df.select(
                lit("user"), "lti_user_id", size("observed"), exp("ability")
            ).union(
                tasks_df.select(lit("task"), "task", "observations", exp("difficulty"))
            )
            return materialize(
                ratings_df.toDF("kind", "name", "observations", "strength"), "ratings"
            )
        finally:
            observations_df.unpersist()


def _fit_difficulties(observations_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each ``task`` with its ``observations``, fitted ``difficulty`` and step ``history`` (latest first)."""
    tasks_df = (
        observations_df.select("task")
        .distinct()
        .withColumns({"difficulty": lit(0.0), "history": array()})
    )
    gram_matrix = np.empty((0, 0))
    min_squared_norm = np.inf
    for _ in range(MAX_ITERATIONS):
        history_size = min(len(gram_matrix) + 1, ANDERSON_HISTORY_SIZE)
        latest_step = struct("step", (col("difficulty") + col("step")).alias("end"))
        steps_df = tasks_df.select("task", "history").join(
            _compute_newton_steps(observations_df, tasks_df), "task"
        )
        history = F.slice(concat(array(latest_step), "history"), 1, history_size)
        tasks_df = workspace.store(steps_df.withColumn("history", history), "tasks")

        dot_products = (
            F.sum(col("step") * col("history.step")[lag]) for lag in range(history_size)
        )
        max_error, *dot_products = tasks_df.agg(
            zeroifnull(F.max("error")), *dot_products
        ).first()
        if max_error <= TOLERANCE:
            return tasks_df
        gram_matrix = np.pad(gram_matrix, (1, 0))[:history_size, :history_size]
        gram_matrix[0] = gram_matrix[:, 0] = dot_products
        min_squared_norm = min(min_squared_norm, gram_matrix[0, 0])
        if gram_matrix[0, 0] > 4 * min_squared_norm:
            # Restart the acceleration when it diverges. Unaccelerated steps always converge.
            gram_matrix = gram_matrix[:1, :1]
            min_squared_norm = np.inf
        tasks_df = tasks_df.withColumn("difficulty", _anderson_mix(gram_matrix))
    raise RuntimeError(f"the ratings did not settle in {MAX_ITERATIONS} passes")


def _anderson_mix(gram_matrix: np.ndarray) -> Column:
    """Average the latest steps' endpoints, using the weights that minimise the norm of the combined step."""
    weights = np.linalg.solve(
        gram_matrix + 1e-9 * np.diag(gram_matrix.diagonal()), np.ones(len(gram_matrix))
    )
    return sum(
        col("history.end")[lag] * float(weight)
        for lag, weight in enumerate(weights / weights.sum())
    )


def _compute_newton_steps(observations_df: DataFrame, tasks_df: DataFrame) -> DataFrame:
    """Compute a difficulty ``step`` per task. The maximum ``error`` bounds every distance to the optimum.

    With optimal abilities, the Hessian has no positive off-diagonal entries, so the bound is the gradient
    divided by the Hessian's row sum. Damping a step s to log(1 + s) prevents overshooting.
    """
    rated_df = _fit_abilities(observations_df, tasks_df).select(
        "ability", "precision", inline("observed")
    )
    p_correct = 1 / (1 + exp(col("difficulty") - col("ability")))
    variance = p_correct * (1 - p_correct)
    gradient = F.sum(col("correct") - p_correct) + col("difficulty")
    step = -gradient / (F.sum(variance - variance * variance / col("precision")) + 1)
    return rated_df.groupBy("task", "difficulty").agg(
        count("*").alias("observations"),
        (signum(step) * log1p(F.abs(step))).alias("step"),
        (F.abs(gradient) / (F.sum(variance / col("precision")) + 1)).alias("error"),
    )


def _fit_abilities(observations_df: DataFrame, tasks_df: DataFrame) -> DataFrame:
    """Fit each learner's ``ability`` and its ``precision``. ``observed`` holds at most one entry per task."""
    observed = collect_list(struct("task", "difficulty", "correct")).alias("observed")
    joined_df = observations_df.join(tasks_df.select("task", "difficulty"), "task")
    learners_df = joined_df.groupBy("lti_user_id").agg(
        observed, F.sum("correct").alias("solved")
    )
    fit = arrow_udf(_solve_abilities, "ability double, precision double")(
        "observed.difficulty", "solved"
    )
    return learners_df.withColumn("fit", fit).select("lti_user_id", "observed", "fit.*")


def _solve_abilities(difficulties: pa.Array, solved: pa.Array) -> pa.Array:
    """Solve for the abilities of a batch of learners using vectorised, damped Newton steps."""
    learner_idx = difficulties.value_parent_indices().to_numpy()
    difficulty = difficulties.flatten().to_numpy()
    ability = np.zeros(len(solved))
    while True:
        p_correct = 1 / (1 + np.exp(difficulty - ability[learner_idx]))
        precision = np.bincount(learner_idx, p_correct * (1 - p_correct)) + 1
        step = (
            solved.to_numpy() - np.bincount(learner_idx, p_correct) - ability
        ) / precision
        ability += np.sign(step) * np.log1p(np.abs(step))
        if np.abs(step).max(initial=0) < 1e-6:
            return pa.StructArray.from_arrays(
                [ability, precision], ["ability", "precision"]
            )
