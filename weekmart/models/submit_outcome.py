"""Predict the probability that a learner's submit on a task is correct."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, zeroifnull

from weekmart.analytics.activity import aggregate_attempt_counts
from weekmart.functions.flags import is_submit
from weekmart.functions.passback import extract_task_id
from weekmart.scratch import materialize

# Shrinkage pseudo-count: each task or learner effect is fitted as if it had this many extra zero-residual submits.
PRIOR_SUBMITS = 10

# Predictions are clipped to [MARGIN, 1 - MARGIN].
MARGIN = 0.02


def predict_submit_outcome(raw_df: DataFrame, train_before: date) -> DataFrame:
    """Train on graded submits before ``train_before`` and predict ``p_correct`` for the remaining ones.

    The prediction is the overall correct rate, plus a task effect, plus a learner effect fitted to the
    remaining residuals. An unseen or null task or learner has an effect of zero.
    """
    submits_df = raw_df.filter(is_submit() & col("is_correct").isNotNull()).withColumn(
        "task", extract_task_id()
    )
    is_training = col("upload_period") < train_before
    history_df = materialize(
        aggregate_attempt_counts(submits_df.filter(is_training), "lti_user_id", "task"),
        "history",
    )
    correct_count, attempt_count = history_df.agg(
        F.sum("correct"), F.sum("attempts")
    ).first()

    base_rate = lit(correct_count / attempt_count if attempt_count else 0.5)
    task_effects_df = _fit_effects(history_df, "task", base_rate, "task_effect")
    task_rate = base_rate + zeroifnull("task_effect")
    learner_effects_df = _fit_effects(
        history_df.join(task_effects_df, "task", "left"),
        "lti_user_id",
        task_rate,
        "user_effect",
    )
    p_correct = least(
        greatest(task_rate + zeroifnull("user_effect"), lit(MARGIN)), lit(1 - MARGIN)
    )
    return (
        submits_df.filter(~is_training)
        .join(task_effects_df, "task", "left")
        .join(learner_effects_df, "lti_user_id", "left")
        .select("id", "is_correct", p_correct.alias("p_correct"))
    )


def _fit_effects(
    history_df: DataFrame, key: str, expected_rate: Column, name: str
) -> DataFrame:
    residual_sum = F.sum(col("correct") - col("attempts") * expected_rate)
    return materialize(
        history_df.groupBy(key).agg(
            (residual_sum / (F.sum("attempts") + PRIOR_SUBMITS)).alias(name)
        ),
        name,
    )
