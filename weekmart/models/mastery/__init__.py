"""Estimate how quickly learners master each course using knowledge tracing (Corbett and Anderson, 1995).

A learner starts in the mastered state with probability ``p_start``, transitions to it after each submit with
``p_learn``, and never leaves it. Learners in that state fail with ``p_slip``; others succeed with ``p_guess``.

``pieces`` chunks the sequences once, ``likelihood`` evaluates candidate parameters in one pass over them,
and ``search`` chooses the next candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, size, struct

from weekmart.models.mastery.likelihood import compute_log_likelihoods
from weekmart.models.mastery.pieces import build_sequence_chunks
from weekmart.models.mastery.search import newton_search
from weekmart.scratch import materialize
from weekmart.session import create_local_dataframe

# A fit has converged when no step improves the log-likelihood per submit by more than this.
TOLERANCE = 2e-5

# Courses fitted per batch. Bounds the data sent to Spark tasks and collected on the driver.
COURSE_BATCH_SIZE = 2_000

_RESULT_SCHEMA = (
    "course string, submits bigint, p_start double, p_learn double, p_guess double, p_slip double, "
    "log_likelihood double"
)


def fit_course_mastery(
    raw_df: DataFrame, courses_at_once: int = COURSE_BATCH_SIZE
) -> DataFrame:
    """Fit each course's maximum-likelihood parameters to its learners' time-ordered graded submits."""
    spark = raw_df.sparkSession
    chunks_df = build_sequence_chunks(raw_df)
    correct_count = F.sum(col("copies") * size(array_remove("outcomes", False))).alias(
        "rights"
    )
    incorrect_count = F.sum(col("copies") * size(array_remove("outcomes", True))).alias(
        "wrongs"
    )
    course_rows = (
        chunks_df.groupBy("course")
        .agg(struct(correct_count, incorrect_count))
        .toLocalIterator()
    )
    result_dfs = [create_local_dataframe(spark, [], _RESULT_SCHEMA)]
    while course_totals := dict(islice(course_rows, courses_at_once)):
        rows = _fit_courses(
            chunks_df.filter(col("course").isin(*course_totals)), course_totals
        )
        result_dfs.append(
            materialize(create_local_dataframe(spark, rows, _RESULT_SCHEMA), "mastery")
        )
    return reduce(DataFrame.union, result_dfs)


def _fit_courses(
    chunks_df: DataFrame, course_totals: Mapping[str, Row]
) -> Iterator[tuple]:
    """Run the courses' searches in lockstep so they share one pass over the data per iteration."""
    submit_counts = {
        course: total.rights + total.wrongs for course, total in course_totals.items()
    }
    searches = {
        course: newton_search(TOLERANCE * count)
        for course, count in submit_counts.items()
    }
    candidates = {course: next(searches[course]) for course in searches}
    while candidates:
        for course, log_likelihoods in compute_log_likelihoods(
            chunks_df, dict(candidates), course_totals
        ).items():
            try:
                candidates[course] = searches[course].send(log_likelihoods)
            except StopIteration as stop:
                del candidates[course]
                parameters, log_likelihood = stop.value
                yield course, submit_counts[course], *parameters, log_likelihood
