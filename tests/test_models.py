"""Validate fitted models against brute-force reference implementations and holdout weeks."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    WEEK_1,
    WEEK_3,
    assert_same_rows,
    attempt,
    parse_passback_value,
    make_raw_df,
    rows,
)
from weekmart.models import (
    dropout,
    mastery,
    next_tasks,
    ratings,
    segments,
    submit_outcome,
    task_load,
    unusual,
)
from weekmart.models.mastery.search import UPPER_BOUNDS, LOWER_BOUNDS
from weekmart.operators.sequences import SLICE_ROWS_SETTING
from weekmart.operators.sizing import BROADCAST_BYTES_SETTING
from weekmart.schemas import RAW_STATS
from weekmart.session import create_local_dataframe, temporary_settings

HOLDOUT_WEEK = date(2024, 1, 15)
FORECAST_WEEK = date(2024, 2, 5)


@pytest.fixture(scope="module", params=["ordinary", "awkward"])
def raw(request, spark, stored_attempts):
    if request.param == "ordinary":
        return stored_attempts
    return create_local_dataframe(
        spark, generate_edge_case_tables()["raw_stats"], RAW_STATS.schema
    )


def task_of(row) -> str | None:
    return parse_passback_value(row.passback_params, "resource_link_id")


def get_graded_submits(raw) -> list:
    submits = raw.where(
        "attempt_type = 'submit' AND lti_user_id IS NOT NULL AND is_correct IS NOT NULL"
    ).collect()
    return sorted(submits, key=lambda row: (row.created_at or datetime.max, row.id))


def assert_optimal_ratings(raw, fitted):
    first_outcomes = {}
    for row in filter(task_of, get_graded_submits(raw)):
        first_outcomes.setdefault(
            (("user", row.lti_user_id), ("task", task_of(row))), row.is_correct
        )
    counts = Counter(entity for pair in first_outcomes for entity in pair)
    columns = {entity: i for i, entity in enumerate(counts)}
    design, coefs = np.zeros((len(first_outcomes), len(columns))), np.zeros(
        len(columns)
    )
    for i, (user, task) in enumerate(first_outcomes):
        design[i, [columns[user], columns[task]]] = 1, -1
    for _ in range(12):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = (design.T * probs * (1 - probs)) @ design + np.eye(len(coefs))
        coefs -= np.linalg.solve(
            hessian, design.T @ (probs - list(first_outcomes.values())) + coefs
        )
    assert {
        (kind, name): (count, strength)
        for kind, name, count, strength in fitted.collect()
    } == {
        entity: (counts[entity], pytest.approx(math.exp(coefs[i]), rel=0.005))
        for entity, i in columns.items()
    }


def test_ratings_minimize_regularized_loss(raw):
    assert_optimal_ratings(raw, ratings.rate_learners_and_tasks(raw))


def test_ratings_handle_always_solved_task_and_always_failing_learner(spark):
    attempts = [attempt(f"u{n}", "easy") for n in range(400)] + [
        attempt("lost", f"t{n}", False) for n in range(300)
    ]
    raw = make_raw_df(spark, attempts)
    assert_optimal_ratings(raw, ratings.rate_learners_and_tasks(raw))


def test_ratings_are_optimal_with_broadcast_disabled(spark):
    raw = make_raw_df(
        spark, [attempt(user, task, user < task) for user in "abd" for task in "bce"]
    )
    with temporary_settings(
        spark,
        {BROADCAST_BYTES_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        assert_optimal_ratings(raw, ratings.rate_learners_and_tasks(raw))


def forward_log_likelihood(sequences, p_init, p_learn, p_guess, p_slip) -> float:
    total = 0.0
    for outcomes in sequences:
        p_mastery = p_init
        for is_correct in outcomes:
            p_joint = p_mastery * (1 - p_slip if is_correct else p_slip)
            p_outcome = p_joint + (1 - p_mastery) * (
                p_guess if is_correct else 1 - p_guess
            )
            total += math.log(p_outcome)
            p_mastery = p_joint / p_outcome + (1 - p_joint / p_outcome) * p_learn
    return total


def assert_optimal_mastery_params(raw, fitted):
    by_course = defaultdict(lambda: defaultdict(list))
    for row in get_graded_submits(raw):
        if row.created_at and (
            course := parse_passback_value(row.passback_params, "context_id")
        ):
            by_course[course][row.lti_user_id].append(row.is_correct)
    assert sorted(row.course for row in fitted) == sorted(by_course)
    for course, submit_count, *params, log_likelihood in fitted:
        sequences = by_course[course].values()
        assert submit_count == sum(map(len, sequences))
        assert all(LOWER_BOUNDS <= params) and all(UPPER_BOUNDS >= params)
        assert log_likelihood == pytest.approx(
            forward_log_likelihood(sequences, *params), rel=1e-8
        )
        for delta in np.vstack([np.eye(4), -np.eye(4)]) / 100:
            perturbed = np.clip(params + delta, LOWER_BOUNDS, UPPER_BOUNDS)
            assert (
                forward_log_likelihood(sequences, *perturbed)
                <= log_likelihood + 1e-4 * submit_count
            )


@pytest.mark.parametrize("slice_rows", [5, 10**9])
def test_mastery_params_maximize_exact_likelihood(spark, raw, slice_rows):
    with temporary_settings(spark, {SLICE_ROWS_SETTING: str(slice_rows)}):
        assert_optimal_mastery_params(
            raw, mastery.fit_course_mastery(raw, courses_at_once=7).collect()
        )


def test_mastery_recovers_params_from_simulated_data(spark):
    rng, attempts = random.Random(5), []
    for user, length in [*((f"u{i}", 12) for i in range(1_500)), ("guest", 3_000)]:
        has_mastered = rng.random() < 0.2
        for second in range(length):
            attempts.append(
                attempt(
                    user,
                    correct=rng.random() < (0.9 if has_mastered else 0.25),
                    seconds=second,
                )
            )
            has_mastered = has_mastered or rng.random() < 0.15
    raw = make_raw_df(spark, attempts)
    with temporary_settings(spark, {SLICE_ROWS_SETTING: "700"}):
        fitted = mastery.fit_course_mastery(raw).collect()
    assert_optimal_mastery_params(raw, fitted)
    assert fitted[0][2:6] == pytest.approx((0.2, 0.15, 0.25, 0.1), abs=0.04)


def test_dropout_labels_use_future_activity_without_feature_leakage(raw):
    examples = dropout.build_dropout_examples(raw)
    active_user_weeks = set(
        raw.select("lti_user_id", "upload_period").dropna().collect()
    )
    assert rows(examples.drop("features")) == rows(
        (
            user,
            week,
            not any(
                (user, week + timedelta(days)) in active_user_weeks
                for days in range(1, 15)
            ),
        )
        for user, week in active_user_weeks
    )
    is_history = col("upload_period") <= HOLDOUT_WEEK
    history_examples = dropout.build_dropout_examples(raw.where(is_history))
    assert rows(examples.where(is_history).drop("lapsed")) == rows(
        history_examples.drop("lapsed")
    )


def test_dropout_risk_meets_auc_threshold_and_is_calibrated(stored_attempts):
    scored = dropout.predict_dropout(
        stored_attempts, WEEK_1, HOLDOUT_WEEK, date(2024, 1, 29)
    ).toPandas()
    lapsed_risk = scored.risk[scored.lapsed].to_numpy()
    retained_risk = scored.risk[~scored.lapsed].to_numpy()
    assert (lapsed_risk[:, None] > retained_risk).mean() > 0.65
    assert scored.risk.mean() == pytest.approx(scored.lapsed.mean(), abs=0.06)


def test_dropout_risk_handles_single_class_training_data(spark):
    raw = make_raw_df(spark, [attempt(week=WEEK_1), attempt(week=WEEK_3)])
    assert rows(dropout.predict_dropout(raw, WEEK_1, WEEK_3, WEEK_3)) == [
        ("ann", WEEK_3, True, 1 / 3)
    ]


def test_all_holdout_submits_are_scored_without_label_leakage(raw):
    is_holdout = col("upload_period") >= HOLDOUT_WEEK
    predicted = submit_outcome.predict_submit_outcome(raw, HOLDOUT_WEEK)
    examples = (
        raw.where(is_holdout)
        .where("attempt_type = 'submit'")
        .select("id", "is_correct")
        .dropna()
    )
    assert rows(predicted.where("p_correct BETWEEN 0 AND 1").drop("p_correct")) == rows(
        examples
    )
    flipped = submit_outcome.predict_submit_outcome(
        raw.withColumn("is_correct", raw.is_correct != is_holdout), HOLDOUT_WEEK
    )
    assert_same_rows(flipped.drop("is_correct"), predicted.drop("is_correct"))


def test_submit_predictions_beat_base_rate_brier_score(stored_attempts):
    scored = submit_outcome.predict_submit_outcome(
        stored_attempts, HOLDOUT_WEEK
    ).toPandas()
    assert (
        (scored.p_correct - scored.is_correct) ** 2
    ).mean() < 0.9 * scored.is_correct.var()


def test_segments_have_low_inertia_and_are_ordered_by_mean_attempts(stored_attempts):
    learners = segments.segment_learners(stored_attempts).toPandas()
    features = np.column_stack(
        [np.log(learners.attempts), learners.active_weeks, learners.correct_ratio]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[learners.segment == segment].mean(axis=0) for segment in range(4)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (
        learners.attempts.sum()
        == stored_attempts.select("lti_user_id").dropna().count()
    )
    assert (nearest == learners.segment).mean() > 0.98
    assert ((features - centroids[learners.segment]) ** 2).sum() < 0.33 * (
        features**2
    ).sum()
    assert learners.groupby("segment").attempts.mean().is_monotonic_increasing


def test_learners_with_identical_features_share_segment(spark):
    raw = make_raw_df(spark, [attempt("ann"), attempt("bo"), attempt(None)])
    assert rows(segments.segment_learners(raw)) == [
        ("ann", 1, 1, 1.0, 0),
        ("bo", 1, 1, 1.0, 0),
    ]


def test_forecast_covers_known_tasks_without_target_week_leakage(raw):
    counts = Counter(
        (task_of(row), row.upload_period) for row in filter(task_of, raw.collect())
    )
    known_tasks = {task for task, week in counts if week < FORECAST_WEEK}
    forecast = task_load.forecast_task_load(raw, FORECAST_WEEK)
    assert rows(forecast.where("forecast >= 0").drop("forecast")) == rows(
        (task, counts[task, date(2024, 1, 29)], counts[task, FORECAST_WEEK])
        for task in known_tasks
    )
    history_only_forecast = task_load.forecast_task_load(
        raw.where(col("upload_period") < FORECAST_WEEK), FORECAST_WEEK
    )
    assert_same_rows(
        history_only_forecast.drop("actual_attempts"), forecast.drop("actual_attempts")
    )


def test_forecast_beats_previous_week_baseline(stored_attempts):
    tasks = task_load.forecast_task_load(stored_attempts, FORECAST_WEEK).toPandas()
    errors = (
        tasks[["forecast", "last_attempts"]]
        .sub(tasks.actual_attempts, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast < 0.9 * errors.last_attempts


def group_tasks_by_user(raw) -> dict[str, set]:
    tasks = defaultdict(set)
    for row in filter(task_of, raw.where("lti_user_id IS NOT NULL").collect()):
        tasks[row.lti_user_id].add(task_of(row))
    return tasks


def reference_recommendations(history) -> dict[str, list]:
    recommendations = defaultdict(list)
    for user, rank, task in rows(next_tasks.recommend_next_tasks(history)):
        recommendations[user].append(task)
        assert rank == len(recommendations[user])
    return recommendations


def test_recommends_up_to_five_unattempted_tasks_per_user(raw):
    attempted = group_tasks_by_user(raw)
    recommendations = reference_recommendations(raw)
    all_tasks = set().union(*attempted.values())
    assert recommendations.keys() <= attempted.keys()
    for user in attempted:
        candidates = all_tasks - attempted[user]
        assert (
            len(candidates.intersection(recommendations[user]))
            == len(recommendations[user])
            == min(5, len(candidates))
        )


def test_recommendations_beat_popularity_baseline(stored_attempts):
    is_history = col("upload_period") < HOLDOUT_WEEK
    attempted = group_tasks_by_user(stored_attempts.where(is_history))
    holdout_tasks = group_tasks_by_user(stored_attempts.where(~is_history))
    learner_counts = Counter(task for tasks in attempted.values() for task in tasks)
    popular_tasks = sorted(
        learner_counts, key=lambda task: (-learner_counts[task], task)
    )

    def count_hits(recommendations):
        return sum(
            not holdout_tasks[user].isdisjoint(tasks)
            for user, tasks in recommendations.items()
        )

    baseline = {
        user: [task for task in popular_tasks if task not in attempted[user]][:5]
        for user in attempted
    }
    assert (
        count_hits(reference_recommendations(stored_attempts.where(is_history)))
        > 2 * count_hits(baseline)
        > 0
    )


def test_flags_bot_and_shared_account_with_low_overall_flag_rate(
    spark, stored_attempts
):
    bot_attempts = [attempt("script", seconds=second) for second in range(90)]
    shared_attempts = [
        attempt("shared", f"t{hour}", seconds=3_600 * hour) for hour in range(100)
    ]
    scored = unusual.flag_unusual_learners(
        stored_attempts.union(make_raw_df(spark, bot_attempts + shared_attempts))
    )
    reasons = dict(
        scored.where("is_unusual").select("lti_user_id", "reasons").collect()
    )
    assert "peak_per_minute" in reasons["script"] and "tasks" not in reasons["script"]
    assert (
        "active_hours" in reasons["shared"]
        and "peak_per_minute" not in reasons["shared"]
    )
    assert scored.where("is_unusual").count() < 0.03 * scored.count()
