"""Test null handling, ties and boundaries in each report using small inputs with hand-computed results."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    NOON,
    SUNDAY_2,
    WEEK_1,
    WEEK_2,
    WEEK_3,
    assert_same_rows,
    attempt,
    make_raw_df,
    rows,
)
from weekmart.analytics import activity, audits, learners, metrics, previews, tasks
from weekmart.session import create_local_dataframe
from weekmart.sources.dataset import SCHEMAS

WEEK_4 = date(2024, 1, 22)
WEEK_5 = date(2024, 1, 29)
SIX_DAYS = timedelta(days=6)
MONDAY_MIDNIGHT_OFFSET_SECONDS = -36 * 3600


@pytest.fixture
def table(spark):
    return lambda name, *values: create_local_dataframe(spark, values, SCHEMAS[name])


@pytest.fixture
def raw(spark):
    return lambda *attempts: make_raw_df(spark, attempts)


def make_staged_row(
    delivery_no, is_correct=1.0, user="ann", week=WEEK_2, time="2024-01-09 12:00:00"
) -> tuple:
    return 0, week, delivery_no, user, None, is_correct, "submit", time


def make_weekly_attempts(**weeks_by_user) -> list[tuple]:
    return [
        attempt(user, week=week)
        for user, weeks in weeks_by_user.items()
        for week in weeks
    ]


def test_week_coverage_fills_gaps_and_counts_distinct_dates(raw, table):
    coverage = audits.week_coverage(
        raw(attempt(week=WEEK_1), attempt(week=WEEK_1), attempt()),
        table("agg_stats", (WEEK_1, None, None, None)),
        table(
            "agg_user_attempts",
            (WEEK_2, "a", 1),
            (SUNDAY_2, "a", 1),
            (SUNDAY_2, "b", 1),
        ),
        table("agg_type_metrics", (WEEK_4 + SIX_DAYS, "run", None)),
    )
    assert rows(coverage) == [
        (WEEK_1, WEEK_1 + SIX_DAYS, 2, True, 0, 0, True),
        (WEEK_2, SUNDAY_2, 1, False, 2, 0, False),
        (WEEK_3, WEEK_3 + SIX_DAYS, 0, False, 0, 0, False),
        (WEEK_4, WEEK_4 + SIX_DAYS, 0, False, 0, 1, False),
    ]


def test_summary_is_stale_when_ratio_is_outside_tolerance_or_nan(raw, table):
    summaries = [
        (WEEK_1, 1, 1 - 1e-10, None),
        (WEEK_2, 1, 1 - 1e-8, None),
        (WEEK_3, 1, math.nan, None),
    ]
    actual = audits.reconcile_weekly_summary(
        raw(
            *make_weekly_attempts(ann=[WEEK_1, WEEK_2, WEEK_3]),
            attempt(correct=None, week=WEEK_4),
        ),
        table("agg_stats", *summaries, (WEEK_5, None, None, None)),
    )
    assert rows(
        actual.select("period", "actual_attempts", "actual_ratio", "status")
    ) == [
        (WEEK_1, 1, 1.0, "ok"),
        (WEEK_2, 1, 1.0, "stale"),
        (WEEK_3, 1, 1.0, "stale"),
        (WEEK_4, 1, 0.0, "missing"),
        (WEEK_5, None, None, "orphaned"),
    ]


def test_snapshots_are_reconciled_independently_and_only_for_loaded_weeks(raw, table):
    actual = audits.reconcile_user_snapshots(
        raw(
            attempt(),
            attempt(),
            attempt("bo"),
            attempt(None),
            attempt(None, week=WEEK_1),
        ),
        table(
            "agg_user_attempts",
            *[(WEEK_1, "ann", 1), (WEEK_3, "ann", 9)],
            *[
                (WEEK_2, "ann", 2),
                (WEEK_2, "bo", None),
                (SUNDAY_2, "ann ", 2),
                (SUNDAY_2, "bo", 1),
            ],
        ),
    )
    assert rows(actual) == [
        (WEEK_1, "ann", 1, None, "extra"),
        (WEEK_2, "bo", None, 1, "different"),
        (SUNDAY_2, "ann", None, 2, "missing"),
        (SUNDAY_2, "ann ", 2, None, "extra"),
    ]


def test_redelivery_diff_is_null_safe_and_counts_duplicates(raw, table):
    staged = [
        make_staged_row(1, user="old"),
        make_staged_row(2, math.nan),
        make_staged_row(2, -0.0, "bo"),
        make_staged_row(2, None, None, time="no"),
    ]
    stored = raw(
        attempt(),
        attempt(),
        attempt("bo"),
        attempt(None, seconds=None),
        attempt(week=WEEK_1),
    )
    assert rows(
        previews.redelivery_diff(table("staged_attempts", *staged), stored)
    ) == [
        (WEEK_2, "ann", "submit", NOON, 2, 1, 2, 1),
        (WEEK_2, "bo", "submit", NOON, 1, 1, 1, 0),
    ]


def test_ungraded_bias_uses_latest_valid_delivery_per_week(table):
    loaded = [make_staged_row(2, flag) for flag in (1.0, 0.0, None, math.nan)] + [
        make_staged_row(1, None, week=WEEK_1)
    ]
    excluded = [
        make_staged_row(1),
        make_staged_row(3),
        make_staged_row(3, user="x" * 256),
        make_staged_row(1, week=WEEK_3, time="2024-02-30 00:00:00"),
    ]
    assert rows(
        previews.ungraded_bias(table("staged_attempts", *loaded, *excluded))
    ) == [
        (WEEK_1, "submit", 1, 1, 1.0, None, None),
        (WEEK_2, "submit", 4, 2, 0.75, 0.5, 0.25),
    ]


def test_correction_impact_distinguishes_unchanged_null_from_update_to_null(raw):
    stored = raw(attempt(None), attempt(), attempt())
    corrections = raw(
        attempt(None),
        attempt(correct=None),
        attempt(week=WEEK_3),
        attempt(correct=False, week=WEEK_3),
    )
    assert rows(previews.correction_impact(corrections, stored)) == [
        (WEEK_2, 0, 1, 1, 0, 1, -1, -2),
        (WEEK_3, 1, 0, 0, 1, 0, 2, 1),
    ]


def test_dedupe_keeps_earliest_week_and_preserves_rows_with_null_user_or_timestamp(raw):
    duplicates = [
        attempt(kind=None, week=WEEK_3),
        attempt(kind=None, correct=False),
        attempt(kind=None),
    ]
    actual = audits.dedupe_attempts(
        raw(*duplicates, *[attempt(None)] * 2, *[attempt(seconds=None)] * 2)
    )
    assert rows(actual.select("id", "copies")) == [
        (2, 3),
        (4, 1),
        (5, 1),
        (6, 1),
        (7, 1),
    ]


def test_week_starts_at_midnight_on_monday(raw):
    offsets = [
        MONDAY_MIDNIGHT_OFFSET_SECONDS - 1e-6,
        MONDAY_MIDNIGHT_OFFSET_SECONDS,
        7 * 86_400,
        None,
    ]
    assert rows(
        audits.late_arrival_audit(raw(*(attempt(seconds=offset) for offset in offsets)))
    ) == [
        (WEEK_2, WEEK_1, 7, 1, 0.25),
        (WEEK_2, WEEK_2, 0, 1, 0.25),
        (WEEK_2, WEEK_3, -7, 1, 0.25),
        (WEEK_2, None, None, 1, 0.25),
    ]


def test_profile_distinguishes_empty_string_from_null(raw):
    valid_id = "0f" * 16
    records = [
        (valid_id, "😀é", True, "run"),
        (valid_id, "", None, ""),
        (f"{valid_id}\n", None, True, "Run"),
    ]
    records.append(("", "a", True, "run"))
    actual = audits.profile_raw_weeks(
        raw((None,) * 5 + (WEEK_1,), *((*values, NOON, WEEK_2) for values in records))
    )
    assert rows(actual) == [
        (WEEK_1, 1, 1, 1, 1, 1, 0, 0, 0, 0.0, None, True),
        (WEEK_2, 4, 0, 0, 1, 0, 2, 2, 3, 0.5, 2, False),
    ]


def test_snapshot_changes_distinguish_null_count_from_missing_user(table):
    before = [(WEEK_1, "a", None), (WEEK_1, "b", None), (WEEK_1, "c", None)]
    after = [(WEEK_5, "a", None), (WEEK_5, "b", 1), (WEEK_5, "d", None)]
    assert rows(
        audits.snapshot_changes(table("agg_user_attempts", *before, *after))
    ) == [
        (WEEK_5, "a", WEEK_1, None, None, "same"),
        (WEEK_5, "b", WEEK_1, None, 1, "changed"),
        (WEEK_5, "c", WEEK_1, None, None, "dropped"),
        (WEEK_5, "d", WEEK_1, None, None, "added"),
    ]


def test_type_metrics_carry_forward_to_later_loaded_weeks(raw):
    attempts = raw(
        attempt(week=WEEK_1), attempt(correct=None), attempt(kind=None, week=WEEK_4)
    )
    assert rows(metrics.type_metrics_as_of(attempts)) == [
        (WEEK_1 + SIX_DAYS, "submit", 1, 1.0),
        (SUNDAY_2, "submit", 2, 0.5),
        (WEEK_4 + SIX_DAYS, "submit", 2, 0.5),
    ]


def test_totals_distinguish_null_type_from_subtotal(raw):
    attempts = raw(
        attempt(), attempt(None), attempt(kind=None), attempt(kind=None, correct=None)
    )
    assert rows(activity.weekly_type_totals(attempts)) == [
        ("all", None, None, 4, 1, 0.75),
        ("type", None, "submit", 2, 1, 1.0),
        ("type", None, None, 2, 1, 0.5),
        ("week", WEEK_2, None, 4, 1, 0.75),
        ("week_type", WEEK_2, "submit", 2, 1, 1.0),
        ("week_type", WEEK_2, None, 2, 1, 0.5),
    ]


def test_weekly_trend_weights_by_row_count_and_uses_calendar_windows(raw):
    attempts = raw(
        attempt(week=WEEK_1),
        *[attempt(correct=None)] * 3,
        *make_weekly_attempts(ann=[WEEK_4, WEEK_5, WEEK_5]),
    )
    assert rows(activity.weekly_trend(attempts)) == [
        (WEEK_1, 1, 1.0, None, 1.0),
        (WEEK_2, 3, 0.0, 2, 0.25),
        (WEEK_4, 1, 1.0, None, 0.4),
        (WEEK_5, 2, 1.0, 1, 0.5),
    ]


def test_top_learners_break_ties_by_code_point_and_include_null_users_in_total(raw):
    users = ["z", "z", *"gfedcbaZ", "😀", "￮", *[None] * 8]
    top_learners = activity.top_learners_weekly(raw(*map(attempt, users)))
    tied = [
        (WEEK_2, rank, user, 1, 0.05) for rank, user in enumerate("Zabcdefg￮", start=2)
    ]
    assert rows(top_learners) == [(WEEK_2, 1, "z", 2, 0.1), *tied]


def test_spread_interpolates_percentiles_and_rounds_up_top_decile_size(raw):
    week_1_attempts = [attempt(user, week=WEEK_1) for user in "abbccccddddddddd"]
    week_2_attempts = [attempt(user) for user in "abcdefghiijjkk"]
    assert_same_rows(
        activity.attempts_per_learner_spread(
            raw(*week_1_attempts, *week_2_attempts, attempt(None, week=WEEK_3))
        ),
        [
            (WEEK_1, 4, 1, 3.0, 7.5, 9, 4.0, 9 / 16),
            (WEEK_2, 11, 1, 1.0, 2.0, 2, 14 / 11, 4 / 14),
        ],
    )


def test_hourly_activity_covers_all_hours_including_dst_gap(raw):
    dst_gap_offset = (datetime(2024, 3, 10, 2, 30) - NOON).total_seconds()
    at_midnight = [
        attempt(seconds=MONDAY_MIDNIGHT_OFFSET_SECONDS),
        attempt(None, correct=None, seconds=MONDAY_MIDNIGHT_OFFSET_SECONDS),
    ]
    other_attempts = [
        attempt(seconds=offset)
        for offset in (MONDAY_MIDNIGHT_OFFSET_SECONDS - 1e-6, dst_gap_offset, None)
    ]
    buckets = rows(
        activity.activity_by_weekday_hour(raw(*at_midnight, *other_attempts))
    )
    assert len(buckets) == 168 and buckets[1] == (0, 1, 0, 0, None)
    assert [bucket for bucket in buckets if bucket[2]] == [
        (0, 0, 2, 1, 0.5),
        (6, 2, 1, 1, 1.0),
        (6, 23, 1, 1, 1.0),
    ]


def test_missing_week_breaks_streak(raw):
    other_attempts = [
        attempt(correct=None),
        attempt("bo", kind="Submit"),
        attempt(None),
    ]
    assert rows(
        learners.learner_profiles(
            raw(*make_weekly_attempts(ann=[WEEK_1, WEEK_2, WEEK_4]), *other_attempts)
        )
    ) == [
        ("ann", 4, 4, 0.75, WEEK_1, WEEK_4, 3, 2),
        ("bo", 1, 0, None, WEEK_2, WEEK_2, 1, 1),
    ]


def test_cohort_retention_includes_loaded_weeks_with_zero_retention(raw):
    attempts = raw(
        *make_weekly_attempts(ann=[WEEK_1, WEEK_4, WEEK_4], bo=[WEEK_1], cy=[WEEK_4]),
        attempt(None),
    )
    assert rows(learners.cohort_retention(attempts)) == [
        (WEEK_1, WEEK_1, 2, 2, 1.0),
        (WEEK_1, WEEK_2, 2, 0, 0.0),
        (WEEK_1, WEEK_4, 2, 1, 0.5),
        (WEEK_4, WEEK_4, 1, 1, 1.0),
    ]


def test_lifecycle_skips_missing_weeks_but_includes_weeks_with_only_null_users(raw):
    attempts = raw(
        *make_weekly_attempts(ann=[WEEK_1, WEEK_3, WEEK_5], bo=[WEEK_1]),
        attempt(None, week=WEEK_4),
    )
    assert rows(learners.learner_lifecycle(attempts)) == [
        (WEEK_1, 2, 0, 0, 0),
        (WEEK_3, 0, 1, 0, 1),
        (WEEK_4, 0, 0, 0, 1),
        (WEEK_5, 0, 0, 1, 0),
    ]


def test_first_submit_is_ordered_by_timestamp_nulls_last_then_id(raw):
    tied = [attempt(correct=None), attempt()]
    with_null_timestamp = [
        attempt("bo", correct=False, seconds=None),
        attempt("bo", seconds=9),
    ]
    other_attempts = [
        attempt("cy", kind="run"),
        attempt(task="t2", kind="run"),
        attempt(task=""),
        attempt(None),
    ]
    assert rows(
        tasks.task_funnel(raw(*tied, *with_null_timestamp, *other_attempts))
    ) == [("t1", 3, 2, 2, 1, 0.5), ("t2", 1, 0, 0, 0, None)]


def test_gradebook_ties_share_rank_and_skip_next_rank(raw):
    solver_attempts = [
        attempt(),
        attempt(),
        attempt(task="t2", kind="run"),
        attempt("bo", seconds=None),
    ]
    other_attempts = [
        attempt("cy", correct=None),
        attempt("cy", course=""),
        attempt(None),
    ]
    assert rows(tasks.course_gradebook(raw(*solver_attempts, *other_attempts))) == [
        ("c1", "ann", 2, 1, NOON, 1),
        ("c1", "bo", 1, 1, None, 1),
        ("c1", "cy", 1, 0, NOON, 3),
    ]
