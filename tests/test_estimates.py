"""Validate sketch estimates and samples against exact counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, pairwise

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    WEEK_1,
    WEEK_2,
    attempt,
    parse_passback_value,
    make_raw_df,
    rows,
)
from weekmart.analytics import activity, pace, sketches
from weekmart.schemas import RAW_STATS
from weekmart.session import create_local_dataframe


@pytest.fixture(scope="module", params=["ordinary", "awkward"])
def raw(request, spark, stored_attempts):
    if request.param == "ordinary":
        return stored_attempts
    return create_local_dataframe(
        spark, generate_edge_case_tables()["raw_stats"], RAW_STATS.schema
    )


def group_users_by_week(raw_df) -> dict[date, set]:
    users_by_week = defaultdict(set)
    for row in raw_df.collect():
        users_by_week[row.upload_period] |= {row.lti_user_id} - {None}
    return users_by_week


def test_active_learners(raw):
    users_by_week = group_users_by_week(raw)
    estimates_df = sketches.active_learners(sketches.build_weekly_sketches(raw))
    assert rows(estimates_df.select("upload_period", "attempts")) == rows(
        raw.groupBy("upload_period").count()
    )
    for week, _, *window_estimates in estimates_df.collect():
        for estimate, lookback_days in zip(
            window_estimates, (0, 21, 10_000), strict=True
        ):
            exact_count = len(
                set().union(
                    *(
                        users_by_week[period]
                        for period in users_by_week
                        if 0 <= (week - period).days <= lookback_days
                    )
                )
            )
            assert estimate == pytest.approx(exact_count, rel=0.03, abs=1)


def test_week_overlap(raw):
    users_by_week = group_users_by_week(raw)
    estimates = rows(sketches.week_overlap(sketches.build_weekly_sketches(raw)))
    assert [row[:2] for row in estimates] == list(
        combinations(sorted(users_by_week), 2)
    )
    for earlier, later, union_count, intersection_count in estimates:
        exact_counts = len(users_by_week[earlier] | users_by_week[later]), len(
            users_by_week[earlier] & users_by_week[later]
        )
        assert (union_count, intersection_count) == pytest.approx(
            exact_counts, abs=max(0.03 * exact_counts[0], 1)
        )
        assert 0 <= intersection_count <= union_count


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    def make_week_df(week, start_id, end_id):
        return spark.range(start_id, end_id).selectExpr(
            "string(id) AS lti_user_id", f"DATE '{week}' AS upload_period"
        )

    sketches_df = sketches.build_weekly_sketches(
        make_week_df(WEEK_1, 0, 400_000).union(make_week_df(WEEK_2, 300_000, 600_000))
    )
    assert all(len(row.learners) < 33_000 for row in sketches_df.collect())
    assert sketches.week_overlap(sketches_df).first()[2:] == pytest.approx(
        (600_000, 100_000), abs=18_000
    )


def test_empty_user_id_counts_as_learner(spark):
    sketches_df = sketches.build_weekly_sketches(
        make_raw_df(spark, [attempt(""), attempt(None)])
    )
    assert rows(sketches.active_learners(sketches_df)) == [(WEEK_2, 2, 1, 1, 1)]


def test_pause_quantiles(raw):
    timestamps_by_week_user = defaultdict(list)
    pauses = defaultdict(list)
    for row in pace.filter_timed_attempts(raw).collect():
        timestamps_by_week_user[row.upload_period, row.lti_user_id].append(
            row.created_at
        )
    for (week, _), timestamps in timestamps_by_week_user.items():
        pauses[week] += [
            (later - earlier).total_seconds()
            for earlier, later in pairwise(sorted(timestamps))
        ]

    estimates = rows(pace.pause_quantiles(raw))
    assert [row[:2] for row in estimates] == [
        (week, pct) for week in sorted(pauses) for pct in (25, 50, 90, 99)
    ]
    for week, percentile, count, seconds in estimates:
        assert count == len(pauses[week])
        assert (
            sum(pause < seconds for pause in pauses[week])
            <= (percentile / 100 + 0.002) * count + 1
        )
        assert (
            sum(pause <= seconds for pause in pauses[week])
            >= (percentile / 100 - 0.002) * count - 1
        )


def test_heavy_hitters(raw):
    attempts = raw.collect()
    values_by_kind = {
        "user": [row.lti_user_id for row in attempts],
        "task": [
            parse_passback_value(row.passback_params, "resource_link_id")
            for row in attempts
        ],
    }
    result = sketches.heavy_hitters(raw).collect()
    for kind in values_by_kind:
        exact_counts = Counter(
            value for value in values_by_kind[kind] if value is not None
        )
        total = exact_counts.total()
        heavy_hitters = {row.value: row for row in result if row.kind == kind}
        assert {
            value for value in exact_counts if exact_counts[value] >= 0.01 * total
        } <= heavy_hitters.keys()
        for value, row in heavy_hitters.items():
            assert exact_counts[value] >= 0.005 * total
            assert (row.attempts, row.total) == (
                pytest.approx(exact_counts[value], abs=0.001 * total),
                total,
            )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    user_expr = "CASE WHEN id < 3000 THEN 'busy' WHEN id < 4400 THEN 'not quite' ELSE string(id) END AS lti_user_id"
    attempts_df = (
        spark.range(300_000)
        .repartition(6)
        .selectExpr(user_expr, "'' AS passback_params")
    )
    assert sketches.heavy_hitters(attempts_df).collect() == [
        ("user", "busy", pytest.approx(3_000, abs=300), 300_000)
    ]


def test_sample_covers_all_strata_and_is_deterministic(raw):
    strata = defaultdict(set)
    sampled_ids = defaultdict(dict)
    for row in raw.filter("attempt_type IS NOT NULL").collect():
        strata[row.upload_period, row.attempt_type].add(row.id)
    sample = rows(activity.sample_attempts(raw))
    for week, attempt_type, sample_rank, attempt_id, stratum_size in sample:
        assert stratum_size == len(strata[week, attempt_type])
        sampled_ids[week, attempt_type][sample_rank] = attempt_id
    for stratum, ids in strata.items():
        assert list(sampled_ids[stratum]) == list(range(1, min(len(ids), 20) + 1))
        assert len(ids.intersection(sampled_ids[stratum].values())) == len(
            sampled_ids[stratum]
        )
    assert (
        rows(activity.sample_attempts(raw.repartition(5)))
        == sample
        != rows(activity.sample_attempts(raw, seed=1))
    )


def test_sample_is_not_biased_towards_low_ids(spark):
    attempts_df = spark.range(20_000).selectExpr(
        "id", "DATE '2024-01-01' AS upload_period", "id DIV 200 AS attempt_type"
    )
    sampled_ranks = [
        row.id - 200 * row.attempt_type
        for row in activity.sample_attempts(attempts_df).collect()
    ]
    assert sum(rank < 100 for rank in sampled_ranks) / len(
        sampled_ranks
    ) == pytest.approx(0.5, abs=0.04)
