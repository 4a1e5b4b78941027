from __future__ import annotations

import random
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    attempt,
    to_local_path,
    make_raw_df,
    rows,
    run_duckdb_sql,
)
from weekmart.analytics import sharing
from weekmart.analytics.sharing import answer_sharing_groups
from weekmart.analytics.tasks import task_flow_rank
from weekmart.operators.graphs import connected_components, page_rank
from weekmart.queries.tasks import ANSWER_SHARING_GROUPS_SQL, TASK_TRANSITIONS_SQL
from weekmart.scratch import materialize, scratch_path
from weekmart.session import create_local_dataframe


def reference_pagerank(nodes, edges, damping):
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[nodes.index(source), nodes.index(target)] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = damping * adjacency / adjacency.sum(axis=1, keepdims=True) + (
        1 - damping
    ) / len(nodes)
    return dict(
        zip(nodes, np.linalg.matrix_power(transition_matrix, 1_000)[0], strict=True)
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(299)]
        + [(1_000, n) for n in range(1_001, 1_100)]
        + [(-1, -2), (-2, -1)]
    )
    components = connected_components(
        create_local_dataframe(spark, edges, "source int, target int")
    )
    stats = (
        components.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert rows(stats) == [(-2, -1, 2), (0, 299, 300), (1_000, 1_099, 100)]


def test_page_rank_converges_and_cleans_up_intermediate_files(spark):
    nodes = list("abcde")
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 1), ("c", "d", 5)]
    scratch_dir = to_local_path(scratch_path(spark, "unused")).parent
    existing_paths = set(scratch_dir.iterdir())
    scores = page_rank(
        create_local_dataframe(spark, nodes, "node string"),
        create_local_dataframe(
            spark, edges, "source string, target string, weight int"
        ),
        damping=0.5,
        tolerance=1e-3,
    )
    assert dict(scores.collect()) == pytest.approx(
        reference_pagerank(nodes, edges, 0.5), rel=1e-3
    )
    assert [
        path.name.split("-")[0] for path in set(scratch_dir.iterdir()) - existing_paths
    ] == ["scores"]


def test_task_flow_rank_matches_reference_pagerank(spark, stored_attempts):
    raw = stored_attempts.union(
        make_raw_df(spark, [attempt("loner", "island")], first_id=-1)
    )
    ranks = {
        task: (incoming_count, score)
        for task, incoming_count, score in task_flow_rank(raw).collect()
    }
    transitions = [
        row[:3] for row in run_duckdb_sql(TASK_TRANSITIONS_SQL, raw_stats=raw)
    ]
    assert "island" in ranks
    for task, expected_score in reference_pagerank(
        list(ranks), transitions, 0.85
    ).items():
        assert ranks[task] == (
            sum(count for _, target, count in transitions if target == task),
            pytest.approx(expected_score, rel=1e-4),
        )


def test_link_requires_three_tasks_solved_within_one_minute_inclusive(spark):
    solve_times = {
        "a": [0, 1_000, 2_000],
        "b": [60, 940, 2_060],
        "c": [120, 880, 2_120],
        "c twin": [120, 880, 2_120],
        "just too late": [-60.000001, 1_060, 1_940],
    }
    solves = [
        attempt(user, f"t{n}", seconds=offset)
        for user, times in solve_times.items()
        for n, offset in enumerate(times)
    ]
    repeat_solve = attempt("just too late", "t0", seconds=0)
    assert rows(answer_sharing_groups(make_raw_df(spark, [*solves, repeat_solve]))) == [
        ("a", "a", 4, 1),
        ("b", "a", 4, 3),
        ("c", "a", 4, 2),
        ("c twin", "a", 4, 2),
    ]


@pytest.mark.parametrize(("seed", "block_learners"), [(1, 2_000), (2, 10)])
def test_groups_in_dense_time_windows_match_all_pairs_reference(
    spark, seed, block_learners
):
    rng = random.Random(seed)
    durations = {
        "exam1": 100,
        "exam2": 900,
        "exam3": 3_000,
        "exam4": 5_000,
        "quiz": 9_000,
        "homework": 30_000,
    }
    solves = [
        attempt(f"u{user}", task, seconds=20 * rng.randrange(durations[task] // 20))
        for user in range(500)
        for task in rng.sample(sorted(durations), rng.randrange(2, 7))
    ]
    raw = make_raw_df(spark, solves)
    expected = run_duckdb_sql(ANSWER_SHARING_GROUPS_SQL, raw_stats=raw)
    assert len({group for _, group, _, _ in expected}) > 3
    assert_same_rows(
        answer_sharing_groups(raw, block_learners=block_learners), expected
    )


@pytest.mark.parametrize("exam_seconds", [50, 150])
def test_large_group_has_exact_link_counts_with_sparse_edges(spark, exam_seconds):
    times_ms = np.random.default_rng(1).integers(0, exam_seconds * 1_000, (20_000, 3))
    solves = (
        attempt(f"u{user:05}", f"t{task}", seconds=ms / 1_000)
        for (user, task), ms in np.ndenumerate(times_ms)
    )
    edge_counts = []

    def connected_components_spy(edges):
        edges = materialize(edges, "edges")
        edge_counts.append(edges.count())
        return connected_components(edges)

    with mock.patch.object(sharing, "connected_components", connected_components_spy):
        actual = rows(
            answer_sharing_groups(materialize(make_raw_df(spark, solves), "exam"))
        )
    assert {(group, size) for _, group, size, _ in actual} == {
        ("u00000", len(times_ms))
    }
    for user in range(0, len(times_ms), 40):
        assert (
            actual[user][3]
            == (np.abs(times_ms - times_ms[user]) <= 60_000).all(axis=1).sum() - 1
        )
    assert edge_counts[0] < 1.5 * len(times_ms)
