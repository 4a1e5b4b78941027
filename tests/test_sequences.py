from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from tests.support import assert_same_rows, attempt, make_raw_df, run_duckdb_sql
from weekmart.analytics import pace, tasks
from weekmart.operators import sequences
from weekmart.operators.sizing import BROADCAST_BYTES_SETTING
from weekmart.queries.activity import ATTEMPT_BURSTS_SQL
from weekmart.queries.tasks import ATTEMPTS_UNTIL_SOLVED_SQL, TASK_TRANSITIONS_SQL
from weekmart.session import temporary_settings


def make_skewed_df(spark):
    """Build a skewed DataFrame in which a third of the rows share the same key and timestamp."""
    return spark.range(9_000).select(
        greatest(col("id") - 2_999, lit(0)).alias("key"), lit(0).alias("at"), "id"
    )


def test_hot_key_is_split_into_small_contiguous_slices(spark):
    sliced_df = sequences.slice_sequences(make_skewed_df(spark), ["key"], ["at", "id"])
    assert sliced_df.count() == 9_000
    assert (
        sliced_df.groupBy("key", "slice").count().agg(F.max("count")).first()[0] < 300
    )
    slice_ids = [
        row.slice for row in sliced_df.filter("key = 0").orderBy("id").collect()
    ]
    assert slice_ids == sorted(slice_ids)


def test_slice_boundaries_are_downsampled_to_fit_broadcast_limit(spark):
    with temporary_settings(spark, {BROADCAST_BYTES_SETTING: "1000"}):
        sliced_df = sequences.slice_sequences(
            make_skewed_df(spark), ["key"], ["at", "id"]
        )
        lagged_df = sequences.with_previous_row(
            make_skewed_df(spark), ["key"], ["at", "id"]
        )
    assert 1 < sliced_df.select("slice").distinct().count() < 30
    assert (
        lagged_df.filter("previous.id = id - 1").count()
        == lagged_df.filter("previous IS NOT NULL").count()
        == 2_999
    )


@pytest.mark.parametrize("slice_rows", [1, 3, 10**9])
@pytest.mark.parametrize(
    ("report", "sql"),
    [
        (pace.attempt_bursts, ATTEMPT_BURSTS_SQL),
        (tasks.attempts_until_solved, ATTEMPTS_UNTIL_SOLVED_SQL),
        (tasks.task_transitions, TASK_TRANSITIONS_SQL),
    ],
    ids=["bursts", "until_solved", "transitions"],
)
def test_results_are_independent_of_slice_size(spark, report, sql, slice_rows):
    rng = random.Random(3)
    raw_df = make_raw_df(
        spark,
        [
            attempt(
                rng.choice("aaab"),
                rng.choice("xyz"),
                rng.random() < 0.1,
                seconds=100 * rng.randrange(30),
            )
            for _ in range(300)
        ],
    )
    with temporary_settings(spark, {sequences.SLICE_ROWS_SETTING: str(slice_rows)}):
        assert_same_rows(report(raw_df), run_duckdb_sql(sql, raw_stats=raw_df))
