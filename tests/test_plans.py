"""Check that physical plans retain the optimizations needed for performance at scale."""

from __future__ import annotations

import re
from unittest import mock

import pytest

from tests.support import (
    SUNDAY_2,
    WEEK_1,
    attempt,
    make_fetch_log,
    make_raw_df,
    make_api_record,
)
from weekmart.analytics import (
    activity,
    audits,
    learners,
    metrics,
    pace,
    sketches,
    tasks,
)
from weekmart.operators.changes import upsert
from weekmart.operators.key_filter import KeyFilter
from weekmart.operators.sizing import BROADCAST_BYTES_SETTING, ensure_parallelism
from weekmart.operators.tables import Table
from weekmart.plans.ingest import load_week
from weekmart.schemas import RAW_STATS
from weekmart.scratch import Workspace
from weekmart.session import temporary_settings
from weekmart.sources.payloads import FetchLog, audit_fetches


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_weekly_count_prunes_columns_and_partitions(warehouse, plan_of):
    plan = plan_of(metrics.user_attempts(warehouse.table(RAW_STATS).read(), SUNDAY_2))
    assert re.search(r"PartitionFilters: \[[^]]*upload_period#\d+ = 2024-01-08", plan)
    assert "ReadSchema: struct<lti_user_id:string>" in plan
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "report", [activity.top_learners_weekly, activity.sample_attempts]
)
def test_window_group_limit_is_applied_before_shuffle(stored_attempts, plan_of, report):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(report(stored_attempts)))


def test_filter_pushdown_does_not_duplicate_parsing(
    spark, datasets, stored_attempts, plan_of
):
    assert not re.search(
        r"Filter .*regexp_extract", plan_of(tasks.task_funnel(stored_attempts))
    )
    audit = audit_fetches(FetchLog.from_dataset(spark, str(datasets / "sf0.001")))
    assert plan_of(audit).count("from_json(") == 1


@pytest.mark.parametrize(
    "report",
    [
        *(
            metrics.type_metrics_as_of,
            audits.dedupe_attempts,
            learners.cohort_retention,
        ),
        *(
            learners.learner_lifecycle,
            pace.study_sessions,
            pace.attempt_bursts,
            tasks.task_transitions,
        ),
        lambda raw: sketches.week_overlap(sketches.build_weekly_sketches(raw)),
    ],
)
def test_reports_avoid_cross_joins_and_python_udfs(stored_attempts, plan_of, report):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|InArrow",
        plan_of(report(stored_attempts)),
    )


def test_small_upsert_shuffles_only_source_rows(spark, warehouse, plan_of):
    raw, plans = warehouse.table(RAW_STATS), []
    raw.append(make_raw_df(spark, [attempt(), attempt(), attempt(week=WEEK_1)]))
    with mock.patch.object(
        Table, "overwrite_partitions", lambda _, df: plans.append(plan_of(df))
    ):
        upsert(raw, make_raw_df(spark, [attempt("bo")]))
    unshuffled_plan, _ = plans[0].split("Exchange hashpartitioning")
    assert re.search(
        r"Union.*BroadcastHashJoin.*raw_stats.*upload_period#\d+ = 2024-01-08",
        unshuffled_plan,
        re.DOTALL,
    )


def test_upsert_without_key_broadcast_shuffles_only_key_filter_matches(
    spark, warehouse, plan_of
):
    raw, plans = warehouse.table(RAW_STATS), []
    raw.append(make_raw_df(spark, [attempt()] * 1_000))
    with (
        temporary_settings(
            spark,
            {
                BROADCAST_BYTES_SETTING: "0",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            },
        ),
        mock.patch.object(
            Table, "overwrite_partitions", lambda _, df: plans.append(plan_of(df))
        ),
    ):
        upsert(raw, make_raw_df(spark, [attempt("bo")]))
    unshuffled_plan = plans[0].split("Exchange hashpartitioning")[0]
    assert re.search(
        r"Union.*Filter NOT .*_bits.*BroadcastHashJoin.*raw_stats",
        unshuffled_plan,
        re.DOTALL,
    )
    with Workspace(spark) as workspace:
        candidates, unmatched = KeyFilter(spark.range(990, 5_000), workspace).split(
            raw.read()
        )
        assert (candidates.count(), unmatched.count()) == (11, 989)


def test_load_week_does_not_reparse_response_on_write(spark, warehouse, plan_of):
    plans = []
    with mock.patch.object(
        Table, "overwrite_partitions", lambda _, df: plans.append(plan_of(df))
    ):
        load_week(
            warehouse.table(RAW_STATS),
            make_fetch_log(spark, (SUNDAY_2, 200, [make_api_record()])),
            SUNDAY_2,
        )
    assert "from_json" not in plans[0]


def test_ensure_parallelism_repartitions_only_inputs_with_few_splits(spark, plan_of):
    assert "Exchange" in plan_of(
        ensure_parallelism(
            spark.range(10, numPartitions=1).selectExpr("id + 1 AS n"), "n"
        )
    )
    assert "Exchange" not in plan_of(
        ensure_parallelism(spark.range(10**6, numPartitions=10**4), "id")
    )
