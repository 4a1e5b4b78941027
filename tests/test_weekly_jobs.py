from __future__ import annotations

from datetime import datetime

import pytest

from tests.support import (
    NOON,
    SUNDAY_2,
    WEEK_1,
    WEEK_2,
    WEEK_3,
    attempt,
    list_data_files,
    make_fetch_log,
    to_local_path,
    make_raw_df,
    make_api_record,
    reopen_warehouse,
    read_report_lines,
    rows,
)
from weekmart.plans import ingest, weekly
from weekmart.plans.maintenance import quarantine_unkeyed_attempts
from weekmart.schemas import AGG_STATS, RAW_STATS, STAGED_ATTEMPTS

API_RESPONSE = [
    make_api_record("ann", 1, time="2024-01-08 00:00:00"),
    make_api_record("ann", 0, time="2024-01-09 10:00:00.123456"),
    make_api_record("ann", None, "run"),
    make_api_record("bo", 0),
    make_api_record("bo", 0),
    make_api_record("cy", None, "run", time="2024-01-07 23:00:00"),
]


@pytest.fixture
def raw(spark, warehouse):
    table = warehouse.table(RAW_STATS)
    table.append(make_raw_df(spark, [attempt("di", week=WEEK_1), attempt("withdrawn")]))
    return table


def test_weekly_report_overwrites_week_and_exports_history(spark, warehouse, raw):
    other_week_files = list_data_files(raw, WEEK_1)
    fetch_log = make_fetch_log(
        spark, (SUNDAY_2, 503), (SUNDAY_2, 200, API_RESPONSE[:2], API_RESPONSE[2:])
    )
    for _ in range(2):
        run = weekly.run_weekly_report(warehouse, fetch_log, SUNDAY_2, NOON)
        assert run.report_path.endswith(
            f"/reports/agg_results_{warehouse.namespace}_2024-01-14.csv"
        )
        assert read_report_lines(run.report_path) == [
            "period,total_attempts,correct_ratio,last_updated",
            "2024-01-08,6,0.5,2024-01-09 12:00:00.000000",
        ]
        assert raw.read().select("id").distinct().count() == 7
    assert list_data_files(raw, WEEK_1) == other_week_files


def test_first_run_creates_tables(spark, warehouse):
    weekly.run_weekly_report(
        warehouse, make_fetch_log(spark, (SUNDAY_2, 200, API_RESPONSE)), SUNDAY_2
    )
    ((period, attempts, _, last_updated),) = rows(warehouse.table(AGG_STATS).read())
    assert (period, attempts) == (WEEK_2, 6)
    assert isinstance(last_updated, datetime)


@pytest.mark.parametrize(
    "newest_call",
    [
        (SUNDAY_2, 400, API_RESPONSE),
        (SUNDAY_2, None),
        (SUNDAY_2, 200, API_RESPONSE, None),
        (SUNDAY_2, 200, API_RESPONSE, [make_api_record(score=1)]),
        (SUNDAY_2, 200, API_RESPONSE, [make_api_record(kind="t" * 51)]),
        (SUNDAY_2, 200, API_RESPONSE, [make_api_record(time="2024-02-30 00:00:00")]),
    ],
)
def test_invalid_response_is_rejected_without_side_effects(
    spark, warehouse, raw, newest_call
):
    rows_before = rows(raw.read())
    with pytest.raises(ingest.FetchRejectedError):
        weekly.run_weekly_report(
            warehouse,
            make_fetch_log(spark, (SUNDAY_2, 200, API_RESPONSE), newest_call),
            SUNDAY_2,
        )
    assert rows(raw.read()) == rows_before
    assert warehouse.table(AGG_STATS).read().isEmpty()
    assert not (to_local_path(warehouse.export_root) / "reports").exists()


def test_empty_response_preserves_existing_week(spark, raw):
    rows_before = rows(raw.read())
    assert (
        ingest.load_week(
            raw, make_fetch_log(spark, (SUNDAY_2, 200, [])), SUNDAY_2
        ).records
        == 0
    )
    assert rows(raw.read()) == rows_before


@pytest.mark.parametrize(("null_as", "correct"), [(True, 3), (False, 1), (None, 1)])
def test_ungraded_attempts_use_null_as_value(spark, raw, null_as, correct):
    ingest.load_week(
        raw,
        make_fetch_log(spark, (SUNDAY_2, 200, API_RESPONSE)),
        SUNDAY_2,
        null_as=null_as,
    )
    assert raw.read([WEEK_2]).filter("is_correct").count() == correct


def test_json_values_load_verbatim_and_duplicate_keys_use_last_value(spark, raw):
    body = '[{"lti_user_id": 1.50, "attempt_type": "run", "attempt_type": true, "passback_params": -1E3}]'
    ingest.load_week(raw, make_fetch_log(spark, (SUNDAY_2, 200, body)), SUNDAY_2)
    assert rows(raw.read([WEEK_2]).drop("id")) == [
        ("1.50", "-1E3", None, "true", None, WEEK_2)
    ]


def test_quality_gate_blocks_export_of_missing_week(spark, warehouse, raw):
    fetch_log = make_fetch_log(spark, (SUNDAY_2, 200, []), (WEEK_3, 200, []))
    assert weekly.run_weekly_report(
        warehouse, fetch_log, SUNDAY_2, gate=weekly.WEEK_STORED_PROBES
    ).report_path
    assert (
        weekly.run_weekly_report(
            warehouse, fetch_log, WEEK_3, gate=weekly.WEEK_STORED_PROBES
        ).report_path
        is None
    )
    assert weekly.run_weekly_report(warehouse, fetch_log, WEEK_3).report_path


@pytest.mark.parametrize("steps_done", [1, 2])
def test_cycle_resumes_after_last_completed_step(spark, warehouse, raw, steps_done):
    fetch_log = make_fetch_log(spark, (SUNDAY_2, 200, API_RESPONSE))
    weekly.run_weekly_cycle(
        warehouse,
        fetch_log,
        SUNDAY_2,
        NOON,
        stop_after=weekly.CYCLE_STEPS[steps_done - 1],
    )
    loaded_rows = rows(raw.read())
    reopened_warehouse = reopen_warehouse(warehouse)
    run = weekly.run_weekly_cycle(reopened_warehouse, fetch_log, SUNDAY_2, NOON)

    assert run.steps == weekly.CYCLE_STEPS[steps_done:]
    assert rows(reopened_warehouse.table(RAW_STATS).read()) == loaded_rows
    assert rows(reopened_warehouse.table(AGG_STATS).read()) == [(WEEK_2, 6, 0.5, NOON)]
    user_lines, type_lines = (
        read_report_lines(mart.report_path)[1:] for mart in run.marts
    )
    assert user_lines == ["2024-01-14,ann,3", "2024-01-14,bo,2", "2024-01-14,cy,1"]
    assert type_lines == ["2024-01-14,run,1.0", "2024-01-14,submit,0.4"]


def test_retry_after_mart_failure_does_not_reload_week(spark, warehouse):
    fetch_log = make_fetch_log(
        spark, (SUNDAY_2, 200, [*API_RESPONSE, make_api_record(None)])
    )
    assert [
        bool(run.error)
        for run in weekly.run_weekly_cycle(warehouse, fetch_log, SUNDAY_2).marts
    ] == [True, False]
    quarantine_unkeyed_attempts(warehouse)
    retry = weekly.run_weekly_cycle(warehouse, fetch_log, SUNDAY_2)
    assert retry.steps == ("marts",)
    assert all(run.report_path for run in retry.marts)


def test_cycle_reruns_all_steps_after_completion_or_newer_response(spark, warehouse):
    first_fetch = (SUNDAY_2, 200, API_RESPONSE)
    newer_fetch = (SUNDAY_2, 200, API_RESPONSE[:3])
    weekly.run_weekly_cycle(
        warehouse, make_fetch_log(spark, first_fetch), SUNDAY_2, stop_after="ingest"
    )
    for _ in range(2):
        run = weekly.run_weekly_cycle(
            warehouse,
            make_fetch_log(spark, first_fetch, newer_fetch),
            SUNDAY_2,
            marts=[],
        )
        assert run.steps == weekly.CYCLE_STEPS
        assert warehouse.table(RAW_STATS).read().count() == 3


def test_backfill_falls_back_to_older_response_and_reports_rejected_fetches(
    spark, warehouse, raw
):
    # The truncated response body is synthetic test data.
    fetches = [
        (WEEK_2, 200, API_RESPONSE),
        (SUNDAY_2, 200, "[{"),
        (SUNDAY_2, 200, []),
        (WEEK_3, 200, API_RESPONSE[:1]),
    ]
    backfill = ingest.backfill_weeks(warehouse, make_fetch_log(spark, *fetches))
    assert sorted(load.fetch_id for load in backfill.loads) == [1, 4]
    assert rows(backfill.refused.select("fetch_id", "bad_chunks")) == [(2, 1)]
    assert rows(raw.read().groupBy("upload_period").count()) == [
        (WEEK_1, 1),
        (WEEK_2, 6),
        (WEEK_3, 1),
    ]
    assert raw.read().select("id").distinct().count() == 8


def test_backfill_reloads_weeks_listed_by_dry_run(spark, warehouse, raw):
    fetch_log = make_fetch_log(
        spark, (SUNDAY_2, 200, API_RESPONSE), (WEEK_3, 200, API_RESPONSE[:1])
    )
    reload_plan_df = ingest.weeks_to_reload(raw.read(), fetch_log)
    assert rows(reload_plan_df) == [
        (WEEK_2, 1, 1, 6, 1, "outdated"),
        (WEEK_3, 2, 0, 1, 0, "missing"),
    ]
    ingest.backfill_weeks(warehouse, fetch_log)
    assert (
        rows(ingest.weeks_to_reload(raw.read(), fetch_log).select("status"))
        == [("current",)] * 2
    )
