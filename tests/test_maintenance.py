from __future__ import annotations

from unittest import mock

import pytest

from tests.support import (
    NOON,
    WEEK_1,
    WEEK_2,
    WEEK_3,
    attempt,
    list_data_files,
    make_raw_df,
    reopen_warehouse,
    rows,
)
from weekmart.operators.tables import Table
from weekmart.plans import maintenance
from weekmart.schemas import AGG_STATS, ATTEMPT_CORRECTIONS, RAW_STATS
from weekmart.session import create_local_dataframe


@pytest.fixture
def raw(spark, warehouse):
    table = warehouse.table(RAW_STATS)
    attempts = [
        attempt("Ann", week=WEEK_1),
        attempt(None, week=WEEK_1),
        attempt(),
        attempt(week=WEEK_3),
    ]
    table.append(make_raw_df(spark, attempts))
    return table


def test_restart_between_merge_and_summary_refreshes_original_week_of_moved_row(
    spark, warehouse, raw
):
    corrections = create_local_dataframe(
        spark, [(1, 1, *attempt(correct=False))], ATTEMPT_CORRECTIONS
    )
    with mock.patch.object(
        maintenance, "summarize_weeks", side_effect=SystemError
    ), pytest.raises(SystemError):
        maintenance.restate_corrected_weeks(warehouse, corrections, NOON)

    restarted = reopen_warehouse(warehouse)
    assert maintenance.restate_corrected_weeks(restarted, corrections, NOON) == {
        WEEK_1,
        WEEK_2,
    }
    assert rows(restarted.table(AGG_STATS).read()) == [
        (WEEK_1, 1, 1.0, NOON),
        (WEEK_2, 2, 0.5, NOON),
    ]
    assert restarted.table(maintenance.STALE_WEEKS).read().isEmpty()


@pytest.mark.parametrize("failing_step", ["delete_partitions", "overwrite_partitions"])
def test_failed_merge_leaves_table_unchanged_and_succeeds_on_retry(
    spark, warehouse, raw, failing_step
):
    original_rows = rows(raw.read())
    corrections = create_local_dataframe(
        spark, [(1, 4, *attempt("bo"))], ATTEMPT_CORRECTIONS
    )
    with mock.patch.object(Table, failing_step, side_effect=SystemError), pytest.raises(
        SystemError
    ):
        maintenance.merge_corrections(warehouse, corrections)
    assert rows(raw.read()) == original_rows
    maintenance.merge_corrections(warehouse, corrections)
    assert rows(raw.read().filter("id >= 3")) == [(3, *attempt()), (4, *attempt("bo"))]


def test_compaction_skips_well_sized_partitions_and_is_idempotent(spark, raw):
    raw.append(make_raw_df(spark, [attempt()], first_id=9))
    raw.append(
        make_raw_df(spark, [attempt(week=WEEK_1)] * 500, first_id=10).coalesce(1)
    )
    original_rows = rows(raw.read())
    week_3_files = list_data_files(raw, WEEK_3)
    assert [maintenance.compact_small_files(raw, 200) for _ in range(2)] == [
        {WEEK_1, WEEK_2},
        set(),
    ]
    assert (
        rows(raw.read()),
        list_data_files(raw, WEEK_3),
        len(list_data_files(raw, WEEK_2)),
    ) == (original_rows, week_3_files, 1)
    assert 3 <= len(list_data_files(raw, WEEK_1)) <= 6


def test_retention_does_not_rewrite_retained_partitions(raw):
    retained_files = list_data_files(raw, WEEK_2)
    assert maintenance.expire_periods(raw, WEEK_2) == {WEEK_1}
    assert maintenance.expire_periods(raw, WEEK_2) == set()
    assert list_data_files(raw, WEEK_2) == retained_files
