from __future__ import annotations

import random
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr, lit, raise_error, upper, when

from tests.support import (
    WEEK_1,
    WEEK_2,
    WEEK_3,
    list_data_files,
    to_local_path,
    reopen_warehouse,
    rows,
)
from weekmart.operators import changes, row_changes
from weekmart.operators.constraints import ConstraintError
from weekmart.operators.row_changes import Delete, Update, change_rows
from weekmart.operators.sizing import BROADCAST_BYTES_SETTING
from weekmart.operators.tables import Table, TableSpec
from weekmart.scratch import scratch_path
from weekmart.session import create_local_dataframe, temporary_settings
from weekmart.warehouse import Warehouse

NOTES_SPEC = TableSpec(
    "notes",
    {"week": "date", "id": "bigint", "text": "string"},
    partition_by="week",
    key=("id",),
    serial="id",
    max_lengths={"text": 3},
)
EXISTING_ROWS = [(WEEK_1, 1, "a"), (WEEK_2, 2, "b"), (WEEK_2, 3, None)]


@pytest.fixture
def notes(warehouse):
    table = warehouse.table(NOTES_SPEC)
    table.append(make_batch_df(table, *EXISTING_ROWS))
    return table


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark):
    no_broadcast_conf = {
        BROADCAST_BYTES_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(
        spark, no_broadcast_conf if request.param == "shuffled" else {}
    ):
        yield


def make_batch_df(table, *values):
    return create_local_dataframe(table.spark, values, NOTES_SPEC.schema)


def test_reopening_existing_table_preserves_rows(warehouse, notes):
    assert rows(warehouse.table(NOTES_SPEC).read()) == EXISTING_ROWS
    assert rows(reopen_warehouse(warehouse).table(NOTES_SPEC).read()) == EXISTING_ROWS


def test_mismatched_table_definition_is_rejected(spark, warehouse, notes, tmp_path):
    with pytest.raises(ValueError, match="partitioning"):
        warehouse.table(replace(NOTES_SPEC, partition_by="id"))
    with pytest.raises(ValueError, match="columns"):
        warehouse.table(
            replace(NOTES_SPEC, columns={**NOTES_SPEC.columns, "id": "int"})
        )
    with pytest.raises(ValueError, match="location"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.namespace).table(NOTES_SPEC)
    warehouse.sql(
        "CREATE TABLE plain (id bigint, text string, week date) PARTITIONED BY (week)",
        WEEK_1,
    )
    with pytest.raises(ValueError, match="overwrite mode"):
        warehouse.table(replace(NOTES_SPEC, name="plain"))


def test_overwrite_replaces_only_partitions_in_batch(notes):
    notes.overwrite_partitions(make_batch_df(notes))
    assert rows(notes.read()) == EXISTING_ROWS
    notes.overwrite_partitions(make_batch_df(notes, (WEEK_2, 9, "z")))
    assert rows(notes.read()) == [(WEEK_1, 1, "a"), (WEEK_2, 9, "z")]


def test_failed_overwrite_preserves_all_partitions(notes):
    failing_expr = when(col("id") == 3, raise_error("lost")).otherwise("new")
    with pytest.raises(PySparkException):
        notes.overwrite_partitions(notes.read().withColumn("text", failing_expr))
    assert rows(notes.read()) == EXISTING_ROWS


def test_delete_partitions_is_idempotent_and_persistent(warehouse, notes):
    for _ in range(2):
        notes.delete_partitions([WEEK_2, WEEK_3])
    assert (
        rows(reopen_warehouse(warehouse).table(NOTES_SPEC).read()) == EXISTING_ROWS[:1]
    )


def test_append_resolves_columns_by_name_and_generates_ids(spark, notes):
    changes.append_by_name(
        notes,
        create_local_dataframe(spark, [("c", WEEK_1)] * 2, "text string, week date"),
    )
    changes.append_by_name(
        notes, create_local_dataframe(spark, [("2024-01-15",)], "week string")
    )
    assert rows(notes.read().filter("id > 3").drop("id")) == [
        (WEEK_1, "c"),
        (WEEK_1, "c"),
        (WEEK_3, None),
    ]
    assert notes.read().select("id").distinct().count() == 6


def test_generates_unique_ids_for_empty_table_and_after_partition_delete(
    spark, warehouse
):
    table = warehouse.table(NOTES_SPEC)
    weeks_df = create_local_dataframe(spark, [(WEEK_1,), (WEEK_2,)], "week date")
    changes.append_by_name(table, weeks_df)
    table.delete_partitions([WEEK_1])
    changes.append_by_name(table, weeks_df)
    assert table.read().select("id").dropna().distinct().count() == 3


def test_insert_select_resolves_columns_by_position(spark, notes):
    changes.insert_select(
        notes, spark.sql("SELECT DATE '2024-01-15' AS text, 7 AS week, 'x' AS id")
    )
    changes.insert_select(
        notes, spark.sql("SELECT 8, DATE '2024-01-15'"), ["id", "week"]
    )
    assert rows(notes.read([WEEK_3])) == [(WEEK_3, 7, "x"), (WEEK_3, 8, None)]


@pytest.mark.parametrize(
    ("values", "complaint"),
    [
        ([(WEEK_3, 7, "abc ")], "overlong"),
        ([(WEEK_3, None, "a")], "null key"),
        ([(None, 7, "a")], "null key"),
        ([(WEEK_1, 7, "a"), (WEEK_3, 7, "a")], "repeated key"),
        ([(WEEK_3, 1, "a")], "already stored"),
    ],
)
def test_append_rejects_batch_that_violates_constraints(notes, values, complaint):
    with pytest.raises(ConstraintError, match=complaint):
        changes.append_by_name(notes, make_batch_df(notes, (WEEK_3, 8, "ok"), *values))
    assert rows(notes.read()) == EXISTING_ROWS


def test_append_rejects_unknown_column(notes):
    with pytest.raises(ConstraintError, match="colour"):
        changes.append_by_name(
            notes,
            make_batch_df(notes, (WEEK_3, 8, "a")).withColumn("colour", lit("red")),
        )
    assert rows(notes.read()) == EXISTING_ROWS


def test_replace_partitions_handles_each_partition_independently(notes):
    replacement_df = make_batch_df(notes, (WEEK_2, None, "x"), (WEEK_3, 5, "y"))
    result = changes.replace_partitions(notes, replacement_df, [WEEK_1, WEEK_2, WEEK_3])
    assert (result.cleared, set(result.refused), result.written) == (
        {WEEK_1},
        {WEEK_2},
        {WEEK_3},
    )
    assert rows(notes.read()) == [*EXISTING_ROWS[1:], (WEEK_3, 5, "y")]


def test_replace_partitions_rejects_rows_outside_target_partitions(notes):
    with pytest.raises(ConstraintError):
        changes.replace_partitions(
            notes, make_batch_df(notes, (WEEK_1, 5, "y")), [WEEK_2]
        )
    assert rows(notes.read()) == EXISTING_ROWS


def test_upsert_moves_rows_and_leaves_other_partitions_untouched(notes, either_join):
    files_before = list_data_files(notes, WEEK_2)
    for _ in range(2):
        changes.upsert(
            notes, make_batch_df(notes, (WEEK_3, 1, None), (WEEK_3, 4, "new"))
        )
        assert rows(notes.read()) == [
            *EXISTING_ROWS[1:],
            (WEEK_3, 1, None),
            (WEEK_3, 4, "new"),
        ]
    assert list_data_files(notes, WEEK_2) == files_before


def test_upsert_can_swap_whole_partitions(notes, either_join):
    swapped_rows = [(WEEK_1, 2, "b"), (WEEK_1, 3, None), (WEEK_2, 1, "a")]
    changes.upsert(notes, make_batch_df(notes, *swapped_rows))
    assert rows(notes.read()) == swapped_rows


@pytest.mark.parametrize("failing_step", ["delete_partitions", "overwrite_partitions"])
def test_upsert_that_empties_partition_rolls_back_on_failure(
    warehouse, notes, failing_step
):
    with (
        mock.patch.object(Table, failing_step, side_effect=SystemError),
        pytest.raises(SystemError),
    ):
        changes.upsert(notes, make_batch_df(notes, (WEEK_2, 1, "x")))
    assert (
        rows(notes.read())
        == rows(reopen_warehouse(warehouse).table(NOTES_SPEC).read())
        == EXISTING_ROWS
    )
    assert not list(to_local_path(notes.location).glob(".undo-*"))


def test_upsert_rejects_duplicate_keys(notes):
    with pytest.raises(ConstraintError):
        changes.upsert(notes, make_batch_df(notes, (WEEK_1, 1, "x"), (WEEK_2, 1, "y")))
    assert rows(notes.read()) == EXISTING_ROWS


def test_update_changes_matching_rows_only(notes):
    files_before = list_data_files(notes, WEEK_1)
    row_changes.update_where(notes, col("text") > "a", {"text": upper("text")})
    assert rows(notes.read()) == [(WEEK_1, 1, "a"), (WEEK_2, 2, "B"), (WEEK_2, 3, None)]
    assert list_data_files(notes, WEEK_1) == files_before


@pytest.mark.parametrize(
    ("column", "value"),
    [("week", "current_date()"), ("id", "7"), ("colour", "1"), ("text", "'long'")],
)
def test_update_rejects_constraint_violations(notes, column, value):
    with pytest.raises(ConstraintError):
        row_changes.update_where(notes, lit(True), {column: expr(value)})
    assert rows(notes.read()) == EXISTING_ROWS


def test_delete_keeps_rows_whose_condition_is_null(warehouse, notes):
    row_changes.delete_where(notes, col("text") < "z")
    assert rows(reopen_warehouse(warehouse).table(NOTES_SPEC).read()) == [
        (WEEK_2, 3, None)
    ]


def test_changes_apply_sequentially_and_moves_can_empty_partition(warehouse, notes):
    move_update = Update(
        col("id") == 1, {"week": lit(WEEK_3), "id": col("id") + 1, "text": col("id")}
    )
    unmatched_update = Update(
        col("text") == "b", {"text": raise_error("a deleted row was updated")}
    )
    change_rows(
        notes,
        [
            Delete(col("id") == 2),
            move_update,
            unmatched_update,
            Delete(col("week") == WEEK_1),
        ],
    )
    assert rows(reopen_warehouse(warehouse).table(NOTES_SPEC).read()) == [
        (WEEK_2, 3, None),
        (WEEK_3, 2, "1"),
    ]


@pytest.mark.parametrize(
    ("column", "value"),
    [("id", 3), ("id", None), ("week", None), ("text", "long"), ("colour", 1)],
)
def test_rejected_update_rolls_back_preceding_delete(notes, column, value):
    with pytest.raises(ConstraintError):
        change_rows(
            notes,
            [Delete(col("id") == 2), Update(col("id") == 1, {column: lit(value)})],
        )
    assert rows(notes.read()) == EXISTING_ROWS


def test_generated_ids_use_gap_to_avoid_bigint_overflow(spark, notes):
    notes.append(
        make_batch_df(notes, (WEEK_1, 2**63 - 1, "top"), (WEEK_1, -(2**63), "low"))
    )
    changes.append_by_name(
        notes, create_local_dataframe(spark, [(WEEK_3,)] * 3, "week date")
    )
    assert notes.read().select("id").dropna().distinct().count() == 8


def test_append_restores_session_config(spark, notes):
    assert spark.conf.get("mapreduce.job.application.attempt.id", None) is None


def test_failed_save_preserves_previous_result(spark, warehouse):
    warehouse.save("numbers", spark.range(5))
    warehouse.save("numbers", spark.range(2))
    with pytest.raises(PySparkException):
        warehouse.save("numbers", spark.range(2).selectExpr("1 / id AS id"))
    assert rows(warehouse.sql("TABLE numbers", WEEK_1)) == [(0,), (1,)]


def test_insert_missing_treats_nulls_as_equal(notes):
    changes.insert_missing(
        notes,
        make_batch_df(notes, *EXISTING_ROWS, (WEEK_3, 4, None), (WEEK_3, 4, None)),
    )
    assert rows(notes.read()) == [*EXISTING_ROWS, (WEEK_3, 4, None)]


def test_delete_matching_handles_duplicate_and_null_keys(spark, notes, either_join):
    changes.delete_matching(
        notes, create_local_dataframe(spark, [("a",), ("a",), (None,)], "text string")
    )
    assert rows(notes.read()) == [(WEEK_2, 2, "b")]


def test_compaction_preserves_rows_and_reduces_file_count(notes):
    notes.append(make_batch_df(notes, (WEEK_2, 4, "c")))
    files_before = list_data_files(notes, WEEK_1)
    notes.compact([WEEK_2])
    assert rows(notes.read()) == [*EXISTING_ROWS, (WEEK_2, 4, "c")]
    assert (len(list_data_files(notes, WEEK_2)), list_data_files(notes, WEEK_1)) == (
        1,
        files_before,
    )


def test_changes_clean_up_scratch_tables_even_when_rejected(spark, notes):
    scratch_dir = to_local_path(scratch_path(spark, "unused")).parent
    paths_before = set(scratch_dir.iterdir())
    changes.upsert(notes, make_batch_df(notes, (WEEK_3, 4, "new")))
    with pytest.raises(ConstraintError):
        changes.append_by_name(notes, make_batch_df(notes, (WEEK_3, 4, "new")))
    assert set(scratch_dir.iterdir()) == paths_before


def test_path_traversal_in_table_name_is_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="letters"):
        replace(NOTES_SPEC, name="../notes")
    with pytest.raises(ValueError, match="letters"):
        warehouse.save("..", spark.range(1))


def test_random_change_sequence_matches_dict_model(
    spark, warehouse, notes, either_join
):
    rng, expected = random.Random(11), {row[1]: row for row in EXISTING_ROWS}
    for _ in range(10):
        ids, text = rng.sample(range(1, 8), 3), rng.choice(["x", "y", None])
        match rng.choice(["upsert", "upsert", "delete", "update"]):
            case "upsert":
                upserts = {
                    row_id: (rng.choice([WEEK_1, WEEK_2, WEEK_3]), row_id, text)
                    for row_id in ids
                }
                changes.upsert(notes, make_batch_df(notes, *upserts.values()))
                expected |= upserts
            case "delete":
                changes.delete_matching(
                    notes, create_local_dataframe(spark, zip(ids), "id bigint")
                )
                expected = {
                    row_id: row for row_id, row in expected.items() if row_id not in ids
                }
            case "update":
                row_changes.update_where(
                    notes, col("id").isin(ids), {"text": lit(text)}
                )
                expected |= {
                    row_id: (*row[:2], text)
                    for row_id, row in expected.items()
                    if row_id in ids
                }
        assert rows(notes.read()) == rows(expected.values())
    assert rows(reopen_warehouse(warehouse).table(NOTES_SPEC).read()) == rows(
        expected.values()
    )
