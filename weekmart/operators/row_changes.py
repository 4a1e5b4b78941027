"""Row-level UPDATE and DELETE, which Spark SQL does not support for Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from weekmart.operators.changes import rewrite_partitions
from weekmart.operators.constraints import ConstraintError, validate_constraints
from weekmart.operators.tables import Table, TableSpec
from weekmart.scratch import Workspace


@dataclass(frozen=True)
class Delete:
    """Delete the rows that match a condition."""

    condition: Column


@dataclass(frozen=True)
class Update:
    """Update the rows that match a condition. All assignments are evaluated against the pre-update values."""

    condition: Column
    assignments: Mapping[str, Column]


def change_rows(table: Table, changes: Sequence[Delete | Update]) -> None:
    """Apply changes in order, each to the previous result, and commit all of them or none.

    An update may move rows between partitions. It raises ``ConstraintError`` if it assigns an unknown column
    or violates a key or length constraint. Only affected partitions are rewritten, once each, and only rows
    that change partition are shuffled.
    """
    spec = table.spec
    assigned_columns = {
        name
        for change in changes
        if isinstance(change, Update)
        for name in change.assignments
    }
    if unknown_columns := assigned_columns - spec.columns.keys():
        raise ConstraintError(f"{spec.name} has no columns {sorted(unknown_columns)}")

    def get_remaining_rows(partitions: set | None) -> DataFrame:
        return _apply_changes_with_tracking(
            table.read(partitions), spec, changes
        ).filter(~col("_is_deleted"))

    affected_df = _apply_changes_with_tracking(table.read(), spec, changes).filter(
        col("_is_deleted") | col("_is_updated")
    )
    source_partitions = table.partitions_of(
        affected_df.withColumn(spec.partition_by, col("_origin"))
    )
    limits = {
        name: limit
        for name, limit in spec.max_lengths.items()
        if name in assigned_columns
    }
    updated_df = get_remaining_rows(source_partitions).filter("_is_updated")
    target_partitions = (
        validate_constraints(updated_df, replace(spec, key=(), max_lengths=limits))
        if assigned_columns
        else set()
    )
    if assigned_columns.intersection(spec.key):
        validate_constraints(get_remaining_rows(None), replace(spec, max_lengths={}))

    same_partition = col(spec.partition_by) == col("_origin")
    written = target_partitions | table.partitions_of(
        get_remaining_rows(source_partitions - target_partitions).filter(same_partition)
    )
    with Workspace(table.spark) as workspace:
        df = spec.cast(get_remaining_rows(written).filter(same_partition))
        if spec.partition_by in assigned_columns:
            df = df.union(
                spec.regroup(
                    workspace.store(
                        spec.cast(updated_df.filter(~same_partition)), "moved"
                    )
                )
            )
        rewrite_partitions(table, df, written, cleared=source_partitions - written)


def update_where(
    table: Table, condition: Column, assignments: Mapping[str, Column]
) -> None:
    """Update the rows that match ``condition``. Key and partition columns cannot be assigned."""
    spec = table.spec
    if protected_columns := assignments.keys() & {spec.partition_by, *spec.key}:
        raise ConstraintError(
            f"{sorted(protected_columns)} of {spec.name} cannot be updated in place; use change_rows"
        )
    change_rows(table, [Update(condition, assignments)])


def delete_where(table: Table, condition: Column) -> None:
    """Delete the rows that match ``condition``."""
    change_rows(table, [Delete(condition)])


def _apply_changes_with_tracking(
    df: DataFrame, spec: TableSpec, changes: Sequence[Delete | Update]
) -> DataFrame:
    """Apply changes, adding each row's source partition (``_origin``) and ``_is_deleted``/``_is_updated`` flags."""
    initial_flags = dict.fromkeys(["_is_deleted", "_is_updated"], lit(False))
    df = df.withColumns({"_origin": col(spec.partition_by), **initial_flags})
    for change in changes:
        matches = when(~col("_is_deleted"), change.condition).eqNullSafe(True)
        if isinstance(change, Delete):
            values = {"_is_deleted": lit(True)}
        else:
            values = {
                name: value.cast(spec.columns[name])
                for name, value in change.assignments.items()
            }
            values["_is_updated"] = lit(True)
        df = df.withColumns(
            {
                name: when(matches, value).otherwise(col(name))
                for name, value in values.items()
            }
        )
    return df
