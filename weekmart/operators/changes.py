"""Key-based inserts, upserts and deletes on Parquet tables.

Only partitions containing affected rows are rewritten, and a failed operation leaves the table unchanged.

Batches are materialized before validation, so the rows written are exactly the rows that were validated.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    lit,
    max_by,
    struct,
    xxhash64,
)

from weekmart.operators.constraints import (
    ConstraintError,
    find_violations_by_partition,
    validate_constraints,
)
from weekmart.operators.key_filter import KeyFilter
from weekmart.operators.savepoints import Savepoint
from weekmart.operators.serial_ids import with_serial_ids
from weekmart.operators.sizing import fits_broadcast
from weekmart.operators.tables import Table
from weekmart.scratch import Workspace, temporary_table


@dataclass(frozen=True)
class ReplacePartitionsResult:
    """Per-partition outcome of ``replace_partitions``. ``refused`` maps each rejected partition to the reason."""

    written: frozenset
    cleared: frozenset
    refused: Mapping[object, str]


def append_by_name(table: Table, batch: DataFrame) -> None:
    """Append a batch, resolving columns by name.

    Missing columns are filled with nulls, except the serial column, which gets generated IDs. The whole
    batch is rejected if it has an unknown column, a string over its length limit, or a null or duplicate key.
    """
    spec = table.spec
    if unknown_columns := [name for name in batch.columns if name not in spec.columns]:
        raise ConstraintError(f"{spec.name} has no columns {unknown_columns}")
    with temporary_table(
        spec.regroup(spec.cast(spec.fill(batch))), "batch"
    ) as staged_df:
        if spec.serial and spec.serial not in batch.columns:
            validate_constraints(staged_df, replace(spec, key=()))
            table.append(with_serial_ids(table, staged_df))
        else:
            validate_constraints(staged_df, spec)
            require_unique_keys(table, staged_df)
            table.append(staged_df)


def insert_select(
    table: Table, df: DataFrame, columns: Sequence[str] | None = None
) -> None:
    """Append a query result, mapping its columns by position to ``columns`` (default: the declared columns)."""
    append_by_name(table, df.toDF(*(columns or table.spec.columns)))


def insert_missing(table: Table, df: DataFrame) -> None:
    """Deduplicate ``df`` and append the rows not already in the table. This operation is idempotent."""
    df = table.spec.cast(df)
    new_df = df.distinct()
    if not table.is_new():
        existing_df = table.read(table.partitions_of(df))
        row_hash = xxhash64(*df.columns)
        hashes_df = df.select(row_hash.alias("_digest"))
        if fits_broadcast(hashes_df):
            # For a small batch, prefilter existing rows by hash so only possible matches are shuffled and compared.
            existing_df = existing_df.join(
                broadcast(hashes_df), row_hash == col("_digest"), "left_semi"
            )
        new_df = _join_keys(new_df, existing_df, "left_anti")
    table.append(table.spec.regroup(new_df))


def replace_partitions(
    table: Table, df: DataFrame, partitions: Collection
) -> ReplacePartitionsResult:
    """Overwrite each of ``partitions`` with its rows from ``df``, clearing it if there are none.

    A partition whose new rows violate a constraint is left unchanged; the others are still replaced.
    """
    spec = table.spec
    with temporary_table(spec.cast(df), "replacement") as staged_df:
        violations = find_violations_by_partition(staged_df, spec)
        if unexpected_partitions := violations.keys() - set(partitions):
            raise ConstraintError(
                f"rows for {spec.name} also fall into {', '.join(map(str, unexpected_partitions))}"
            )
        rejected = {
            partition: reason for partition, reason in violations.items() if reason
        }
        written = frozenset(violations.keys() - rejected.keys())
        if written:
            valid_df = staged_df.filter(col(spec.partition_by).isin(*written))
            table.overwrite_partitions(
                spec.regroup(valid_df) if len(written) > 1 else valid_df
            )
    cleared = frozenset(partitions).difference(violations)
    table.delete_partitions(cleared)
    return ReplacePartitionsResult(written, cleared, rejected)


def get_latest_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key according to ``order_by``, using partial aggregation before the shuffle."""
    value_columns = [name for name in df.columns if name not in key_columns]
    latest_df = df.groupBy(*key_columns).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_latest")
    )
    return latest_df.select(*key_columns, "_latest.*").select(*df.columns)


def upsert(table: Table, df: DataFrame) -> None:
    """Insert rows with new keys and update rows with existing keys, even if their partition changes.

    Length limits are not enforced. The whole batch is rejected if ``df`` has a null or duplicate key.
    """
    with temporary_table(table.spec.cast(df), "upsert") as staged_df:
        upsert_stored(table, staged_df)


def upsert_stored(table: Table, staged_df: DataFrame) -> None:
    """Upsert rows that are already materialized in a separate table. See ``upsert``."""
    validate_constraints(staged_df, replace(table.spec, max_lengths={}))
    replace_matching(table, staged_df.select(*table.spec.key), staged_df)


def replace_matching(
    table: Table, keys_df: DataFrame, replacements_df: DataFrame
) -> None:
    """Delete the rows that match ``keys_df`` on all of its columns, and insert ``replacements_df``.

    Small key sets are broadcast, so unmatched rows are rewritten without a shuffle. For larger key sets, a
    ``KeyFilter`` is broadcast instead and only the rows that pass it go through a shuffle join, where Spark
    splits skewed keys. Both inputs are read more than once, so materialize them first.
    """
    spec = table.spec
    replacements_df = spec.cast(replacements_df)
    if table.is_new():
        table.overwrite_partitions(spec.regroup(replacements_df))
        return

    keys_df = keys_df.select(
        *(col(name).cast(spec.columns[name]) for name in keys_df.columns)
    )
    candidates_df = _read_candidate_partitions(table, keys_df)
    insert_partitions = table.partitions_of(replacements_df)
    with Workspace(table.spark) as workspace:
        key_filter = None if fits_broadcast(keys_df) else KeyFilter(keys_df, workspace)
        unmatched_counts = _count_unmatched_by_partition(
            *_flag_matching_rows(candidates_df, keys_df, key_filter), spec.partition_by
        )
        emptied = {
            partition for partition, count in unmatched_counts.items() if not count
        }
        written = insert_partitions | (unmatched_counts.keys() - emptied)
        unshuffled_df, shuffled_df = (
            spec.cast(flagged_df.filter(col("_matched").isNull()))
            for flagged_df in _flag_matching_rows(
                table.read(written - emptied), keys_df, key_filter
            )
        )
        merged_df = unshuffled_df.union(
            spec.regroup(shuffled_df.union(replacements_df))
        )
        rewrite_partitions(
            table, merged_df, written, cleared=emptied - insert_partitions
        )


def delete_matching(table: Table, keys_df: DataFrame) -> None:
    """Delete the rows that match ``keys_df`` on all of its columns."""
    replace_matching(table, keys_df, table.read([]))


def rewrite_partitions(table: Table, df: DataFrame, written: set, cleared: set) -> None:
    """Overwrite the ``written`` partitions with ``df`` and empty the ``cleared`` ones, rolling back on failure.

    Dynamic overwrite cannot empty a partition, so the ``cleared`` partitions are deleted first, under a
    savepoint. ``df`` must not read from them.
    """
    with (
        Savepoint(table, watched=written | cleared, at_risk=cleared)
        if cleared
        else nullcontext()
    ):
        table.delete_partitions(cleared)
        if written:
            table.overwrite_partitions(df)


def require_unique_keys(
    table: Table, df: DataFrame, *, are_stored: bool = False
) -> None:
    """Raise ``ConstraintError`` if a key in ``df`` conflicts with another row in the table.

    Set ``are_stored`` if ``df`` has already been written to the table, so its own rows do not count as conflicts.
    """
    if not table.spec.key or table.is_new():
        return
    keys_df = df.select(*table.spec.key)
    if _join_keys(
        _read_candidate_partitions(table, keys_df), keys_df, "left_semi"
    ).count() > (keys_df.count() if are_stored else 0):
        raise ConstraintError(
            f"{table.spec.name} refuses the batch: some of its keys are already stored"
        )


def _flag_matching_rows(
    df: DataFrame, keys_df: DataFrame, key_filter: KeyFilter | None
) -> tuple[DataFrame, DataFrame]:
    """Add the ``_matched`` flag (see ``_join_keys``) and return the rows as ``(unshuffled, shuffled)``."""
    if key_filter is None:
        unshuffled_df = _join_keys(df, broadcast(keys_df), "left")
        return unshuffled_df, unshuffled_df.limit(0)
    candidates_df, unmatched_df = key_filter.split(df)
    return unmatched_df.withColumn("_matched", lit(None).cast("boolean")), _join_keys(
        candidates_df, keys_df, "left"
    )


def _count_unmatched_by_partition(
    unshuffled_df: DataFrame, shuffled_df: DataFrame, partition_by: str
) -> dict[object, int]:
    """Count the unmatched rows in each partition that has at least one match. Reads only key columns."""
    is_matched = col("_matched").isNotNull()
    partition_stats_df = (
        unshuffled_df.unionByName(shuffled_df, allowMissingColumns=True)
        .groupBy(partition_by)
        .agg(bool_or(is_matched).alias("has_match"), count_if(~is_matched))
    )
    return dict(partition_stats_df.filter("has_match").drop("has_match").collect())


def _read_candidate_partitions(table: Table, keys_df: DataFrame) -> DataFrame:
    """Read the table, pruning partitions if ``keys_df`` includes the partition column."""
    return table.read(
        table.partitions_of(keys_df)
        if table.spec.partition_by in keys_df.columns
        else None
    )


def _join_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Join on all columns of ``keys_df`` using null-safe equality. ``_matched`` is null for unmatched rows."""
    aliased_keys = [col(name).alias(f"_key_{name}") for name in keys_df.columns]
    join_conditions = [
        col(name).eqNullSafe(col(f"_key_{name}")) for name in keys_df.columns
    ]
    return df.join(
        keys_df.select(*aliased_keys, lit(True).alias("_matched")), join_conditions, how
    )
