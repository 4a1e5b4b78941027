"""Maintenance jobs for stored attempts: corrections, repairs, compaction, retention and erasure."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    current_date,
    lit,
    map_from_arrays,
    pmod,
    translate,
    trim,
    xxhash64,
)

from weekmart.operators import changes, row_changes
from weekmart.operators.tables import Table, TableSpec
from weekmart.plans.summary import summarize_weeks
from weekmart.schemas import AGG_STATS, RAW_STATS
from weekmart.scratch import materialize, temporary_table
from weekmart.session import run_concurrently, temporary_settings
from weekmart.warehouse import Warehouse

# Weeks whose raw rows a job is changing and whose summary it has not refreshed yet.
STALE_WEEKS = TableSpec(
    "stale_weeks", {"upload_period": "date", "job": "string"}, partition_by="job"
)

# Log of all corrections merged by batch or streaming jobs. The highest correction_id per attempt takes precedence.
MERGED_CORRECTIONS = TableSpec(
    "merged_corrections",
    {"id": "bigint", "correction_id": "bigint", "merged_on": "date"},
    partition_by="merged_on",
)

# Attempts quarantined from the raw table, unmodified. Their ids may since have been reused by newer rows.
UNKEYED_ATTEMPTS = TableSpec(
    "unkeyed_attempts", RAW_STATS.columns, partition_by="upload_period"
)


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the correction with the highest ``correction_id`` for each attempt."""
    return changes.get_latest_per_key(corrections, ["id"], ["correction_id"])


def get_applied_corrections(warehouse: Warehouse) -> DataFrame:
    """Return the ``id`` and highest merged ``correction_id`` of each corrected attempt."""
    return get_latest_corrections(
        warehouse.table(MERGED_CORRECTIONS).read().drop("merged_on")
    )


def get_unmerged_corrections(merge_log: Table, corrections: DataFrame) -> DataFrame:
    """Return each attempt's latest correction, unless it or a newer one is already in ``MERGED_CORRECTIONS``."""
    merged_df = merge_log.read().select(
        col("id").alias("merged_id"), col("correction_id").alias("merged")
    )
    is_outdated = (col("id") == col("merged_id")) & (
        col("correction_id") <= col("merged")
    )
    return get_latest_corrections(
        corrections
        if merge_log.is_new()
        else corrections.join(merged_df, is_outdated, "left_anti")
    )


def merge_corrections(warehouse: Warehouse, corrections: DataFrame) -> None:
    """Atomically upsert corrected attempts by id. A correction replaces the whole row and may change its partition.

    Corrections that were already merged, or are older than a merged one, are ignored.
    """
    raw = warehouse.table(RAW_STATS)
    merge_log = warehouse.table(MERGED_CORRECTIONS)
    with temporary_table(
        get_unmerged_corrections(merge_log, corrections), "corrections", warehouse.spark
    ) as pending_df:
        _merge(raw, merge_log, pending_df)


def _merge(raw: Table, merge_log: Table, pending_df: DataFrame) -> None:
    """Upsert corrections and log them last, so that a rerun after an interruption merges them again."""
    changes.upsert_stored(raw, pending_df)
    merge_log.append(pending_df.withColumn("merged_on", current_date()))


def restate_corrected_weeks(
    warehouse: Warehouse, corrections: DataFrame, clock: datetime | None = None
) -> set[date]:
    """Merge corrections, refresh the summary for the rows' old and new weeks, and return those weeks.

    A row's old week is lost once it changes partition. Affected weeks are therefore added to ``STALE_WEEKS``
    before the merge and cleared after the refresh, so a restart in between still refreshes all of them.
    """
    raw, merge_log, stale_weeks = map(
        warehouse.table, (RAW_STATS, MERGED_CORRECTIONS, STALE_WEEKS)
    )
    job = "restate"
    with temporary_table(
        get_unmerged_corrections(merge_log, corrections), "corrections"
    ) as pending_df:
        replaced_df = raw.read().join(pending_df, "id", "left_semi")
        affected_weeks_df = (
            pending_df.select("upload_period")
            .union(replaced_df.select("upload_period"))
            .distinct()
        )
        stale_weeks.append(affected_weeks_df.withColumn("job", lit(job)))
        _merge(raw, merge_log, pending_df)

    weeks = raw.partitions_of(stale_weeks.read([job]))
    summarize_weeks(raw.read(weeks), warehouse.table(AGG_STATS), clock)
    stale_weeks.delete_partitions([job])
    return weeks


def clear_ungraded_flags(raw: Table, since: date) -> None:
    """Normalise run attempts to type 'run' and null ``is_correct``, from week ``since`` on. Runs are never graded."""
    is_run = translate(trim("attempt_type"), "RUN", "run") == "run"
    assignments = {"attempt_type": lit("run"), "is_correct": lit(None)}
    row_changes.update_where(raw, (col("upload_period") >= since) & is_run, assignments)


def quarantine_unkeyed_attempts(warehouse: Warehouse) -> None:
    """Move attempts with a null user or type from the raw table to ``UNKEYED_ATTEMPTS``.

    One such row fails its week's per-learner snapshot, or every per-type snapshot. Rows are copied before
    they are deleted, so an interruption loses no data, and a rerun creates no duplicates.
    """
    raw = warehouse.table(RAW_STATS)
    has_null_key = col("lti_user_id").isNull() | col("attempt_type").isNull()
    changes.insert_missing(
        warehouse.table(UNKEYED_ATTEMPTS), raw.read().filter(has_null_key)
    )
    row_changes.delete_where(raw, has_null_key)


def compact_small_files(table: Table, max_rows_per_file: int) -> set:
    """Atomically rewrite the partitions that have too many files or an oversized file, and return them.

    A partition may have one file for every ``max_rows_per_file / 2`` rows, rounded up. The data is unchanged.
    """
    spec, df = table.spec, table.read()
    file_stats_df = df.groupBy(spec.partition_by, "_metadata.file_path").count()
    max_files = ceil(2 * F.sum("count") / max_rows_per_file)
    needs_compaction = (count("*") > max_files) | (F.max("count") > max_rows_per_file)
    partition_stats_df = file_stats_df.groupBy(spec.partition_by).agg(
        max_files, needs_compaction.alias("is_untidy")
    )
    target_file_counts = dict(
        partition_stats_df.filter("is_untidy").drop("is_untidy").collect()
    )
    if target_file_counts:
        file_count_map = map_from_arrays(
            lit(list(target_file_counts)), lit(list(target_file_counts.values()))
        )
        file_index = pmod(
            xxhash64(*spec.key or spec.columns), file_count_map[col(spec.partition_by)]
        )
        repartitioned_df = table.read(target_file_counts).repartition(
            sum(target_file_counts.values()), spec.partition_by, file_index
        )
        with temporary_settings(
            table.spark, {"spark.sql.files.maxRecordsPerFile": str(max_rows_per_file)}
        ):
            table.overwrite_partitions(repartitioned_df)
    return set(target_file_counts)


def expire_periods(table: Table, keep_from: date) -> set[date]:
    """Delete the week or report date partitions before ``keep_from``, and return their dates."""
    expired_partitions = table.partitions_of(
        table.read().filter(col(table.spec.partition_by) < keep_from)
    )
    table.delete_partitions(expired_partitions)
    return expired_partitions


def purge_inactive_learners(
    raw: Table, marts: Sequence[Table], active_since: date
) -> DataFrame:
    """Delete all raw and mart rows of learners with no attempts in any week from ``active_since`` on.

    Returns every learner found, with an ``erased`` flag. Rows that qualify a learner as active are never
    deleted, so a rerun after an interruption classifies learners the same way and completes the purge.
    """
    activity_df = raw.read().select(
        "lti_user_id", (col("upload_period") >= active_since).alias("is_recent")
    )
    for mart in marts:
        activity_df = activity_df.union(mart.read().select("lti_user_id", lit(False)))
    learners_df = materialize(
        activity_df.filter(col("lti_user_id").isNotNull())
        .groupBy("lti_user_id")
        .agg((~bool_or("is_recent")).alias("erased")),
        "learners",
    )
    inactive_df = learners_df.filter("erased").select("lti_user_id")
    run_concurrently(
        raw.spark,
        lambda table: changes.delete_matching(table, inactive_df),
        [raw, *marts],
    )
    return learners_df
