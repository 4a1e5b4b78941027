"""Table maintenance queries for corrections, repairs, retention and data erasure."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from weekmart.operators.constraints import ConstraintError
from weekmart.operators.row_changes import change_rows
from weekmart.operators.tables import TableSpec
from weekmart.plans import maintenance
from weekmart.plans.marts import AGG_USER_ATTEMPTS
from weekmart.plans.row_jobs import CLOCK_REPAIRS, load_changes, sql_delete, sql_update
from weekmart.queries.common_sql import CORRECTED_CTE, upserted_summary_sql
from weekmart.queries.sandbox import midnight, reopen_warehouse, create_sandbox
from weekmart.schemas import AGG_STATS, RAW_STATS
from weekmart.session import run_concurrently
from weekmart.sources.dataset import read_table

logger = logging.getLogger(__name__)


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the corrections by id and return the full raw table."""
    warehouse = create_sandbox(spark, data_dir, RAW_STATS)
    maintenance.merge_corrections(
        warehouse, read_table(spark, data_dir, "attempt_corrections")
    )
    return warehouse.table(RAW_STATS).read()


MERGE_CORRECTIONS_SQL = (
    f"WITH {CORRECTED_CTE} SELECT * EXCLUDE (correction_id) FROM corrected"
)


def restate_corrected_weeks(
    spark: SparkSession, data_dir: str, ds: date = date(2024, 2, 25)
) -> DataFrame:
    """Merge the corrections, recompute the affected weeks, and return the full summary table."""
    warehouse = create_sandbox(spark, data_dir, RAW_STATS, AGG_STATS)
    corrections_df = read_table(spark, data_dir, "attempt_corrections")
    maintenance.restate_corrected_weeks(warehouse, corrections_df, midnight(ds))
    return warehouse.table(AGG_STATS).read()


RESTATE_CORRECTED_WEEKS_SQL = f"""
WITH {CORRECTED_CTE},
touched AS (
    SELECT upload_period FROM winners UNION SELECT upload_period FROM raw_stats SEMI JOIN winners USING (id))
FROM ({upserted_summary_sql("corrected SEMI JOIN touched USING (upload_period)", "'2024-02-25'")})"""


def update_ungraded_runs(
    spark: SparkSession, data_dir: str, since: date = date(2023, 12, 4)
) -> DataFrame:
    """Set ``is_correct`` to null for run attempts loaded from week ``since`` onward and return the full raw table."""
    raw_table = create_sandbox(spark, data_dir, RAW_STATS).table(RAW_STATS)
    maintenance.clear_ungraded_flags(raw_table, since)
    return raw_table.read()


UPDATE_UNGRADED_RUNS_SQL = """
SELECT * EXCLUDE (hit)
         REPLACE (if(hit, NULL, is_correct) AS is_correct, if(hit, 'run', attempt_type) AS attempt_type)
FROM (SELECT *, upload_period >= '2023-12-04' AND regexp_full_match(attempt_type, ' *[rR][uU][nN] *') AS hit
      FROM raw_stats)"""


def apply_row_changes(
    spark: SparkSession, data_dir: str, ds: date = date(2024, 1, 17)
) -> DataFrame:
    """Apply ``CLOCK_REPAIRS`` as one job, show that an invalid job is rejected atomically, and return the reopened raw table."""
    warehouse = create_sandbox(spark, data_dir, RAW_STATS)
    raw_table = warehouse.table(RAW_STATS)
    change_rows(raw_table, load_changes(CLOCK_REPAIRS, ds))
    try:
        change_rows(
            raw_table,
            [sql_delete("NOT is_correct", ds), sql_update("true", {"grade": "1"}, ds)],
        )
    except ConstraintError as exc:
        logger.warning("%s", exc)
    return reopen_warehouse(warehouse).table(RAW_STATS).read()


APPLY_ROW_CHANGES_SQL = """
FROM (SELECT * REPLACE (if(created_at::DATE < upload_period, date_trunc('week', created_at)::DATE, upload_period)
                        AS upload_period)
      FROM raw_stats WHERE (created_at < '2023-01-01') IS NOT TRUE)
WHERE (upload_period < '2024-01-15' AND attempt_type NOT IN ('run', 'submit')) IS NOT TRUE"""


def set_aside_unkeyed_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine attempts that would violate a mart's primary key; return retained and quarantined counts per week."""
    warehouse = create_sandbox(spark, data_dir, RAW_STATS)
    maintenance.quarantine_unkeyed_attempts(warehouse)
    retained_counts_df, quarantined_counts_df = (
        warehouse.table(spec)
        .read()
        .groupBy("upload_period")
        .agg(count("*").alias(count_column))
        for count_column, spec in {
            "rows_kept": RAW_STATS,
            "rows_set_aside": maintenance.UNKEYED_ATTEMPTS,
        }.items()
    )
    return retained_counts_df.join(
        quarantined_counts_df, "upload_period", "full"
    ).fillna(0)


SET_ASIDE_UNKEYED_ATTEMPTS_SQL = """
SELECT upload_period, count(lti_user_id || attempt_type) AS rows_kept, count(*) - rows_kept AS rows_set_aside
FROM raw_stats GROUP BY upload_period"""


def delete_periods(
    spark: SparkSession, data_dir: str, keep_from: date = date(2023, 10, 2)
) -> DataFrame:
    """Drop partitions older than ``keep_from``; return per-partition row counts for the original and reopened tables."""
    warehouse = create_sandbox(spark, data_dir, RAW_STATS, AGG_USER_ATTEMPTS)
    reopened_warehouse = reopen_warehouse(warehouse)

    def expire_partitions(spec: TableSpec) -> DataFrame:
        maintenance.expire_periods(warehouse.table(spec), keep_from)
        period = col(spec.partition_by).alias("period")
        counts_before_df = (
            read_table(spark, data_dir, spec.name)
            .groupBy(period)
            .agg(count("*").alias("rows_before"))
        )
        counts_after_df = (
            reopened_warehouse.table(spec)
            .read()
            .groupBy(period)
            .agg(count("*").alias("rows_after"))
        )
        return (
            counts_before_df.join(counts_after_df, "period", "left")
            .select(lit(spec.name).alias("table_name"), "*")
            .fillna(0)
        )

    raw_counts_df, mart_counts_df = run_concurrently(
        spark, expire_partitions, [RAW_STATS, AGG_USER_ATTEMPTS]
    )
    return raw_counts_df.union(mart_counts_df)


DELETE_PERIODS_SQL = """
SELECT table_name, period, count(*) AS rows_before, count(*) FILTER (period >= '2023-10-02') AS rows_after
FROM (SELECT 'raw_stats' AS table_name, upload_period AS period FROM raw_stats
      UNION ALL SELECT 'agg_user_attempts', report_date FROM agg_user_attempts)
GROUP BY ALL"""


def purge_inactive_learners(
    spark: SparkSession, data_dir: str, active_since: date = date(2023, 12, 4)
) -> DataFrame:
    """Delete inactive learners' data and return every learner's remaining row count in each table."""
    warehouse = create_sandbox(spark, data_dir, RAW_STATS, AGG_USER_ATTEMPTS)
    raw_table = warehouse.table(RAW_STATS)
    mart_table = warehouse.table(AGG_USER_ATTEMPTS)
    learners_df = maintenance.purge_inactive_learners(
        raw_table, [mart_table], active_since
    )
    for count_column, table in {
        "raw_rows_left": raw_table,
        "mart_rows_left": mart_table,
    }.items():
        remaining_counts_df = (
            table.read().groupBy("lti_user_id").agg(count("*").alias(count_column))
        )
        learners_df = learners_df.join(
            remaining_counts_df, "lti_user_id", "left"
        ).fillna(0, count_column)
    return learners_df


PURGE_INACTIVE_LEARNERS_SQL = """
SELECT lti_user_id, count(*) FILTER (week >= '2023-12-04') = 0 AS erased,
       if(erased, 0, count(week)) AS raw_rows_left, if(erased, 0, count(*) - count(week)) AS mart_rows_left
FROM (SELECT lti_user_id, upload_period AS week FROM raw_stats
      UNION ALL SELECT lti_user_id, NULL FROM agg_user_attempts)
WHERE lti_user_id IS NOT NULL GROUP BY lti_user_id"""
