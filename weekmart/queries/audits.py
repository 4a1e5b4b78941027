"""Data quality and reconciliation queries over a dataset's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekmart.analytics import audits, previews
from weekmart.plans.maintenance import get_latest_corrections
from weekmart.queries.common_sql import (
    BAD_COLUMNS_SQL,
    CONFORMED_CTE,
    CORRECT_RATIO_SQL,
    CORRECTED_CTE,
    RAW_VALUE_COLUMNS,
)
from weekmart.queries.sandbox import create_sandbox
from weekmart.sources.dataset import read_table


def week_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which weeks exist in the raw table, summary and marts, for backfill planning."""
    table_names = ("raw_stats", "agg_stats", "agg_user_attempts", "agg_type_metrics")
    return audits.week_coverage(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


WEEK_COVERAGE_SQL = """
WITH days AS (
    SELECT upload_period AS d, 'raw' AS source FROM raw_stats UNION ALL SELECT period, 'summary' FROM agg_stats
    UNION ALL SELECT report_date, 'user' FROM agg_user_attempts
    UNION ALL SELECT report_date, 'type' FROM agg_type_metrics),
weeks AS (
    SELECT unnest(generate_series(date_trunc('week', min(d)), max(d), INTERVAL 7 DAY))::DATE AS week_start
    FROM days)
SELECT week_start, week_start + 6 AS week_end, count(*) FILTER (source = 'raw') AS raw_rows,
       count(*) FILTER (source = 'summary') > 0 AS has_summary,
       count(DISTINCT d) FILTER (source = 'user') AS user_snapshots,
       count(DISTINCT d) FILTER (source = 'type') AS type_snapshots, raw_rows > 0 AND has_summary AS is_ready
FROM weeks LEFT JOIN days ON date_trunc('week', d) = week_start GROUP BY week_start"""


def reconcile_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored summary against the raw table, flagging stale, missing and orphaned weeks."""
    return audits.reconcile_weekly_summary(
        read_table(spark, data_dir, "raw_stats"),
        read_table(spark, data_dir, "agg_stats"),
    )


RECONCILE_WEEKLY_SUMMARY_SQL = f"""
SELECT coalesce(s.period, upload_period) AS period, total_attempts AS stored_attempts, actual_attempts,
       correct_ratio AS stored_ratio, actual_ratio,
       CASE WHEN s.period IS NULL THEN 'missing' WHEN upload_period IS NULL THEN 'orphaned'
            WHEN total_attempts = actual_attempts AND abs(correct_ratio - actual_ratio) <= 1e-9 THEN 'ok'
            ELSE 'stale' END AS status
FROM agg_stats s FULL JOIN (
    SELECT upload_period, count(*) AS actual_attempts, {CORRECT_RATIO_SQL} AS actual_ratio
    FROM raw_stats GROUP BY ALL
) ON s.period = upload_period"""


def reconcile_user_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return learners whose published weekly counts no longer match the raw table."""
    return audits.reconcile_user_snapshots(
        read_table(spark, data_dir, "raw_stats"),
        read_table(spark, data_dir, "agg_user_attempts"),
    )


RECONCILE_USER_SNAPSHOTS_SQL = """
WITH dated AS (
    FROM (SELECT DISTINCT report_date FROM agg_user_attempts)
    JOIN raw_stats ON upload_period = date_trunc('week', report_date)),
actual AS (
    SELECT report_date, lti_user_id, count(*) AS actual_count FROM dated WHERE lti_user_id IS NOT NULL
    GROUP BY ALL),
published AS (SELECT *, true AS is_stored FROM agg_user_attempts SEMI JOIN dated USING (report_date))
SELECT report_date, lti_user_id, attempts_count AS stored_count, actual_count,
       CASE WHEN is_stored IS NULL THEN 'missing' WHEN actual_count IS NULL THEN 'extra' ELSE 'different'
       END AS status
FROM published FULL JOIN actual USING (report_date, lti_user_id)
WHERE NOT coalesce(attempts_count = actual_count, false)"""


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the attempts that each week's latest staged delivery would add, remove or regrade."""
    return previews.redelivery_diff(
        read_table(spark, data_dir, "staged_attempts"),
        read_table(spark, data_dir, "raw_stats"),
    )


REDELIVERY_DIFF_SQL = f"""
WITH {CONFORMED_CTE},
newest AS (FROM conformed QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY upload_period))
SELECT upload_period, lti_user_id, attempt_type, created_at,
       count(id) AS stored_rows, count(record_id) AS delivered_rows,
       count(id) FILTER (is_correct) AS stored_correct, count(record_id) FILTER (is_correct) AS delivered_correct
FROM (FROM newest UNION ALL BY NAME FROM raw_stats SEMI JOIN newest USING (upload_period))
GROUP BY ALL HAVING stored_rows != delivered_rows OR stored_correct != delivered_correct"""


def ungraded_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much ungraded attempts bias the correct ratio, per delivered week and attempt type."""
    return previews.ungraded_bias(read_table(spark, data_dir, "staged_attempts"))


UNGRADED_BIAS_SQL = f"""
WITH accepted AS (FROM staged_attempts QUALIFY count({BAD_COLUMNS_SQL}) OVER (PARTITION BY week_start, delivery_no) = 0)
SELECT week_start AS upload_period, attempt_type, count(*) AS attempts,
       count(*) - count(*) FILTER (NOT isnan(is_correct)) AS ungraded,
       avg((is_correct IS DISTINCT FROM 0)::INT) AS loaded_ratio,
       avg((is_correct != 0)::INT) FILTER (NOT isnan(is_correct)) AS graded_ratio,
       loaded_ratio - graded_ratio AS bias
FROM (FROM accepted QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY week_start))
GROUP BY 1, 2"""


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each week's inserts, updates, moved rows and metric changes from merging the corrections."""
    latest_corrections_df = get_latest_corrections(
        read_table(spark, data_dir, "attempt_corrections")
    )
    return previews.correction_impact(
        latest_corrections_df, read_table(spark, data_dir, "raw_stats")
    )


CORRECTION_IMPACT_SQL = f"""
WITH {CORRECTED_CTE},
same AS (SELECT id, {RAW_VALUE_COLUMNS} FROM winners INTERSECT FROM raw_stats),
compared AS (
    SELECT upload_period, new.id IS NOT NULL AS is_after, old.id IS NOT NULL AS is_before,
           id IN (SELECT id FROM raw_stats) AS is_stored, id IN (SELECT id FROM same) AS is_same,
           coalesce(new.is_correct::INT, 0) - coalesce(old.is_correct::INT, 0) AS regrade
    FROM winners new FULL JOIN (FROM raw_stats SEMI JOIN winners USING (id)) old USING (id, upload_period))
SELECT upload_period, count(*) FILTER (NOT is_stored) AS inserted, count(*) FILTER (is_same) AS unchanged,
       count(*) FILTER (is_before AND is_after AND NOT is_same) AS rewritten,
       count(*) FILTER (is_stored AND NOT is_before) AS moved_in, count(*) FILTER (NOT is_after) AS moved_out,
       inserted + moved_in - moved_out AS attempts_change, sum(regrade)::BIGINT AS correct_change
FROM compared GROUP BY upload_period"""


def dedupe_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deduplicated copy of the raw table."""
    deduplicated_df = audits.dedupe_attempts(read_table(spark, data_dir, "raw_stats"))
    return create_sandbox(spark, data_dir).save(
        "deduplicated_attempts", deduplicated_df
    )


DEDUPE_ATTEMPTS_SQL = """
SELECT *, count(*) OVER attempt AS copies FROM raw_stats
WINDOW attempt AS (
    PARTITION BY lti_user_id, passback_params, attempt_type, created_at,
                 CASE WHEN lti_user_id IS NULL OR created_at IS NULL THEN id END)
QUALIFY row_number() OVER (attempt ORDER BY upload_period, id) = 1"""


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each loaded week's attempts by event week to show late-arriving data."""
    return audits.late_arrival_audit(read_table(spark, data_dir, "raw_stats"))


LATE_ARRIVAL_AUDIT_SQL = """
SELECT upload_period, event_week, (upload_period - event_week)::INT AS days_late, count(*) AS attempts,
       count(*) / sum(count(*)) OVER (PARTITION BY upload_period) AS share
FROM (SELECT *, date_trunc('week', created_at)::DATE AS event_week FROM raw_stats) GROUP BY 1, 2"""


def profile_raw_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile data quality per stored week and flag weeks that would violate a mart's primary key."""
    return audits.profile_raw_weeks(read_table(spark, data_dir, "raw_stats"))


PROFILE_RAW_WEEKS_SQL = """
SELECT upload_period, count(*) AS attempts, count(*) - count(lti_user_id) AS null_users,
       count(*) - count(attempt_type) AS null_types, count(*) - count(is_correct) AS null_flags,
       count(*) - count(created_at) AS null_times,
       count(*) FILTER (NOT regexp_full_match(lti_user_id, '[0-9a-f]{32}')) AS odd_users,
       count(*) FILTER (attempt_type NOT IN ('run', 'submit')) AS odd_types,
       count(DISTINCT lti_user_id) AS learners, max(user_rows) / count(*) AS top_user_share,
       max(length(passback_params))::INT AS longest_params, null_users + null_types > 0 AS breaks_marts
FROM (SELECT *, count(lti_user_id) OVER (PARTITION BY upload_period, lti_user_id) AS user_rows FROM raw_stats)
GROUP BY upload_period"""


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot of the per-learner mart with the previous snapshot."""
    return audits.snapshot_changes(read_table(spark, data_dir, "agg_user_attempts"))


SNAPSHOT_CHANGES_SQL = """
WITH steps AS (
    SELECT report_date AS later, lag(report_date) OVER (ORDER BY report_date) AS previous_date
    FROM agg_user_attempts GROUP BY report_date)
SELECT later AS report_date, lti_user_id, previous_date,
       max(attempts_count) FILTER (m.report_date < later) AS previous_count,
       max(attempts_count) FILTER (m.report_date = later) AS current_count,
       CASE WHEN min(m.report_date) = later THEN 'added' WHEN max(m.report_date) < later THEN 'dropped'
            WHEN previous_count IS NOT DISTINCT FROM current_count THEN 'same' ELSE 'changed' END AS change_kind
FROM steps JOIN agg_user_attempts m ON m.report_date BETWEEN previous_date AND later
GROUP BY later, lti_user_id, previous_date"""
