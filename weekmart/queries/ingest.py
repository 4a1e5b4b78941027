"""Ingest API responses and staged deliveries into the raw table and build the weekly reports."""

from __future__ import annotations

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from weekmart.functions.weeks import format_date, get_week_start
from weekmart.operators import changes
from weekmart.operators.constraints import ConstraintError, find_key_violations
from weekmart.plans import ingest, landing, weekly
from weekmart.plans.marts import AGG_TYPE_METRICS, AGG_USER_ATTEMPTS
from weekmart.queries.common_sql import (
    BAD_COLUMNS_SQL,
    CONFORMED_CTE,
    CORRECT_RATIO_SQL,
    PARSED_TIME_SQL,
    RAW_VALUE_COLUMNS,
    upserted_summary_sql,
)
from weekmart.queries.sandbox import midnight, read_report, create_sandbox
from weekmart.schemas import AGG_STATS, RAW_STATS
from weekmart.session import create_local_dataframe
from weekmart.sources import payloads
from weekmart.sources.dataset import read_table
from weekmart.sources.payloads import FetchLog
from weekmart.sources.service import RecordedService
from weekmart.sources.staged import as_attempts, bad_columns
from weekmart.warehouse import Warehouse

logger = logging.getLogger(__name__)

_EXPECTED_KEYS = (
    "['lti_user_id', 'passback_params', 'is_correct', 'attempt_type', 'created_at']"
)

# Defines ``objects`` (parseable JSON records), ``typed`` (those records as typed attempts) and ``audits``.
ANSWERS = f"""
chunks AS (
    SELECT chunk_id, fetch_id, items, coalesce(
        len([item FOR item IN items IF json_type(item) IS DISTINCT FROM 'OBJECT']) = 0, false) AS readable
    FROM (SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY'
                         THEN json_extract(try_cast(body AS JSON), '$[*]') END AS items
          FROM api_payloads)),
objects AS (
    SELECT chunk_id, fetch_id, unnest(range(len(items)))::INT AS record_no, unnest(items) AS item
    FROM chunks WHERE readable),
delivered AS (
    SELECT chunk_id, fetch_id, record_no, json_keys(item) AS keys, item->>'lti_user_id' AS lti_user_id,
           item->>'passback_params' AS passback_params, item->>'attempt_type' AS attempt_type,
           item->>'created_at' AS created_at, (item->'is_correct')::VARCHAR AS flag
    FROM objects),
typed AS (
    SELECT * EXCLUDE (created_at), {BAD_COLUMNS_SQL} AS bad_columns, {PARSED_TIME_SQL} AS created_at,
           date_trunc('week', ds)::DATE AS upload_period,
           CASE WHEN bool_or('is_correct' IN keys) OVER (PARTITION BY fetch_id)
                THEN NOT coalesce(flag IN ('false', '""') OR try_cast(flag AS DOUBLE) = 0, false)
           END AS is_correct
    FROM delivered JOIN api_fetches USING (fetch_id)),
counted AS (
    SELECT *, date_trunc('week', ds)::DATE AS upload_period,
           (SELECT count(*) FROM chunks WHERE fetch_id = f.fetch_id) AS chunks,
           (SELECT count(*) FROM chunks WHERE fetch_id = f.fetch_id AND NOT readable) AS bad_chunks,
           (SELECT count(*) FROM typed WHERE fetch_id = f.fetch_id) AS records,
           (SELECT count(*) FROM typed WHERE fetch_id = f.fetch_id
            AND NOT list_has_all({_EXPECTED_KEYS}, keys)) AS unknown_key_records,
           (SELECT count(bad_columns) FROM typed WHERE fetch_id = f.fetch_id) AS bad_value_records
    FROM api_fetches f),
audits AS (
    SELECT *, coalesce(http_status < 400, false)
              AND bad_chunks + unknown_key_records + bad_value_records = 0 AS sound,
           row_number() OVER (PARTITION BY ds ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS latest_of_day
    FROM counted)"""


def _reloaded_sql(filter_sql: str) -> str:
    """Extend ``ANSWERS`` with ``chosen`` (valid responses matching ``filter_sql``) and ``reloaded`` (raw table after the load)."""
    return f"""{ANSWERS},
        chosen AS (FROM audits WHERE sound AND {filter_sql}),
        reloaded AS (
            SELECT {RAW_VALUE_COLUMNS} FROM typed SEMI JOIN chosen USING (fetch_id)
            UNION ALL
            SELECT {RAW_VALUE_COLUMNS} FROM raw_stats
            WHERE upload_period NOT IN (SELECT upload_period FROM chosen WHERE records > 0))"""


def weekly_ingest_report(
    spark: SparkSession, data_dir: str, ds: date = date(2024, 1, 14)
) -> DataFrame:
    """Run the weekly job and return the exported summary history, or no rows if the fetch is rejected."""
    warehouse = create_sandbox(spark, data_dir, RAW_STATS, AGG_STATS)
    try:
        report_run = weekly.run_weekly_report(
            warehouse, FetchLog.from_dataset(spark, data_dir), ds, midnight(ds)
        )
    except ingest.FetchRejectedError as exc:
        logger.warning("%s", exc)
        return read_report(spark, AGG_STATS)
    return read_report(spark, AGG_STATS, report_run.report_path)


WEEKLY_INGEST_REPORT_SQL = f"""
WITH {_reloaded_sql("latest_of_day AND ds = '2024-01-14'")}
FROM ({upserted_summary_sql("reloaded WHERE upload_period = '2024-01-08'", "'2024-01-14'")})
WHERE EXISTS (FROM chosen)"""

GATED_RUN_DATES = (
    date(2024, 1, 21),
    date(2024, 2, 4),
    date(2024, 2, 16),
    date(2024, 3, 3),
)


def gated_weekly_report(
    spark: SparkSession, data_dir: str, run_dates: tuple[date, ...] = GATED_RUN_DATES
) -> DataFrame:
    """Run the weekly job with readiness checks for each date in order; report it as exported, blocked or failed."""
    warehouse = create_sandbox(spark, data_dir, RAW_STATS, AGG_STATS)
    fetch_log = FetchLog.from_dataset(spark, data_dir)
    schema = "ds date, outcome string, total_attempts int, correct_ratio double, exported_rows bigint"

    def run_for_date(ds: date) -> DataFrame:
        try:
            report_run = weekly.run_weekly_report(
                warehouse, fetch_log, ds, midnight(ds), gate=weekly.WEEK_STORED_PROBES
            )
        except ingest.FetchRejectedError as exc:
            logger.warning("%s", exc)
            return create_local_dataframe(
                spark, [(ds, "failed", None, None, None)], schema
            )
        if not report_run.gate.is_ready:
            return create_local_dataframe(
                spark, [(ds, "blocked", None, None, None)], schema
            )
        is_run_week = col("period") == get_week_start(ds)
        metric_exprs = [
            F.max(when(is_run_week, col(name)))
            for name in ("total_attempts", "correct_ratio")
        ]
        exported_df = read_report(spark, AGG_STATS, report_run.report_path)
        return exported_df.agg(lit(ds), lit("exported"), *metric_exprs, count("*"))

    return reduce(
        DataFrame.union,
        map(run_for_date, run_dates),
        create_local_dataframe(spark, [], schema),
    )


GATED_WEEKLY_REPORT_SQL = f"""
WITH runs AS (SELECT unnest(['2024-01-21', '2024-02-04', '2024-02-16', '2024-03-03'])::DATE AS ds),
{_reloaded_sql("latest_of_day AND ds IN (FROM runs)")},
exports AS (
    SELECT ds, upload_period, count(*)::INT AS total_attempts, {CORRECT_RATIO_SQL} AS correct_ratio
    FROM chosen JOIN reloaded USING (upload_period) GROUP BY ALL),
periods AS (SELECT period, DATE '0001-01-01' AS since FROM agg_stats UNION SELECT upload_period, ds FROM exports)
SELECT ds, CASE WHEN total_attempts > 0 THEN 'exported' WHEN sound THEN 'blocked' ELSE 'failed' END AS outcome,
       total_attempts, correct_ratio,
       CASE WHEN total_attempts > 0 THEN (SELECT count(DISTINCT period) FROM periods WHERE since <= runs.ds)
       END AS exported_rows
FROM runs LEFT JOIN chosen USING (ds) LEFT JOIN exports USING (ds)"""


def weekly_cycle_restart(
    spark: SparkSession, data_dir: str, ds: date = date(2024, 2, 25)
) -> DataFrame:
    """Stop the weekly cycle after the raw load, restart it using only the persisted files, and return its reports."""
    warehouse = create_sandbox(spark, data_dir, RAW_STATS)
    fetch_log = FetchLog.from_dataset(spark, data_dir)
    empty_df = create_local_dataframe(
        spark, [], "report string, group_key string, attempts int, correct_ratio double"
    )
    try:
        weekly.run_weekly_cycle(
            warehouse, fetch_log, ds, midnight(ds), stop_after="ingest"
        )
    except ingest.FetchRejectedError as exc:
        logger.warning("%s", exc)
        return empty_df
    # Simulate a new application by using a database with no registered tables.
    restarted_warehouse = Warehouse(
        spark, warehouse.root, f"{warehouse.namespace}_restarted"
    )
    cycle_run = weekly.run_weekly_cycle(
        restarted_warehouse, fetch_log, ds, midnight(ds)
    )

    user_run, type_run = cycle_run.marts
    summary_df = read_report(spark, AGG_STATS, cycle_run.history_path)
    user_attempts_df = read_report(spark, AGG_USER_ATTEMPTS, user_run.report_path)
    type_metrics_df = read_report(spark, AGG_TYPE_METRICS, type_run.report_path)
    return (
        empty_df.union(
            summary_df.select(
                lit("summary"), format_date("period"), "total_attempts", "correct_ratio"
            )
        )
        .union(
            user_attempts_df.select(
                lit("user"), "lti_user_id", "attempts_count", lit(None)
            )
        )
        .union(
            type_metrics_df.select(
                lit("type"), "attempt_type", lit(None), "correct_ratio"
            )
        )
    )


WEEKLY_CYCLE_RESTART_SQL = f"""
WITH {_reloaded_sql("latest_of_day AND ds = '2024-02-25'")},
this_week AS (FROM reloaded WHERE upload_period = '2024-02-19'),
reports(report, group_key, attempts, correct_ratio) AS (
    SELECT 'summary', upload_period::VARCHAR, count(*)::INT, {CORRECT_RATIO_SQL} FROM this_week GROUP BY 2
    UNION ALL SELECT 'user', lti_user_id, count(*)::INT, NULL FROM this_week GROUP BY 2
    UNION ALL SELECT 'type', attempt_type, NULL, {CORRECT_RATIO_SQL} FROM reloaded GROUP BY 2)
FROM reports WHERE EXISTS (FROM chosen) QUALIFY bool_and(group_key IS NOT NULL) OVER (PARTITION BY report)"""


def load_raw_week(
    spark: SparkSession, data_dir: str, ds: date = date(2024, 2, 16)
) -> DataFrame:
    """Reload the run date's week from its latest API response and return the full raw table."""
    raw_table = create_sandbox(spark, data_dir, RAW_STATS).table(RAW_STATS)
    try:
        ingest.load_week(raw_table, FetchLog.from_dataset(spark, data_dir), ds)
    except ingest.FetchRejectedError as exc:
        logger.warning("%s", exc)
    return raw_table.read()


# The id column is omitted because generated ids are arbitrary.
LOAD_RAW_WEEK_SQL = (
    f"""WITH {_reloaded_sql("latest_of_day AND ds = '2024-02-16'")} FROM reloaded"""
)


def backfill_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all logged weeks in one batch and return each stored week's metrics and source fetch id."""
    warehouse = create_sandbox(spark, data_dir, RAW_STATS)
    backfill = ingest.backfill_weeks(warehouse, FetchLog.from_dataset(spark, data_dir))
    loads_df = ingest.loads_to_dataframe(spark, backfill.loads)
    summary_df = (
        warehouse.table(AGG_STATS).read().withColumnRenamed("period", "upload_period")
    )
    return summary_df.join(loads_df, "upload_period", "left").select(
        "upload_period", "fetch_id", "total_attempts", "correct_ratio"
    )


_NEWEST_OF_WEEK = "row_number() OVER (PARTITION BY upload_period ORDER BY fetched_at DESC, fetch_id DESC) = 1"

BACKFILL_WEEKS_SQL = f"""
WITH {_reloaded_sql(f"records > 0 QUALIFY {_NEWEST_OF_WEEK}")}
SELECT upload_period, fetch_id, count(*)::INT AS total_attempts, {CORRECT_RATIO_SQL} AS correct_ratio
FROM reloaded LEFT JOIN chosen USING (upload_period) GROUP BY ALL"""


def weeks_to_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each week as missing, outdated or current by comparing stored rows with its latest loadable response."""
    return ingest.weeks_to_reload(
        read_table(spark, data_dir, "raw_stats"), FetchLog.from_dataset(spark, data_dir)
    )


WEEKS_TO_RELOAD_SQL = f"""
WITH {_reloaded_sql(f"records > 0 QUALIFY {_NEWEST_OF_WEEK}")},
added AS (FROM reloaded EXCEPT ALL SELECT {RAW_VALUE_COLUMNS} FROM raw_stats),
removed AS (SELECT {RAW_VALUE_COLUMNS} FROM raw_stats EXCEPT ALL FROM reloaded)
SELECT *, CASE WHEN stored_rows = 0 THEN 'missing' WHEN rows_added + rows_removed = 0 THEN 'current'
               ELSE 'outdated' END AS status
FROM (SELECT upload_period, fetch_id,
             (SELECT count(*) FROM raw_stats WHERE upload_period = chosen.upload_period) AS stored_rows,
             (SELECT count(*) FROM added WHERE upload_period = chosen.upload_period) AS rows_added,
             (SELECT count(*) FROM removed WHERE upload_period = chosen.upload_period) AS rows_removed
      FROM chosen)"""


def fetch_week_windows(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 10, 25),
    last: date = date(2024, 3, 20),
) -> DataFrame:
    """Fetch a range of weeks from the dataset's recorded service and return each window's outcome."""
    service = RecordedService(FetchLog.from_dataset(spark, data_dir))
    return landing.fetch_weeks(create_sandbox(spark, data_dir), service, first, last)


FETCH_WEEK_WINDOWS_SQL = f"""
WITH {ANSWERS},
weeks AS (
    SELECT unnest(generate_series(DATE '2023-10-23', DATE '2024-03-20', INTERVAL 7 DAY))::DATE AS upload_period)
SELECT upload_period::VARCHAR AS window_start, (upload_period + 6)::VARCHAR AS window_end, http_status,
       CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status >= 400 THEN 'http_error'
            WHEN bad_chunks > 0 THEN 'malformed' WHEN records = 0 THEN 'empty' ELSE 'fetched' END AS outcome,
       CASE WHEN http_status < 400 AND bad_chunks = 0 THEN records END AS records
FROM weeks LEFT JOIN (FROM audits QUALIFY {_NEWEST_OF_WEEK}) USING (upload_period)"""


def read_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parseable records from successful API calls as typed attempts with their upload week."""
    return landing.read_json_records(
        create_sandbox(spark, data_dir), FetchLog.from_dataset(spark, data_dir)
    ).accepted


READ_JSON_RECORDS_SQL = f"""
WITH {ANSWERS} SELECT chunk_id, record_no, {RAW_VALUE_COLUMNS} FROM typed WHERE http_status < 400"""


def audit_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation error counts for each logged fetch and whether it is loadable."""
    return payloads.audit_fetches(FetchLog.from_dataset(spark, data_dir)).select(
        "fetch_id",
        "chunks",
        "bad_chunks",
        "records",
        "unknown_key_records",
        "bad_value_records",
        "loadable",
    )


AUDIT_FETCHES_SQL = f"""
WITH {ANSWERS}
SELECT fetch_id, chunks, bad_chunks, records, unknown_key_records, bad_value_records,
       sound AND records > 0 AS loadable
FROM audits"""


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types observed in each API response to detect schema drift."""
    return payloads.profile_schema_drift(read_table(spark, data_dir, "api_payloads"))


PAYLOAD_SCHEMA_DRIFT_SQL = f"""
WITH {ANSWERS},
fields AS (
    SELECT fetch_id, item, unnest(list_distinct(json_keys(item) || {_EXPECTED_KEYS})) AS field_name
    FROM objects)
SELECT fetch_id, field_name,
       CASE WHEN kind IS NULL THEN 'missing' WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS json_type,
       field_name IN {_EXPECTED_KEYS} AS is_expected, count(*) AS records
FROM (SELECT *, json_type(item, '/' || field_name) AS kind FROM fields) GROUP BY ALL"""


def conform_staged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split staged records into accepted and quarantine tables; return their typed union with rejection reasons."""
    result = landing.conform_staged_records(
        create_sandbox(spark, data_dir), read_table(spark, data_dir, "staged_attempts")
    )
    return result.accepted.unionByName(
        as_attempts(result.quarantined), allowMissingColumns=True
    ).select(
        "record_id",
        "upload_period",
        "lti_user_id",
        "is_correct",
        "attempt_type",
        "created_at",
        "bad_columns",
    )


CONFORM_STAGED_RECORDS_SQL = f"""
WITH {CONFORMED_CTE}
SELECT record_id, upload_period, lti_user_id, is_correct, attempt_type, created_at, bad_columns FROM conformed"""


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys in the staged records, using week, delivery, user and timestamp as the key."""
    key_columns = ["week_start", "delivery_no", "lti_user_id", "created_at"]
    return find_key_violations(
        read_table(spark, data_dir, "staged_attempts"), key_columns
    )


CHECK_PRIMARY_KEY_SQL = """
SELECT week_start, delivery_no, lti_user_id, created_at,
       if(lti_user_id IS NULL OR created_at IS NULL, 'null_key', 'duplicate_key') AS violation,
       count(*) AS records
FROM staged_attempts GROUP BY ALL HAVING violation = 'null_key' OR records > 1"""


def append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid staged records, demonstrate that an unknown column is rejected, and return the full raw table."""
    raw_table = create_sandbox(spark, data_dir, RAW_STATS).table(RAW_STATS)
    valid_df = as_attempts(
        read_table(spark, data_dir, "staged_attempts").filter(bad_columns().isNull())
    )
    columns = [
        "upload_period",
        "created_at",
        "attempt_type",
        "is_correct",
        "lti_user_id",
    ]
    changes.append_by_name(raw_table, valid_df.select(*columns))
    try:
        changes.append_by_name(raw_table, valid_df.select(*columns, "delivery_no"))
    except ConstraintError as exc:
        logger.warning("%s", exc)
    return raw_table.read()


# The id column is omitted because generated ids are arbitrary.
APPEND_BY_NAME_SQL = f"""
WITH {CONFORMED_CTE}
SELECT {RAW_VALUE_COLUMNS} FROM (FROM raw_stats UNION ALL BY NAME FROM conformed WHERE bad_columns IS NULL)"""
