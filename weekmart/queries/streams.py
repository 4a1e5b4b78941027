"""Queries that run each streaming job until it has processed all available data in a dataset table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from weekmart.functions.weeks import week_start
from weekmart.plans.marts import AGG_USER_ATTEMPTS
from weekmart.queries.activity import STUDY_SESSIONS_SQL
from weekmart.queries.common_sql import (
    CONFORMED_CTE,
    CORRECT_RATIO_SQL,
    CORRECTED_CTE,
    TAGGED_CTE,
    upserted_summary_sql,
)
from weekmart.queries.ingest import ANSWERS
from weekmart.queries.sandbox import midnight, create_sandbox
from weekmart.schemas import AGG_STATS, RAW_STATS
from weekmart.sources.dataset import read_table, stream_table
from weekmart.streaming import corrections, deliveries, feeds, live_marts, sessions
from weekmart.streaming.runner import drain


def incremental_refresh(
    spark: SparkSession, data_dir: str, ds: date = date(2024, 3, 10)
) -> DataFrame:
    """Land the staged deliveries, apply them with the streaming job and return the full summary table."""
    warehouse = create_sandbox(spark, data_dir, RAW_STATS, AGG_STATS)
    landing_dir = f"{warehouse.root}/deliveries"
    deliveries.land_deliveries(
        read_table(spark, data_dir, "staged_attempts"), landing_dir
    )
    drain(deliveries.start_incremental_refresh(warehouse, landing_dir, midnight(ds)))
    return warehouse.table(AGG_STATS).read()


INCREMENTAL_REFRESH_SQL = f"""
WITH {CONFORMED_CTE},
accepted AS (FROM conformed QUALIFY count(bad_columns) OVER (PARTITION BY upload_period, delivery_no) = 0),
newest AS (FROM accepted QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY upload_period))
FROM ({upserted_summary_sql("newest", "'2024-03-10'")})"""


def stream_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream JSON chunks into the landing table and count records, learners and quarantined chunks per fetch."""
    warehouse = create_sandbox(spark, data_dir)
    fetches_df = read_table(spark, data_dir, "api_fetches")
    drain(
        feeds.start_payload_ingest(
            warehouse, stream_table(spark, data_dir, "api_payloads"), fetches_df
        )
    )

    landed_by_fetch = warehouse.table(feeds.LANDED_RECORDS).read().groupBy("fetch_id")
    quarantined_by_fetch = (
        warehouse.table(feeds.QUARANTINED_CHUNKS).read().groupBy("fetch_id")
    )
    report_df = (
        read_table(spark, data_dir, "api_payloads").select("fetch_id").distinct()
    )
    for per_fetch_df in (
        fetches_df.select("fetch_id", week_start("ds").alias("upload_period")),
        landed_by_fetch.agg(
            count("*").alias("records"), count_distinct("lti_user_id").alias("learners")
        ),
        quarantined_by_fetch.agg(count("*").alias("quarantined")),
    ):
        report_df = report_df.join(per_fetch_df, "fetch_id", "left")
    return report_df.fillna(0)


STREAM_PAYLOAD_INGEST_SQL = f"""
WITH {ANSWERS},
landed AS (
    SELECT fetch_id, count(*) AS records, count(DISTINCT lti_user_id) AS learners
    FROM typed WHERE http_status < 400 GROUP BY ALL)
SELECT fetch_id, date_trunc('week', ds)::DATE AS upload_period, coalesce(records, 0) AS records,
       coalesce(learners, 0) AS learners,
       count(*) - count(*) FILTER (readable AND http_status < 400) AS quarantined
FROM chunks LEFT JOIN api_fetches USING (fetch_id) LEFT JOIN landed USING (fetch_id) GROUP BY ALL"""


def stream_user_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly attempt counts per learner from a stream of attempts."""
    warehouse = create_sandbox(spark, data_dir)
    drain(
        live_marts.start_user_attempts(
            warehouse, stream_table(spark, data_dir, "raw_stats")
        )
    )
    return warehouse.table(AGG_USER_ATTEMPTS).read()


STREAM_USER_ATTEMPTS_SQL = """
SELECT upload_period + 6 AS report_date, lti_user_id, count(*)::INT AS attempts_count
FROM raw_stats WHERE lti_user_id IS NOT NULL GROUP BY ALL"""


def stream_type_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time correct-answer ratio per attempt type from a stream of attempts."""
    warehouse = create_sandbox(spark, data_dir)
    drain(
        live_marts.start_type_metrics(
            warehouse, stream_table(spark, data_dir, "raw_stats")
        )
    )
    return warehouse.table(live_marts.TYPE_METRICS).read().drop("shard")


STREAM_TYPE_METRICS_SQL = f"""
SELECT attempt_type, count(*) AS attempts, {CORRECT_RATIO_SQL} AS correct_ratio, max(upload_period) AS latest_week
FROM raw_stats GROUP BY ALL"""


def stream_merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a stream of corrections into the raw table and return each row with its applied correction."""
    warehouse = create_sandbox(spark, data_dir, RAW_STATS)
    drain(
        corrections.start_correction_merge(
            warehouse, stream_table(spark, data_dir, "attempt_corrections")
        )
    )
    return corrections.read_corrected_attempts(warehouse)


STREAM_MERGE_CORRECTIONS_SQL = f"WITH {CORRECTED_CTE} FROM corrected"


def stream_dedupe_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of staged attempts, regardless of how late duplicates arrive."""
    warehouse = create_sandbox(spark, data_dir)
    drain(
        feeds.start_attempt_dedupe(
            warehouse, stream_table(spark, data_dir, "staged_attempts")
        )
    )
    return warehouse.table(feeds.UNIQUE_ATTEMPTS).read().drop("event_week")


STREAM_DEDUPE_ATTEMPTS_SQL = """
SELECT DISTINCT lti_user_id, passback_params, attempt_type, created_at FROM staged_attempts"""


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly attempt counts and correct-answer ratios for rows whose event time is in their upload week."""
    warehouse = create_sandbox(spark, data_dir)
    drain(
        live_marts.start_hourly_activity(
            warehouse, stream_table(spark, data_dir, "raw_stats")
        )
    )
    return warehouse.table(live_marts.HOURLY_ACTIVITY).read().drop("event_week")


STREAM_HOURLY_ACTIVITY_SQL = f"""
SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS attempts, {CORRECT_RATIO_SQL} AS correct_ratio
FROM raw_stats WHERE created_at >= upload_period AND created_at < upload_period + 7 GROUP BY ALL"""


def stream_study_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a stream of attempts into study sessions per learner."""
    warehouse = create_sandbox(spark, data_dir)
    drain(
        sessions.start_study_sessions(
            warehouse, stream_table(spark, data_dir, "raw_stats")
        )
    )
    return warehouse.table(sessions.STUDY_SESSIONS).read().drop("filed_under")


STREAM_STUDY_SESSIONS_SQL = (
    f"SELECT lti_user_id, started_at, ended_at, attempts FROM ({STUDY_SESSIONS_SQL})"
)


def stream_stuck_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find learners with repeated failures on an unsolved task from a stream of attempts."""
    warehouse = create_sandbox(spark, data_dir)
    drain(
        live_marts.start_stuck_learners(
            warehouse, stream_table(spark, data_dir, "raw_stats")
        )
    )
    return live_marts.STUCK_LEARNERS.read(warehouse)


STREAM_STUCK_LEARNERS_SQL = f"""
WITH {TAGGED_CTE}
SELECT lti_user_id, task, count(*) AS wrong_submits, max(created_at) AS last_tried_at
FROM tagged WHERE lti_user_id IS NOT NULL AND task IS NOT NULL AND attempt_type = 'submit'
GROUP BY ALL HAVING wrong_submits >= 3 AND count(*) FILTER (is_correct) = 0"""
