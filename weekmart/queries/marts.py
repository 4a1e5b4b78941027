"""Queries for the weekly summary, marts, user-defined SQL jobs, CSV exports and database publishing."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name, lit, regexp_extract

from weekmart.analytics import metrics
from weekmart.functions.weeks import get_week_start
from weekmart.operators.constraints import ConstraintError
from weekmart.operators.tables import TableSpec
from weekmart.plans import marts, publishing, sql_jobs
from weekmart.plans.exports import export_snapshots, export_table
from weekmart.plans.landing import extract_query
from weekmart.plans.marts import AGG_TYPE_METRICS, AGG_USER_ATTEMPTS
from weekmart.plans.summary import summarize_week, summarize_weeks
from weekmart.queries.common_sql import (
    BAD_COLUMNS_SQL,
    CORRECT_RATIO_SQL,
    PARSED_TIME_SQL,
    RAW_VALUE_COLUMNS,
    upserted_summary_sql,
)
from weekmart.queries.sandbox import (
    embedded_database,
    populate_embedded_database,
    midnight,
    read_report,
    create_sandbox,
)
from weekmart.schemas import AGG_STATS, RAW_STATS
from weekmart.scratch import materialize
from weekmart.session import create_local_dataframe, run_concurrently
from weekmart.sources.dataset import read_table
from weekmart.sources.staged import newest_deliveries, records_of

logger = logging.getLogger(__name__)

RUN_DATE = date(2024, 1, 14)


def _replaced_sql(table: str, replacement_sql: str, dates: str) -> str:
    """Build SQL for a mart with ``dates`` overwritten by ``replacement_sql``, skipping dates with a null key."""
    key = "attempt_type" if table == "agg_type_metrics" else "lti_user_id"
    return f"""
        WITH fresh AS ({replacement_sql}),
        done AS (SELECT unnest({dates})::DATE AS report_date
                 EXCEPT SELECT report_date FROM fresh WHERE {key} IS NULL)
        FROM fresh SEMI JOIN done USING (report_date) UNION ALL FROM {table} ANTI JOIN done USING (report_date)"""


def user_attempts(spark: SparkSession, data_dir: str, ds: date = RUN_DATE) -> DataFrame:
    """Count attempts per learner for the week containing the run date."""
    return AGG_USER_ATTEMPTS.cast(
        metrics.user_attempts(read_table(spark, data_dir, "raw_stats"), ds)
    )


USER_ATTEMPTS_SQL = """
SELECT DATE '2024-01-14' AS report_date, lti_user_id, count(*)::INT AS attempts_count
FROM raw_stats WHERE upload_period = '2024-01-08' GROUP BY lti_user_id"""


def type_correct_ratio(
    spark: SparkSession, data_dir: str, ds: date = RUN_DATE
) -> DataFrame:
    """Compute the correct-answer ratio per attempt type across all loaded data."""
    return metrics.type_correct_ratio(read_table(spark, data_dir, "raw_stats"), ds)


TYPE_CORRECT_RATIO_SQL = f"""
SELECT DATE '2024-01-14' AS report_date, attempt_type, {CORRECT_RATIO_SQL} AS correct_ratio
FROM raw_stats GROUP BY attempt_type"""


def type_metrics_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative correct-answer ratio per attempt type as of each weekly run."""
    return metrics.type_metrics_as_of(read_table(spark, data_dir, "raw_stats"))


TYPE_METRICS_AS_OF_SQL = f"""
SELECT week + 6 AS report_date, attempt_type, count(*) AS attempts, {CORRECT_RATIO_SQL} AS correct_ratio
FROM (SELECT DISTINCT upload_period AS week FROM raw_stats) JOIN raw_stats ON upload_period <= week
WHERE attempt_type IS NOT NULL GROUP BY ALL"""


def weekly_summary(
    spark: SparkSession, data_dir: str, ds: date = RUN_DATE
) -> DataFrame:
    """Compute the summary row for the run date's week. The result is empty if the week has no rows."""
    raw_df = read_table(spark, data_dir, "raw_stats")
    return AGG_STATS.cast(
        metrics.weekly_summary(metrics.filter_to_run_weeks(raw_df, ds), midnight(ds))
    )


def weekly_summary_all(
    spark: SparkSession, data_dir: str, ds: date = RUN_DATE
) -> DataFrame:
    """Recompute the summary rows for all weeks from the raw table."""
    return AGG_STATS.cast(
        metrics.weekly_summary(read_table(spark, data_dir, "raw_stats"), midnight(ds))
    )


WEEKLY_SUMMARY_ALL_SQL = f"""
SELECT upload_period AS period, count(*)::INT AS total_attempts, {CORRECT_RATIO_SQL} AS correct_ratio,
       TIMESTAMP '2024-01-14' AS last_updated
FROM raw_stats GROUP BY upload_period"""

WEEKLY_SUMMARY_SQL = f"FROM ({WEEKLY_SUMMARY_ALL_SQL}) WHERE period = '2024-01-08'"

SUMMARY_RUN_DATES = (
    date(2023, 10, 29),
    date(2024, 1, 13),
    date(2024, 1, 14),
    date(2024, 1, 28),
)


def upsert_weekly_summary(
    spark: SparkSession, data_dir: str, run_dates: tuple[date, ...] = SUMMARY_RUN_DATES
) -> DataFrame:
    """Upsert the weekly summary for each run date in order and return the full summary table."""
    summary_table = create_sandbox(spark, data_dir, AGG_STATS).table(AGG_STATS)
    raw_df = read_table(spark, data_dir, "raw_stats")
    for ds in run_dates:
        summarize_week(raw_df, summary_table, ds, midnight(ds))
    return summary_table.read()


UPSERT_WEEKLY_SUMMARY_SQL = upserted_summary_sql(
    "raw_stats WHERE upload_period IN ('2023-10-23', '2024-01-08', '2024-01-22')",
    "upload_period + 6",
)


def rebuild_weekly_summary(
    spark: SparkSession, data_dir: str, ds: date = date(2024, 2, 18)
) -> DataFrame:
    """Upsert the summary for all loaded weeks in one batch and return the full summary table."""
    summary_table = create_sandbox(spark, data_dir, AGG_STATS).table(AGG_STATS)
    summarize_weeks(
        read_table(spark, data_dir, "raw_stats"), summary_table, midnight(ds)
    )
    return summary_table.read()


REBUILD_WEEKLY_SUMMARY_SQL = upserted_summary_sql("raw_stats", "'2024-02-18'")


def build_marts(spark: SparkSession, data_dir: str, ds: date = RUN_DATE) -> DataFrame:
    """Build and export both standard marts for a run date and return their union."""
    warehouse = create_sandbox(
        spark, data_dir, AGG_USER_ATTEMPTS, AGG_TYPE_METRICS, attach=("raw_stats",)
    )
    marts.build_marts(warehouse, ds)
    user_attempts_df, type_metrics_df = (
        warehouse.table(spec).read().select(lit(spec.name).alias("mart"), "*")
        for spec in (AGG_USER_ATTEMPTS, AGG_TYPE_METRICS)
    )
    return user_attempts_df.withColumnRenamed("lti_user_id", "group_key").unionByName(
        type_metrics_df.withColumnRenamed("attempt_type", "group_key"),
        allowMissingColumns=True,
    )


BUILD_MARTS_SQL = f"""
SELECT 'agg_user_attempts' AS mart, report_date, lti_user_id AS group_key, attempts_count,
       NULL::DOUBLE AS correct_ratio
FROM ({_replaced_sql("agg_user_attempts", USER_ATTEMPTS_SQL, "['2024-01-14']")})
UNION ALL
SELECT 'agg_type_metrics', report_date, attempt_type, NULL, correct_ratio
FROM ({_replaced_sql("agg_type_metrics", TYPE_CORRECT_RATIO_SQL, "['2024-01-14']")})"""

ORDER_RUN_DATES = (date(1998, 1, 4), date(1998, 1, 11), date(1998, 1, 4))


def add_mart_by_config(
    spark: SparkSession, data_dir: str, run_dates: tuple[date, ...] = ORDER_RUN_DATES
) -> DataFrame:
    """Build a mart on the orders table using only its config entry and return the full mart table."""
    warehouse = create_sandbox(spark, data_dir, attach=("orders",))
    (mart,) = marts.load_marts(marts.CONFIG_FOLDER / "order_marts.toml")
    for ds in run_dates:
        marts.build_marts(warehouse, ds, [mart])
    return warehouse.table(mart.spec).read()


ADD_MART_BY_CONFIG_SQL = """
SELECT report_date, o_orderpriority, count(*)::INT AS orders_count,
       count(*) FILTER (o_orderstatus = 'F') / count(*) AS finished_ratio
FROM (SELECT unnest(['1998-01-04', '1998-01-11'])::DATE AS report_date)
JOIN orders ON o_orderdate::DATE <= report_date
GROUP BY 1, 2 QUALIFY bool_and(o_orderpriority IS NOT NULL) OVER (PARTITION BY report_date)"""


def backfill_user_snapshots(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2023, 9, 10),
    last: date = date(2024, 3, 3),
) -> DataFrame:
    """Backfill the per-learner mart for a range of weekly run dates and return the full mart table."""
    mart_table = create_sandbox(spark, data_dir, AGG_USER_ATTEMPTS).table(
        AGG_USER_ATTEMPTS
    )
    marts.backfill_user_snapshots(
        read_table(spark, data_dir, "raw_stats"), mart_table, first, last
    )
    return mart_table.read()


BACKFILL_USER_SNAPSHOTS_SQL = _replaced_sql(
    "agg_user_attempts",
    """SELECT upload_period + 6 AS report_date, lti_user_id, count(*)::INT AS attempts_count
       FROM raw_stats GROUP BY ALL""",
    "generate_series(DATE '2023-09-10', DATE '2024-03-03', INTERVAL 7 DAY)",
)


def run_sql_job(
    spark: SparkSession, data_dir: str, ds: date = date(2024, 1, 17)
) -> DataFrame:
    """Run the daily-attempts script twice to demonstrate idempotency and return its output table."""
    warehouse = create_sandbox(spark, data_dir, attach=("raw_stats",))
    for _ in range(2):
        sql_jobs.run_sql_job(warehouse, sql_jobs.DAILY_ATTEMPTS_SCRIPT, ds)
    return warehouse.sql(
        "SELECT report_date, * EXCEPT (report_date) FROM daily_attempts", ds
    )


RUN_SQL_JOB_SQL = """
SELECT DATE '2024-01-17' AS report_date, created_at::DATE::VARCHAR AS attempt_date,
       (isodow(created_at) - 1)::INT AS weekday_index,
       created_at::DATE BETWEEN '2024-01-15' AND '2024-01-21' AS in_week, count(*) AS attempts
FROM raw_stats WHERE upload_period = '2024-01-15' AND created_at IS NOT NULL GROUP BY ALL"""

_WEEK_PROBES = (
    "SELECT 1 FROM raw_stats WHERE upload_period = :week_start",
    "SELECT 1 FROM agg_stats WHERE period = :week_start",
)

# Run date and probe queries for each readiness check.
GATES = {
    "week": (RUN_DATE, _WEEK_PROBES),
    "unsummarised": (date(2024, 2, 4), _WEEK_PROBES),
    "gap": (
        date(2023, 10, 29),
        (
            "SELECT total_attempts FROM agg_stats WHERE period = :week_start",
            "SELECT count(*) FROM raw_stats WHERE upload_period = :week_start",
            "SELECT count(*) FROM raw_stats",
        ),
    ),
    "ratio": (
        date(2023, 11, 12),
        ("SELECT correct_ratio FROM agg_stats WHERE period = :week_start",),
    ),
    "flags": (
        date(2023, 12, 3),
        (
            "SELECT bool_or(is_correct) FROM raw_stats WHERE upload_period = :week_start",
        ),
    ),
    "text": (
        RUN_DATE,
        (
            "SELECT max(attempt_type) FROM raw_stats",
            "SELECT min(passback_params) FROM raw_stats",
        ),
    ),
    "words": (
        RUN_DATE,
        ("SELECT 'false'", "SELECT '0.0'", "SELECT ' '", "SELECT 'None'", "SELECT 1"),
    ),
    "broken": (RUN_DATE, ("SELECT 1 FROM missing_table",)),
    "none": (RUN_DATE, ()),
}


def readiness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each readiness check in ``GATES`` and return its result and the number of probes executed."""
    warehouse = create_sandbox(spark, data_dir, attach=("raw_stats", "agg_stats"))

    def run_check(check_name: str) -> tuple[str, bool, int]:
        ds, probes = GATES[check_name]
        result = sql_jobs.check_readiness(warehouse, probes, ds)
        return check_name, result.is_ready, result.probes_run

    results = run_concurrently(spark, run_check, GATES)
    return create_local_dataframe(
        spark, results, "gate string, is_ready boolean, probes_run int"
    )


READINESS_GATE_SQL = """
WITH gates(gate, passes) AS (
    SELECT 'week', [EXISTS (FROM raw_stats WHERE upload_period = '2024-01-08'),
                    EXISTS (FROM agg_stats WHERE period = '2024-01-08')]
    UNION ALL SELECT 'unsummarised', [EXISTS (FROM raw_stats WHERE upload_period = '2024-01-29'),
                                      EXISTS (FROM agg_stats WHERE period = '2024-01-29')]
    UNION ALL SELECT 'gap', [EXISTS (FROM agg_stats WHERE period = '2023-10-23' AND total_attempts != 0),
                             EXISTS (FROM raw_stats WHERE upload_period = '2023-10-23'), EXISTS (FROM raw_stats)]
    UNION ALL SELECT 'ratio', [EXISTS (FROM agg_stats WHERE period = '2023-11-06' AND correct_ratio != 0)]
    UNION ALL SELECT 'flags', [EXISTS (FROM raw_stats WHERE upload_period = '2023-11-27' AND is_correct)]
    UNION ALL SELECT 'text', [coalesce(max(attempt_type), '') NOT IN ('', '0', 'False', 'None'),
                              coalesce(min(passback_params), '') NOT IN ('', '0', 'False', 'None')] FROM raw_stats
    UNION ALL SELECT 'words', [true, true, true, false, true]
    UNION ALL SELECT 'broken', [false]
    UNION ALL SELECT 'none', [])
SELECT gate, NOT list_contains(passes, false) AS is_ready,
       coalesce(list_position(passes, false), len(passes))::INT AS probes_run
FROM gates"""


def export_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full raw table to CSV and read it back."""
    path = export_table(
        create_sandbox(spark, data_dir),
        "raw_stats",
        read_table(spark, data_dir, "raw_stats"),
    )
    return read_report(spark, RAW_STATS, path)


EXPORT_TABLE_CSV_SQL = """
SELECT * REPLACE (nullif(lti_user_id, '') AS lti_user_id, nullif(passback_params, '') AS passback_params,
                  nullif(attempt_type, '') AS attempt_type)
FROM raw_stats"""


def export_mart_snapshots(
    spark: SparkSession, data_dir: str, ds: date = date(2024, 2, 4)
) -> DataFrame:
    """Export per-learner mart snapshots for ``ds`` and every existing partition, then read them back."""
    warehouse = create_sandbox(spark, data_dir, AGG_USER_ATTEMPTS)
    mart_table = warehouse.table(AGG_USER_ATTEMPTS)
    paths = export_snapshots(
        warehouse, mart_table, {ds, *mart_table.partitions_of(mart_table.read())}
    )
    report_path = regexp_extract(
        input_file_name(), r"/(reports/dynamic/[^/]+)/[^/]+$", 1
    )
    return read_report(spark, mart_table.spec, *paths).select(
        report_path.alias("report_path"), "*"
    )


EXPORT_MART_SNAPSHOTS_SQL = """
SELECT 'reports/dynamic/agg_user_attempts_' || report_date || '.csv' AS report_path, * FROM agg_user_attempts"""

_DATABASE_ATTEMPTS = TableSpec(
    "raw_stats",
    {
        name: sql_type
        for name, sql_type in RAW_STATS.columns.items()
        if name != "passback_params"
    },
    partition_by="upload_period",
)


def extract_from_database(
    spark: SparkSession, data_dir: str, ds: date = date(2024, 2, 14)
) -> DataFrame:
    """Extract attempts through the run date's week from a database and store them in the warehouse."""
    query = 'SELECT * FROM raw_stats WHERE "upload_period" <= $week_start'
    with embedded_database(spark) as database:
        populate_embedded_database(
            database, _DATABASE_ATTEMPTS, read_table(spark, data_dir, "raw_stats")
        )
        return extract_query(
            create_sandbox(spark, data_dir),
            database,
            query,
            ds,
            into="extracted",
            split_column="id",
        )


EXTRACT_FROM_DATABASE_SQL = "SELECT * EXCLUDE (passback_params) FROM raw_stats WHERE upload_period <= '2024-02-12'"


def publish_to_database(
    spark: SparkSession, data_dir: str, ds: date = date(2024, 1, 10)
) -> DataFrame:
    """Replace the per-learner mart snapshot for ``ds`` in a database and return the full database table."""
    with embedded_database(spark) as database:
        database.append(
            AGG_USER_ATTEMPTS, read_table(spark, data_dir, "agg_user_attempts")
        )
        with _log_constraint_errors():
            database.replace_snapshot(
                AGG_USER_ATTEMPTS, user_attempts(spark, data_dir, ds), ds
            )
        return materialize(
            database.read("SELECT * FROM agg_user_attempts", "report_date"), "published"
        )


PUBLISH_TO_DATABASE_SQL = _replaced_sql(
    "agg_user_attempts",
    f"SELECT * REPLACE (DATE '2024-01-10' AS report_date) FROM ({USER_ATTEMPTS_SQL})",
    "['2024-01-10']",
)

PUBLISHED_RUN_DATES = (date(2024, 1, 7), date(2024, 1, 14), date(2024, 1, 21))


def publish_raw_week(
    spark: SparkSession,
    data_dir: str,
    run_dates: tuple[date, ...] = PUBLISHED_RUN_DATES,
) -> DataFrame:
    """Publish stored weeks to a database, then their latest deliveries, and return the full database table."""
    raw_df = read_table(spark, data_dir, "raw_stats")
    staged_df = read_table(spark, data_dir, "staged_attempts")
    latest_df = records_of(staged_df, newest_deliveries(staged_df))
    with embedded_database(spark) as database:
        for ds in run_dates:
            with _log_constraint_errors():
                publishing.publish_raw_week(
                    database, metrics.filter_to_run_weeks(raw_df, ds), ds
                )
        for ds in run_dates:
            with _log_constraint_errors():
                publishing.publish_delivery(
                    database,
                    latest_df.filter(col("week_start") == get_week_start(ds)),
                    ds,
                )
        return materialize(
            database.read("SELECT * FROM raw_stats", "upload_period"), "published"
        )


PUBLISH_RAW_WEEK_SQL = f"""
WITH batches AS (
    SELECT 1 AS run, {RAW_VALUE_COLUMNS}, length(lti_user_id) > 255 OR length(attempt_type) > 50 AS is_bad FROM raw_stats
    UNION ALL
    SELECT 2, lti_user_id, passback_params, is_correct IS DISTINCT FROM 0, attempt_type, {PARSED_TIME_SQL}, week_start,
           {BAD_COLUMNS_SQL} IS NOT NULL
    FROM staged_attempts QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY week_start)),
accepted AS (FROM batches QUALIFY bool_or(is_bad) OVER (PARTITION BY run, upload_period) IS NOT TRUE)
SELECT {RAW_VALUE_COLUMNS} FROM accepted WHERE upload_period IN ('2024-01-01', '2024-01-08', '2024-01-15')
QUALIFY run = max(run) OVER (PARTITION BY upload_period)"""


@contextmanager
def _log_constraint_errors() -> Iterator[None]:
    try:
        yield
    except ConstraintError as error:
        logger.warning("%s", error)
