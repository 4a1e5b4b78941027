"""Reports on the volume, regularity and pace of learner activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weekmart.analytics import activity, learners, pace
from weekmart.queries.common_sql import CORRECT_RATIO_SQL
from weekmart.sources.dataset import read_table


def weekly_type_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attempts, learners and correct ratio by week and type, with subtotals and a grand total."""
    return activity.weekly_type_totals(read_table(spark, data_dir, "raw_stats"))


WEEKLY_TYPE_TOTALS_SQL = f"""
SELECT ['week_type', 'week', 'type', 'all'][grouping(upload_period, attempt_type) + 1] AS level,
       upload_period, attempt_type, count(*) AS attempts, count(DISTINCT lti_user_id) AS learners,
       {CORRECT_RATIO_SQL} AS correct_ratio
FROM raw_stats GROUP BY CUBE (upload_period, attempt_type) HAVING attempts > 0"""


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-over-week change in attempts, with weekly and rolling four-week correct ratios."""
    return activity.weekly_trend(read_table(spark, data_dir, "raw_stats"))


WEEKLY_TREND_SQL = f"""
SELECT *,
       total_attempts - (SELECT nullif(count(*), 0) FROM raw_stats WHERE upload_period = w.upload_period - 7)
           AS attempts_change,
       (SELECT {CORRECT_RATIO_SQL} FROM raw_stats
        WHERE upload_period BETWEEN w.upload_period - 21 AND w.upload_period) AS ratio_4w
FROM (SELECT upload_period, count(*) AS total_attempts, {CORRECT_RATIO_SQL} AS correct_ratio
      FROM raw_stats GROUP BY ALL) w"""


def top_learners_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten learners by attempt count for each week."""
    return activity.top_learners_weekly(read_table(spark, data_dir, "raw_stats"))


TOP_LEARNERS_WEEKLY_SQL = """
SELECT upload_period,
       (row_number() OVER (PARTITION BY upload_period ORDER BY attempts DESC, lti_user_id))::INT AS place,
       lti_user_id, attempts, attempts / total AS week_share
FROM (SELECT upload_period, lti_user_id, count(*) AS attempts,
             sum(count(*)) OVER (PARTITION BY upload_period) AS total
      FROM raw_stats GROUP BY 1, 2)
WHERE lti_user_id IS NOT NULL QUALIFY place <= 10"""


def attempts_per_learner_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly distribution statistics for attempts per learner."""
    return activity.attempts_per_learner_spread(
        read_table(spark, data_dir, "raw_stats")
    )


ATTEMPTS_PER_LEARNER_SPREAD_SQL = """
SELECT upload_period, count(*) AS learners, min(n) AS min_attempts, quantile_cont(n, 0.5) AS median_attempts,
       quantile_cont(n, 0.9) AS p90_attempts, max(n) AS max_attempts, avg(n) AS mean_attempts,
       list_sum(list(n ORDER BY n DESC)[:(count(*) + 9) // 10]) / sum(n) AS top_tenth_share
FROM (SELECT upload_period, lti_user_id, count(*) AS n FROM raw_stats WHERE lti_user_id IS NOT NULL GROUP BY ALL)
GROUP BY upload_period"""


def activity_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate learner activity by day of week and hour of day."""
    return activity.activity_by_weekday_hour(read_table(spark, data_dir, "raw_stats"))


ACTIVITY_BY_WEEKDAY_HOUR_SQL = """
SELECT (slot // 24)::INT AS weekday_index, (slot - slot // 24 * 24)::INT AS hour_of_day, count(id) AS attempts,
       count(DISTINCT lti_user_id) AS learners, count(*) FILTER (is_correct) / nullif(count(id), 0) AS correct_ratio
FROM range(168) slots(slot) LEFT JOIN raw_stats ON slot = (isodow(created_at) - 1) * 24 + hour(created_at)
GROUP BY slot"""


def learner_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of lifetime metrics per learner."""
    return learners.learner_profiles(read_table(spark, data_dir, "raw_stats"))


_ACTIVE = "active AS (SELECT DISTINCT lti_user_id, upload_period FROM raw_stats WHERE lti_user_id IS NOT NULL)"

LEARNER_PROFILES_SQL = f"""
WITH RECURSIVE {_ACTIVE},
chains AS (
    SELECT *, 1 AS weeks FROM active
    UNION ALL
    SELECT a.*, weeks + 1 FROM chains c
    JOIN active a ON a.lti_user_id = c.lti_user_id AND a.upload_period = c.upload_period + 7)
SELECT lti_user_id, count(*) AS attempts, count(*) FILTER (attempt_type = 'submit') AS submits,
       count(*) FILTER (attempt_type = 'submit' AND is_correct) / nullif(submits, 0) AS submit_ratio,
       min(upload_period) AS first_week, max(upload_period) AS last_week,
       count(DISTINCT upload_period)::INT AS active_weeks, max(streak) AS longest_streak
FROM raw_stats JOIN (SELECT lti_user_id, max(weeks) AS streak FROM chains GROUP BY ALL) USING (lti_user_id)
GROUP BY lti_user_id"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by week for each weekly cohort of new learners."""
    return learners.cohort_retention(read_table(spark, data_dir, "raw_stats"))


# The ``presence`` CTE has one row per learner and loaded week from their cohort week on, with an ``is_active`` flag.
_PRESENCE = f"""{_ACTIVE},
presence AS (
    SELECT *, (lti_user_id, upload_period) IN (SELECT (lti_user_id, upload_period) FROM active) AS is_active
    FROM (SELECT lti_user_id, min(upload_period) AS cohort_week FROM active GROUP BY ALL)
    JOIN (SELECT DISTINCT upload_period FROM raw_stats) ON upload_period >= cohort_week)"""

COHORT_RETENTION_SQL = f"""
WITH {_PRESENCE}
SELECT cohort_week, upload_period, count(*) AS cohort_size, count(*) FILTER (is_active) AS active_learners,
       active_learners / cohort_size AS retention
FROM presence GROUP BY 1, 2"""


def learner_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed learners for each week."""
    return learners.learner_lifecycle(read_table(spark, data_dir, "raw_stats"))


LEARNER_LIFECYCLE_SQL = f"""
WITH {_PRESENCE}
SELECT upload_period, count(*) FILTER (upload_period = cohort_week) AS new_learners,
       count(*) FILTER (is_active AND was_active) AS retained_learners,
       count(*) FILTER (is_active AND NOT was_active) AS returning_learners,
       count(*) FILTER (was_active AND NOT is_active) AS lapsed_learners
FROM (SELECT DISTINCT upload_period FROM raw_stats)
LEFT JOIN (SELECT *, lag(is_active) OVER (PARTITION BY lti_user_id ORDER BY upload_period) AS was_active
           FROM presence) USING (upload_period)
GROUP BY upload_period"""


def study_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each learner's attempts into sessions, split on inactivity gaps longer than 30 minutes."""
    return pace.study_sessions(read_table(spark, data_dir, "raw_stats"))


STUDY_SESSIONS_SQL = """
WITH paced AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY lti_user_id ORDER BY created_at) AS pause
    FROM raw_stats WHERE lti_user_id IS NOT NULL AND created_at IS NOT NULL),
numbered AS (
    SELECT *, 1 + count(*) FILTER (pause > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY lti_user_id ORDER BY created_at) AS session_no
    FROM paced)
SELECT lti_user_id, session_no, min(created_at) AS started_at, max(created_at) AS ended_at,
       count(*) AS attempts, count(*) FILTER (attempt_type = 'submit' AND is_correct) AS correct_submits
FROM numbered GROUP BY ALL"""


def attempt_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each learner's peak attempt count in a sliding five-minute window, to detect bots and shared logins."""
    return pace.attempt_bursts(read_table(spark, data_dir, "raw_stats"))


ATTEMPT_BURSTS_SQL = """
SELECT lti_user_id, max(recent) AS peak_attempts,
       first(created_at ORDER BY recent DESC, created_at) AS peak_at, count(*) AS attempts
FROM (SELECT *, count(*) OVER (PARTITION BY lti_user_id ORDER BY epoch_us(created_at)
                               RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW) AS recent
      FROM raw_stats WHERE lti_user_id IS NOT NULL AND created_at IS NOT NULL)
GROUP BY lti_user_id"""
