"""SQL fragments shared by the query modules' ``*_SQL`` statements."""

from __future__ import annotations

CORRECT_RATIO_SQL = "count(*) FILTER (is_correct) / count(*)"

RAW_VALUE_COLUMNS = (
    "lti_user_id, passback_params, is_correct, attempt_type, created_at, upload_period"
)

PARSED_TIME_SQL = r"""CASE WHEN created_at >= '0001' AND regexp_full_match(
    created_at, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
) THEN try_cast(created_at AS TIMESTAMP) END"""

BAD_COLUMNS_SQL = f"""nullif(concat_ws(',',
    CASE WHEN length(lti_user_id) > 255 THEN 'lti_user_id' END,
    CASE WHEN length(attempt_type) > 50 THEN 'attempt_type' END,
    CASE WHEN created_at IS NOT NULL AND {PARSED_TIME_SQL} IS NULL THEN 'created_at' END), '')"""

# Defines ``conformed``: all staged records cast to the raw table's types.
CONFORMED_CTE = f"""conformed AS (
    SELECT record_id, delivery_no, week_start AS upload_period, lti_user_id, attempt_type,
           is_correct IS DISTINCT FROM 0 AS is_correct, {BAD_COLUMNS_SQL} AS bad_columns,
           {PARSED_TIME_SQL} AS created_at
    FROM staged_attempts)"""

# Defines ``winners`` (the latest correction per id) and ``corrected`` (the raw table after upserting them).
CORRECTED_CTE = f"""winners AS (
    SELECT id, {RAW_VALUE_COLUMNS}, correction_id FROM attempt_corrections
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY correction_id DESC) = 1),
corrected AS (FROM winners UNION ALL SELECT *, NULL FROM raw_stats ANTI JOIN winners USING (id))"""


def passback_sql(key: str) -> str:
    """Build a SQL expression for the first value of ``key`` in ``passback_params``, NULL if missing or empty."""
    matching_pairs_sql = f"[piece FOR piece IN string_split(passback_params, '&') IF starts_with(piece, '{key}=')]"
    return f"nullif(substr({matching_pairs_sql}[1], {len(key) + 2}), '')"


# Defines ``tagged``: the raw table with each row's task and course.
TAGGED_CTE = f"""tagged AS (
    SELECT *, {passback_sql("resource_link_id")} AS task, {passback_sql("context_id")} AS course
    FROM raw_stats)"""


def upserted_summary_sql(source_sql: str, updated_at_sql: str) -> str:
    """Build SQL for the summary after upserting the weeks in ``source_sql`` with timestamp ``updated_at_sql``."""
    return f"""
        WITH fresh AS (
            SELECT upload_period AS period, count(*)::INT AS total_attempts,
                   {CORRECT_RATIO_SQL} AS correct_ratio, ({updated_at_sql})::TIMESTAMP AS last_updated
            FROM {source_sql} GROUP BY upload_period)
        FROM fresh UNION ALL FROM agg_stats ANTI JOIN fresh USING (period)"""
