"""Core table definitions. Schemas are always declared explicitly, never inferred."""

from __future__ import annotations

from weekmart.operators.tables import TableSpec

# One row per attempt. upload_period is the week the row was loaded for, regardless of created_at.
RAW_STATS = TableSpec(
    "raw_stats",
    {
        "id": "bigint",
        "lti_user_id": "string",
        "passback_params": "string",
        "is_correct": "boolean",
        "attempt_type": "string",
        "created_at": "timestamp_ntz",
        "upload_period": "date",
    },
    partition_by="upload_period",
    key=("id",),
    serial="id",
    max_lengths={"lti_user_id": 255, "attempt_type": 50},
)

# The weekly summary, one row per week.
AGG_STATS = TableSpec(
    "agg_stats",
    {
        "period": "date",
        "total_attempts": "int",
        "correct_ratio": "double",
        "last_updated": "timestamp_ntz",
    },
    partition_by="period",
    key=("period",),
)

# The reporting API's request log and its response payloads, stored as JSON chunks.
API_FETCHES = "fetch_id bigint, ds date, fetched_at timestamp_ntz, http_status int"
API_PAYLOADS = "chunk_id bigint, fetch_id bigint, body string"

# Weekly deliveries as flat records, before validation.
STAGED_ATTEMPTS = (
    "record_id bigint, week_start date, delivery_no int, lti_user_id string, passback_params string, "
    "is_correct double, attempt_type string, created_at string"
)

# Full-row replacements for the raw table. A higher correction_id is newer.
ATTEMPT_CORRECTIONS = f"correction_id bigint, {RAW_STATS.schema}"
