"""Parse and audit the reporting service's JSON responses, and convert them to attempts.

Responses are stored as chunks, each a JSON array of records, so a week of any size can be parsed in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    array_union,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    left,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    posexplode_outer,
    reverse,
    transform,
    when,
)

from weekmart.functions import json_text
from weekmart.functions.flags import flag_from_json
from weekmart.functions.times import parse_timestamp
from weekmart.operators.sizing import ensure_parallelism
from weekmart.sources.dataset import read_table
from weekmart.sources.staged import bad_columns

# Expected JSON keys of a record. The flag may be a number, a boolean or a string.
RECORD_KEYS = (
    "lti_user_id",
    "passback_params",
    "is_correct",
    "attempt_type",
    "created_at",
)
FLAG_KEY = "is_correct"
TEXT_KEYS = ("lti_user_id", "passback_params", "attempt_type")

# Sort columns that order fetches from oldest to latest.
FETCH_ORDER = ("fetched_at", "fetch_id")

FIRST_ERROR_STATUS = 400


@dataclass(frozen=True)
class FetchLog:
    """Fetch metadata (``schemas.API_FETCHES``) and the response payloads (``schemas.API_PAYLOADS``)."""

    fetches: DataFrame
    payloads: DataFrame

    @classmethod
    def from_dataset(cls, spark: SparkSession, data_dir: str) -> FetchLog:
        """Load the fetch log from a dataset directory."""
        return cls(
            read_table(spark, data_dir, "api_fetches"),
            read_table(spark, data_dir, "api_payloads"),
        )

    def only(self, *fetch_ids: int) -> FetchLog:
        """Filter the log to the given fetches. Predicate pushdown avoids reading other payloads."""
        predicate = col("fetch_id").isin(*fetch_ids)
        return FetchLog(self.fetches.filter(predicate), self.payloads.filter(predicate))


def is_successful_fetch() -> Column:
    """Return whether a fetch completed without an HTTP error."""
    return coalesce(col("http_status") < FIRST_ERROR_STATUS, lit(False))


def parse_chunks(payloads: DataFrame) -> DataFrame:
    """Parse chunks in a single pass into one row per record, with its ``record_no`` and raw values.

    ``has_flag`` and ``has_unknown_key`` describe the record's keys. A chunk without records produces a
    placeholder row with a null ``record_no``. If its body is not a JSON array of objects, ``is_readable``
    is false and ``body`` is retained.
    """
    chunk_columns = ["chunk_id", "fetch_id", "is_readable", "body"]
    is_readable = col("records").isNotNull()
    record = col("record")
    unknown_keys = array_except(map_keys(record), lit(list(RECORD_KEYS)))
    return (
        ensure_parallelism(payloads, "chunk_id")
        .withColumn("records", _parse_records(col("body")))
        .withColumns(
            {"is_readable": is_readable, "body": when(~is_readable, col("body"))}
        )
        .select(
            *chunk_columns, posexplode_outer("records").alias("record_no", "record")
        )
        .select(
            *chunk_columns,
            "record_no",
            map_contains_key(record, FLAG_KEY).alias("has_flag"),
            (array_size(unknown_keys) > 0).alias("has_unknown_key"),
            *(
                json_text.get_last_map_value(record, key).alias(key)
                for key in RECORD_KEYS
            ),
        )
    )


def drop_placeholder_rows(parsed_chunks: DataFrame) -> DataFrame:
    """Drop the placeholder rows that ``parse_chunks`` emits for empty or malformed chunks."""
    return parsed_chunks.filter(col("record_no").isNotNull())


def _parse_records(body: Column) -> Column:
    """Parse the body into records, preserving the raw JSON text of the flag and of numbers in string fields."""
    normalized_body = json_text.preserve_string_quotes(
        json_text.unescape_keys(body, RECORD_KEYS), FLAG_KEY
    )
    for key in TEXT_KEYS:
        normalized_body = json_text.quote_numbers(normalized_body, key)
    return json_text.parse_json_objects(normalized_body)


def is_graded() -> Column:
    """Return an aggregate that is true if any parsed record of a fetch contains the flag key."""
    return coalesce(bool_or("has_flag"), lit(False))


def cast_records(records: DataFrame, null_as: bool | None = True) -> DataFrame:
    """Cast raw flags and timestamps. The flag is null where ``is_graded`` is false, as the service sent none."""
    return records.withColumns(
        {
            "is_correct": when(
                col("is_graded"), flag_from_json(col("is_correct"), null_as)
            ),
            "created_at": parse_timestamp(col("created_at")),
        }
    )


def audit_fetches(log: FetchLog, parsed_chunks: DataFrame | None = None) -> DataFrame:
    """Return each fetch with its chunk, record and validation error counts.

    A fetch is ``sound`` if it succeeded with no validation errors, and ``loadable`` if it also has records.
    Pass the log's ``parsed_chunks`` if they are already materialized, to avoid parsing them again.
    """
    count_exprs = {
        "chunks": count_if(coalesce("record_no", lit(0)) == 0),
        "bad_chunks": count_if(~col("is_readable")),
        "records": count("record_no"),
        "unknown_key_records": count_if("has_unknown_key"),
        "bad_value_records": count(bad_columns()),
    }
    fetch_stats = (
        (parse_chunks(log.payloads) if parsed_chunks is None else parsed_chunks)
        .groupBy("fetch_id")
        .agg(
            is_graded().alias("is_graded"),
            *(expr.alias(name) for name, expr in count_exprs.items()),
        )
    )
    error_count = (
        col("bad_chunks") + col("unknown_key_records") + col("bad_value_records")
    )
    return (
        log.fetches.join(fetch_stats, "fetch_id", "left")
        .fillna({"is_graded": False, **dict.fromkeys(count_exprs, 0)})
        .withColumn("sound", is_successful_fetch() & (error_count == 0))
        .withColumn("loadable", col("sound") & (col("records") > 0))
    )


def profile_schema_drift(payloads: DataFrame) -> DataFrame:
    """Count each fetch's records by key and JSON type.

    An expected key that is absent is counted as missing. For duplicate keys, the last value is used.
    """
    # There are few distinct record schemas, so aggregate by schema before exploding into fields.
    records = explode(
        json_text.parse_json_objects(json_text.tag_strings(col("body")))
    ).alias("record")
    first_chars = transform(map_values("record"), lambda value: left(value, lit(1)))
    schema_counts = (
        ensure_parallelism(payloads, "chunk_id")
        .select("fetch_id", records)
        .groupBy(
            "fetch_id", map_keys("record").alias("keys"), first_chars.alias("initials")
        )
        .count()
        .withColumn("keys", transform("keys", json_text.untag))
    )
    field_name = col("field_name")
    position_from_end = array_position(reverse("keys"), field_name).cast("int")
    json_type = when(position_from_end == 0, "missing").otherwise(
        json_text.json_type(get(reverse("initials"), position_from_end - 1))
    )
    return (
        schema_counts.withColumn(
            "field_name", explode(array_union("keys", lit(list(RECORD_KEYS))))
        )
        .groupBy(
            "fetch_id",
            field_name,
            json_type.alias("json_type"),
            field_name.isin(*RECORD_KEYS).alias("is_expected"),
        )
        .agg(F.sum("count").alias("records"))
    )
