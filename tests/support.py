"""Shared test data builders and assertion helpers."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from weekmart import schemas
from weekmart.operators.tables import Table
from weekmart.session import create_local_dataframe
from weekmart.sources.payloads import FetchLog
from weekmart.warehouse import Warehouse

WEEK_1 = date(2024, 1, 1)
WEEK_2 = date(2024, 1, 8)
WEEK_3 = date(2024, 1, 15)
SUNDAY_2 = date(2024, 1, 14)
NOON = datetime(2024, 1, 9, 12)


def attempt(
    user="ann",
    task="t1",
    correct=True,
    kind="submit",
    seconds=0.0,
    week=WEEK_2,
    course="c1",
) -> tuple:
    """Build a raw attempt row without an ID, timestamped ``seconds`` after ``NOON``."""
    created_at = None if seconds is None else NOON + timedelta(seconds=seconds)
    return (
        user,
        f"context_id={course}&resource_link_id={task}",
        correct,
        kind,
        created_at,
        week,
    )


def make_raw_df(
    spark: SparkSession, attempts: Iterable[tuple], first_id: int = 1
) -> DataFrame:
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(attempts, first_id)]
    return create_local_dataframe(spark, rows_with_ids, schemas.RAW_STATS.schema)


def make_api_record(
    user="ann",
    correct_flag=1,
    kind="submit",
    time="2024-01-09 12:00:00",
    **extra_fields,
) -> dict:
    return {
        "lti_user_id": user,
        "is_correct": correct_flag,
        "attempt_type": kind,
        "created_at": time,
        **extra_fields,
    }


def make_fetch_log(spark: SparkSession, *calls: tuple) -> FetchLog:
    """Build a fetch log from ``(ds, status, chunk, ...)`` calls, oldest first. Each chunk is text or a list of records."""
    fetches, chunks = [], []
    for fetch_id, (ds, status, *bodies) in enumerate(calls, start=1):
        fetches.append((fetch_id, ds, NOON + timedelta(hours=fetch_id), status))
        for body in bodies:
            chunks.append(
                (
                    len(chunks),
                    fetch_id,
                    json.dumps(body) if isinstance(body, list) else body,
                )
            )
    return FetchLog(
        create_local_dataframe(spark, fetches, schemas.API_FETCHES),
        create_local_dataframe(spark, chunks, schemas.API_PAYLOADS),
    )


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open the same warehouse files under a new, empty catalog database."""
    return Warehouse(warehouse.spark, warehouse.root, f"test_{uuid.uuid4().hex}")


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def list_data_files(table: Table, partition: object) -> set[Path]:
    files = set(
        to_local_path(table.location).glob(
            f"{table.spec.partition_by}={partition}/*.parquet"
        )
    )
    assert files
    return files


def read_report_lines(path: str) -> list[str]:
    """Return a CSV report's header followed by the sorted data lines from all part files."""
    parts = [
        part.read_text().splitlines() for part in to_local_path(path).glob("*.csv")
    ]
    return [parts[0][0], *sorted(line for part in parts for line in part[1:])]


def parse_passback_value(text: str | None, key: str) -> str | None:
    values = [
        param.partition("=")[2]
        for param in (text or "").split("&")
        if param.startswith(f"{key}=")
    ]
    return values[0] or None if values else None


def rows(source: DataFrame | Iterable) -> list[tuple]:
    """Collect rows into a sorted list of tuples, with nulls last."""

    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 7) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(
        map(tuple, source.collect() if isinstance(source, DataFrame) else source),
        key=sort_key,
    )


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    def values_match(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9) or (math.isnan(a) and math.isnan(b))
        return a == b

    actual, expected = rows(actual), rows(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected)
        if len(a) != len(b) or not all(map(values_match, a, b))
    ]
    assert not mismatches, mismatches[:3]
    assert len(actual) == len(expected), (len(actual), len(expected))


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in data_dir.glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_duckdb_sql(sql: str, **tables: DataFrame) -> list[tuple]:
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return connection.sql(sql).fetchall()
