"""Clients for the reporting service, which returns one Monday-to-Sunday window per request."""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, least, lit, unix_date, xxhash64

from weekmart.functions.times import refresh_timestamp
from weekmart.functions.weeks import (
    format_date,
    mondays_between,
    parse_date,
    week_end,
    week_start,
)
from weekmart.operators.changes import get_latest_per_key
from weekmart.scratch import materialize
from weekmart.sources.endpoint import CHUNK_SCHEMA, Endpoint
from weekmart.sources.payloads import FETCH_ORDER, FetchLog


class Service(Protocol):
    """Interface for fetching weekly data."""

    def request(self, windows: DataFrame) -> FetchLog:
        """Request each window from ``build_week_windows`` once, and return at most one fetch per window."""


def build_week_windows(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build request parameters for each week overlapping a date range. ``ds`` is the week's last day in range."""
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    mondays = spark.range(1, numPartitions=1).select(
        explode(mondays_between(lit(start_date), lit(end_date))).alias("monday")
    )
    return mondays.select(
        format_date("monday").alias("window_start"),
        format_date(week_end("monday")).alias("window_end"),
        least(week_end("monday"), lit(end_date)).alias("ds"),
    )


@dataclass(frozen=True)
class RecordedService:
    """Service that replays the latest response for each window from a fetch log."""

    log: FetchLog

    def request(self, windows: DataFrame) -> FetchLog:
        """Return the latest recorded fetch for each window, skipping windows that have none."""
        requested_weeks = windows.select(parse_date("window_start").alias("week"))
        fetches = self.log.fetches.withColumn("week", week_start("ds")).join(
            requested_weeks, "week", "left_semi"
        )
        latest_fetches = (
            get_latest_per_key(fetches, ["week"], FETCH_ORDER)
            .select("fetch_id")
            .collect()
        )
        return self.log.only(*(fetch_id for (fetch_id,) in latest_fetches))


@dataclass(frozen=True)
class HttpService:
    """Service backed by a live HTTP endpoint. Requests run on executors, at most ``connections`` at a time."""

    endpoint: Endpoint
    connections: int = 8

    def request(self, windows: DataFrame) -> FetchLog:
        """Fetch each window and materialize the responses, so that downstream actions never repeat a request."""
        downloads = windows.repartitionByRange(self.connections, "ds").mapInArrow(
            self.endpoint.download, CHUNK_SCHEMA
        )
        # Combine the run timestamp in milliseconds with the epoch day, so IDs are unique and increase across runs.
        fetch_id = lit(time.time_ns() // 1_000_000 * 100_000) + unix_date("ds")
        responses = materialize(downloads, "answers").withColumn("fetch_id", fetch_id)
        fetches = responses.filter(col("body").isNull()).withColumn(
            "fetched_at", refresh_timestamp()
        )
        chunks = responses.filter(col("body").isNotNull()).withColumn(
            "chunk_id", xxhash64("fetch_id", "piece_no")
        )
        return FetchLog(
            materialize(
                fetches.select("fetch_id", "ds", "fetched_at", "http_status"), "calls"
            ),
            chunks.select("chunk_id", "fetch_id", "body"),
        )
