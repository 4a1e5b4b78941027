"""Ingest attempts into the raw table. Each weekly partition is overwritten in full or left unchanged."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, desc

from weekmart.analytics.previews import preview_reload
from weekmart.functions.weeks import get_week_start, week_start
from weekmart.operators.changes import get_latest_per_key
from weekmart.operators.serial_ids import with_serial_ids
from weekmart.operators.tables import Table
from weekmart.plans.summary import summarize_weeks
from weekmart.schemas import AGG_STATS, RAW_STATS
from weekmart.scratch import materialize, temporary_table
from weekmart.session import create_local_dataframe
from weekmart.sources.payloads import (
    FETCH_ORDER,
    FetchLog,
    audit_fetches,
    drop_placeholder_rows,
    cast_records,
    parse_chunks,
)
from weekmart.warehouse import Warehouse

logger = logging.getLogger(__name__)


class FetchRejectedError(Exception):
    """Raised before any write when the run date has no loadable response."""


@dataclass(frozen=True)
class WeekLoad:
    """A fetch that passed its audit, and its target week."""

    fetch_id: int
    upload_period: date
    records: int
    is_graded: bool

    @classmethod
    def from_audit(cls, audit: Row) -> WeekLoad:
        """Build a load from an ``audit_fetches`` row."""
        return cls(
            audit.fetch_id, get_week_start(audit.ds), audit.records, audit.is_graded
        )


@dataclass(frozen=True)
class BackfillResult:
    """The fetches that a backfill loaded, and the audit rows of those it rejected."""

    loads: Sequence[WeekLoad]
    refused: DataFrame


def replace_weeks(raw: Table, attempts: DataFrame) -> None:
    """Overwrite the weekly partitions present in ``attempts``, assigning new ids. Empty input is a no-op."""
    raw.overwrite_partitions(with_serial_ids(raw, attempts))


def latest_fetch_id(fetch_log: FetchLog, ds: date) -> int:
    """Return the id of the latest fetch for a run date."""
    latest_fetch = (
        fetch_log.fetches.filter(col("ds") == ds)
        .orderBy(*map(desc, FETCH_ORDER))
        .first()
    )
    if latest_fetch is None:
        raise FetchRejectedError(f"the service was not called for {ds}")
    return latest_fetch.fetch_id


def describe_audit_failures(audit: Row) -> str:
    """Describe why the fetch in an ``audit_fetches`` row cannot be loaded."""
    return (
        f"fetch {audit.fetch_id} for {audit.ds} has HTTP status {audit.http_status}, "
        f"{audit.bad_chunks} unreadable chunks, {audit.unknown_key_records} records with unknown keys "
        f"and {audit.bad_value_records} records with values that do not fit"
    )


def load_week(
    raw: Table, fetch_log: FetchLog, ds: date, *, null_as: bool | None = True
) -> WeekLoad:
    """Overwrite the run date's weekly partition with the latest response for that date.

    Records are assigned to the requested week regardless of their timestamps, and duplicates are
    kept. An empty response leaves existing rows unchanged; one that fails any audit check raises
    ``FetchRejectedError``. Ungraded attempts load as ``null_as``.
    """
    latest_fetch = fetch_log.only(latest_fetch_id(fetch_log, ds))
    with temporary_table(parse_chunks(latest_fetch.payloads), "records") as parsed_df:
        (audit,) = audit_fetches(latest_fetch, parsed_df).collect()
        if not audit.sound:
            raise FetchRejectedError(describe_audit_failures(audit))
        load = WeekLoad.from_audit(audit)
        if load.records:
            replace_weeks(raw, _build_raw_attempts(parsed_df, [load], null_as))
    logger.info(
        "loaded %d records of fetch %d into week %s",
        load.records,
        load.fetch_id,
        load.upload_period,
    )
    return load


def backfill_weeks(
    warehouse: Warehouse,
    fetch_log: FetchLog,
    clock: datetime | None = None,
    *,
    null_as: bool | None = True,
) -> BackfillResult:
    """Load each week in the log from its latest loadable fetch in a single write, then summarise all weeks."""
    raw = warehouse.table(RAW_STATS)
    with temporary_table(parse_chunks(fetch_log.payloads), "records") as parsed_df:
        audits_df = materialize(audit_fetches(fetch_log, parsed_df), "audit")
        loads = _select_latest_loads(audits_df)
        rejected_df = audits_df.filter(~col("sound"))
        for audit in rejected_df.toLocalIterator():
            logger.warning("refused: %s", describe_audit_failures(audit))
        if loads:
            replace_weeks(raw, _build_raw_attempts(parsed_df, loads, null_as))
    summarize_weeks(raw.read(), warehouse.table(AGG_STATS), clock)
    return BackfillResult(loads, rejected_df)


def weeks_to_reload(
    raw: DataFrame, fetch_log: FetchLog, *, null_as: bool | None = True
) -> DataFrame:
    """Dry-run ``backfill_weeks``: return each week it would load, the source fetch and the resulting changes."""
    parsed_df = materialize(parse_chunks(fetch_log.payloads), "records")
    loads = _select_latest_loads(audit_fetches(fetch_log, parsed_df))
    existing_df = raw.filter(
        col("upload_period").isin([load.upload_period for load in loads])
    )
    loads_df = loads_to_dataframe(raw.sparkSession, loads).select(
        "upload_period", "fetch_id"
    )
    return loads_df.join(
        preview_reload(_build_raw_attempts(parsed_df, loads, null_as), existing_df),
        "upload_period",
    )


def loads_to_dataframe(spark: SparkSession, loads: Sequence[WeekLoad]) -> DataFrame:
    """Convert loads to a DataFrame with one column per ``WeekLoad`` field."""
    schema = "fetch_id bigint, upload_period date, records bigint, is_graded boolean"
    return create_local_dataframe(spark, map(astuple, loads), schema)


def _select_latest_loads(audits_df: DataFrame) -> list[WeekLoad]:
    """Select the latest valid, non-empty fetch for each week."""
    loadable_df = audits_df.filter("loadable").withColumn("week", week_start("ds"))
    return [
        WeekLoad.from_audit(audit)
        for audit in get_latest_per_key(loadable_df, ["week"], FETCH_ORDER).collect()
    ]


def _build_raw_attempts(
    parsed_df: DataFrame, loads: Sequence[WeekLoad], null_as: bool | None
) -> DataFrame:
    """Build raw table rows from the records of ``loads``. Expects at most one load per week."""
    loads_df = loads_to_dataframe(parsed_df.sparkSession, loads)
    return cast_records(
        drop_placeholder_rows(parsed_df).join(broadcast(loads_df), "fetch_id"), null_as
    )
