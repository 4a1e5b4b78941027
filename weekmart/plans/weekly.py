"""The weekly pipeline, from ingesting the service's response to publishing reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql.functions import col

from weekmart.operators.readiness import ReadinessResult
from weekmart.operators.tables import Table, TableSpec
from weekmart.plans.exports import export_history
from weekmart.plans.ingest import WeekLoad, latest_fetch_id, load_week
from weekmart.plans.marts import STANDARD_MARTS, Mart, MartRun, build_marts
from weekmart.plans.sql_jobs import check_readiness
from weekmart.plans.summary import summarize_week
from weekmart.schemas import AGG_STATS, RAW_STATS
from weekmart.session import create_local_dataframe
from weekmart.sources.payloads import FetchLog
from weekmart.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Readiness probes that pass once both the raw table and the summary contain the run date's week.
WEEK_STORED_PROBES = (
    "SELECT true FROM raw_stats WHERE upload_period = :week_start",
    "SELECT true FROM agg_stats WHERE period = :week_start",
)

CYCLE_STEPS = ("ingest", "summary", "marts")

# One checkpoint per run date: the last completed step and the fetch being processed.
CYCLE_PROGRESS = TableSpec(
    "cycle_progress",
    {"ds": "date", "fetch_id": "bigint", "step": "string"},
    partition_by="ds",
    key=("ds",),
)


@dataclass(frozen=True)
class WeeklyReport:
    """The result of a weekly run: its load, readiness result and export path, if any."""

    load: WeekLoad
    gate: ReadinessResult
    report_path: str | None


@dataclass(frozen=True)
class CycleRun:
    """The steps executed by one ``run_weekly_cycle`` call, and their published outputs."""

    steps: Sequence[str]
    history_path: str | None
    marts: Sequence[MartRun]


def run_weekly_report(
    warehouse: Warehouse,
    fetch_log: FetchLog,
    ds: date,
    clock: datetime | None = None,
    *,
    gate: Sequence[str] = (),
) -> WeeklyReport:
    """Reload the run date's week, upsert its summary and export the full summary history.

    The export runs only if the ``gate`` probes, such as ``WEEK_STORED_PROBES``, pass. An invalid response raises
    ``FetchRejectedError`` before anything is written. A rerun changes only ids and the refresh time.
    """
    raw = warehouse.table(RAW_STATS)
    summary = warehouse.table(AGG_STATS)
    load = load_week(raw, fetch_log, ds)
    summarize_week(raw.read(), summary, ds, clock)
    readiness = check_readiness(warehouse, gate, ds)
    if not readiness.is_ready:
        logger.warning("export for %s is blocked: %s", ds, readiness.reason)
    return WeeklyReport(
        load, readiness, export_history(warehouse, ds) if readiness.is_ready else None
    )


def run_weekly_cycle(
    warehouse: Warehouse,
    fetch_log: FetchLog,
    ds: date,
    clock: datetime | None = None,
    *,
    marts: Sequence[Mart] = STANDARD_MARTS,
    stop_after: str = CYCLE_STEPS[-1],
) -> CycleRun:
    """Run the ingest, summary and marts steps with their exports, resuming from the last checkpoint.

    Progress is checkpointed after each step, so a failed or interrupted step is rerun on the next call.
    The cycle restarts from the first step if it already completed or a newer fetch has arrived.
    """
    raw = warehouse.table(RAW_STATS)
    progress = warehouse.table(CYCLE_PROGRESS)
    fetch_id = latest_fetch_id(fetch_log, ds)
    steps = CYCLE_STEPS[
        _get_next_step_index(progress, ds, fetch_id) : CYCLE_STEPS.index(stop_after) + 1
    ]
    history_path, mart_runs = None, []
    for step in steps:
        if step == "ingest":
            load_week(raw, fetch_log.only(fetch_id), ds)
        elif step == "summary":
            summarize_week(raw.read(), warehouse.table(AGG_STATS), ds, clock)
            history_path = export_history(warehouse, ds)
        else:
            mart_runs = build_marts(warehouse, ds, marts)
            if any(run.error for run in mart_runs):
                break
        checkpoint_df = create_local_dataframe(
            warehouse.spark, [(ds, fetch_id, step)], CYCLE_PROGRESS.schema
        )
        progress.overwrite_partitions(checkpoint_df)
        logger.info("cycle for %s finished its %s step", ds, step)
    return CycleRun(steps, history_path, mart_runs)


def _get_next_step_index(progress: Table, ds: date, fetch_id: int) -> int:
    checkpoint = progress.read([ds]).filter(col("fetch_id") == fetch_id).first()
    return (
        0
        if checkpoint is None
        else (CYCLE_STEPS.index(checkpoint.step) + 1) % len(CYCLE_STEPS)
    )
