"""CLI command handlers. Each returns its error messages, if any, and its docstring is used as help text."""

from __future__ import annotations

import tomllib
from argparse import Namespace
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from weekmart.functions.weeks import get_week_start, weekly_dates
from weekmart.operators.row_changes import change_rows
from weekmart.operators.tables import Table, TableSpec
from weekmart.plans import (
    ingest,
    landing,
    maintenance,
    publishing,
    row_jobs,
    sql_jobs,
    weekly,
)
from weekmart.plans.exports import export_table
from weekmart.plans.marts import STANDARD_MARTS, Mart, MartRun, build_marts, load_marts
from weekmart.plans.reconciliation import reconcile_reports
from weekmart.queries.catalog import all_queries, date_parameters
from weekmart.schemas import AGG_STATS, ATTEMPT_CORRECTIONS, RAW_STATS, STAGED_ATTEMPTS
from weekmart.sources.csv_reports import write_csv
from weekmart.sources.database import Database
from weekmart.sources.dataset import stream_table
from weekmart.sources.endpoint import Endpoint
from weekmart.sources.payloads import FetchLog
from weekmart.sources.service import HttpService, RecordedService, build_week_windows
from weekmart.streaming import live_marts, sessions
from weekmart.streaming.deliveries import start_incremental_refresh
from weekmart.streaming.runner import AVAILABLE_NOW, Trigger, drain
from weekmart.warehouse import Warehouse

# Tables that the stream command can update incrementally from incoming attempts.
STREAMING_TABLES = {
    "user_attempts": live_marts.start_user_attempts,
    "type_metrics": live_marts.start_type_metrics,
    "hourly_activity": live_marts.start_hourly_activity,
    "stuck_learners": live_marts.start_stuck_learners,
    "study_sessions": sessions.start_study_sessions,
}


class UnknownTableError(Exception):
    """Raised when a command references an undeclared table."""


def cycle(spark: SparkSession, options: Namespace) -> list[str]:
    """Ingest a week, summarise it, build the marts and export everything; resumes after a stop."""
    warehouse = _open_warehouse(spark, options)
    fetch_log = _get_fetch_log(spark, options)
    run = weekly.run_weekly_cycle(
        warehouse, fetch_log, options.ds, marts=_get_marts(options)
    )
    return _format_mart_errors(run.marts, options.ds)


def report(spark: SparkSession, options: Namespace) -> list[str]:
    """Ingest a week, summarise it and export the summary history."""
    readiness_probes = weekly.WEEK_STORED_PROBES if options.gated else ()
    run = weekly.run_weekly_report(
        _open_warehouse(spark, options),
        _get_fetch_log(spark, options),
        options.ds,
        gate=readiness_probes,
    )
    return [] if run.gate.is_ready else [run.gate.reason]


def backfill(spark: SparkSession, options: Namespace) -> list[str]:
    """Load and summarise every week of a range in one job."""
    warehouse = _open_warehouse(spark, options)
    service = (
        _build_http_service(options)
        if options.service
        else RecordedService(_load_recorded_fetch_log(spark, options))
    )
    windows = landing.fetch_weeks(
        warehouse, service, options.first, options.last
    ).collect()
    fetched_weeks = [
        date.fromisoformat(window.window_start)
        for window in windows
        if window.outcome == "fetched"
    ]
    result = ingest.backfill_weeks(
        warehouse, landing.landed_log(warehouse, fetched_weeks)
    )
    failed_windows = [
        window for window in windows if window.outcome not in ("fetched", "empty")
    ]
    errors = [
        f"week {window.window_start}: {window.outcome}" for window in failed_windows
    ]
    errors += [
        f"week {get_week_start(audit.ds)}: {ingest.describe_audit_failures(audit)}"
        for audit in result.refused.collect()
    ]
    return sorted(errors)


def marts(spark: SparkSession, options: Namespace) -> list[str]:
    """Replace and export the run date's snapshot of each mart."""
    warehouse = _open_warehouse(spark, options)
    errors = []
    for ds in weekly_dates(options.ds, options.until or options.ds):
        errors += _format_mart_errors(
            build_marts(warehouse, ds, _get_marts(options)), ds
        )
    return errors


def sql(spark: SparkSession, options: Namespace) -> None:
    """Run SQL text or a .sql file with the run's dates filled in, on the warehouse or on a database."""
    if options.database:
        sql_jobs.run_database_job(
            _build_database(spark, options), options.script, options.ds
        )
    else:
        sql_jobs.run_sql_job(
            _open_warehouse(spark, options), options.script, options.ds
        )


def gate(spark: SparkSession, options: Namespace) -> list[str]:
    """Succeed only if every SQL probe on the warehouse, or on a database, returns a truthy first cell."""
    if options.database:
        readiness = sql_jobs.check_database_readiness(
            _build_database(spark, options), options.probes, options.ds
        )
    else:
        readiness = sql_jobs.check_readiness(
            _open_warehouse(spark, options), options.probes, options.ds
        )
    return [] if readiness.is_ready else [readiness.reason]


def export(spark: SparkSession, options: Namespace) -> None:
    """Export the whole raw table, summary or a mart as CSV."""
    warehouse = _open_warehouse(spark, options)
    export_table(warehouse, options.table, _resolve_table(warehouse, options).read())


def reconcile(spark: SparkSession, options: Namespace) -> None:
    """Compare the marts' reports with their snapshots, and export the missing and stale ones again."""
    results = reconcile_reports(_open_warehouse(spark, options), _get_marts(options))
    results.orderBy("mart", "report_date").show(results.count(), truncate=False)


def update(spark: SparkSession, options: Namespace) -> None:
    """Set columns of a table's rows that meet a condition."""
    table = _resolve_table(_open_warehouse(spark, options), options)
    change_rows(
        table, [row_jobs.sql_update(options.where, dict(options.set), options.ds)]
    )


def delete(spark: SparkSession, options: Namespace) -> None:
    """Delete a table's rows that meet a condition."""
    change_rows(
        _resolve_table(_open_warehouse(spark, options), options),
        [row_jobs.sql_delete(options.where, options.ds)],
    )


def change(spark: SparkSession, options: Namespace) -> None:
    """Apply a file of deletes and updates to a table, in order, and keep all of them or none."""
    change_rows(
        _resolve_table(_open_warehouse(spark, options), options),
        row_jobs.load_changes(options.changes, options.ds),
    )


def compact(spark: SparkSession, options: Namespace) -> None:
    """Merge the small files of a table's partitions. No row changes."""
    maintenance.compact_small_files(
        _resolve_table(_open_warehouse(spark, options), options), options.file_rows
    )


def extract(spark: SparkSession, options: Namespace) -> None:
    """Store the result of a query on a relational database."""
    warehouse = _open_warehouse(spark, options)
    database = _build_database(spark, options)
    landing.extract_query(
        warehouse,
        database,
        options.query,
        options.ds,
        into=options.into,
        split_column=options.split_column,
    )


def publish(spark: SparkSession, options: Namespace) -> None:
    """Copy the run date's summary row and mart snapshots, and on request its raw week, to a relational database."""
    warehouse = _open_warehouse(spark, options)
    database = _build_database(spark, options)
    if options.delivery:
        publishing.publish_delivery(
            database,
            spark.read.schema(STAGED_ATTEMPTS).parquet(options.delivery),
            options.ds,
        )
    elif options.raw:
        publishing.publish_raw_week(
            database,
            warehouse.table(RAW_STATS).read([get_week_start(options.ds)]),
            options.ds,
        )
    database.upsert(
        AGG_STATS, warehouse.table(AGG_STATS).read([get_week_start(options.ds)])
    )
    for mart in _get_marts(options):
        database.replace_snapshot(
            mart.spec, warehouse.table(mart.spec).read([options.ds]), options.ds
        )


def refresh(spark: SparkSession, options: Namespace) -> None:
    """Apply the deliveries that have landed since the last refresh."""
    drain(
        start_incremental_refresh(
            _open_warehouse(spark, options),
            options.deliveries,
            trigger=_build_trigger(options),
        )
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Bring a live table up to date with the files added to a dataset's raw_stats."""
    attempts = stream_table(
        spark, options.dataset, RAW_STATS.name, maxBytesPerTrigger=options.batch_bytes
    )
    drain(
        STREAMING_TABLES[options.table](
            _open_warehouse(spark, options), attempts, _build_trigger(options)
        )
    )


def restate(spark: SparkSession, options: Namespace) -> None:
    """Merge corrections into the raw table and refresh the weeks that they touch."""
    corrections = spark.read.schema(ATTEMPT_CORRECTIONS).parquet(options.corrections)
    maintenance.restate_corrected_weeks(_open_warehouse(spark, options), corrections)


def expire(spark: SparkSession, options: Namespace) -> None:
    """Delete the raw weeks and mart snapshots before a date. The weekly summary is kept."""
    warehouse = _open_warehouse(spark, options)
    for spec in (RAW_STATS, *(mart.spec for mart in _get_marts(options))):
        maintenance.expire_periods(warehouse.table(spec), options.keep_from)


def purge(spark: SparkSession, options: Namespace) -> None:
    """Erase, from the raw table and all marts that name learners, everyone inactive since a week."""
    warehouse = _open_warehouse(spark, options)
    learner_tables = [
        warehouse.table(mart.spec)
        for mart in _get_marts(options)
        if "lti_user_id" in mart.spec.columns
    ]
    maintenance.purge_inactive_learners(
        warehouse.table(RAW_STATS), learner_tables, options.active_since
    )


def query(spark: SparkSession, options: Namespace) -> list[str]:
    """Run a ready-made report or job over a dataset folder or a warehouse's root, which stays unchanged."""
    query_fn = all_queries()[options.name]
    date_args = dict(options.dates)
    if unknown_params := date_args.keys() - date_parameters(query_fn):
        return [
            f"{options.name} takes the dates {date_parameters(query_fn)}, not {sorted(unknown_params)}"
        ]
    result = query_fn(spark, options.dataset, **date_args)
    if options.csv:
        write_csv(result, options.csv)
    else:
        result.show(truncate=40)
    return []


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    """Open the warehouse and register its standard tables so SQL can resolve them without a metastore."""
    warehouse = Warehouse(spark, options.root, options.namespace, options.export_root)
    for spec in _get_table_specs(options):
        warehouse.table(spec)
    for name, path in options.attach:
        warehouse.attach(name, path)
    return warehouse


def _resolve_table(warehouse: Warehouse, options: Namespace) -> Table:
    if options.table not in warehouse.open_tables:
        raise UnknownTableError(
            f"there is no table {options.table}, only {', '.join(warehouse.open_tables)}"
        )
    return warehouse.open_tables[options.table]


def _get_table_specs(options: Namespace) -> list[TableSpec]:
    return [RAW_STATS, AGG_STATS, *(mart.spec for mart in _get_marts(options))]


def _get_marts(options: Namespace) -> Sequence[Mart]:
    return load_marts(options.marts) if options.marts else STANDARD_MARTS


def _format_mart_errors(runs: Sequence[MartRun], ds: date) -> list[str]:
    return [f"mart {run.mart} for {ds}: {run.error}" for run in runs if run.error]


def _get_fetch_log(spark: SparkSession, options: Namespace) -> FetchLog:
    if options.service:
        return _build_http_service(options).request(
            build_week_windows(spark, options.ds, options.ds)
        )
    return _load_recorded_fetch_log(spark, options)


def _load_recorded_fetch_log(spark: SparkSession, options: Namespace) -> FetchLog:
    return FetchLog.from_dataset(spark, options.recorded)


def _build_http_service(options: Namespace) -> HttpService:
    return HttpService(Endpoint(**_read_toml(options.service)), options.connections)


def _build_database(spark: SparkSession, options: Namespace) -> Database:
    return Database(spark, **_read_toml(options.database))


def _build_trigger(options: Namespace) -> Trigger:
    return {"processingTime": options.every} if options.every else AVAILABLE_NOW


def _read_toml(path: Path) -> dict:
    return tomllib.loads(path.read_text(encoding="utf-8"))
