"""Reconcile published reports with their source marts and re-export missing or stale ones."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, struct, when
from pyspark.sql.types import FractionalType, StructField

from weekmart.operators.tables import Table
from weekmart.plans.exports import (
    export_snapshots,
    read_snapshot_reports,
    get_exported_dates,
)
from weekmart.plans.marts import STANDARD_MARTS, Mart
from weekmart.session import create_local_dataframe, run_concurrently
from weekmart.warehouse import Warehouse

# Fractional values that differ by no more than this are treated as equal.
TOLERANCE = 1e-9

_OUTCOME_SCHEMA = (
    "mart string, report_date date, status string, missing_rows bigint, extra_rows bigint, different_rows bigint, "
    "rows_after bigint"
)


def reconcile_reports(
    warehouse: Warehouse, marts: Sequence[Mart] = STANDARD_MARTS
) -> DataFrame:
    """Reconcile reports and return one row per exported mart and date that has a snapshot or a report.

    ``status`` is the report's initial state: missing, orphaned (its snapshot has no rows), ok or stale.
    Only missing and stale reports are exported; ``rows_after`` is each report's final row count.
    """
    exported_marts = [warehouse.table(mart.spec) for mart in marts if mart.export]
    results = run_concurrently(
        warehouse.spark, lambda mart: _reconcile_mart(warehouse, mart), exported_marts
    )
    return create_local_dataframe(
        warehouse.spark,
        [row for mart_rows in results for row in mart_rows],
        _OUTCOME_SCHEMA,
    )


def _reconcile_mart(warehouse: Warehouse, mart: Table) -> list[tuple]:
    exported_dates = get_exported_dates(warehouse, mart)
    mart_dates = mart.partitions_of(mart.read())
    differences = _count_differences(
        mart, read_snapshot_reports(warehouse, mart, exported_dates)
    )
    status = {
        ds: "stale" if any(differences[ds]) else "ok"
        for ds in exported_dates & mart_dates
    }
    status |= dict.fromkeys(mart_dates - exported_dates, "missing") | dict.fromkeys(
        exported_dates - mart_dates, "orphaned"
    )

    export_snapshots(warehouse, mart, [ds for ds in mart_dates if status[ds] != "ok"])
    rows_after = dict(
        read_snapshot_reports(warehouse, mart, status)
        .groupBy(mart.spec.partition_by)
        .count()
        .collect()
    )
    return [
        (
            mart.spec.name,
            ds,
            status[ds],
            *differences.get(ds, [0, 0, 0]),
            rows_after.get(ds, 0),
        )
        for ds in status
    ]


def _count_differences(mart: Table, reports_df: DataFrame) -> dict[date, list[int]]:
    """Count mart-only rows, report-only rows and keys with mismatched values for each date."""
    spec = mart.spec
    key_columns = list(dict.fromkeys([spec.partition_by, *(spec.key or spec.columns)]))
    combined_df = (
        mart.read()
        .withColumn("_is_stored", lit(True))
        .union(reports_df.withColumn("_is_stored", lit(False)))
    )
    is_stored = col("_is_stored")
    row_struct = struct(*spec.columns)
    comparison_df = combined_df.groupBy(*key_columns).agg(
        (count_if(is_stored) - count_if(~is_stored)).alias("_surplus"),
        F.max(when(is_stored, row_struct)).alias("_stored"),
        F.max(when(~is_stored, row_struct)).alias("_reported"),
    )
    is_in_both = col("_stored").isNotNull() & col("_reported").isNotNull()
    is_mismatch = is_in_both & reduce(or_, map(_differs, reports_df.schema))
    counts_df = comparison_df.groupBy(spec.partition_by).agg(
        F.sum(greatest("_surplus", lit(0))),
        F.sum(greatest(-col("_surplus"), lit(0))),
        count_if(is_mismatch),
    )
    return {ds: counts for ds, *counts in counts_df.collect()}


def _differs(field: StructField) -> Column:
    stored = col("_stored")[field.name]
    reported = col("_reported")[field.name]
    is_close = (
        F.abs(stored - reported) <= TOLERANCE
        if isinstance(field.dataType, FractionalType)
        else lit(False)
    )
    return ~stored.eqNullSafe(reported) & ~is_close.eqNullSafe(True)
