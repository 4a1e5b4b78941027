"""CSV report exports. An empty export writes nothing and leaves any existing report unchanged."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name, regexp_extract

from weekmart.operators.tables import Table, validate_identifier
from weekmart.paths import list_matching_entries, path_exists
from weekmart.schemas import AGG_STATS
from weekmart.session import create_local_dataframe, run_concurrently
from weekmart.sources.csv_reports import read_csv, write_csv
from weekmart.warehouse import Warehouse


def history_report_path(warehouse: Warehouse, ds: date) -> str:
    """Return the weekly summary's export path for run date ``ds``."""
    return f"{warehouse.export_root}/reports/agg_results_{warehouse.namespace}_{ds}.csv"


def snapshot_report_path(warehouse: Warehouse, mart_name: str, ds: date) -> str:
    """Return the export path of a mart's snapshot for report date ``ds``."""
    return f"{_snapshot_folder(warehouse)}/{mart_name}_{ds}.csv"


def export_history(warehouse: Warehouse, ds: date) -> str | None:
    """Export the full weekly summary and return the report's path, or None if there are no rows."""
    path = history_report_path(warehouse, ds)
    # The summary has only one row per week, so write a single file, oldest week first.
    history_df = (
        warehouse.table(AGG_STATS).read().repartition(1).sortWithinPartitions("period")
    )
    return path if write_csv(history_df, path) else None


def export_table(warehouse: Warehouse, name: str, df: DataFrame) -> str | None:
    """Export all rows of a table and return the report's path, or None if there are no rows."""
    path = f"{warehouse.export_root}/reports/tables/{validate_identifier(name)}.csv"
    return path if write_csv(df, path) else None


def export_snapshot(warehouse: Warehouse, mart: Table, ds: date) -> str | None:
    """Export a mart's snapshot for ``ds`` and return the report's path, or None if there are no rows."""
    path = snapshot_report_path(warehouse, mart.spec.name, ds)
    return path if write_csv(mart.read([ds]), path) else None


def export_snapshots(
    warehouse: Warehouse, mart: Table, dates: Iterable[date]
) -> list[str]:
    """Export one report per report date and return the paths that were written."""
    paths = run_concurrently(
        warehouse.spark, lambda ds: export_snapshot(warehouse, mart, ds), set(dates)
    )
    return sorted(filter(None, paths))


def get_exported_dates(warehouse: Warehouse, mart: Table) -> set[date]:
    """Return the report dates that have been exported for a mart."""
    spark = warehouse.spark
    report_dir = _snapshot_folder(warehouse)
    paths = (
        list_matching_entries(spark, report_dir, f"{mart.spec.name}_????-??-??.csv")
        if path_exists(spark, report_dir)
        else []
    )
    return {
        date.fromisoformat(path.removesuffix(".csv").rpartition("_")[2])
        for path in paths
    }


def read_snapshot_reports(
    warehouse: Warehouse, mart: Table, dates: Collection[date]
) -> DataFrame:
    """Read a mart's reports, taking each date from the file name. Null string keys become empty strings."""
    spark, spec = warehouse.spark, mart.spec
    if not dates:
        return create_local_dataframe(spark, [], spec.schema)
    reports_df = read_csv(
        spark,
        spec.schema,
        *(snapshot_report_path(warehouse, spec.name, ds) for ds in dates),
    )
    date_from_path = regexp_extract(
        input_file_name(), r"_([\d-]{10})\.csv(/[^/]*)?$", 1
    ).cast("date")
    return reports_df.withColumn(spec.partition_by, date_from_path).fillna(
        "", list(spec.key)
    )


def _snapshot_folder(warehouse: Warehouse) -> str:
    return f"{warehouse.export_root}/reports/dynamic"
