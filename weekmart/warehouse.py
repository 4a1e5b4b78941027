"""A warehouse consists of a catalog database, a root directory for its tables, and an export root for reports."""

from __future__ import annotations

import re
import threading
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weekmart.functions.weeks import build_run_parameters
from weekmart.operators.tables import (
    Table,
    TableSpec,
    validate_identifier,
    require_whole,
)
from weekmart.outputs import replacing
from weekmart.paths import make_folder, list_matching_entries, qualified_path

# The current database is session-wide state, so threads must hold this lock to change it.
_CURRENT_DATABASE_LOCK = threading.RLock()


class Warehouse:
    """Manages the catalog database and storage locations for tables and reports.

    ``namespace`` names the catalog database, so that teams or environments can run the same jobs in
    isolation, each with its own ``root``. Reports are written under ``export_root``, which defaults to
    ``root``. Both may be on any file system that Spark supports.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = "weekmart",
        export_root: str | None = None,
    ) -> None:
        self.spark = spark
        self.namespace = validate_identifier(namespace)
        self.root = qualified_path(spark, root)
        self.export_root = qualified_path(spark, export_root or root)
        self.open_tables: dict[str, Table] = {}
        make_folder(spark, self.root)
        # Dropping a database deletes its directory, so keep it separate from the table directories.
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION :location",
            args={"location": f"{self.root}/managed"},
        )

    def table(self, spec: TableSpec) -> Table:
        """Open a table, creating it only if it does not exist."""
        table = self.open_tables[spec.name] = Table.open(
            self.spark, spec, self.namespace, f"{self.root}/{spec.name}"
        )
        return table

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Save a full-refresh result as the view ``name``, replacing the previous one once the write completes."""
        path = f"{self.root}/results/{validate_identifier(name)}"
        with replacing(self.spark, path) as staging_path:
            df.write.parquet(staging_path)
        self.attach(name, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def attach(self, name: str, path: str) -> None:
        """Register external Parquet data as the read-only view ``name``."""
        escaped_path = qualified_path(self.spark, path).replace("`", "``")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW `{self.namespace}`.`{name}` AS TABLE parquet.`{escaped_path}`"
        )

    def sql(self, query: str, ds: date) -> DataFrame:
        """Run a SQL query, resolving unqualified table names against this warehouse's database.

        ``:ds``, ``:week_start`` and ``:week_end`` are bound as dates, and ``:root`` as a string. Raises
        ``InterruptedSwapError`` if the query text mentions a partially updated table.
        """
        tokens = set(re.findall(r"\w+", query.lower()))
        for location in list_matching_entries(self.spark, self.root, "*"):
            if location.rpartition("/")[2].lower() in tokens:
                require_whole(self.spark, location)
        catalog = self.spark.catalog
        with _CURRENT_DATABASE_LOCK:
            previous_database = catalog.currentDatabase()
            catalog.setCurrentDatabase(self.namespace)
            try:
                return self.spark.sql(
                    query, args={**build_run_parameters(ds), "root": self.root}
                )
            finally:
                catalog.setCurrentDatabase(previous_database)

    def checkpoint_path(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.root}/checkpoints/{stream_name}"
