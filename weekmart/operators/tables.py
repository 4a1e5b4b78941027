"""Partitioned Parquet tables in the Spark catalog.

Changes are applied at partition level. Spark's dynamic partition overwrite stages new files and
swaps them in only after every task has succeeded, so a failed job leaves the table unchanged. The swap
is not isolated from concurrent writers: run one writer per table at a time.
"""

from __future__ import annotations

import json
import re
import secrets
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from weekmart.paths import (
    all_entries_match,
    make_folder,
    list_matching_entries,
    path_exists,
    qualified_path,
)
from weekmart.session import temporary_settings

# Glob for the non-data entries that Spark writes alongside a table's partition directories.
_BOOKKEEPING_FILES = "{_SUCCESS,_temporary,.*}"


class InterruptedSwapError(RuntimeError):
    """Raised when another application is modifying a table or crashed while doing so."""


def require_whole(spark: SparkSession, location: str) -> None:
    """Raise ``InterruptedSwapError`` if the table may be partially updated, so jobs do not use inconsistent data."""
    for path in list_matching_entries(spark, location, "{.spark-staging-*,.undo-*}"):
        if _app_undo_prefix(spark) not in path and path_exists(
            spark, f"{path}/_SUCCESS"
        ):
            raise InterruptedSwapError(
                f"{location} is half changed. Unless its writer is still running, put the partitions that are "
                f"left in {path} in place of the table's, remove that folder and run the stopped job again"
            )


def _app_undo_prefix(spark: SparkSession) -> str:
    return f".undo-{spark.sparkContext.applicationId}-"


def validate_identifier(name: str) -> str:
    """Validate that ``name`` is safe as both a SQL identifier and a directory name, and return it."""
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"a name has only letters, digits and underscores: {name!r}")
    return name


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, partitioning and constraints.

    ``columns`` maps names to Spark SQL types, in the order exposed to readers and reports.
    ``serial`` names an auto-generated ID column, and ``max_lengths`` sets per-column character
    limits for incoming rows.
    """

    name: str
    columns: Mapping[str, str]
    partition_by: str
    key: tuple[str, ...] = ()
    serial: str | None = None
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        validate_identifier(self.name)
        referenced_columns = {
            self.partition_by,
            *self.key,
            *self.max_lengths,
            self.serial,
        } - {None}
        if undeclared_columns := referenced_columns - set(self.columns):
            raise ValueError(
                f"{self.name} does not declare the columns {sorted(undeclared_columns)}"
            )

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def stored_order(self) -> list[str]:
        """The column order used by the catalog and positional inserts, with the partition column last."""
        return sorted(self.columns, key=lambda name: name == self.partition_by)

    def fill(self, df: DataFrame) -> DataFrame:
        """Add any declared columns missing from ``df`` as nulls."""
        return df.withColumns(
            {name: lit(None) for name in self.columns if name not in df.columns}
        )

    def cast(self, df: DataFrame) -> DataFrame:
        """Select the declared columns and cast them to their declared types. An invalid cast raises an error."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {sql_type})"
                for name, sql_type in self.columns.items()
            )
        )

    def regroup(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` to write fewer files. The shuffle coalesces small partitions and splits large ones."""
        return df.hint("rebalance", self.partition_by)


@dataclass(frozen=True)
class Table:
    """A handle to a catalog table. Get one from ``Table.open`` or ``Warehouse.table``."""

    spark: SparkSession
    spec: TableSpec
    name: str
    location: str

    @classmethod
    def open(
        cls, spark: SparkSession, spec: TableSpec, database: str, location: str
    ) -> Table:
        """Open the table. If it is not in the catalog, create it and register any existing data at ``location``."""
        table = cls(spark, spec, f"`{database}`.`{spec.name}`", location)
        make_folder(spark, location)
        if spark.catalog.tableExists(table.name):
            table._verify()
        else:
            table._create()
        return table

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read all or the given partitions, in declared column order. Fails if the table may be partially updated."""
        self.require_whole()
        df = self.spark.table(self.name).select(*self.spec.columns)
        return (
            df
            if partitions is None
            else df.filter(col(self.spec.partition_by).isin(*partitions))
        )

    def partitions_of(self, df: DataFrame) -> set:
        """Return the distinct values of this table's partition column in ``df``."""
        return {
            value for (value,) in df.select(self.spec.partition_by).distinct().collect()
        }

    def is_new(self) -> bool:
        """Return True if no rows have ever been written to the table. Does not run a Spark job."""
        return all_entries_match(self.spark, self.location, _BOOKKEEPING_FILES)

    def require_whole(self) -> None:
        """Raise ``InterruptedSwapError`` if the table may be partially updated."""
        require_whole(self.spark, self.location)

    def new_undo_path(self) -> str:
        """Return a unique hidden backup path. Once it is written to, other applications reject the table."""
        return f"{self.location}/{_app_undo_prefix(self.spark)}{uuid.uuid4().hex}"

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, all or nothing. An empty DataFrame is a no-op.

        Each task writes one file per partition it has rows for, so ``regroup`` multi-partition data first.
        """
        self._write(df, overwrite=True)

    def append(self, df: DataFrame) -> None:
        """Append rows without validation. Use ``changes.append_by_name`` to enforce constraints."""
        # This setting names the append's staging directory. With the default value, the append would also
        # commit any files left there by an application that was killed mid-append.
        staging_conf = {
            "mapreduce.job.application.attempt.id": str(secrets.randbits(31))
        }
        with temporary_settings(df.sparkSession, staging_conf):
            self._write(df, overwrite=False)

    def delete_partitions(self, partitions: Collection) -> None:
        """Delete all rows in the given partitions. Empty or missing partitions are ignored.

        Each partition is overwritten with an empty result, because dropping a partition of an external
        table would only hide its rows until the table is next registered.
        """
        empty_query = (
            f"SELECT {', '.join(['NULL'] * (len(self.spec.columns) - 1))} WHERE false"
        )
        statement = f"INSERT OVERWRITE {self.name} PARTITION (`{self.spec.partition_by}` = :value) {empty_query}"
        for value in sorted(
            self.partitions_of(self.read(partitions)) if partitions else ()
        ):
            self.spark.sql(statement, args={"value": value})

    def compact(self, partitions: Collection | None = None) -> None:
        """Compact all or the given partitions, merging the small files left by appends and streaming writes."""
        self.overwrite_partitions(self.spec.regroup(self.read(partitions)))

    def _write(self, df: DataFrame, *, overwrite: bool) -> None:
        self.require_whole()
        self.spec.cast(df).select(*self.spec.stored_order).write.insertInto(
            self.name, overwrite=overwrite
        )
        # A streaming micro-batch writes through its own session, leaving this session's file listing stale.
        self.spark.catalog.refreshTable(self.name)

    def _create(self) -> None:
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({self.spec.schema})
                USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
                PARTITIONED BY (`{self.spec.partition_by}`)
                LOCATION :location""",
            args={"location": self.location},
        )
        if not self.is_new():
            self.spark.catalog.recoverPartitions(self.name)

    def _verify(self) -> None:
        """Raise ``ValueError`` if the existing table's definition differs, since an overwrite could wipe its data."""
        metadata = json.loads(
            self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name} AS JSON").first()[0]
        )
        options = {
            name.lower(): value
            for name, value in metadata.get("storage_properties", {}).items()
        }
        columns_match = self.spark.table(self.name).columns == self.spec.stored_order
        checks = {
            "columns": columns_match
            and self.read().dtypes == self.spec.cast(self.read()).dtypes,
            "partitioning": metadata.get("partition_columns")
            == [self.spec.partition_by],
            "overwrite mode": options.get("partitionoverwritemode") == "dynamic",
            "location": metadata.get("location")
            == qualified_path(self.spark, self.location),
        }
        if mismatches := [check for check, passed in checks.items() if not passed]:
            raise ValueError(
                f"{self.name} already exists and differs in {', '.join(mismatches)}"
            )
