"""Isolated copies of a dataset's tables, for running jobs without modifying the source dataset."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from dataclasses import replace
from datetime import date, datetime, time

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from weekmart.operators.sizing import split_count, ensure_parallelism
from weekmart.operators.tables import TableSpec
from weekmart.scratch import scratch_path, temporary_table
from weekmart.session import java_time_zone, create_local_dataframe, run_concurrently
from weekmart.sources.csv_reports import read_csv
from weekmart.sources.database import Database
from weekmart.sources.dataset import read_table, resolve_table_path
from weekmart.warehouse import Warehouse


def create_sandbox(
    spark: SparkSession, data_dir: str, *specs: TableSpec, attach: tuple[str, ...] = ()
) -> Warehouse:
    """Create a warehouse with copies of the tables in ``specs`` and register those in ``attach`` for SQL reads."""
    warehouse = Warehouse(
        spark, scratch_path(spark, "sandbox"), f"sandbox_{uuid.uuid4().hex[:12]}"
    )

    def copy_table(spec: TableSpec) -> None:
        df = read_table(spark, data_dir, spec.name)
        if split_count(df) == 1:
            # Tables with multiple input splits are copied without a shuffle.
            df = ensure_parallelism(df, spec.partition_by)
        warehouse.table(spec).overwrite_partitions(spec.fill(df))

    run_concurrently(spark, copy_table, specs)
    for name in attach:
        warehouse.attach(name, resolve_table_path(spark, data_dir, name))
    return warehouse


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Open the same warehouse files under a new catalog namespace to simulate an application restart."""
    return Warehouse(warehouse.spark, warehouse.root, f"{warehouse.namespace}_reopened")


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database. It is process-local, so it requires a ``local[n]`` master."""
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:sandbox_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        # Spark passes timestamps to Derby in the JVM time zone. UTC avoids losing the repeated hour when DST ends.
        with java_time_zone(spark, "UTC"):
            yield Database(spark, url)
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")


def populate_embedded_database(
    database: Database, spec: TableSpec, df: DataFrame
) -> None:
    """Load ``df`` into one shard table per connection and expose their union as a view named ``spec.name``.

    Derby serializes concurrent writes to a table, so sharding is several times faster than using a single table.
    """
    spark = database.spark
    single_connection_db = replace(database, connections=1)
    repartitioned_df = df.select(*spec.columns).repartition(
        database.connections, *spec.columns
    )
    with temporary_table(repartitioned_df, "shards") as staged_df:
        shard_specs = {
            path: replace(spec, name=f"{spec.name}_{n}")
            for n, path in enumerate(staged_df.inputFiles())
        }
        for shard in shard_specs.values():
            database.create_table(shard)

        def load_shard(path: str) -> None:
            single_connection_db.append(
                shard_specs[path], spark.read.schema(spec.schema).parquet(path)
            )

        run_concurrently(spark, load_shard, shard_specs)
    union_sql = " UNION ALL ".join(
        f"SELECT * FROM {shard.name}" for shard in shard_specs.values()
    )
    database.execute(f"CREATE VIEW {spec.name} AS {union_sql}")


def read_report(spark: SparkSession, spec: TableSpec, *paths: str | None) -> DataFrame:
    """Read a table's CSV reports, skipping None paths (reports that were not written).

    CSV does not distinguish empty strings from nulls. Keys are never null, so they are restored to empty strings.
    """
    written_paths = [path for path in paths if path]
    df = (
        read_csv(spark, spec.schema, *written_paths)
        if written_paths
        else create_local_dataframe(spark, [], spec.schema)
    )
    return df.fillna("", list(spec.key))


def midnight(day: date) -> datetime:
    """Return the start of ``day``, for use as a deterministic refresh timestamp."""
    return datetime.combine(day, time.min)
