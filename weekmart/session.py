"""Helpers for creating a Spark session and working with a caller-provided one."""

from __future__ import annotations

import sys
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 8

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streams, loops and backfills reuse the same plans. The codegen cache holds only 100 entries by default, and
    # artifact isolation forces recompilation for each streaming query's session.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTINGS_LOCK = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("weekmart").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings and restore the original values on exit.

    Settings are session-wide, so a lock is held for the duration of the block. Keep the block short.
    """
    with _SETTINGS_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


@contextmanager
def java_time_zone(spark: SparkSession, zone: str) -> Iterator[None]:
    """Temporarily override the driver JVM's default time zone."""
    time_zone_class = spark._jvm.java.util.TimeZone
    with _SETTINGS_LOCK:
        original_zone = time_zone_class.getDefault()
        time_zone_class.setDefault(time_zone_class.getTimeZone(zone))
        try:
            yield
        finally:
            time_zone_class.setDefault(original_zone)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark job per item in a thread pool, so small jobs can share the cluster."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so it has size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so the module does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
