"""Serial ID generation without a central sequence."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    when,
)

from weekmart.operators.tables import Table
from weekmart.session import temporary_settings

# Aggregate pushdown lets Spark compute MAX from Parquet footers instead of scanning the column.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}

_ID_UPPER_BOUND = 1 << 63

# Each task gets its own range of 2^33 IDs, so this allows for about a million tasks.
_MIN_ID_HEADROOM = 1 << 53


def with_serial_ids(table: Table, df: DataFrame) -> DataFrame:
    """Assign IDs above the table's maximum ID or, if there is too little headroom, in the largest unused range.

    IDs are unique but not consecutive. Write the result without shuffling it, so that a retried task replaces
    exactly the IDs that its previous attempt assigned.
    """
    id_range = range(_get_max_id(table) + 1, _ID_UPPER_BOUND)
    if id_range.stop - id_range.start < _MIN_ID_HEADROOM:
        id_range = _find_largest_id_gap(table)
    offset = col(table.spec.serial)
    in_range = offset < min(id_range.stop - id_range.start, _ID_UPPER_BOUND - 1)
    new_id = when(in_range, offset + id_range.start).otherwise(
        raise_error(f"{table.spec.name} has no free ids left")
    )
    return df.withColumn(table.spec.serial, monotonically_increasing_id()).withColumn(
        table.spec.serial, new_id
    )


def _get_max_id(table: Table) -> int:
    spark, spec = table.spark, table.spec
    table.require_whole()
    if table.is_new():
        return 0
    with temporary_settings(spark, _AGGREGATE_PUSHDOWN_SETTINGS):
        (max_id,) = (
            spark.read.schema(spec.schema)
            .parquet(table.location)
            .agg(F.max(spec.serial))
            .first()
        )
    return max_id or 0


def _find_largest_id_gap(table: Table) -> range:
    """Return the largest gap between ID buckets. Bucketing on the top 16 bits collects at most 65,536 rows."""
    id_col = table.spec.serial
    buckets_df = (
        table.read()
        .dropna(subset=id_col)
        .groupBy(shiftright(id_col, 48))
        .agg(F.min(id_col), F.max(id_col))
    )
    used_ranges = [
        (None, -_ID_UPPER_BOUND),
        *sorted(row[1:] for row in buckets_df.collect()),
        (_ID_UPPER_BOUND, None),
    ]
    gaps = (
        range(prev_max + 1, next_min)
        for (_, prev_max), (next_min, _) in pairwise(used_ranges)
    )
    return max(gaps, key=lambda gap: gap.stop - gap.start)
