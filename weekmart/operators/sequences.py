"""Ordered per-key processing and sessionisation that tolerate data skew.

A window partitioned by key would send all rows of a hot key, such as a shared login, to one task. Instead,
long sequences are split into slices of consecutive rows, and windows run per slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    lag,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from weekmart.functions.times import time_bucket
from weekmart.operators.sizing import broadcast_limit, estimate_memory_size
from weekmart.scratch import materialize

# The mean number of rows in a slice, and the session setting that overrides it.
SLICE_ROWS = 20_000
SLICE_ROWS_SETTING = "spark.weekmart.sliceRows"


def slice_sequences(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Split each key's rows into slices. Keys must be non-null, and ``order_by`` must be unique within a key.

    Adds ``slice``, an index that increases in sort order; ``is_split``, whether the key has any slice boundary;
    and ``row_before_slice``, the last row of the previous slice. As in range partitioning, boundaries are
    sampled from the rows, so slices stay small regardless of the data distribution. No rows are dropped, and
    results do not depend on which boundaries are chosen.
    """
    sort_key = _sort_key(df, keys, order_by)
    boundaries_df, boundary_count = _find_slice_boundaries(df, order_by)
    boundaries_by_key_df = boundaries_df.groupBy(*keys).agg(
        sort_array(collect_list(sort_key)).alias("cuts")
    )

    # Binary search for the number of boundaries before each row, unrolled so it is compiled with the join.
    sliced_df = df.join(broadcast(boundaries_by_key_df), list(keys), "left").withColumn(
        "slice", lit(0)
    )
    for bit in reversed(range(boundary_count.bit_length())):
        candidate_slice = col("slice") + (1 << bit)
        is_after_boundary = get("cuts", candidate_slice - 1) < sort_key
        sliced_df = sliced_df.withColumn(
            "slice", when(is_after_boundary, candidate_slice).otherwise(col("slice"))
        )
    return sliced_df.select(
        *df.columns,
        "slice",
        col("cuts").isNotNull().alias("is_split"),
        get("cuts", col("slice") - 1).alias("row_before_slice"),
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's non-key columns, or null for each key's first row."""
    lag_in_slice = lag(_sort_key(df, keys, order_by)).over(
        Window.partitionBy(*keys, "slice").orderBy(*order_by)
    )
    previous = coalesce(lag_in_slice, "row_before_slice").alias("previous")
    return slice_sequences(df, keys, order_by).select(*df.columns, previous)


def preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all preceding rows with the same key, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def sum_preceding(
    value: Column | str, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    """Return the running total of ``value`` per key, excluding the current row (0 for the first row)."""
    return coalesce(F.sum(value).over(preceding_rows_window(keys, order_by)), lit(0))


def build_activity_spans(
    events_df: DataFrame, key: str, time: str, gap: timedelta, **aggregates: Column
) -> DataFrame:
    """Aggregate events into spans (``started_at`` to ``ended_at``) with no inactivity longer than ``gap``.

    A span covers a key's events in one time bucket of width ``gap``. This simple aggregation reduces even a
    hot key to at most one row per bucket.
    """
    bounds = [F.min(time).alias("started_at"), F.max(time).alias("ended_at")]
    return (
        events_df.groupBy(key, time_bucket(col(time), gap).alias("cell"))
        .agg(*bounds, *(expr.alias(name) for name, expr in aggregates.items()))
        .drop("cell")
    )


def number_sessions(spans_df: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Add a 1-based ``session_no`` per key. Spans that overlap or are at most ``gap`` apart share a session."""
    order_by = ["started_at", "ended_at"]
    same_session = col("started_at") <= F.max("ended_at").over(
        preceding_rows_window([key], order_by)
    ) + lit(gap)
    cumulative_window = Window.partitionBy(key).orderBy(*order_by)
    return (
        spans_df.withColumn("opens_session", ~same_session.eqNullSafe(True))
        .withColumn("session_no", count_if("opens_session").over(cumulative_window))
        .drop("opens_session")
    )


def merge_sessions(
    numbered_spans_df: DataFrame, key: str, **aggregates: Column
) -> DataFrame:
    """Group the output of ``number_sessions`` into one row per session, with its time bounds and ``aggregates``."""
    return numbered_spans_df.groupBy(key, "session_no").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )


def _find_slice_boundaries(
    df: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the rows at which slices end and their count, downsampling until they fit the broadcast limit."""
    sample_fraction = 1 / int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(SLICE_ROWS))
    )
    # Unlike a random number, a hash lets Spark push the filter down before computing the other columns.
    scaled_hash = F.abs(xxhash64(*order_by) / float(1 << 63))
    boundaries_df = materialize(df.filter(scaled_hash <= sample_fraction), "cuts")
    count, size_bytes = estimate_memory_size(boundaries_df)
    while size_bytes > broadcast_limit(df):
        sample_fraction *= 0.9 * broadcast_limit(df) / size_bytes
        boundaries_df = boundaries_df.filter(scaled_hash <= sample_fraction)
        count, size_bytes = estimate_memory_size(boundaries_df)
    return boundaries_df, count


def _sort_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Column:
    """Return a struct of the non-key columns that sorts by ``order_by``."""
    return struct(
        *order_by, *(name for name in df.columns if name not in (*keys, *order_by))
    )
