"""Size estimates for broadcast and repartitioning decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, zeroifnull
from pyspark.sql.types import BinaryType, StringType

# The broadcast threshold, as measured by ``estimate_memory_size``, and the session setting that overrides it.
BROADCAST_BYTES = 32 << 20
BROADCAST_BYTES_SETTING = "spark.weekmart.broadcastBytes"

# Per-row and per-field overhead in a hash table, excluding variable-length data.
_ROW_BYTES = 32
_FIELD_BYTES = 8

# With this many splits per core, all cores stay busy even if a filter leaves most splits empty.
_SUFFICIENT_SPLITS_PER_CORE = 16


def broadcast_limit(df: DataFrame) -> int:
    """Return the broadcast threshold in bytes for the DataFrame's session."""
    return int(df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES)))


def estimate_memory_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated in-memory bytes of a flat DataFrame. Its size on disk may be much smaller."""
    row_size = lit(_ROW_BYTES + _FIELD_BYTES * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_size += zeroifnull(octet_length(field.name))
    count, size_bytes = df.agg(F.count("*"), F.sum(row_size)).first()
    return count, size_bytes or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Measure a flat DataFrame and return whether it is small enough to broadcast."""
    _, size_bytes = estimate_memory_size(df)
    return size_bytes <= broadcast_limit(df)


def split_count(df: DataFrame) -> int:
    """Return the number of input splits of a materialized DataFrame without running a Spark job."""
    return df.rdd.getNumPartitions()


def ensure_parallelism(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition materialized data across all cores for expensive per-row work. Large inputs are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    splits = split_count(df)
    return (
        df
        if splits >= _SUFFICIENT_SPLITS_PER_CORE * cores
        else df.repartition(max(cores, splits), *columns)
    )
