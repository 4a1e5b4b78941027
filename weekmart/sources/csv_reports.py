"""Read and write CSV reports that other tools can parse without data loss.

A report is a directory of part files, each with a header, so it can be written in parallel. Fields may contain
line breaks, which makes part files non-splittable, so their size is limited.
"""

from __future__ import annotations

import logging
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, octet_length, zeroifnull

from weekmart.outputs import replacing
from weekmart.paths import all_entries_match, is_file, path_exists

logger = logging.getLogger(__name__)

# Target maximum size of a part file, and the session setting that overrides it.
PART_BYTES = 64 << 20
PART_BYTES_SETTING = "spark.weekmart.csvPartBytes"

# Sizes are estimated per block of rows, so consecutive wide rows affect the estimate but a single outlier barely does.
_ROWS_PER_BLOCK = 4096

# Approximate size of a field in bytes, excluding string and binary content.
_FIELD_BYTES = 16

# RFC 4180 format. Spark's defaults would trim spaces, escape with backslashes, drop microseconds and lose
# a NUL character next to a quote.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> bool:
    """Overwrite the report at ``path`` and return True. If ``df`` is empty, write nothing and return False.

    Nulls and empty strings are both written as empty fields. Raises FileExistsError if ``path`` holds anything
    other than a report, so a mistyped path cannot cause data loss. A failed export preserves the existing report.
    """
    rows_per_part = _estimate_rows_per_part(df)
    if rows_per_part is None:
        return False
    if path_exists(df.sparkSession, path) and not _is_report(df.sparkSession, path):
        raise FileExistsError(f"{path} exists and is not a CSV report")
    with replacing(df.sparkSession, path) as staging_path:
        df.write.options(
            **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=rows_per_part
        ).csv(staging_path)
    logger.info("exported %s", path)
    return True


def read_csv(spark: SparkSession, schema: str, *paths: str) -> DataFrame:
    """Read CSV reports. Empty fields become null; a mismatched header or malformed row raises an error."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False
    )
    return reader.csv(list(paths), mode="FAILFAST")


def _estimate_rows_per_part(df: DataFrame) -> int | None:
    """Estimate how many rows fit in a part file, based on the largest row blocks. Return None if ``df`` is empty."""
    conf = df.sparkSession.conf
    max_bytes = int(conf.get(PART_BYTES_SETTING, str(PART_BYTES)))
    blocks = _get_largest_row_blocks(
        df, count=max_bytes // (_ROWS_PER_BLOCK * _FIELD_BYTES) + 1
    )
    if not blocks:
        return None
    if blocks_per_part := sum(
        total <= max_bytes for total in accumulate(block.size for block in blocks)
    ):
        rows_per_part = blocks_per_part * _ROWS_PER_BLOCK
    else:
        rows_per_part = max(1, max_bytes * blocks[0].rows // blocks[0].size)
    session_max_rows = int(conf.get("spark.sql.files.maxRecordsPerFile"))
    return (
        min(rows_per_part, session_max_rows) if session_max_rows > 0 else rows_per_part
    )


def _get_largest_row_blocks(df: DataFrame, count: int) -> list[Row]:
    """Return the row count and estimated CSV size of the ``count`` largest blocks of consecutive rows, largest first."""
    # Column names may contain dots or backticks, so rename them by position.
    renamed_df = df.toDF(*(f"field_{position}" for position in range(len(df.columns))))
    byte_lengths = [
        zeroifnull(octet_length(name))
        for name, dtype in renamed_df.dtypes
        if dtype in ("string", "binary")
    ]
    row_sizes_df = renamed_df.select(
        expr(f"monotonically_increasing_id() DIV {_ROWS_PER_BLOCK}").alias("run"),
        sum(byte_lengths, lit(_FIELD_BYTES * len(df.columns))).alias("width"),
    )
    blocks_df = row_sizes_df.groupBy("run").agg(
        F.count("*").alias("rows"), F.sum("width").alias("size")
    )
    return blocks_df.orderBy(desc("size"), "rows").take(count)


def _is_report(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a CSV file or a directory containing only Spark CSV output."""
    if is_file(spark, path):
        return path.endswith(".csv")
    return all_entries_match(spark, path, "{part-*.csv,_SUCCESS,_temporary}")
