"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    floor,
    get,
    lit,
    log2,
    md5,
    sequence,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def text_key() -> Column:
    """Return a 128-bit hash of the text, wide enough to avoid accidental collisions in any corpus."""
    return unhex(md5(text_or_empty())).alias("text_key")


def document_key() -> Column:
    """Return a composite key of id and text hash that identifies documents even with duplicate or null ids.

    Keys sort by id, nulls last. The key is a struct, so joins on it are null-safe.
    """
    fields = [
        col("doc_id").isNull().alias("has_no_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    ]
    return struct(*fields).alias("document")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. A plain column inside a lambda is recomputed per element."""
    return transform(F.array(value), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative ``combine`` function.

    The stride doubles on each pass. Appending to an array instead would take quadratic time.
    """

    def scan_step(acc: Column, power: Column) -> Column:
        stride = call_function("shiftleft", lit(1), power)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(get(acc, i - stride), x)).otherwise(
                x
            ),
        )

    def scan(array: Column) -> Column:
        max_power = floor(log2(size(array) + 1)).cast("int")
        return aggregate(sequence(lit(0), max_power), array, scan_step)

    return evaluate_once(values, scan)
