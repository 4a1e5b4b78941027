"""Deduplicate sequences of lines, such as menus, footers and quoted passages, across a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from weekmart.llm.columns import WORD_PATTERN, evaluate_once, document_key, row_struct
from weekmart.llm.steps import hint_sort_merge_join, stored_steps
from weekmart.scratch import materialize

WINDOW_LINES = 3


def deduplicate_line_windows(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return each row's ``doc_id``, its ``text`` with duplicate line windows removed, and ``n_removed_lines``.

    A window is ``window_lines`` consecutive lines, split on ``\\n`` and compared exactly. For every occurrence
    after the first in the corpus (by id, then position), the lines it covers are removed, even within the
    same text. Blank lines are skipped when building windows, but are removed if inside a duplicate window.

    Null and empty texts, and those shorter than a window, are unchanged. Null ids sort last, and the text hash
    breaks ties on id. Rows with the same id and text count as one document and get the same result. Other
    columns are ignored, and empty input yields an empty result. Texts of any length are scanned in full.
    """
    return _drop_duplicate_lines(docs, window_lines).select(
        "row.doc_id", "text", "n_removed_lines"
    )


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Deduplicate like ``deduplicate_line_windows``, but keep all columns and drop rows that lose every word."""
    return (
        _drop_duplicate_lines(docs, window_lines)
        .filter((col("n_removed_lines") == 0) | col("text").rlike(WORD_PATTERN))
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def _drop_duplicate_lines(docs: DataFrame, window_lines: int) -> DataFrame:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(sequence(lit(0), size(lines) - 1), "covered")
        return array_join(
            transform(remaining_indices, lambda index: get(lines, index)), "\n"
        )

    text = col("row.text")
    return (
        docs.select(row_struct(), document_key())
        .join(
            hint_sort_merge_join(_find_duplicate_lines(docs, window_lines)),
            "document",
            "left",
        )
        .select(
            "row",
            when(col("covered").isNull(), text)
            .otherwise(evaluate_once(split(text, "\n"), join_remaining_lines))
            .alias("text"),
            zeroifnull(array_size("covered")).cast("long").alias("n_removed_lines"),
        )
    )


def _find_duplicate_lines(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return the line numbers covered by duplicate windows in each affected document. Shuffles hashes, not text."""
    location = struct("document", "first_line")
    with stored_steps(docs.sparkSession) as workspace:
        windows = workspace.store(_hash_line_windows(docs, window_lines), "windows")
        duplicate_hashes = (
            windows.groupBy("hash", "second_hash")
            .agg(F.min(location).alias("earliest"), count("*").alias("occurrences"))
            .filter(col("occurrences") > 1)
        )
        # Spark splits a skewed key when joining two materialized tables, but not when one side is an aggregation.
        duplicate_hashes = hint_sort_merge_join(
            workspace.store(duplicate_hashes, "repeated")
        )
        duplicates = windows.join(duplicate_hashes, ["hash", "second_hash"]).filter(
            location > col("earliest")
        )
        lines = duplicates.select(
            "document", explode(sequence("first_line", "last_line")).alias("line")
        )
        return materialize(
            lines.groupBy("document").agg(collect_set("line").alias("covered")),
            "covered-lines",
        )


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    def hash_line(line: Column, index: Column) -> Column:
        return when(
            line.rlike(WORD_PATTERN),
            struct(index.alias("number"), xxhash64(line).alias("hash")),
        )

    def build_windows(lines: Column) -> Column:
        def hash_window(first_line: Column, index: Column) -> Column:
            entries = [get(lines, index + offset) for offset in range(window_lines)]
            hashes = [entry["hash"] for entry in entries]
            return struct(
                # A single 64-bit hash would produce collisions at a trillion windows.
                xxhash64(*hashes).alias("hash"),
                xxhash64(lit(1), *hashes).alias("second_hash"),
                first_line["number"].alias("first_line"),
                entries[-1]["number"].alias("last_line"),
            )

        return transform(lines, hash_window)

    lines = array_compact(transform(split("text", "\n"), hash_line))
    windows = docs.select(document_key(), "text").select(
        "document", inline(evaluate_once(lines, build_windows))
    )
    return windows.filter(col("last_line").isNotNull())
