"""Find and replace text spans with built-in Spark functions, in near-linear time in the text length.

Offsets are zero-based and measured in code points. End offsets are exclusive.
"""

from __future__ import annotations

import codecs
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    concat,
    decode,
    encode,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from weekmart.llm.columns import evaluate_once, prefix_scan


def find_match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of a pattern as an array of ``(start, end, value)``."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)), add
        )
        return when(size(matches) == 0, array()).otherwise(
            zip_with(matches, ends, build_span)
        )

    def build_span(match: Column, end: Column) -> Column:
        return struct(
            (end - length(match)).alias("start"), end.alias("end"), match.alias("value")
        )

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def preceding_max_ends(spans: Column) -> Column:
    """Return the running maximum end offset before each span and after the last. Spans must be sorted by start."""
    return prefix_scan(
        array_prepend(transform(spans, lambda span: span["end"]), 0), greatest
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its ``replacement``. Spans must be sorted by start and may overlap.

    A span fully covered by earlier spans is skipped.
    """

    def rebuild_text(utf32_bytes: Column, prev_max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
            chunk = substring(
                utf32_bytes, 4 * start + 1, 4 * greatest(end - start, lit(0))
            )
            return decode(concat(lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def build_segment(prev_max_end: Column, span: Column) -> Column:
            segment = concat(
                slice_text(prev_max_end, span["start"]), span["replacement"]
            )
            return when(span.isNull(), slice_text(prev_max_end, length(text))).when(
                span["end"] > prev_max_end, segment
            )

        return array_join(zip_with(prev_max_ends, spans, build_segment), "")

    # UTF-32 uses four bytes per code point, so slicing does not need to scan from the start of the text.
    rewritten = evaluate_once(
        encode(text, "UTF-32"),
        lambda utf32_bytes: rebuild_text(utf32_bytes, preceding_max_ends(spans)),
    )
    return when(size(spans) == 0, text).otherwise(rewritten)
