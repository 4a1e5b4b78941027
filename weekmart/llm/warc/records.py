"""Build WARC records and parse their headers with Spark column expressions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sha1,
    when,
)

from weekmart.llm.steps import hint_sort_merge_join
from weekmart.scratch import materialize

# Smaller payloads are not deduplicated: a revisit record would save little space and cost a second read.
MIN_REVISIT_BYTES = 1000

# Placeholder for an unknown capture time, since every record requires one.
UNKNOWN_TIME = datetime(1970, 1, 1)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def build_page_records(
    pages: DataFrame,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime = UNKNOWN_TIME,
) -> DataFrame:
    """Build one binary WARC ``record`` per ``(page_id, url, html)`` row, with the UTF-8 html as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes
    a ``response`` and the others become ``revisit`` records containing only the HTTP headers. Ids are stored in
    the extension fields ``Page-ID`` and ``Refers-To-Page-ID``. ``captured_at`` is in UTC.

    Null html is treated as empty, a null url becomes ``about:blank``, and line breaks in a url are
    percent-encoded. A null id ranks lowest, and rows tied for the largest id all become responses. Other columns
    are ignored, and empty input gives no records.
    """
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    originals = (
        pages.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    pages = pages.join(
        hint_sort_merge_join(materialize(originals.drop("copies"), "originals")),
        "digest",
        "left",
    )

    is_revisit = col("original_id").isNotNull() & ~col("original_id").eqNullSafe(
        col("page_id")
    )
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": octet_length("payload"),
        },
    )
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    url = regexp_replace(regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    warc_header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id("page_id"),
            "WARC-Date": lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
            "WARC-Target-URI": coalesce(url, lit("about:blank")),
            "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
            "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": when(is_revisit, _record_id("original_id")),
            "Page-ID": col("page_id"),
            "Refers-To-Page-ID": when(is_revisit, col("original_id")),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": octet_length(http_header) + octet_length(body),
        },
    )
    return pages.select(
        concat(warc_header, http_header, body, lit(b"\r\n\r\n")).alias("record")
    )


def header_field(header: Column | str, name: str) -> Column:
    """Extract the value of a named field from a WARC or HTTP header, or null if it is absent."""
    return get(
        regexp_extract_all(header, lit(rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)")), 0
    )


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header with its terminating blank line, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")


def _record_id(id_column: str) -> Column:
    return concat(
        lit("<urn:page:"),
        concat_ws(":", col(id_column).cast("string"), "digest"),
        lit(">"),
    )
