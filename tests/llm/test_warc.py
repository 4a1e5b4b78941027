from __future__ import annotations

import gzip
import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from tests.support import assert_same_rows, connect_duckdb, rows
from weekmart.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from weekmart.llm.warc.archives import normalise_archives, read_index, read_records
from weekmart.llm.warc.records import header_field
from weekmart.session import create_local_dataframe

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_record(record_id: int, block: bytes) -> bytes:
    """Build a synthetic WARC record as a third-party tool might write it."""
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:n:{record_id}>\r\n"
    )
    header += f"Content-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


BLOCKS = [b"", b"\r\n\r\nWARC/1.0\r\n\r\n", bytes(range(256)) * 10_000, b"last"]
RECORDS = [make_warc_record(record_id, block) for record_id, block in enumerate(BLOCKS)]


@pytest.fixture
def source(tmp_path) -> Path:
    (tmp_path / "raw crawl").mkdir()
    return tmp_path / "raw crawl"


def test_writes_each_record_as_indexed_gzip_member(spark, source, tmp_path):
    warc_bytes = b"".join(RECORDS)
    target = tmp_path / "seekable"
    (source / "one.warc.gz").write_bytes(gzip.compress(warc_bytes))
    (source / "two.warc.gz").write_bytes(
        gzip.compress(warc_bytes[:100]) + gzip.compress(warc_bytes[100:])
    )
    assert normalise_archives(spark, str(source), str(target)) == 8

    index_df = read_index(spark, str(target))
    for name in ("one.warc.gz", "two.warc.gz"):
        data, entries = (target / name).read_bytes(), index_df.filter(
            col("file") == name
        ).orderBy("offset").collect()
        assert gzip.decompress(data) == warc_bytes
        assert [
            gzip.decompress(data[entry.offset : entry.offset + entry.length])
            for entry in entries
        ] == RECORDS

    records_df = read_records(index_df.filter("record_id = '<urn:n:1>'"), str(target))
    actual_df = records_df.select(
        header_field("warc_head", "WARC-Type"), "http_head", "payload"
    )
    assert rows(actual_df) == [("resource", None, BLOCKS[1])] * 2


# These corrupt archives are synthetic test data.
@pytest.mark.parametrize(
    "data",
    [
        gzip.compress(RECORDS[2])[:-50],
        gzip.compress(RECORDS[2][:500]),
        gzip.compress(RECORDS[0] + b"not a record\n"),
    ],
    ids=["cut stream", "cut record", "stray text"],
)
def test_corrupt_archive_raises_with_filename_and_is_not_published(
    spark, source, tmp_path, data
):
    (source / "bad.warc.gz").write_bytes(data)
    with pytest.raises(PythonException, match="bad.warc.gz is damaged"):
        normalise_archives(spark, str(source), str(tmp_path / "seekable"))
    assert not list((tmp_path / "seekable").glob("bad*"))


def test_handles_revisit_records_and_edge_case_pages(spark, tmp_path):
    large_html = "é" * 500
    small_html = "é" * 499 + "e"
    warc_like_html = "\r\n\r\nWARC/1.1\r\nPage-ID: 1\r\n" * 200_000
    pages = [
        (3, "http://a.example/\r\nWARC-Type: revisit", large_html, 7),
        (None, "http://b.example/", large_html, 7),
        (7, None, large_html, None),
        (7, None, large_html, None),
        (1, "", small_html, None),
        (2, "http://ü.example/", small_html, None),
        (4, "http://c.example/", None, None),
        (5, "http://c.example/", "", None),
        (-6, "http://d.example/", warc_like_html, None),
    ]
    pages_df = create_local_dataframe(spark, [page[:3] for page in pages], PAGES_SCHEMA)
    pages_df.withColumns({"digest": lit(0), "payload": lit(0)}).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    payloads = [
        (page_id, (html or "").encode(), original_id)
        for page_id, _, html, original_id in pages
    ]
    assert rows(archived_pages(spark, str(tmp_path))) == rows(
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, payload, original_id in payloads
    )


def test_empty_input_returns_no_records(spark, tmp_path):
    create_local_dataframe(spark, [], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert archived_pages(spark, str(tmp_path)).collect() == []


def test_archived_pages_match_reference_sql(spark, corpus_dir):
    expected = connect_duckdb(Path(corpus_dir)).sql(ARCHIVED_PAGES_SQL).fetchall()
    assert_same_rows(archived_pages(spark, corpus_dir), expected)
