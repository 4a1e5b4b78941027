"""Write, normalise and read gzipped WARC files.

An archive stored as a single gzip stream is not splittable: one task must read it from the start. Normalising
decompresses it once and rewrites each record as a separate gzip member, with a sidecar index of member offsets.
This allows random access to any record and lets multiple tasks read one file in parallel.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from weekmart.llm.arrays import SLICE_BYTES, from_binary
from weekmart.llm.shared_files import create_output_folder, open_file, publishing
from weekmart.paths import qualified_path
from weekmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Target compressed bytes per task when reading a normalised archive.
SPLIT_BYTES = 16 << 20

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "file string, offset long, length long, record_type string, record_id string, url string"

# zlib wbits value for the maximum window size with gzip framing.
_GZIP_WBITS = 31
_COPY_BYTES = 1 << 20
_RECORD_END = b"\r\n\r\n"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HTTP_CONTENT_TYPE = re.compile(rb"(?i)\ncontent-type:\s*application/http")
_RECORD_SCHEMA = pa.schema(
    {"warc_head": pa.string(), "http_head": pa.string(), "payload": pa.binary()}
)


def write_archives(records: DataFrame, folder: str) -> int:
    """Write a binary ``record`` column to a new folder and return the record count.

    Each partition is written as one gzip stream at the fastest compression level.
    """
    folder = create_output_folder(records.sparkSession, folder)
    return _sum_record_counts(
        records.select("record").mapInArrow(
            partial(_write_stream, folder), "records long"
        )
    )


def normalise_archives(
    spark: SparkSession, source_folder: str, target_folder: str, level: int = 6
) -> int:
    """Rewrite each ``*.warc.gz`` file to a new folder, with one gzip member per record and a sidecar index.

    Returns the record count. Record bytes and order are preserved regardless of the source's gzip member
    boundaries. Records are streamed in chunks, so they need not fit in memory. A source with no archives gives
    an empty folder. A corrupt or truncated archive fails the job with an error naming the file, and no output
    is published for it.
    """
    files = (
        spark.read.format("binaryFile")
        .load(source_folder, pathGlobFilter="*.warc.gz")
        .select("path")
    )
    normalise = partial(
        _normalise_files, create_output_folder(spark, target_folder), level
    )
    return _sum_record_counts(files.mapInArrow(normalise, "records long"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of a normalised folder, with one ``INDEX_SCHEMA`` row per record."""
    return spark.read.schema(INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )


def read_records(
    index: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``warc_head``, ``http_head`` and ``payload`` of the records referenced by ``index``.

    Only the referenced byte ranges are read, so filter the index first. A record with no HTTP message has a null
    ``http_head``, and its entire content block as the payload.
    """
    spark = index.sparkSession
    (total_bytes,) = index.agg(zeroifnull(F.sum("length"))).first()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // split_bytes
    )
    members = index.select("file", "offset", "length").repartitionByRange(
        num_partitions, "file", "offset"
    )
    return members.sortWithinPartitions("file", "offset").mapInArrow(
        partial(_read_members, qualified_path(spark, folder)),
        "warc_head string, http_head string, payload binary",
    )


def _sum_record_counts(counts: DataFrame) -> int:
    return counts.agg(zeroifnull(F.sum("records"))).first()[0]


def _write_stream(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    count = 0
    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
    with publishing(
        f"{folder}/pages-{TaskContext.get().partitionId():08d}.warc.gz"
    ) as archive:
        for batch in chain([first_batch], batches):
            data, _ = from_binary(batch["record"], "u1")
            archive.write(compressor.compress(data))
            count += len(batch)
        archive.write(compressor.flush())
    yield pa.record_batch({"records": [count]})


def _normalise_files(
    folder: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        try:
            count = _normalise_file(path, folder, level)
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{path} is damaged: {error}") from error
        yield pa.record_batch({"records": [count]})


def _normalise_file(path: str, folder: str, level: int) -> int:
    file_name, count = path.rpartition("/")[2], 0
    # The index is published last, so it never references a missing archive.
    with (
        open_file(path) as source,
        publishing(f"{folder}/{file_name}{INDEX_SUFFIX}") as index,
        publishing(f"{folder}/{file_name}") as archive,
    ):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=source), _COPY_BYTES)
        while header := _read_header(stream):
            fields, offset = _parse_fields(header), archive.tell()
            compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
            for chunk in chain(
                [header],
                _read_block(stream, int(fields.get("content-length", ""))),
                [_RECORD_END],
            ):
                archive.write(compressor.compress(chunk))
            archive.write(compressor.flush())
            entry = {
                "file": file_name,
                "offset": offset,
                "length": archive.tell() - offset,
                "record_type": fields.get("warc-type"),
                "record_id": fields.get("warc-record-id"),
                "url": fields.get("warc-target-uri"),
            }
            index.write(f"{json.dumps(entry)}\n".encode())
            count += 1
    return count


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including the terminating blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_COPY_BYTES)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {line[:20]!r}")
    lines = [line]
    while lines[-1].strip(b"\r\n"):
        lines.append(stream.readline())
    if line and not lines[-1]:
        raise EOFError("the last record's header is cut off")
    return b"".join(lines)


def _parse_fields(header: bytes) -> dict[str, str]:
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\n")
    )
    return {name.lower(): value.strip() for name, _, value in lines}


def _read_block(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while length > 0:
        if not (chunk := stream.read(min(length, _COPY_BYTES))):
            raise EOFError("the last record is cut off")
        length -= len(chunk)
        yield chunk


def _read_members(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for file_name, members in groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches), itemgetter("file")
    ):
        with io.BufferedReader(
            open_file(f"{folder}/{file_name}"), _COPY_BYTES
        ) as archive:
            for member in members:
                archive.seek(member["offset"])
                record = zlib.decompress(archive.read(member["length"]), _GZIP_WBITS)
                records.append(_split_record(record))
                buffered_bytes += len(record)
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _split_record(record: bytes) -> dict:
    warc_header, payload = _BLANK_LINE.split(record[: -len(_RECORD_END)], maxsplit=1)
    http_header = None
    if _HTTP_CONTENT_TYPE.search(warc_header) and (
        separator := _BLANK_LINE.search(payload)
    ):
        http_header = payload[: separator.start()].decode("latin-1")
        payload = payload[separator.end() :]
    return {
        "warc_head": warc_header.decode(errors="replace"),
        "http_head": http_header,
        "payload": payload,
    }
