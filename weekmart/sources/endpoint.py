"""HTTP client for the reporting service, run on executors.

This module is pickled by value with its tasks, so its definitions must not depend on the rest of the package.
"""

from __future__ import annotations

import codecs
import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import islice
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from weekmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate number of chunks that a task reads, splits and emits at a time.
CHUNKS_PER_BATCH = 64

# Output schema of ``Endpoint.download``, in Spark and Arrow formats.
CHUNK_SCHEMA = "ds date, piece_no int, http_status int, body string"
_CHUNK_ARROW_SCHEMA = pa.schema(
    {
        "ds": pa.date32(),
        "piece_no": pa.int32(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)

# Translation table that maps JSON quotes, brackets, braces and commas to 1, and all other bytes to 0.
_STRUCTURAL_BYTE_MASK = bytes(byte in b'"[]{},' for byte in range(256))


@dataclass(frozen=True)
class Endpoint:
    """Client for ``GET url?<parameters>&start=<Monday>&end=<Sunday>``.

    ``parameters`` holds the caller's credentials, and ``opener`` may replace ``urlopen`` to add headers or
    a proxy. Responses are streamed and split into chunks of about ``chunk_bytes``, so no task buffers a
    whole week. Chunks are small because Spark reads thousands of rows into memory at a time.
    """

    url: str
    parameters: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 300
    chunk_bytes: int = 1 << 14
    opener: Callable = urllib.request.urlopen

    def download(self, windows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each window's response chunks, then a row with the HTTP status (null if the transfer failed)."""
        for batch in windows:
            for window in batch.to_pylist():
                response_parts = self._call(
                    window["window_start"], window["window_end"]
                )
                rows = (
                    (window["ds"], part_no, *part)
                    for part_no, part in enumerate(response_parts)
                )
                while batch_rows := list(islice(rows, CHUNKS_PER_BATCH)):
                    yield pa.record_batch(list(zip(*batch_rows)), _CHUNK_ARROW_SCHEMA)

    def _call(self, start: str, end: str) -> Iterator[tuple[int | None, str | None]]:
        query = urllib.parse.urlencode({**self.parameters, "start": start, "end": end})
        request_url = f"{self.url}{'&' if '?' in self.url else '?'}{query}"
        try:
            with self.opener(request_url, timeout=self.timeout_seconds) as response:
                for chunk in split_json_array(response, self.chunk_bytes):
                    yield None, chunk
                status = response.status
        except urllib.error.HTTPError as error:
            status = error.code
        except (OSError, http.client.HTTPException):
            status = None
        yield status, None


def split_json_array(stream: BinaryIO, chunk_bytes: int) -> Iterator[str]:
    """Split a JSON array of objects into smaller arrays at record boundaries, preserving the original text.

    Records may have any length or nesting depth. Malformed input is not repaired: it produces a chunk that
    is not a valid JSON array, which causes the response to be rejected.
    """
    block_bytes = chunk_bytes * CHUNKS_PER_BATCH
    buffer = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
    # Double the read size while a record is incomplete, to limit rescanning of long records.
    while block := stream.read(max(block_bytes, len(buffer))):
        buffer += block
        separators = _find_record_separators(buffer)
        prefix = b""
        start = 0
        for offset in separators[np.diff(separators // chunk_bytes, prepend=0) > 0]:
            yield _decode_chunk(prefix + buffer[start:offset] + b"]")
            prefix, start = b"[", offset + 1
        buffer = prefix + buffer[start:]
    yield _decode_chunk(buffer)


def _find_record_separators(data: bytes) -> np.ndarray:
    """Return the offsets of commas between top-level objects in a possibly partial JSON array, without decoding it."""
    data = data.replace(b"\\\\", b"__").replace(b'\\"', b"__")
    offsets = np.flatnonzero(np.frombuffer(data.translate(_STRUCTURAL_BYTE_MASK), bool))
    tokens = np.frombuffer(data, "S1")[offsets]
    is_outside_strings = ~np.logical_xor.accumulate(tokens == b'"')
    offsets = offsets[is_outside_strings]
    tokens = tokens[is_outside_strings]
    depth = np.cumsum(np.isin(tokens, [b"[", b"{"])) - np.cumsum(
        np.isin(tokens, [b"]", b"}"])
    )
    return offsets[1:-1][
        (tokens[:-2] == b"}")
        & (tokens[1:-1] == b",")
        & (tokens[2:] == b"{")
        & (depth[1:-1] == 1)
    ]


def _decode_chunk(chunk: bytes) -> str:
    """Decode a chunk as UTF-8. Invalid input is prefixed with a replacement character so that JSON parsing fails."""
    try:
        return chunk.decode()
    except UnicodeDecodeError:
        return "\N{REPLACEMENT CHARACTER}" + chunk.decode(errors="replace")
