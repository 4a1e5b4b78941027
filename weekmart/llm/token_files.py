"""Random-access storage for token ids, bit-packed at the minimum fixed width that fits the vocabulary.

A folder holds one ``.tokens`` file per range of ids and a Parquet ``manifest`` that orders them. Each file has:

- byte-aligned blocks of whole documents, with ids packed least significant bit first;
- an index in Arrow IPC stream format, with each block's byte offset, token count, document ids and lengths;
- a trailer with the index offset, the bits per id and the format's magic bytes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from weekmart.llm.arrays import lengths_to_offsets, slice_by_text_size, to_binary
from weekmart.llm.columns import document_key
from weekmart.llm.shared_files import create_output_folder, open_file, publishing
from weekmart.llm.tokens import ID_TYPE, Encoder, Vocabulary, WorkerEncoder
from weekmart.operators.sequences import sum_preceding
from weekmart.paths import qualified_path
from weekmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Target number of tokens per block. Each block extends to the next document boundary.
BLOCK_TOKENS = 1 << 18

_TRAILER, _MARK = "<QI4s", b"TOK1"
_TRAILER_BYTES = struct.calcsize(_TRAILER)


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids at a width of ``bits``. Groups of eight ids are byte-aligned, so packing uses eight lanes."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} does not fit in {bits} bits")
    lanes = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(lanes), bits + 8), np.uint8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bits, 8)
        packed[:, byte_offset : byte_offset + 8].view("<u8")[:, 0] |= (
            lanes[:, lane].astype(np.uint64) << shift
        )
    return packed[:, :bits].tobytes()[: (len(ids) * bits + 7) // 8]


def unpack_bits(data: bytes, bits: int, count: int, bit_offset: int = 0) -> np.ndarray:
    """Unpack ``count`` ids written by ``pack_bits``, starting at ``bit_offset`` in ``data``."""
    ids = np.empty(((count + 7) // 8, 8), ID_TYPE)
    data += bytes(bits + 16)
    for lane in range(8):
        byte_offset, shift = divmod(bit_offset + lane * bits, 8)
        ids[:, lane] = (
            np.ndarray(len(ids), "<u8", data, byte_offset, bits) >> shift
            & (1 << bits) - 1
        )
    return ids.ravel()[:count]


class TokenFile:
    """Random-access reader for a token file."""

    def __init__(self, file: pa.NativeFile) -> None:
        index_end = file.size() - _TRAILER_BYTES
        index_start, self.bits, magic = struct.unpack(
            _TRAILER, file.read_at(_TRAILER_BYTES, index_end)
        )
        if magic != _MARK:
            raise ValueError("this is not a whole token file")
        self._file = file
        self._index = pa.ipc.open_stream(
            file.read_at(index_end - index_start, index_start)
        ).read_all()
        self._byte_offsets = self._index["byte_offset"].to_pylist()
        self._bounds = lengths_to_offsets(self._index["n_tokens"].to_numpy())

    def read(self, start: int, end: int) -> np.ndarray:
        """Read the ids at positions ``[start, end)`` of this file, fetching only the bytes that contain them."""
        if not 0 <= start <= end <= self._bounds[-1]:
            raise IndexError(
                f"ids {start} to {end} are not among the file's {self._bounds[-1]}"
            )
        chunks = [np.empty(0, ID_TYPE)]
        for block in range(
            np.searchsorted(self._bounds, start, "right") - 1,
            np.searchsorted(self._bounds, end),
        ):
            block_start, block_end = self._bounds[block : block + 2].tolist()
            count = min(end, block_end) - max(start, block_start)
            byte_offset, bit_offset = divmod(max(start - block_start, 0) * self.bits, 8)
            data = self._file.read_at(
                (bit_offset + count * self.bits + 7) // 8,
                self._byte_offsets[block] + byte_offset,
            )
            chunks.append(unpack_bits(data, self.bits, count, bit_offset))
        return np.concatenate(chunks)

    def blocks(self) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield each block's document ids and their token offsets within this file."""
        for block_start, doc_ids, lengths in zip(
            self._bounds, self._index["doc_ids"], self._index["lengths"]
        ):
            yield doc_ids.values, block_start + lengths_to_offsets(
                lengths.values.to_numpy()
            )


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Encode each ``(doc_id, text)`` row, append ``end_id``, and write the ids to a new folder in ``doc_id`` order.

    A null or empty text is encoded as just ``end_id``, and long texts are never split or truncated. Null ids sort
    last, ties on id are broken by a hash of the text, and duplicate rows are all written. Other columns are
    ignored. Empty input gives an empty manifest. The manifest is written last, so it marks the folder as complete.
    """
    folder = create_output_folder(docs.sparkSession, folder)
    encoder = WorkerEncoder(docs.sparkSession, vocabulary)
    bits = max(vocabulary.size - 1, end_id, 1).bit_length()
    sorted_docs = (
        docs.select(document_key(), "text")
        .repartitionByRange("document")
        .sortWithinPartitions("document")
    )
    files = sorted_docs.select(
        col("document.doc_id").cast("long").alias("doc_id"), "text"
    ).mapInArrow(
        partial(_write_file, folder, encoder, bits, end_id, block_tokens),
        "file string, n_tokens long",
    )
    files.withColumn(
        "first_token", sum_preceding("n_tokens", [], ["file"])
    ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, token ``ids`` (as ``ID_TYPE``) and global ``start`` offset."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartitionByRange(max(manifest.count(), 1), "file").mapInArrow(
        partial(_read_files, qualified_path(spark, folder)),
        "doc_id long, start long, ids binary",
    )


def _write_file(
    folder: str,
    encoder: WorkerEncoder,
    bits: int,
    end_id: int,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    file_name = f"shard-{TaskContext.get().partitionId():08d}.tokens"
    index = []
    with publishing(f"{folder}/{file_name}") as file:
        for doc_ids, ids, lengths in _encode_blocks(
            chain([first_batch], batches), encoder.get(), end_id, block_tokens
        ):
            index.append(
                {
                    "byte_offset": file.tell(),
                    "n_tokens": len(ids),
                    "doc_ids": doc_ids,
                    "lengths": lengths,
                }
            )
            file.write(pack_bits(ids, bits))
        index_start = file.tell()
        index_table = pa.Table.from_pylist(index)
        with pa.ipc.new_stream(
            index_buffer := pa.BufferOutputStream(), index_table.schema
        ) as stream:
            stream.write_table(index_table)
        file.write(index_buffer.getvalue())
        file.write(struct.pack(_TRAILER, index_start, bits, _MARK))
    yield pa.record_batch(
        {"file": [file_name], "n_tokens": [sum(block["n_tokens"] for block in index)]}
    )


def _encode_blocks(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int, block_tokens: int
) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Encode the batches and yield each block's document ids, token ids and document lengths."""
    for batch in batches:
        for row_slice in slice_by_text_size(batch["text"]):
            doc_ids = batch["doc_id"][row_slice].to_pylist()
            ids, offsets = encoder.encode(batch["text"][row_slice], end_id)
            block_start_rows = np.flatnonzero(
                np.diff(offsets[:-1] // block_tokens, prepend=-1)
            )
            for start, end in pairwise([*block_start_rows, len(doc_ids)]):
                yield doc_ids[start:end], ids[offsets[start] : offsets[end]], np.diff(
                    offsets[start : end + 1]
                )


def _read_files(
    folder: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with open_file(f"{folder}/{entry['file']}") as file:
            token_file = TokenFile(file)
            for doc_ids, offsets in token_file.blocks():
                ids = to_binary(
                    token_file.read(int(offsets[0]), int(offsets[-1])),
                    offsets - offsets[0],
                )
                starts = entry["first_token"] + offsets[:-1]
                yield pa.record_batch(
                    {"doc_id": doc_ids.cast(pa.int64()), "start": starts, "ids": ids}
                )
