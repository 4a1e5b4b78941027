"""Pack examples into training sequences under multiple limits, using vector bin packing.

A sequence has limits on tokens, segments (which size its attention mask) and loss tokens (which size its
logits). The dot-product heuristic (Panigrahy et al., 2011) fills one sequence at a time, always choosing the
chunk whose demand vector best aligns with the remaining capacity. As a result, long prompts with short
completions are packed together with short prompts with long completions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    rpad,
    sort_array,
    struct,
    when,
)

from weekmart.llm.arrays import slice_by_text_size
from weekmart.llm.tokens import ID_TYPE, Encoder, Vocabulary, WorkerEncoder
from weekmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Number of chunks packed at a time. This bounds task memory and the cost of each greedy selection.
CHUNK_POOL_SIZE = 4096


class SequenceLimits(NamedTuple):
    """Capacity limits for one packed sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


class _Chunk(NamedTuple):
    doc_id: int | None
    example_id: int
    start: int
    length: int
    loss_tokens: int
    doc_tokens: int
    ids: bytes


_OUTPUT_COLUMNS = {
    name: "binary" if name == "ids" else "long"
    for name in ("sequence_id", "offset", *_Chunk._fields)
}
_ARROW_TYPES = {"long": pa.int64(), "binary": pa.binary()}


def pack_examples(
    examples: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows and assign every token to exactly one sequence. Return one row per chunk.

    An example consists of the tokens of the optional ``prompt`` column, followed by those of ``text`` and
    ``end_id``. Prompt tokens are excluded from the loss. An example is split only if it does not fit in an empty
    sequence. Each chunk has a ``sequence_id`` and an ``offset`` in that sequence, a ``doc_id``, an
    ``example_id``, a ``start`` position within the example's ``doc_tokens`` tokens, and ``length``
    binary-encoded ``ids``, of which the last ``loss_tokens`` count towards the loss.

    Null text is treated as empty. Every row gets its own ``example_id``, even if it is a duplicate or has a
    null id. Ties between chunks are broken by id. Other columns are ignored, and empty input gives an empty
    result.

    There is no shuffle: each task sorts and packs its own partition, so a retry produces the same sequences.
    Sequence ids are unique but not consecutive.
    """
    if min(limits) < 1:
        raise ValueError(f"every limit must be at least 1: {limits}")
    prompt_col = col(prompt) if prompt else lit("")
    pack = partial(
        _pack_partition,
        WorkerEncoder(examples.sparkSession, vocabulary),
        end_id,
        limits,
    )
    return (
        examples.select(col("doc_id").cast("long"), prompt_col.alias("prompt"), "text")
        .sortWithinPartitions("doc_id", "prompt", "text")
        .withColumn("example_id", monotonically_increasing_id())
        .mapInArrow(pack, ", ".join(map(" ".join, _OUTPUT_COLUMNS.items())))
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Concatenate the chunks from ``pack_examples`` into one training row per ``sequence_id``.

    ``ids`` holds the sequence's ``n_tokens`` token ids, padded with ``pad_id`` to the token limit. ``loss_mask``
    has one byte per token, set to 1 if it counts towards the loss. ``segment_starts`` and ``doc_ids`` list the
    chunks in order, so that attention can be restricted to each chunk; null ids are preserved. Empty input gives
    an empty result, and a sequence over the token limit raises an error. No group is larger than one sequence.
    """

    def repeat_bytes(value: bytes, count: Column) -> Column:
        return rpad(lit(b""), (count * len(value)).cast("int"), lit(value))

    def concat_and_pad(array_col: str, pad_value: bytes) -> Column:
        pad_length = limits.tokens - col("n_tokens")
        pad_length = when(pad_length >= 0, pad_length).otherwise(
            raise_error(f"a sequence has more than {limits.tokens} tokens")
        )
        return concat(
            aggregate(array_col, lit(b""), lambda acc, part: concat(acc, part)),
            repeat_bytes(pad_value, pad_length),
        )

    mask = concat(
        repeat_bytes(b"\0", col("length") - col("loss_tokens")),
        repeat_bytes(b"\1", col("loss_tokens")),
    )
    segments = sort_array(
        collect_list(struct("offset", "doc_id", "ids", mask.alias("mask")))
    )
    sequences = chunks.groupBy("sequence_id").agg(
        segments.alias("segments"), F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat_and_pad("segments.ids", np.array(pad_id, ID_TYPE).tobytes()).alias(
            "ids"
        ),
        concat_and_pad("segments.mask", b"\0").alias("loss_mask"),
        col("segments.offset").alias("segment_starts"),
        col("segments.doc_id").alias("doc_ids"),
    )


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> Iterator[list[int]]:
    """Pack an ``(items, resources)`` demand matrix, yielding each bin's item indices. Each item must fit in an empty bin."""
    needs_own_bin = (demands == capacity).any(axis=1, where=demands.all(axis=0))
    yield from ([item] for item in np.flatnonzero(needs_own_bin))

    items = np.flatnonzero(~needs_own_bin)
    item_demands = demands[items].T.astype(float, order="C")
    is_unassigned = np.ones(len(items), bool)
    while is_unassigned.any():
        bin_items = []
        free_capacity = capacity.astype(float)
        candidates = np.flatnonzero(is_unassigned)
        while len(candidates):
            candidate_demands = item_demands.take(candidates, axis=1)
            best = candidates[
                (free_capacity / capacity**2 @ candidate_demands).argmax()
            ]
            bin_items.append(items[best])
            is_unassigned[best] = False
            free_capacity -= item_demands[:, best]
            candidates = candidates[
                (candidate_demands <= free_capacity[:, None]).all(axis=0)
                & (candidates != best)
            ]
        yield bin_items


def _pack_partition(
    encoder: WorkerEncoder,
    end_id: int,
    limits: SequenceLimits,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    # Use this partition's example id range so that sequence ids are unique across partitions.
    sequence_id = first_batch["example_id"][0].as_py()
    chunks = _iter_chunks(chain([first_batch], batches), encoder.get(), end_id, limits)
    while pool := list(islice(chunks, CHUNK_POOL_SIZE)):
        output_rows, demands = [], np.array(
            [(chunk.length, 1, chunk.loss_tokens) for chunk in pool]
        )
        for chunk_indices in pack_bins(demands, np.array(limits)):
            offset = 0
            for chunk_idx in chunk_indices:
                output_rows.append((sequence_id, offset, *pool[chunk_idx]))
                offset += pool[chunk_idx].length
            sequence_id += 1
        columns = [
            pa.array(values, _ARROW_TYPES[dtype])
            for values, dtype in zip(zip(*output_rows), _OUTPUT_COLUMNS.values())
        ]
        yield pa.record_batch(columns, list(_OUTPUT_COLUMNS))


def _iter_chunks(
    batches: Iterator[pa.RecordBatch],
    encoder: Encoder,
    end_id: int,
    limits: SequenceLimits,
) -> Iterator[_Chunk]:
    for batch in batches:
        for row_slice in slice_by_text_size(batch["prompt"], batch["text"]):
            prompts, prompt_offsets = encoder.encode(batch["prompt"][row_slice])
            completions, completion_offsets = encoder.encode(
                batch["text"][row_slice], end_id
            )
            for doc_id, example_id, prompt, completion in zip(
                batch["doc_id"][row_slice].to_pylist(),
                batch["example_id"][row_slice].to_pylist(),
                np.split(prompts, prompt_offsets[1:-1]),
                np.split(completions, completion_offsets[1:-1]),
            ):
                ids = np.concatenate([prompt, completion])
                start = 0
                while start < len(ids):
                    loss_start = max(start, len(prompt))
                    end = min(
                        len(ids), start + limits.tokens, loss_start + limits.loss_tokens
                    )
                    chunk = ids[start:end]
                    loss_tokens = max(end - loss_start, 0)
                    yield _Chunk(
                        doc_id,
                        example_id,
                        start,
                        len(chunk),
                        loss_tokens,
                        len(ids),
                        chunk.tobytes(),
                    )
                    start = end
