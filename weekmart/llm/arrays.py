"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weekmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate bytes of text processed per slice, to bound task memory. A single text is never split.
SLICE_BYTES = 4 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens in order. ``ids`` indexes ``vocabulary`` and ``owners`` indexes the source texts."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray


def slice_by_text_size(*columns: pa.Array) -> list[slice]:
    """Split rows into contiguous slices holding about ``SLICE_BYTES`` of text across the given columns."""
    row_sizes = sum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        for texts in columns
    )
    boundaries = np.flatnonzero(np.diff(np.cumsum(row_sizes) // SLICE_BYTES)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(row_sizes)])
    ]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into word tokens on ASCII whitespace. Null texts produce no tokens."""
    words = pc.ascii_split_whitespace(texts.fill_null(""))
    return _dictionary_encode(words, pc.not_equal(words.flatten(), ""))


def split_lines(texts: pa.Array) -> TokenizedTexts:
    """Split texts into one token per non-blank line. Null texts produce no tokens."""
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    return _dictionary_encode(
        lines, pc.not_equal(pc.ascii_ltrim_whitespace(lines.flatten()), "")
    )


def _dictionary_encode(tokens: pa.ListArray, mask: pa.BooleanArray) -> TokenizedTexts:
    encoded = tokens.flatten().filter(mask).dictionary_encode()
    text_indices = pc.list_parent_indices(tokens).filter(mask)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices.to_numpy()
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly over 64 bits using the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    return hashes ^ (hashes >> 31)


def hash_windows(
    values: np.ndarray, text_indices: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and 64-bit hash of every sliding window that lies within a single text."""
    num_windows = max(len(values) - window_size + 1, 0)
    values = mix_hash64(values)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        hashes *= 0x9E3779B97F4A7C15
        hashes += values[offset : offset + num_windows]
    starts = np.flatnonzero(
        text_indices[:num_windows] == text_indices[window_size - 1 :]
    )
    return starts, hashes[starts]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into an Arrow binary array with one element per segment delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    array: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string array into flat values and per-element offsets. The input must have no nulls."""
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
