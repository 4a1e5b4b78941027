"""Encode texts as token ids with the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from weekmart.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    expand_ranges,
    to_binary,
)
from weekmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# DataFrames store each row's ids as one binary value of this dtype, readable with ``numpy.frombuffer``.
ID_TYPE = np.dtype("<u4")

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Memory limit of an encoder's word cache, and the number of slots in its hash table.
_WORD_CACHE_BYTES = 64 << 20
_CACHE_SLOTS = 1 << 23

_WORDS_PER_CALL = 128

# Character class of each byte value. Any byte that can start a UTF-8 whitespace character counts as a blank.
_BLANK, _SPACE, _LINE_FEED, _ASCII_SIGN, _ASCII_LETTER_OR_DIGIT, _BEYOND_ASCII = range(
    6
)
_BYTE_CLASSES = np.full(256, _BEYOND_ASCII, np.uint8)
_BYTE_CLASSES[:0x80] = [
    _ASCII_LETTER_OR_DIGIT if chr(byte).isalnum() else _ASCII_SIGN
    for byte in range(0x80)
]
_BYTE_CLASSES[[*range(0x20), 0xC2, 0xE1, 0xE2, 0xE3]] = _BLANK
_BYTE_CLASSES[[ord(" "), ord("\n")]] = _SPACE, _LINE_FEED


class Vocabulary(NamedTuple):
    """A serialised tokenizer definition. It is shipped to executors, so they do not need the tokenizer file."""

    definition: str
    size: int
    splits_before_words: bool

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a tokenizer file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        splits_before_words = (
            {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
            <= pre_tokenizer.items()
            and not config["normalizer"]
            and not any(
                map(
                    config["model"].get,
                    ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
                )
            )
            and all(token["special"] for token in config["added_tokens"])
        )
        return cls(
            definition,
            max(Tokenizer.from_str(definition).get_vocab().values()) + 1,
            splits_before_words,
        )


class Encoder:
    """Encodes whole texts without special tokens. Special token strings in the input are treated as plain text.

    A byte-level tokenizer never merges across word boundaries, so texts are split into words and only cache
    misses are sent to the tokenizer. This produces the same ids several times faster.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = vocabulary.splits_before_words
        token_to_id = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(vocabulary.size, np.int64)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
        self._forget()

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending ``end_id`` to each text if given.

        Null texts are treated as empty.
        """
        texts = texts.fill_null("")
        ids, offsets = (
            self._encode_by_word(texts)
            if self._by_word
            else self._encode_each(texts.to_pylist())
        )
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_each(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            np.array(encode([text], add_special_tokens=False)[0].ids, ID_TYPE)
            for text in texts
        ]
        return np.concatenate([np.empty(0, ID_TYPE), *ids]), lengths_to_offsets(
            list(map(len, ids))
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = from_binary(texts, np.uint8)
        if not len(data):
            return np.empty(0, ID_TYPE), text_offsets
        boundaries = _find_word_boundaries(data, text_offsets)
        words = to_binary(data, boundaries).dictionary_encode()
        cache_indices = self._remember(words.dictionary)
        word_indices = words.indices.to_numpy().astype(np.intp)
        lengths = self._lengths[cache_indices].take(word_indices)
        ids = self._ids.take(
            expand_ranges(self._starts[cache_indices].take(word_indices), lengths)
        )
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any misses.

        Each slot points to the last word that hashed to it. A word evicted by a collision becomes a miss again.
        """
        if (
            sum(
                array.nbytes
                for array in (self._known, self._starts, self._lengths, self._ids)
            )
            > _WORD_CACHE_BYTES
        ):
            self._forget()
        hashes = map(xxhash.xxh32_intdigest, words.to_numpy(zero_copy_only=False))
        slots = np.fromiter(hashes, np.int64, len(words)) % _CACHE_SLOTS
        cache_indices = self._places[slots]
        misses = np.flatnonzero(pc.not_equal(self._known.take(cache_indices), words))
        uncached_words = words.take(misses)
        ids, starts, ends = self._encode_words(*from_binary(uncached_words, np.uint8))

        cache_indices[misses] = self._places[slots[misses]] = len(
            self._known
        ) + np.arange(len(misses))
        self._known = pa.concat_arrays([self._known, uncached_words])
        self._starts = np.concatenate(
            [self._starts, len(self._ids) + starts], dtype=np.int32
        )
        self._lengths = np.concatenate([self._lengths, ends - starts], dtype=np.int32)
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _encode_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode words in batches, returning the token ids and each word's start and end offsets into them.

        A word must not merge with the previous one, so it is separated by its own leading space or by an
        inserted line feed. A word that starts with any other blank begins a new tokenizer call.
        """
        byte_classes = np.append(_classify_bytes(data), _BLANK)
        needs_line_feed = byte_classes[offsets] >= _ASCII_SIGN
        has_leading_space = (byte_classes[offsets[:-1]] == _SPACE) & (
            byte_classes[offsets[:-1] + 1] >= _ASCII_SIGN
        )
        is_batch_start = ~(
            needs_line_feed
            | np.append(has_leading_space & (np.diff(offsets) > 1), False)
        )
        is_batch_start[::_WORDS_PER_CALL] = True

        data = np.insert(data, offsets[needs_line_feed], ord("\n"))
        starts = offsets + np.cumsum(needs_line_feed)
        batches = to_binary(data, (starts - needs_line_feed)[is_batch_start])
        ids, _ = self._encode_each(batches.cast(pa.string()).to_pylist())
        token_byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        return (
            ids,
            np.searchsorted(token_byte_offsets, starts[:-1]),
            np.searchsorted(token_byte_offsets, starts[:-1] + np.diff(offsets)),
        )

    def _forget(self) -> None:
        """Reset the cache. Every slot points to the empty word, a sentinel that never occurs in the input."""
        self._places, self._known = np.zeros(_CACHE_SLOTS, np.int32), pa.array([b""])
        self._starts = self._lengths = np.zeros(1, np.int32)
        self._ids = np.empty(0, ID_TYPE)


class WorkerEncoder:
    """Provides one ``Encoder`` per Python worker, so that its word cache is reused across a job's tasks."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary) -> None:
        self._of_worker = spark.sparkContext.broadcast(
            {"vocabulary": tuple(vocabulary)}
        )

    def get(self) -> Encoder:
        """Return the current worker's encoder, creating it on first use."""
        worker_state = self._of_worker.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(Vocabulary(*worker_state["vocabulary"]))
        return worker_state["encoder"]


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(_BYTE_CLASSES.tobytes()), np.uint8)


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which texts can be split without changing their token ids.

    Boundaries fall before a space or on both sides of a line feed when a visible character follows, between
    an ASCII letter or digit and following punctuation, and at the start and end of each text.
    """
    byte_classes = _classify_bytes(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    precedes_visible = np.zeros(len(data) + 1, bool)
    precedes_visible[:-2] = byte_classes[1:] >= _ASCII_SIGN
    precedes_visible[text_offsets - 1] = False
    is_line_break = precedes_visible[:-1] & (byte_classes == _LINE_FEED)
    is_boundary[:-1] = precedes_visible[:-1] & (byte_classes == _SPACE) | is_line_break
    is_boundary[1:] |= is_line_break
    is_boundary[1:-1] |= (byte_classes[:-1] == _ASCII_LETTER_OR_DIGIT) & (
        byte_classes[1:] == _ASCII_SIGN
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
