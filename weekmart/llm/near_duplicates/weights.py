"""TF-IDF vectors of word shingles, with document frequencies computed over all distinct texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from weekmart.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    split_words,
    slice_by_text_size,
    to_binary,
    hash_windows,
)
from weekmart.llm.columns import text_key
from weekmart.llm.near_duplicates.frequencies import (
    COUNTS_SCHEMA,
    DocumentFrequencies,
    read_counts,
    aggregate_shared_counts,
    partition_by_hash_range,
)
from weekmart.llm.near_duplicates.sampling import WeightedMinHashSampler
from weekmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

_TEXTS_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "text_key": pa.binary(), "words": pa.binary()}
)
_VECTORS_ARROW_SCHEMA = pa.schema(
    {
        "text_key": pa.binary(),
        "shingles": pa.binary(),
        "weights": pa.binary(),
        "n_shingles": pa.int64(),
        "own_share": pa.float64(),
        "band_keys": pa.list_(pa.int64()),
    }
)


def inverse_document_frequency(doc_freq: np.ndarray | int, texts: int) -> np.ndarray:
    """Return the IDF weight of a shingle that appears in ``doc_freq`` out of ``texts`` distinct texts.

    This is the standard 1 + log(N / df), damped by a second logarithm. Without damping, the text shared by a
    large cluster of near-duplicates would weigh so little against each member's edits that the cluster would split.
    """
    return 1 + np.log1p(np.log(texts / doc_freq))


def vectorize_texts(
    docs: DataFrame,
    texts: int,
    shards: int,
    shingle_words: int,
    threshold: float,
    sampler: WeightedMinHashSampler,
) -> DataFrame:
    """Return the TF-IDF vector and LSH band keys of each distinct text that could meet the similarity ``threshold``.

    Shingles unique to one text never match, so they are collapsed into a single shingle with their total
    weight, which preserves all similarities. If that weight's fraction of the text (``own_share``) exceeds
    ``1 - threshold``, the text cannot be similar enough to any other and is dropped.
    """
    texts_by_shard = (
        docs.select(text_key(), "text")
        .mapInArrow(
            partial(_hash_words, shards, shingle_words),
            from_arrow_schema(_TEXTS_ARROW_SCHEMA),
        )
        .repartitionById(shards, "shard")
        .dropDuplicates(["shard", "text_key"])
        .groupBy("shard")
    )
    counts = texts_by_shard.applyInArrow(
        lambda shard: _count_shingles(shard, shards, shingle_words), COUNTS_SCHEMA
    )
    totals_by_shard = (
        aggregate_shared_counts(counts, shards)
        .repartitionById(shards, "shard")
        .groupBy("shard")
    )
    return texts_by_shard.cogroup(totals_by_shard).applyInArrow(
        lambda shard, shared: _vectorize_shard(
            shard, shared, texts, shingle_words, threshold, sampler
        ),
        from_arrow_schema(_VECTORS_ARROW_SCHEMA),
    )


def _hash_words(
    shards: int, shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each batch and convert its texts to word hashes, padded to at least one full shingle."""
    for batch in map(_deduplicate_texts, batches):
        for row_slice in slice_by_text_size(batch["text"]):
            keys = batch["text_key"][row_slice]
            words = split_words(batch["text"][row_slice])
            lowercase_vocab = (
                pc.utf8_lower(words.vocabulary)
                .cast(pa.binary())
                .to_numpy(zero_copy_only=False)
            )
            hashes = np.fromiter(
                map(xxhash.xxh32_intdigest, lowercase_vocab),
                np.uint32,
                len(lowercase_vocab),
            )[words.ids]
            lengths = np.bincount(words.owners, minlength=len(keys))
            padding = np.maximum(shingle_words - lengths, 0)
            hashes = np.insert(hashes, np.repeat(np.cumsum(lengths), padding), 0)
            shard_ids = (_text_keys_to_ints(keys) % shards).astype(np.int32)
            yield pa.record_batch(
                [
                    shard_ids,
                    keys,
                    to_binary(hashes, lengths_to_offsets(lengths + padding)),
                ],
                schema=_TEXTS_ARROW_SCHEMA,
            )


def _count_shingles(shard: pa.Table, num_ranges: int, shingle_words: int) -> pa.Table:
    """Compute each shingle's document frequency within a shard, partitioned by hash range."""
    hashes, offsets = _hash_shingles(shard, shingle_words)
    is_first_in_text = np.append(True, hashes[1:] != hashes[:-1])
    is_first_in_text[offsets[:-1]] = True
    counts = DocumentFrequencies(
        *np.unique(hashes[is_first_in_text], return_counts=True)
    )
    return partition_by_hash_range(shard["shard"][0].as_py(), counts, num_ranges)


def _vectorize_shard(
    shard: pa.Table,
    shared: pa.Table,
    texts: int,
    shingle_words: int,
    threshold: float,
    sampler: WeightedMinHashSampler,
) -> pa.Table:
    if not len(shared):
        return _VECTORS_ARROW_SCHEMA.empty_table()
    hashes, offsets = _hash_shingles(shard, shingle_words)
    doc_freqs = read_counts(shared).of(hashes)
    weights = np.full(len(hashes), inverse_document_frequency(1, texts))
    is_shared = doc_freqs > 0
    weights[is_shared] = inverse_document_frequency(doc_freqs[is_shared], texts)
    unshared_weights = np.add.reduceat(weights * ~is_shared, offsets[:-1])
    unshared_fractions = unshared_weights / np.add.reduceat(weights, offsets[:-1])

    vectors = []
    placeholder_shingles = _text_keys_to_ints(shard["text_key"])
    for text_idx in np.flatnonzero(unshared_fractions <= 1 - threshold + 1e-9):
        shared_indices = offsets[text_idx] + np.flatnonzero(
            is_shared[offsets[text_idx] : offsets[text_idx + 1]]
        )
        shingles, inverse = np.unique(
            np.append(hashes[shared_indices], placeholder_shingles[text_idx]),
            return_inverse=True,
        )
        tfidf = np.bincount(
            inverse, np.append(weights[shared_indices], unshared_weights[text_idx])
        ).astype(np.float32)
        shingles = shingles[tfidf > 0]
        tfidf = tfidf[tfidf > 0]
        vectors.append(
            {
                "text_key": shard["text_key"][text_idx].as_py(),
                "shingles": shingles.tobytes(),
                "weights": tfidf.tobytes(),
                "n_shingles": len(shingles),
                "own_share": unshared_fractions[text_idx],
                "band_keys": sampler.band_keys(shingles, tfidf),
            }
        )
    return pa.Table.from_pylist(vectors, _VECTORS_ARROW_SCHEMA)


def _deduplicate_texts(rows: pa.RecordBatch) -> pa.RecordBatch:
    return rows.take(pc.index_in(pc.unique(rows["text_key"]), rows["text_key"]))


def _text_keys_to_ints(text_keys: pa.Array) -> np.ndarray:
    key_halves, offsets = from_binary(text_keys, np.uint64)
    return key_halves[offsets[:-1]]


def _hash_shingles(
    shard: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes, sorted within each text, and each text's offset into it."""
    word_hashes, word_offsets = from_binary(shard["words"], np.uint32)
    lengths = np.diff(word_offsets)
    _, hashes = hash_windows(
        word_hashes,
        np.repeat(np.arange(len(shard), dtype=np.int32), lengths),
        shingle_words,
    )
    offsets = lengths_to_offsets(lengths - shingle_words + 1)
    for text_shingles in np.split(hashes, offsets[1:-1]):
        text_shingles.sort()
    return hashes, offsets
