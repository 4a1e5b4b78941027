"""Compute the corpus-wide document frequency of each shingle.

There are about as many shingles as words, too many for one row each. Instead, each shard pre-aggregates its
counts and emits one row per hash range. The rows are grouped by range and summed, keeping only shingles that
occur in multiple texts. However frequent a shingle is, its range has at most one entry for it per shard.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from weekmart.llm.arrays import from_binary, to_binary
from weekmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

_COUNTS_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "hash_range": pa.int32(),
        "hashes": pa.binary(),
        "holders": pa.binary(),
    }
)
COUNTS_SCHEMA = from_arrow_schema(_COUNTS_ARROW_SCHEMA)


class DocumentFrequencies(NamedTuple):
    """Distinct shingle hashes in ascending order, with the document frequency of each in ``holders``."""

    hashes: np.ndarray
    holders: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the document frequency of each hash, returning 0 for unknown hashes."""
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return self.holders[indices] * (self.hashes[indices] == hashes)


def partition_by_hash_range(
    shard: int, counts: DocumentFrequencies, num_ranges: int
) -> pa.Table:
    """Partition a shard's counts into ``num_ranges`` equal hash ranges, with one row per non-empty range."""
    offsets = np.searchsorted(
        (counts.hashes >> 32) * num_ranges >> 32,
        np.arange(num_ranges + 1, dtype=np.uint64),
    )
    keys = [np.full(num_ranges, shard, np.int32), np.arange(num_ranges, dtype=np.int32)]
    return _build_non_empty_rows(keys, counts.hashes, counts.holders, offsets)


def aggregate_shared_counts(counts: DataFrame, num_ranges: int) -> DataFrame:
    """Return the ``partition_by_hash_range`` rows with corpus-wide counts, dropping shingles unique to one text."""
    return (
        counts.repartitionById(num_ranges, "hash_range")
        .groupBy("hash_range")
        .applyInArrow(_sum_counts, COUNTS_SCHEMA)
    )


def read_counts(rows: pa.Table) -> DocumentFrequencies:
    """Decode the document frequencies from one shard's rows."""
    rows = rows.sort_by("hash_range")
    return DocumentFrequencies(
        from_binary(rows["hashes"], np.uint64)[0],
        from_binary(rows["holders"], np.int64)[0],
    )


def _sum_counts(rows: pa.Table) -> pa.Table:
    hashes, offsets = from_binary(rows["hashes"], np.uint64)
    _, inverse = np.unique(hashes, return_inverse=True)
    doc_freqs = np.bincount(inverse, from_binary(rows["holders"], np.int64)[0])[inverse]
    shared = np.flatnonzero(doc_freqs > 1)
    keys = [rows["shard"], rows["hash_range"]]
    return _build_non_empty_rows(
        keys, hashes[shared], doc_freqs[shared], np.searchsorted(shared, offsets)
    )


def _build_non_empty_rows(
    keys: list, hashes: np.ndarray, doc_freqs: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    """Build one row for each non-empty slice between consecutive ``offsets``."""
    columns = [
        *keys,
        to_binary(hashes, offsets),
        to_binary(doc_freqs.astype(np.int64), offsets),
    ]
    return pa.table(columns, schema=_COUNTS_ARROW_SCHEMA).filter(np.diff(offsets) > 0)
