"""Bloom filter for prefiltering rows against a large key set without a shuffle."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

from weekmart.scratch import Workspace

# Maximum filter size in 64-bit words, so it can always be broadcast. The false positive rate is 1% at
# 10 million keys and 20% at 35 million. More keys degrade performance but never cause false negatives.
FILTER_WORDS = 1 << 21
_BITS_PER_KEY = 4


class KeyFilter:
    """A blocked Bloom filter. All bits for a key are in one word, so a lookup is a single equi-join."""

    def __init__(self, keys_df: DataFrame, workspace: Workspace) -> None:
        self._word = pmod(xxhash64(*keys_df.columns), lit(FILTER_WORDS))
        self._mask = reduce(
            lambda a, b: a.bitwiseOR(b),
            (_hash_bit_mask(seed, keys_df.columns) for seed in range(_BITS_PER_KEY)),
        )
        words_df = keys_df.groupBy(self._word.alias("_word")).agg(
            bit_or(self._mask).alias("_bits")
        )
        self._words = broadcast(workspace.store(words_df, "key-filter"))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches. Key column types must match the filter's."""
        joined_df = df.join(self._words, self._word == col("_word"), "left")
        may_match = col("_bits").bitwiseAND(self._mask).eqNullSafe(self._mask)
        return joined_df.filter(may_match).select(*df.columns), joined_df.filter(
            ~may_match
        ).select(*df.columns)


def _hash_bit_mask(seed: int, columns: list[str]) -> Column:
    bit_index = xxhash64(lit(seed), *columns).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
