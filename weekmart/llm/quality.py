"""Filter out low-quality documents with two heuristic rules and gradient-boosted trees over text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from weekmart.llm.arrays import (
    TokenizedTexts,
    mix_hash64,
    split_lines,
    split_words,
    slice_by_text_size,
    hash_windows,
)
from weekmart.llm.boosting import BoostedTrees, fit_trees
from weekmart.operators.sizing import fits_broadcast
from weekmart.scratch import temporary_table
from weekmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Heuristic rules: minimum word count, and maximum percentage of words in n-grams repeated within the text.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW_WORDS = 5

MAX_TRAINING_ROWS = 20_000

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_doubled_words",
    "n_distinct_words",
    "n_upper_words",
    "n_letter_words",
    "n_sentence_ends",
)

# Model features as (numerator, denominator, monotonic constraint). The constraints ensure that more symbols,
# repetition or uppercase words never raise the score, even with noisy labels.
FEATURES = (
    ("n_words", None, 0),
    ("n_words", "n_lines", 0),
    ("word_chars", "n_words", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_sentence_ends", "n_words", 0),
    ("n_letter_words", "n_words", 1),
    ("n_symbols", "n_words", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_doubled_words", "n_words", -1),
    ("n_upper_words", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
)

_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> BoostedTrees:
    """Train a classifier on at most ``max_rows`` documents with ``(doc_id, quality)`` labels: 1 for good, 0 for bad.

    Documents are sampled by a hash of the id, so reruns are deterministic. Null ids, null labels and documents
    with conflicting labels are skipped. A model trained without any labels accepts everything.
    """
    consistent_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
        .filter(col("quality").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    with temporary_table(
        consistent_labels.orderBy(xxhash64("doc_id")).limit(max_rows), "labels"
    ) as sampled_labels:
        sampled_labels = (
            broadcast(sampled_labels)
            if fits_broadcast(sampled_labels)
            else sampled_labels
        )
        labelled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
        statistics_udf = arrow_udf(measure_texts, _STATISTICS_SCHEMA)
        sample = labelled_docs.select(
            "doc_id", "quality", statistics_udf("text").alias("statistics")
        ).distinct()
        sample = (
            sample.orderBy(xxhash64("doc_id", "statistics")).limit(max_rows).toArrow()
        )
    features = _build_feature_matrix(sample["statistics"].combine_chunks())
    return fit_trees(
        features,
        sample["quality"].to_numpy(),
        [constraint for *_, constraint in FEATURES],
    )


def assess_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return each row's ``doc_id``, the ``STATISTICS`` of its full text, ``base_failed``, ``score`` and ``kept``.

    A document is kept if it passes both heuristic rules and its predicted probability of being good is at least
    0.5. Null or empty text has no words and fails. Rows are scored independently, without a shuffle, so null or
    duplicate ids and other columns have no effect. Empty input gives an empty result.
    """
    return docs.select("doc_id", _quality_assessment(model).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with all their original columns."""
    return docs.filter(_quality_assessment(model)["kept"])


def _quality_assessment(model: BoostedTrees) -> Column:
    @arrow_udf(f"{_STATISTICS_SCHEMA}, base_failed boolean, score double, kept boolean")
    def assess_texts(texts: pa.Array) -> pa.Array:
        statistics = measure_texts(texts)
        n_words, n_repeat_words = (
            statistics.field(name).to_numpy() for name in ("n_words", "n_repeat_words")
        )
        fails_rules = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        score = model.probability(_build_feature_matrix(statistics))
        assessment = {
            "base_failed": fails_rules,
            "score": score,
            "kept": ~fails_rules & (score >= 0.5),
        }
        return pa.StructArray.from_arrays(
            [*statistics.flatten(), *assessment.values()], [*STATISTICS, *assessment]
        )

    return assess_texts("text")


def _build_feature_matrix(statistics: pa.StructArray) -> np.ndarray:
    counts = {name: statistics.field(name).to_numpy() for name in STATISTICS}
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts.get(denominator, 1), 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def measure_texts(texts: pa.Array) -> pa.Array:
    """Compute a struct of ``STATISTICS`` for each text."""
    return pa.concat_arrays(
        [
            _compute_text_statistics(texts[row_slice])
            for row_slice in slice_by_text_size(texts)
        ]
    )


def _compute_text_statistics(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    lines = split_lines(texts)

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        word_values = vocab_values.cast(pa.float64()).to_numpy()[words.ids]
        return np.bincount(words.owners, word_values, len(texts)).astype(np.int64)

    repeats_previous = (words.ids[1:] == words.ids[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    statistics = {
        "n_words": count_per_text(words.owners),
        "word_chars": sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": sum_per_text(
            pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")
        ),
        "n_lines": count_per_text(lines.owners),
        "n_dup_lines": count_per_text(lines.owners)
        - count_per_text(_distinct_token_text_indices(lines)),
        "n_repeat_words": count_per_text(words.owners[_in_repeated_window(words)]),
        "n_doubled_words": count_per_text(words.owners[1:][repeats_previous]),
        "n_distinct_words": count_per_text(_distinct_token_text_indices(words)),
        "n_upper_words": sum_per_text(pc.utf8_is_upper(words.vocabulary)),
        "n_letter_words": sum_per_text(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_sentence_ends": sum_per_text(pc.ends_with(words.vocabulary, ".")),
    }
    return pa.StructArray.from_arrays(
        [statistics[name] for name in STATISTICS], STATISTICS
    )


def _distinct_token_text_indices(tokens: TokenizedTexts) -> np.ndarray:
    pairs = np.sort(tokens.owners << 32 | tokens.ids)
    return pairs[np.diff(pairs, prepend=-1) != 0] >> 32


def _in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that occurs more than once in the same text."""
    starts, hashes = hash_windows(words.ids, words.owners, REPEAT_WINDOW_WORDS)
    hashes ^= mix_hash64(words.owners[starts] << 32)
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeated_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(words.ids), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[repeated_starts + offset] = True
    return is_covered
