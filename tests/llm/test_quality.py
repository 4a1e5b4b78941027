from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
    tokenize_words,
)
from tests.support import rows
from weekmart.llm.boosting import fit_trees
from weekmart.llm.quality import (
    assess_quality,
    fit_quality_model,
    filter_by_quality,
    measure_texts,
)
from weekmart.llm.queries import quality_verdicts, read_corpus_table
from weekmart.session import create_local_dataframe

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LABELS_SCHEMA = "doc_id long, quality int"


def count_plainly(text):
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return [
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(
            st.sampled_from(["a ", "b ", "a\n", "😀|", "\r", "\xa0", "\x1c"])
        ).map("".join)
    )
)
def test_text_statistics_match_reference_implementation(texts):
    stats = measure_texts(pa.array(texts, pa.string())).to_pylist()
    assert [[row[name] for name in COUNT_COLUMNS] for row in stats] == list(
        map(count_plainly, texts)
    )


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(1)
    features = rng.random((1_500, 3))
    labels = (
        np.sin(9 * features[:, 0]) + np.sin(9 * features[:, 1]) + features[:, 2] > 0.7
    ).astype(float)

    def compute_log_odds_deltas(model, feature_index):
        sweep = np.repeat(features[:40], 50, axis=0)
        sweep[:, feature_index] = np.tile(np.linspace(0, 1, 50), 40)
        return np.diff(model.log_odds(sweep).reshape(40, 50))

    unconstrained = fit_trees(features, labels, [0, 0, 0])
    constrained = fit_trees(features, labels, [1, -1, 0])
    assert ((unconstrained.probability(features) > 0.5) == labels).mean() > 0.97
    assert (
        compute_log_odds_deltas(unconstrained, 0).min()
        < 0
        < compute_log_odds_deltas(unconstrained, 1).max()
    )
    assert (
        compute_log_odds_deltas(constrained, 0).min() >= -1e-12
        and compute_log_odds_deltas(constrained, 1).max() <= 1e-12
    )
    assert (
        compute_log_odds_deltas(constrained, 0).max()
        > 0
        > compute_log_odds_deltas(constrained, 1).min()
    )


def test_model_is_accurate_on_held_out_labels(spark, corpus_dir):
    docs_df = read_corpus_table(spark, corpus_dir)
    labels_df = read_corpus_table(spark, corpus_dir, "labels")
    is_held_out = col("doc_id") % 3 == 0
    model = fit_quality_model(docs_df, labels_df.filter(~is_held_out), max_rows=250)
    predictions = (
        assess_quality(docs_df, model)
        .join(labels_df.filter(is_held_out), "doc_id")
        .collect()
    )
    for quality, min_recall in ((1, 0.98), (0, 0.85)):
        assert (
            np.mean(
                [
                    (row.score >= 0.5) == quality
                    for row in predictions
                    if row.quality == quality
                ]
            )
            >= min_recall
        )


def test_quality_verdicts_on_corpus(spark, corpus_dir, corpus_texts):
    verdicts = quality_verdicts(spark, corpus_dir).collect()
    assert {row.doc_id: [row[name] for name in COUNT_COLUMNS] for row in verdicts} == {
        doc_id: count_plainly(text) for doc_id, text in corpus_texts.items()
    }
    assert {(row.base_failed, row.kept) for row in verdicts} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_base_rules_at_threshold_boundaries(spark):
    def make_repetitive_text(filler_word_count):
        return f"a b c d e {generate_text(1, filler_word_count)} a b c d e"

    docs_df = make_documents_df(
        spark,
        [
            generate_text(1, 9),
            generate_text(1, 10),
            make_repetitive_text(39),
            make_repetitive_text(40),
        ],
    )
    untrained_model = fit_quality_model(
        docs_df, create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert rows(
        assess_quality(docs_df, untrained_model).select("doc_id", "kept")
    ) == list(enumerate([False, True] * 2))


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = make_edge_case_documents_df(spark)
    model = fit_quality_model(
        docs_df,
        create_local_dataframe(
            spark, [(None, 0), (1, None), (4, 1), (5, 0), (5, 1), (9, 0)], LABELS_SCHEMA
        ),
    )
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert Counter(row[:3] for row in filtered_df.collect()) == Counter(
        row for row in EDGE_CASE_ROWS if len(tokenize_words(row[1])) > 9
    )
    assert assess_quality(docs_df, model).count() == len(EDGE_CASE_ROWS)


def test_empty_input_returns_no_verdicts(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        assess_quality(
            docs_df,
            fit_quality_model(
                docs_df, create_local_dataframe(spark, [(1, 1)], LABELS_SCHEMA)
            ),
        ).collect()
        == []
    )
