from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_edge_case_documents_df,
    tokenize_words,
)
from tests.support import rows
from weekmart.llm.mixing import (
    apply_mix,
    assign_round_robin_weights,
    pivotal_round,
    plan_mix,
)
from weekmart.llm.queries import source_mix, plan_standard_mix
from weekmart.session import create_local_dataframe


def test_pivotal_rounding_preserves_weighted_sum_and_inclusion_probabilities():
    rng = random.Random(1)
    probabilities = [0.1, 0.5, 1.0, 0.9, 0.3, 0.0, 0.6]
    sizes = [100, 7, 3, 40, 1, 9, 250]
    outcomes = np.array(
        [
            pivotal_round(probabilities, sizes, [rng.random() for _ in sizes], False)
            for _ in range(20_000)
        ]
    )
    assert outcomes @ sizes == pytest.approx(np.dot(probabilities, sizes))
    assert (outcomes % 1 != 0).sum(axis=1).max() == 1
    rounded = np.array(
        [
            pivotal_round(probabilities, sizes, [rng.random() for _ in sizes], True)
            for _ in range(20_000)
        ]
    )
    assert set(rounded.ravel()) == {0, 1}
    assert rounded.mean(axis=0) == pytest.approx(probabilities, abs=0.015)


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = create_local_dataframe(
        spark,
        [(0, "", source) for source in ["é", None, "a", "Z", "a"]],
        DOCUMENTS_SCHEMA,
    )
    assert dict(assign_round_robin_weights(docs, [5, 2, 1]).collect()) == {
        "Z": 5,
        "a": 2,
        "é": 1,
        None: 5,
    }


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 50, "c": 60, "unweighted": 10}
    docs = create_local_dataframe(
        spark,
        [(size, "w " * size, source) for source, size in sizes.items()],
        DOCUMENTS_SCHEMA,
    )
    weights_df = create_local_dataframe(
        spark, [("a", 5), ("b", 2), ("c", 1)], "source string, weight int"
    )
    targets = dict(
        plan_mix(docs, weights_df, total_share=1.5).select("source", "target").collect()
    )
    assert targets == pytest.approx({"a": 20, "b": 100, "c": 75, "unweighted": 0})


def test_multilevel_rounding_is_partition_independent_and_within_one_document_of_target(
    spark,
):
    docs = create_local_dataframe(
        spark,
        [(n, "w " * (1 + n % 9), "hot" if n % 5 else "cold") for n in range(400)],
        DOCUMENTS_SCHEMA,
    )
    weights_df = create_local_dataframe(
        spark, [("hot", 3), ("cold", 2)], "source string, weight int"
    )
    plan_df, repartitioned_plan_df = (
        plan_mix(df, weights_df, total_share=0.7, fan_in=8)
        for df in (docs, docs.repartition(3))
    )
    assert rows(plan_df) == rows(repartitioned_plan_df)
    assert plan_df.count() == 400
    totals = (
        plan_df.selectExpr("target", "size * copies AS taken")
        .groupBy("target")
        .sum("taken")
        .collect()
    )
    assert [abs(sampled_words - target) < 9 for target, sampled_words in totals] == [
        True,
        True,
    ]


def test_standard_mix_meets_every_target(spark, corpus_dir, corpus_texts):
    docs_by_source = defaultdict(list)
    for row in source_mix(spark, corpus_dir).collect():
        assert row.size == len(tokenize_words(corpus_texts[row.doc_id]))
        assert row.taken in (0, row.size, 2 * row.size)
        docs_by_source[row.source].append(row)
    for docs in docs_by_source.values():
        assert docs[0].source_size == sum(doc.size for doc in docs)
        assert abs(sum(doc.taken for doc in docs) - docs[0].target) < max(
            doc.size for doc in docs
        )
    total_words = sum(len(tokenize_words(text)) for text in corpus_texts.values())
    assert sum(docs[0].target for docs in docs_by_source.values()) == pytest.approx(
        1.5 * total_words
    )


def test_edge_case_mix_preserves_columns_and_drops_texts_without_words(spark):
    docs = make_edge_case_documents_df(spark)
    mixed_df = apply_mix(
        docs, plan_mix(docs, assign_round_robin_weights(docs, [1]), total_share=2)
    )
    assert mixed_df.columns == docs.columns
    assert Counter(row[:3] for row in mixed_df.collect()) == Counter(
        2 * [row for row in EDGE_CASE_ROWS if tokenize_words(row[1])]
    )


def test_empty_input_returns_empty_mix(spark):
    docs = make_edge_case_documents_df(spark).limit(0)
    assert apply_mix(docs, plan_standard_mix(docs)).count() == 0
