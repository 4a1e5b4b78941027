from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tests.llm.support import EDGE_CASE_ROWS, make_edge_case_documents_df, generate_text
from tests.support import rows
from weekmart.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_bins,
    pack_examples,
)
from weekmart.llm.queries import packed_sequences
from weekmart.llm.tokens import ID_TYPE
from weekmart.session import create_local_dataframe


def group_contiguous_chunks(chunks, key_col, position_col):
    """Group chunks by sequence or example in position order, and assert that each group is contiguous from 0."""
    groups = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[position_col]):
        groups[chunk[key_col]].append(chunk)
    for group in groups.values():
        assert [chunk[position_col] for chunk in group] == [
            0,
            *accumulate(chunk.length for chunk in group[:-1]),
        ]
    return list(groups.values())


def reassemble_examples(chunks):
    examples = group_contiguous_chunks(chunks, "example_id", "start")
    concatenated = (
        (example_chunks[0].doc_id, b"".join(chunk.ids for chunk in example_chunks))
        for example_chunks in examples
    )
    return rows(
        (doc_id, np.frombuffer(ids, ID_TYPE).tolist()) for doc_id, ids in concatenated
    )


@given(
    st.lists(st.tuples(st.integers(1, 10), st.just(1), st.integers(0, 6)), min_size=1)
)
def test_every_item_is_packed_exactly_once_within_capacity(items):
    demands = np.array(items)
    capacity = np.array([10, 3, 6])
    bins = list(pack_bins(demands, capacity))
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(items))
    )
    assert all((demands[bin_items].sum(axis=0) <= capacity).all() for bin_items in bins)


def test_complementary_items_share_a_bin():
    demands = np.array([(5, 1, 0)] * 4 + [(5, 1, 4)] * 4)
    assert [
        demands[bin_items].sum(axis=0).tolist()
        for bin_items in pack_bins(demands, np.array([10, 4, 5]))
    ] == [[10, 2, 4]] * 4


def test_packing_instruction_data_respects_all_sequence_limits(
    spark, vocabulary, encode_plainly
):
    # Synthetic prompts and answers.
    examples = [
        (n, generate_text(n, n % 23) or None, generate_text(-n, n % 7 * n % 19))
        for n in range(150)
    ]
    df = create_local_dataframe(
        spark, examples, "doc_id long, question string, text string"
    )
    limits = SequenceLimits(96, 3, 40)
    chunks = pack_examples(df, vocabulary, 1, limits, prompt="question").collect()

    sequences = group_contiguous_chunks(chunks, "sequence_id", "offset")
    sequence_totals = [
        np.sum([(chunk.length, 1, chunk.loss_tokens) for chunk in sequence], axis=0)
        for sequence in sequences
    ]
    assert tuple(np.max(sequence_totals, axis=0)) == limits
    assert reassemble_examples(chunks) == [
        (n, [*encode_plainly(q), *encode_plainly(a), 1]) for n, q, a in examples
    ]
    assert sum(chunk.loss_tokens for chunk in chunks) == sum(
        len(encode_plainly(a)) + 1 for *_, a in examples
    )


def test_assembled_sequence_loss_mask_excludes_prompts_and_padding(
    spark, vocabulary, encode_plainly
):
    # Synthetic prompts and answers. Each letter is one token.
    examples = [(7, "a b", "c d"), (None, None, "e"), (8, None, None)]
    df = create_local_dataframe(
        spark, examples, "doc_id long, question string, text string"
    )
    limits = SequenceLimits(10, 3, 10)
    chunks_df = pack_examples(df.coalesce(1), vocabulary, 1, limits, prompt="question")
    (sequence,) = assemble_sequences(chunks_df, 50_256, limits).collect()

    prompt_ids, answer_ids, unprompted_ids = map(encode_plainly, ["a b", "c d", "e"])
    assert np.frombuffer(sequence.ids, ID_TYPE).tolist() == [
        *prompt_ids,
        *answer_ids,
        1,
        *unprompted_ids,
        1,
        1,
        50_256,
        50_256,
    ]
    assert list(sequence.loss_mask) == [0, 0, 1, 1, 1, 1, 1, 1, 0, 0]
    assert (sequence.n_tokens, sequence.segment_starts, sequence.doc_ids) == (
        8,
        [0, 5, 7],
        [7, None, 8],
    )
    assert assemble_sequences(chunks_df.limit(0), 0, limits).collect() == []
    with pytest.raises(PySparkException, match="more than 7 tokens"):
        assemble_sequences(chunks_df, 0, SequenceLimits(tokens=7)).collect()


def test_corpus_is_packed_with_little_padding(
    spark, corpus_dir, corpus_texts, encode_plainly
):
    chunks = packed_sequences(spark, corpus_dir).collect()
    documents = group_contiguous_chunks(chunks, "doc_id", "start")
    assert len(documents) == len(corpus_texts)
    for doc_chunks in documents:
        ids = np.array(
            [*encode_plainly(corpus_texts[doc_chunks[0].doc_id]), 1], ID_TYPE
        )
        assert (
            sum(chunk.length for chunk in doc_chunks)
            == doc_chunks[0].doc_tokens
            == len(ids)
        )
        assert all(
            chunk.ids_crc32 == zlib.crc32(ids[chunk.start : chunk.start + chunk.length])
            for chunk in doc_chunks
        )
    lengths = [
        sum(chunk.length for chunk in sequence)
        for sequence in group_contiguous_chunks(chunks, "sequence_id", "offset")
    ]
    assert max(lengths) == 2048 and np.mean(lengths) > 0.99 * 2048


def test_each_edge_case_row_is_a_separate_example(spark, vocabulary, encode_plainly):
    docs = make_edge_case_documents_df(spark)
    chunks = pack_examples(docs, vocabulary, 1).collect()
    assert reassemble_examples(chunks) == rows(
        (doc_id, [*encode_plainly(text), 1]) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert group_contiguous_chunks(chunks, "sequence_id", "offset")
    assert pack_examples(docs.limit(0), vocabulary, 1).collect() == []
