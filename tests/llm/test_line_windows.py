from __future__ import annotations

from collections import Counter
from pathlib import Path

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
)
from tests.support import assert_same_rows, connect_duckdb, rows
from weekmart.llm.line_windows import deduplicate_line_windows, remove_repeated_lines
from weekmart.llm.queries import DEDUPLICATED_LINES_SQL, deduplicated_lines
from weekmart.session import create_local_dataframe

# (input, expected) pairs, one line per character. Order matters: each text is deduplicated against earlier ones.
CASES = [
    ("abcd", "abcd"),
    ("xabcdy", "xy"),
    ("abzcd", "abzcd"),
    ("abc", ""),
    ("b c dq", "q"),
    ("klmnklmo", "klmno"),
    ("ttttt", "t"),
    ("ab", "ab"),
    ("ab", "ab"),
    ("ABC", "ABC"),
    ("    ", "    "),
    ("    ", "    "),
]


def test_removes_later_occurrences_and_merges_overlapping_windows(spark):
    docs = make_documents_df(spark, ["\n".join(text) for text, _ in CASES])
    expected = [
        (doc_id, "\n".join(remaining), len(text) - len(remaining))
        for doc_id, (text, remaining) in enumerate(CASES)
    ]
    assert rows(deduplicate_line_windows(docs)) == expected
    assert rows(remove_repeated_lines(docs)) == [
        (doc_id, text, "web") for doc_id, text, _ in expected if text
    ]


def test_null_id_sorts_last(spark):
    docs = create_local_dataframe(
        spark, [(None, "a\nb\nc\nd", "web"), (9, "a\nb\nc", "web")], DOCUMENTS_SCHEMA
    )
    assert rows(deduplicate_line_windows(docs)) == [(9, "a\nb\nc", 0), (None, "d", 3)]


def test_deduplicates_document_with_many_lines(spark):
    lines = [str(i) for i in range(100_000)]
    assert rows(
        deduplicate_line_windows(make_documents_df(spark, ["\n".join(2 * lines)]))
    ) == [(0, "\n".join(lines), 100_000)]


def test_corpus_result_matches_reference_sql(spark, corpus_dir):
    expected = connect_duckdb(Path(corpus_dir)).sql(DEDUPLICATED_LINES_SQL).fetchall()
    assert any(n_removed for *_, n_removed in expected)
    assert_same_rows(deduplicated_lines(spark, corpus_dir), expected)


def test_edge_case_rows_are_unchanged(spark):
    docs = make_edge_case_documents_df(spark)
    deduped_df = remove_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row[:3] for row in deduped_df.collect()) == Counter(EDGE_CASE_ROWS)
    assert remove_repeated_lines(docs.limit(0)).collect() == []
