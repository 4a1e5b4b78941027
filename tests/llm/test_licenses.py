from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import rows
from weekmart.llm.license_templates import NOTICES, PHRASES, LicenseTemplate
from weekmart.llm.licenses import scan_licenses
from weekmart.llm.queries import license_labels


def tokenize_license_text(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_license_report(text):
    words = tokenize_license_text(text)
    matches = [
        (start, label)
        for label, phrase, _ in PHRASES
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_phrase_detection_matches_reference(spark, corpus_texts, tmp_path):
    fragments = [
        "CC",
        "by",
        "cc-BY",
        "General\nPublic",
        "license",
        "LİCENSE",
        "all_rights",
        "Reserved.",
        "é",
        "\xa0",
    ]
    rng = random.Random(1)
    texts = [
        *(" ".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(500)),
        None,
        *corpus_texts.values(),
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    report_df = license_labels(spark, str(tmp_path))
    assert not re.search(
        "Python|Pandas|Arrow", report_df._jdf.queryExecution().executedPlan().toString()
    )
    actual = report_df.collect()
    assert rows(row[:6] for row in actual) == [
        (doc_id, *reference_license_report(text)) for doc_id, text in enumerate(texts)
    ]
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in actual
    )
    assert {("mit", 1), ("apache-2.0", 1), ("cc-by,cc-by-nc", 1), ("", 0)} <= {
        (row.labels, row.score) for row in actual
    }


def test_every_template_matches_its_own_text(spark):
    scanned_df = scan_licenses(
        make_documents_df(
            spark,
            [
                f"{generate_text(1, 7)} {notice_text} {generate_text(2, 7)}"
                for _, notice_text, _ in NOTICES
            ],
        )
    )
    for (_, _, notices), (label, notice_text, _) in zip(
        sorted(scanned_df.collect()), NOTICES, strict=True
    ):
        assert (
            7,
            7 + len(tokenize_license_text(notice_text)),
            label,
            False,
            1.0,
        ) in notices


def test_fuzzy_matching_tolerates_edits_but_rejects_scattered_fragments(spark):
    words = [f"w{i}" for i in range(42)]
    edited = [*words[:14], "two", "more", *words[14:28], *words[29:]]
    scattered = [*words[:14], *["gap"] * 20, *words[14:28], *["gap"] * 20, *words[28:]]
    texts = map(
        " ".join, [["before", *edited], scattered, words[:20], words[::-1], 2 * words]
    )
    scanned_df = scan_licenses(
        make_documents_df(spark, texts), [LicenseTemplate("own", " ".join(words))]
    )
    assert [
        [(n.start, n.end, n.similarity) for n in row.notices]
        for row in sorted(scanned_df.collect())
    ] == [
        [(1, 44, 35 / 41)],
        [],
        [],
        [],
        [(0, 42, 1.0), (42, 84, 1.0)],
    ]


def test_plan_splits_text_once_per_scan_without_regex_extraction(spark, tmp_path):
    make_documents_df(spark, ["MIT License"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    plan = (
        license_labels(spark, str(tmp_path))
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert "regexp_extract_all" not in plan
    assert plan.count("split(") == plan.count("] parquet") == 2


def test_word_delimiters_and_case_folding_are_ascii_only(spark):
    texts = [
        f"{char}CC{char}{char}By{char}{suffix}"
        for char in map(chr, range(300))
        for suffix in ("", " 😀")
    ]
    actual = [
        (row.n_words, len(row.notices))
        for row in sorted(scan_licenses(make_documents_df(spark, texts)).collect())
    ]
    assert actual == [reference_license_report(text)[:2] for text in texts]

    match_count_by_text = {
        "Été KIT": 1,
        "ÉTé kit": 1,
        "été kit": 0,
        "Été \N{KELVIN SIGN}it": 0,
        "Été KİT": 0,
        "": 0,
        None: 0,
    }
    scanned_df = scan_licenses(
        make_documents_df(spark, match_count_by_text),
        [LicenseTemplate("own", "Été Kit")],
    )
    assert [len(row.notices) for row in sorted(scanned_df.collect())] == list(
        match_count_by_text.values()
    )


def test_detects_notices_in_edge_case_rows(spark):
    docs = make_edge_case_documents_df(spark)
    with_notice_df = docs.selectExpr(
        "* EXCEPT (text)", "concat(text, ' All rights reserved') AS text"
    )
    actual = [
        (row.doc_id, row.n_words, *(n.start for n in row.notices))
        for row in scan_licenses(with_notice_df).collect()
    ]
    word_counts = [
        (doc_id, None if text is None else len(tokenize_license_text(text)))
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, 0) if n_words is None else (doc_id, n_words + 3, n_words)
        for doc_id, n_words in word_counts
    ]
    assert Counter(actual) == Counter(expected)
    assert scan_licenses(docs.limit(0)).collect() == []
    assert not any(
        row.notices for row in scan_licenses(with_notice_df, templates=[]).collect()
    )
