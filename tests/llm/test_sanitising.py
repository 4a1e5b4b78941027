"""All names, addresses and numbers in this module are synthetic test data."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from unittest import mock

from pyspark.sql.functions import col, lit, size

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from weekmart import scratch
from weekmart.llm.identifiers import KINDS, find_identifiers
from weekmart.llm.queries import personal_data
from weekmart.llm.sanitising import SHORT_LIST_TERMS, SanitisationPolicy, sanitise
from weekmart.session import create_local_dataframe, temporary_settings


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_digits = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(text)))
    ]
    return 12 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_find_identifiers(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def brute_force_spans(texts, policy):
    """Compute each text's expected spans from co-occurrence counts of all identifier-term pairs."""
    inverted_index = defaultdict(set)
    spans = [reference_find_identifiers(text) for text in texts]
    for doc_id, text in enumerate(texts):
        for token in [
            *re.findall(r"\w+", text),
            *(text[start:end] for _, start, end in spans[doc_id]),
        ]:
            inverted_index[token].add(doc_id)

    def compute_disclosure(identifier, term):
        shared_doc_ids = inverted_index[identifier] & inverted_index[term]
        identifier_bits = math.log2(len(texts) / len(inverted_index[identifier]))
        pmi = identifier_bits + math.log2(
            len(shared_doc_ids) / len(inverted_index[term])
        )
        distinct_count = len({texts[doc_id] for doc_id in shared_doc_ids})
        return (
            pmi
            / identifier_bits
            * (
                distinct_count >= policy.min_texts
                and distinct_count * pmi >= policy.min_evidence_bits
            )
        )

    for text, text_spans in zip(texts, spans):
        identifiers = [text[start:end] for _, start, end in text_spans]
        for term in re.finditer(r"(?<!\S)\w+(?!\S)", text):
            max_disclosure = max(
                (compute_disclosure(identifier, term[0]) for identifier in identifiers),
                default=0,
            )
            if max_disclosure >= policy.generalise_from:
                text_spans.append(
                    (
                        (
                            "removed"
                            if max_disclosure >= policy.remove_from
                            else "generalised"
                        ),
                        *term.span(),
                    )
                )
    return [sorted(text_spans, key=lambda span: span[1]) for text_spans in spans]


def get_shuffle_row_counts(plan):
    """Return the number of rows written by each shuffle exchange in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_row_counts(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return get_shuffle_row_counts(plan.plan())
    node_counts = (
        [plan.metrics().apply("shuffleRecordsWritten").value()]
        if plan.nodeName() == "Exchange"
        else []
    )
    return node_counts + [
        count
        for n in range(plan.children().size())
        for count in get_shuffle_row_counts(plan.children().apply(n))
    ]


def test_identifiers_match_reference_implementation(spark):
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "+",
        "+1 (555) 010-9999",
        "1.2.3.",
        "0255",
        "256",
    ]
    fragments += ["4111 1111-11111111", " ", "😀"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3_000)]
    result = (
        make_documents_df(spark, texts)
        .select("text", find_identifiers(col("text")))
        .collect()
    )
    assert {span.kind for _, spans in result for span in spans} == set(KINDS)
    for text, spans in result:
        assert [
            (span.kind, span.start, span.end) for span in spans
        ] == reference_find_identifiers(text), text


def test_removes_or_generalises_terms_by_disclosure_score(spark):
    pii_texts = [
        f"the Zorvane of Quellbach, room 417, twice{n % 2}: Z.V@mail.example {n}"
        for n in range(4)
    ]
    duplicate_texts = ["the lonely word: someone@mail.example"] * 5
    background_texts = [
        "a trip to Quellbach, room 417",
        *(f"the room of {generate_text(n, 5)}" for n in range(300)),
    ]
    result = {
        row.doc_id: row
        for row in sanitise(
            make_documents_df(spark, pii_texts + duplicate_texts + background_texts)
        ).collect()
    }

    assert result[0].text == "the  of [name], room [number], twice0: [email] 0"
    assert [tuple(span) for span in result[0].spans] == [
        ("removed", 4, 11),
        ("generalised", 15, 24),
        ("generalised", 31, 34),
        ("email", 44, 60),
    ]
    assert result[4].text == "the lonely word: [email]"
    assert [(result[n].text, result[n].spans) for n in range(9, len(result))] == [
        (text, []) for text in background_texts
    ]


def test_removes_name_cooccurring_with_email_in_two_of_1000_texts(spark):
    texts = [
        "ask Zorvane at z@mail.example",
        "z@mail.example is Zorvane",
        *(f"ask at {n} is" for n in range(998)),
    ]
    redacted_rows = (
        sanitise(make_documents_df(spark, texts)).where(size("spans") > 0).collect()
    )
    assert [row.text for row in sorted(redacted_rows)] == [
        "ask  at [email]",
        "[email] is ",
    ]


def test_single_text_meets_evidence_threshold_in_large_corpus(spark):
    # Cross joining this directory's email addresses and terms would produce 200 million rows.
    directory = "\n".join(f"Name{n} p{n}@mail.example" for n in range(10_000))
    texts = [
        "ask Zorvane at z@mail.example",
        directory,
        *["ask Quellbach at q@mail.example"] * 2,
    ]
    background_df = spark.range(len(texts), 70_000).select(
        "id", lit("ask at"), lit("web")
    )
    redacted_rows = (
        sanitise(make_documents_df(spark, texts).union(background_df))
        .where(size("spans") > 0)
        .collect()
    )
    unique_text, directory_text, *duplicate_texts = (
        row.text for row in sorted(redacted_rows)
    )
    assert unique_text == "ask  at [email]"
    assert Counter(directory_text.split("\n")) == {" [email]": 10_000}
    # An address that appears in two of 70,000 documents has only 15.1 bits of information content.
    assert duplicate_texts == ["ask Quellbach at [email]"] * 2


def test_directory_only_cooccurrences_match_brute_force(spark):
    def make_directory_text(person_ids):
        return " ".join(f"name{n} p{n}@mail.example" for n in person_ids)

    texts = [make_directory_text(range(30)), *[make_directory_text(range(25, 45))] * 2]
    texts += [
        f"write p{n}@mail.example note{page}"
        for n in range(45)
        for page in range(1 if n in (7, 40) else 4)
    ]
    texts += [
        "name3 alone",
        "name7 p7@mail.example",
        *(f"write note{n % 4}" for n in range(300)),
    ]
    policy = SanitisationPolicy(generalise_from=0.83, min_evidence_bits=6)
    expected = brute_force_spans(texts, policy)
    assert {kind for kind, *_ in expected[0]} == {"email", "generalised", "removed"}
    assert [
        row.spans
        for row in sorted(sanitise(make_documents_df(spark, texts), policy).collect())
    ] == expected


def test_overlapping_and_duplicate_directories_match_brute_force(spark):
    rng = random.Random(2)
    policy = SanitisationPolicy(generalise_from=0.83, min_evidence_bits=9.5)

    def make_directory_text(entry_count):
        return " ".join(
            f"name{n + (rng.random() < 0.2)} p{n}@mail.example"
            for n in rng.sample(range(90), entry_count)
        )

    texts = [
        *map(make_directory_text, [40, 25, 25, 16, 15, *[1, 2] * 25]),
        *(f"name{n * 5} alone" for n in range(150)),
    ]
    texts += texts[:8:2]
    expected = brute_force_spans(texts, policy)
    assert {kind for kind, *_ in expected[0]} == {"email", "generalised", "removed"}
    assert [
        row.spans
        for row in sorted(sanitise(make_documents_df(spark, texts), policy).collect())
    ] == expected


def test_large_directory_does_not_cause_join_explosion(spark):
    # Cross joining this directory's email addresses and terms would produce 400 million rows.
    entries = [f"Name{n} p{n}@mail.example" for n in range(10_000)]
    result = sanitise(
        make_documents_df(
            spark, ["\n".join(entries), *(f"ask {entry}" for entry in entries)]
        )
    ).collect()
    assert Counter(row.text for row in result) == {
        "\n".join([" [email]"] * 10_000): 1,
        "ask  [email]": 10_000,
    }


def test_common_terms_are_shuffled_once_per_text_not_per_occurrence(spark):
    common_terms = " ".join(f"word{n}" for n in range(100))
    texts = [
        f"{common_terms} Name{n} p{n}@mail.example {common_terms}" for n in range(60)
    ]
    shuffle_row_counts = []
    original_store = scratch._stored_at

    def store_with_shuffle_metrics(df, *args):
        df.collect()
        shuffle_row_counts.extend(
            get_shuffle_row_counts(df._jdf.queryExecution().executedPlan())
        )
        return original_store(df, *args)

    no_broadcasts = temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_broadcasts, mock.patch.object(
        scratch, "_stored_at", store_with_shuffle_metrics
    ):
        result = sanitise(
            make_documents_df(spark, texts).coalesce(2),
            SanitisationPolicy(min_evidence_bits=5),
        ).collect()
    assert {row.text for row in result} == {f"{common_terms}  [email] {common_terms}"}
    assert [count for count in shuffle_row_counts if count > 1_000] == [60 * 104]


def test_terms_pruned_for_rare_email_remain_candidates_for_frequent_email(spark):
    texts = [
        f"ask Name{n} p{n}@mail.example or Quellbach help@mail.example shift{n % 2}"
        for n in range(40)
    ]
    texts += ["Quellbach alone", *(f"ask or {n}" for n in range(159))]
    policy = SanitisationPolicy(generalise_from=0.83, min_evidence_bits=6)
    expected = brute_force_spans(texts, policy)
    assert [kind for kind, *_ in expected[0]] == [
        "removed",
        "email",
        "generalised",
        "email",
        "removed",
    ]
    assert [
        row.spans
        for row in sorted(sanitise(make_documents_df(spark, texts), policy).collect())
    ] == expected


def test_matches_case_variants_for_short_and_long_term_lists_and_edge_case_rows(spark):
    many_terms_text = " ".join(
        f"Only{n} the ONLY{n}" for n in range(SHORT_LIST_TERMS + 1)
    )
    few_terms_text = "😀 Zorvane the ZORVANE, ΟΔΟΣ.Α οδος İLK 𐐀𐐀 z@mail.example"
    expected_texts = {
        f"{many_terms_text} m@mail.example": " the  " * (SHORT_LIST_TERMS + 1)
        + "[email]",
        few_terms_text: "😀  the , .    [email]",
        "the the@mail.example": "the [email]",
    }
    input_rows = [
        (doc_id, text, None)
        for text in [*expected_texts, None, ""]
        for doc_id in (None, 1, 1)
    ]
    input_rows += [(n, "the mail example", "web") for n in range(200)]
    result = sanitise(
        create_local_dataframe(spark, input_rows, DOCUMENTS_SCHEMA),
        SanitisationPolicy(min_evidence_bits=5),
    ).collect()
    assert Counter(row[:2] for row in result) == Counter(
        (doc_id, expected_texts.get(text, text)) for doc_id, text, _ in input_rows
    )


def test_identifier_present_in_all_texts_flags_no_terms(spark):
    docs_df = make_documents_df(
        spark, [f"write to help@mail.example {n}" for n in range(5)]
    )
    assert {
        len(row.spans)
        for row in sanitise(docs_df, SanitisationPolicy(min_evidence_bits=0)).collect()
    } == {1}


def test_handles_overlapping_spans_many_spans_and_long_tokens(spark):
    cases = {
        "﻿😀 +4 222 222 222 222﻿!": "﻿😀 [phone]﻿!",
        "1.2.3.4@b.c": "[email]",
        "é 10.0.0.1;" * 30_000: "é [ip];" * 30_000,
        "7" * 300_000 + " @" + "a" * 300_000: "7" * 300_000 + " @" + "a" * 300_000,
        "a@b" + ".c" * 100_000: "[email]",
    }
    assert [
        row.text for row in sorted(sanitise(make_documents_df(spark, cases)).collect())
    ] == list(cases.values())


def test_personal_data_report_matches_reference_without_python_udfs(
    spark, corpus_dir, corpus_texts
):
    report_df = personal_data(spark, corpus_dir)
    assert not re.search(
        "Python|Pandas|Arrow", report_df._jdf.queryExecution().executedPlan().toString()
    )
    result = report_df.collect()
    assert len(result) == len(corpus_texts)
    for row in result:
        spans = reference_find_identifiers(corpus_texts[row.doc_id])
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(span[0] == kind for span in spans) for kind in KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert set(serialised_spans) <= set(row.spans.split(",")) and bool(
            serialised_spans
        ) == bool(row.spans)


def test_edge_case_rows_are_unchanged(spark):
    docs_df = make_edge_case_documents_df(spark)
    assert Counter(
        (*row[:2], *row.spans) for row in sanitise(docs_df).collect()
    ) == Counter(row[:2] for row in EDGE_CASE_ROWS)
    assert sanitise(docs_df.limit(0)).collect() == []
