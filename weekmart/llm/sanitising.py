"""Mask personal identifiers (PII) and the terms that disclose them (Sánchez and Batet, 2016).

Masking an address is of little use if the name beside it occurs with no other address. An identifier found in
a fraction p of the documents has an information content of -log p bits. A term's *disclosure* is its pointwise
mutual information (PMI) with the identifier divided by that information content, and is 1 if the term never
occurs without the identifier. All statistics are computed over the whole corpus using only DataFrame functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    first,
    inline,
    lit,
    log2,
    lower,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from weekmart.llm.columns import evaluate_once, text_key
from weekmart.llm.identifiers import KINDS, find_identifiers
from weekmart.llm.spans import find_match_spans, preceding_max_ends, replace_spans
from weekmart.scratch import Workspace, materialize

# A term is a case-insensitive run of Unicode letters, marks and digits.
_TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"

# A text with at least this many identifiers is treated as a directory. This changes how co-occurrences are
# computed, but not the resulting counts.
DIRECTORY_IDENTIFIER_THRESHOLD = 16

# Maximum number of disclosing terms for which a text's words are pre-filtered before the shuffle. Scanning a
# longer list for every word would take quadratic time, so filtering is left to the join, with the same result.
SHORT_LIST_TERMS = 256


class SanitisationPolicy(NamedTuple):
    """Thresholds that decide when a term is sanitised.

    A term is replaced by its class (number, name or word) when its disclosure reaches ``generalise_from``, and
    removed when it reaches ``remove_from``. The odds that it co-occurs with the identifier by chance must be
    below ``2 ** -min_evidence_bits``, which a single text can satisfy in a large corpus. ``min_texts``
    additionally sets the minimum number of distinct texts in which they must co-occur.
    """

    generalise_from: float = 0.9
    remove_from: float = 1.0
    min_texts: int = 1
    min_evidence_bits: float = 16.0

    @property
    def sanitise_from(self) -> float:
        """The minimum disclosure at which a term is generalised or removed."""
        return min(self.generalise_from, self.remove_from)


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return the ``doc_id``, sanitised ``text`` and modified ``spans`` for each ``(doc_id, text)`` row.

    A span is ``(kind, start, end)`` in code points of the original text. Its kind is one of ``KINDS``, or
    ``generalised`` or ``removed`` for a term. A term is modified only in texts containing an identifier that
    it discloses, so texts without identifiers are never modified or shuffled.

    Null and empty texts are returned unchanged with no spans. The result depends only on the text, so null and
    duplicate ids have no effect. Duplicate rows count towards document frequencies, but as one distinct text.
    Other columns are ignored, and empty input gives an empty result. Long texts are scanned without truncation.
    """
    docs = docs.select(
        "doc_id", "text", find_identifiers(col("text")).alias("identifiers")
    )
    pii_docs = materialize(
        docs.filter(size("identifiers") > 0).select("*", text_key()), "with-identifiers"
    )
    sanitised_docs = (
        pii_docs.join(
            _find_disclosing_terms(docs, pii_docs, policy), "text_key", "left"
        )
        .withColumn(
            "spans", _merge_spans(col("identifiers"), coalesce("terms", array()))
        )
        .select(
            "doc_id",
            replace_spans(col("text"), col("spans")).alias("text"),
            _drop_span_values(col("spans")).alias("spans"),
        )
    )
    return sanitised_docs.union(
        docs.filter(size("identifiers") == 0).select("doc_id", "text", array())
    )


def _find_disclosing_terms(
    docs: DataFrame, pii_docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return, per ``text_key``, the spans of the ``terms`` that disclose one of the text's identifiers.

    Texts with no such terms are omitted. Counts are materialised before being joined back, so that Spark can
    split partitions skewed by a hot identifier or term.
    """
    with Workspace(docs.sparkSession) as workspace:
        distinct_texts = pii_docs.groupBy("text_key").agg(
            first("text").alias("text"),
            first("identifiers").alias("identifiers"),
            count("*").alias("copies"),
        )
        subjects = _extract_subjects(
            workspace.store(distinct_texts.drop("text"), "texts"), policy, workspace
        )
        subject_texts = workspace.store(
            distinct_texts.drop("identifiers").join(subjects, "text_key"), "witnesses"
        )
        corpus_size = docs.count()
        rare_terms = _find_rare_terms(
            docs, subject_texts, corpus_size, policy, workspace
        )
        candidates = workspace.store(
            subject_texts.drop("text").join(rare_terms, "text_key"), "candidates"
        )
        disclosures = workspace.store(
            _find_disclosing_pairs(candidates, corpus_size, policy), "disclosures"
        )
        text_disclosures = workspace.store(
            _disclosures_by_text(candidates, disclosures), "disclosing"
        )
        term_spans = (
            _find_disclosing_occurrences(subject_texts, text_disclosures)
            .groupBy("text_key")
            .agg(collect_list(_build_term_span(policy)).alias("terms"))
        )
        return materialize(term_spans, "disclosing-terms")


def _extract_subjects(
    texts: DataFrame, policy: SanitisationPolicy, workspace: Workspace
) -> DataFrame:
    """Return each text's ``subjects``, keeping only those mentioned in at least ``policy.min_texts`` texts.

    Two optimisations avoid a cross product on pages with thousands of addresses and thousands of terms. First,
    identifiers that occur in exactly the same texts have the same statistics, so they form one subject. Second,
    a subject is excluded from the largest ``directory`` that lists it: a term that co-occurs with the subject
    in two texts is also found in another text, and only needs a lookup in the directory.

    For a term that co-occurs with excluded subjects only in the directory, disclosure is highest for the
    ``rarest`` of them. That column is null for texts with no excluded subjects. ``most_documents`` is the
    document frequency of the text's most frequent subject, whether excluded or not.
    """
    identifiers = array_distinct(
        transform("identifiers", lambda span: concat(span["kind"], span["value"]))
    )
    mentions = texts.select(
        "text_key",
        "copies",
        size("identifiers").alias("entries"),
        identifiers.alias("listed"),
    )
    mentions = mentions.select(
        "text_key", "copies", "entries", explode("listed").alias("identifier")
    )
    is_directory = col("entries") >= DIRECTORY_IDENTIFIER_THRESHOLD
    subject = struct(
        bit_xor(xxhash64("text_key")).alias("texts_hash"),
        F.sum("copies").alias("documents"),
        F.max(when(is_directory, struct("entries", "text_key")))["text_key"].alias(
            "directory"
        ),
    )
    subjects = (
        mentions.groupBy("identifier")
        .agg(subject.alias("subject"), count("*").alias("texts"))
        .filter(col("texts") >= policy.min_texts)
    )
    subject_mentions = mentions.join(
        workspace.store(subjects, "subjects"), "identifier"
    )
    is_excluded = col("subject.directory").eqNullSafe(col("text_key"))
    return subject_mentions.groupBy("text_key").agg(
        collect_set(when(~is_excluded, col("subject"))).alias("subjects"),
        F.min(when(is_excluded, struct("subject.documents", "subject")))[
            "subject"
        ].alias("rarest"),
        F.max("subject.documents").alias("most_documents"),
    )


def _find_rare_terms(
    docs: DataFrame,
    subject_texts: DataFrame,
    corpus_size: int,
    policy: SanitisationPolicy,
    workspace: Workspace,
) -> DataFrame:
    """Return each text's ``rare_terms`` that could disclose one of its subjects, as ``(term, with_term)``.

    PMI is bounded by the term's own information content, so a term too common to disclose even the text's most
    frequent subject can be pruned before pairing. A disclosing pair is still kept in every text that contains
    it. Texts with no rare terms are omitted.
    """
    term_counts = (
        docs.select(_explode_distinct_terms())
        .groupBy("term")
        .agg(count("*").alias("with_term"))
    )
    term_bits = log2(corpus_size / col("with_term"))
    subject_bits = log2(corpus_size / col("most_documents"))
    rounding_margin = 1e-9
    return (
        subject_texts.select("text_key", "most_documents", _explode_distinct_terms())
        .join(workspace.store(term_counts, "term-counts"), "term")
        .filter(term_bits + rounding_margin >= policy.sanitise_from * subject_bits)
        .groupBy("text_key")
        .agg(collect_list(struct("term", "with_term")).alias("rare_terms"))
    )


def _find_disclosing_pairs(
    candidates: DataFrame, corpus_size: int, policy: SanitisationPolicy
) -> DataFrame:
    """Return the ``(subject, term)`` pairs that meet the policy's thresholds, with their ``disclosure``."""
    cooccurrences = _count_cooccurrences(candidates).filter(
        col("texts") >= policy.min_texts
    )
    subject_bits = log2(corpus_size / col("subject.documents"))
    pmi_bits = subject_bits + log2(col("with_both") / col("with_term"))
    return (
        cooccurrences.filter(col("texts") * pmi_bits >= policy.min_evidence_bits)
        .select(
            "subject", "term", try_divide(pmi_bits, subject_bits).alias("disclosure")
        )
        .filter(col("disclosure") >= policy.sanitise_from)
    )


def _explode_distinct_terms() -> Column:
    normalised_text = trim(
        lower(regexp_replace("text", f"[^{_TERM_CHARACTERS} ]+", " "))
    )
    return explode(array_distinct(split(normalised_text, " "))).alias("term")


def _count_cooccurrences(candidates: DataFrame) -> DataFrame:
    """Count the documents (``with_both``) and distinct ``texts`` containing each ``(subject, term)`` pair.

    Each term in a directory is also paired with the directory's rarest subject, counting only that directory.
    If the pair co-occurs elsewhere too, it gets a second row with the full counts, whose higher disclosure
    takes precedence.
    """

    def count_pairs(subjects: Column) -> DataFrame:
        return (
            candidates.withColumn("subjects", subjects)
            .filter(size("subjects") > 0)
            .select("copies", "subjects", inline("rare_terms"))
            .select("copies", "term", "with_term", explode("subjects").alias("subject"))
            .groupBy("subject", "term", "with_term")
            .agg(F.sum("copies").alias("with_both"), count("*").alias("texts"))
        )

    directory_terms = _filter_directory_candidates(candidates).select(
        "text_key", "copies", "rarest", inline("rare_terms")
    )
    directory_only_counts = directory_terms.select(
        "rarest", "term", "with_term", "copies", lit(1)
    )
    with_both = col("with_both") + zeroifnull("copies")
    directory_subject_counts = (
        count_pairs(
            F.filter("subjects", lambda subject: subject["directory"].isNotNull())
        )
        .withColumn("text_key", col("subject.directory"))
        .join(directory_terms.drop("with_term"), ["text_key", "term"], "left")
        .select(
            "subject",
            "term",
            "with_term",
            with_both,
            col("texts") + col("copies").isNotNull().cast("int"),
        )
    )
    return (
        count_pairs(F.filter("subjects", lambda subject: subject["directory"].isNull()))
        .union(directory_subject_counts)
        .union(directory_only_counts)
    )


def _filter_directory_candidates(candidates: DataFrame) -> DataFrame:
    return candidates.filter(col("rarest").isNotNull())


def _disclosures_by_text(candidates: DataFrame, disclosures: DataFrame) -> DataFrame:
    """Return the maximum ``disclosure`` per ``(text_key, term)`` for terms disclosing one of the text's subjects."""
    terms = candidates.select("text_key", "subjects", "rarest", inline("rare_terms"))
    subject_matches = terms.withColumn("subject", explode("subjects")).join(
        disclosures, ["subject", "term"]
    )
    by_directory = disclosures.groupBy(
        col("subject.directory").alias("text_key"), "term"
    )
    max_disclosures = by_directory.agg(F.max("disclosure").alias("disclosure"))
    directory_matches = _filter_directory_candidates(terms).join(
        max_disclosures, ["text_key", "term"]
    )
    columns = ["text_key", "term", "disclosure"]
    matches = subject_matches.select(*columns).union(directory_matches.select(*columns))
    return matches.groupBy("text_key", "term").agg(
        F.max("disclosure").alias("disclosure")
    )


def _find_disclosing_occurrences(
    subject_texts: DataFrame, text_disclosures: DataFrame
) -> DataFrame:
    """Return one row per occurrence of a disclosing term in a text, with its span and ``disclosure``."""

    def passes_prefilter(span: Column) -> Column:
        return col("wanted").isNull() | array_contains("wanted", lower(span["value"]))

    term_lists = text_disclosures.groupBy("text_key").agg(
        collect_list("term").alias("wanted")
    )
    prefilter_lists = term_lists.withColumn(
        "wanted", when(size("wanted") <= SHORT_LIST_TERMS, col("wanted"))
    )
    return (
        subject_texts.join(prefilter_lists, "text_key")
        .select(
            "text_key",
            inline(
                F.filter(
                    find_match_spans(col("text"), f"[{_TERM_CHARACTERS}]+"),
                    passes_prefilter,
                )
            ),
        )
        .withColumn("term", lower("value"))
        .join(text_disclosures, ["text_key", "term"])
    )


def _build_term_span(policy: SanitisationPolicy) -> Column:
    is_removed = col("disclosure") >= policy.remove_from
    value = col("value")
    term_class = (
        when(value.rlike(r"\p{N}"), "[number]")
        .when(value.rlike(r"^\p{Lu}"), "[name]")
        .otherwise("[word]")
    )
    return struct(
        "start",
        lit(len(KINDS)).alias("rank"),
        "end",
        when(is_removed, "removed").otherwise("generalised").alias("kind"),
        "value",
        when(is_removed, "").otherwise(term_class).alias("replacement"),
    )


def _merge_spans(identifiers: Column, terms: Column) -> Column:
    """Merge identifier and term spans in sorted order, dropping terms covered by an identifier."""

    def null_if_covered(span: Column, prev_max_end: Column) -> Column:
        return when(span["kind"].isin(*KINDS) | (span["end"] > prev_max_end), span)

    sorted_spans = sort_array(concat(identifiers, terms))
    return evaluate_once(
        sorted_spans,
        lambda spans: array_compact(
            zip_with(spans, preceding_max_ends(spans), null_if_covered)
        ),
    )


def _drop_span_values(spans: Column) -> Column:
    """Keep only ``(kind, start, end)`` of each span, so that the masked values are not exposed."""
    return transform(
        spans,
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
