"""Detect licence notices by diagonal voting, using only built-in DataFrame functions.

Each word n-gram in a document is joined to the template n-grams on its hash. Matches from one occurrence
of a template share a diagonal: the position in the document minus the position in the template. An inserted
or deleted word shifts later matches to a nearby diagonal, so nearby diagonals are merged before their votes
are scored against the lengths of the template and the span.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    flatten,
    floor,
    get,
    greatest,
    lag,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from weekmart.llm.columns import document_key, text_or_empty
from weekmart.llm.license_templates import TEMPLATES, LicenseTemplate
from weekmart.operators.sizing import fits_broadcast
from weekmart.session import create_local_dataframe

NGRAM_SIZE = 3
MIN_SIMILARITY = 0.65

# Maximum gap in words between merged diagonals. Also capped at a quarter of the template's n-gram count.
MAX_DRIFT = 8

# A word is a sequence of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
# Separators are listed individually: Java uses a lookup table for those, but tests ranges in turn, which is far slower.
_SEPARATOR_PATTERN = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def find_notices(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``document``, ``label``, ``is_exact``, ``start``, ``end`` and ``similarity`` for each verified span.

    Positions are zero-based word offsets, and ``end`` is exclusive. Similarity is the number of matched
    template n-grams divided by the n-gram count of the template or the span, whichever is greater.
    """
    template_ngrams, widths = _build_template_ngrams(docs.sparkSession, templates)
    matches = (
        _hash_ngrams(docs.select(document_key(), "text"), widths)
        .join(
            (
                broadcast(template_ngrams)
                if fits_broadcast(template_ngrams)
                else template_ngrams
            ),
            "hash",
        )
        .filter(_ngram_words(col("width")) == col("gram"))
    )
    diagonals = matches.groupBy(
        "document", "template", (col("position") - col("place")).alias("diagonal")
    ).agg(
        collect_set("place").alias("places"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
    )

    diagonal_window = Window.partitionBy("document", "template").orderBy("diagonal")
    is_within_drift = col("diagonal") - lag("diagonal").over(diagonal_window) <= col(
        "template.drift"
    )
    spans = (
        diagonals.withColumn("opens_span", ~is_within_drift.eqNullSafe(True))
        .withColumn("span", count_if("opens_span").over(diagonal_window))
        .groupBy("document", "template", "span")
        .agg(
            size(array_distinct(flatten(collect_list("places")))).alias("votes"),
            F.min("first").alias("start"),
            F.max("last").alias("last"),
        )
    )

    similarity = col("votes") / greatest(
        "template.grams", col("last") - col("start") + 1
    )
    end = col("last") + col("template.width")
    return spans.filter(
        similarity >= when(col("template.is_exact"), 1.0).otherwise(min_similarity)
    ).select(
        "document",
        "template.label",
        "template.is_exact",
        "start",
        end.alias("end"),
        similarity.alias("similarity"),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the sorted ``notices`` from ``find_notices`` per ``(doc_id, text)`` row.

    Null or empty text has no words and no notices. The result depends only on the text, so null and duplicate
    ids have no effect, and duplicate rows are preserved. Overlapping notices are all reported. Other columns
    are ignored, and empty input yields an empty result. Texts of any length are scanned in full and are
    never shuffled.
    """
    notice_list = collect_list(
        struct("start", "end", "label", "is_exact", "similarity")
    ).alias("found")
    notices = (
        find_notices(docs, templates, min_similarity)
        .groupBy("document")
        .agg(notice_list)
    )
    return (
        docs.select(
            document_key(), size(_words(text_or_empty())).cast("long").alias("n_words")
        )
        .join(notices, "document", "left")
        .select(
            "document.doc_id",
            "n_words",
            coalesce(sort_array("found"), array()).alias("notices"),
        )
    )


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> tuple[DataFrame, list[int]]:
    """Return all template n-grams and their distinct widths. A very short template becomes a single n-gram."""
    template_rows = [(index, *template) for index, template in enumerate(templates)]
    templates_df = create_local_dataframe(
        spark, template_rows, "number int, label string, text string, is_exact boolean"
    )
    width = least(size("words"), lit(NGRAM_SIZE))
    count = size("words") - width + 1
    drift = when(col("is_exact"), 0).otherwise(least(floor(count / 4), lit(MAX_DRIFT)))
    template = struct(
        "number",
        "label",
        "is_exact",
        width.alias("width"),
        count.alias("grams"),
        drift.alias("drift"),
    )
    ngrams = (
        _hash_ngrams(templates_df, range(1, NGRAM_SIZE + 1))
        .filter((col("width_number") == width - 1) & (col("position") < count))
        .select(
            "hash",
            _ngram_words(width).alias("gram"),
            width.alias("width"),
            col("position").alias("place"),
            template.alias("template"),
        )
    )
    return ngrams, sorted(ngrams.agg(collect_set("width")).first()[0]) or [NGRAM_SIZE]


def _hash_ngrams(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Split each text into ``words`` and emit one n-gram ``hash`` per ``position`` and width."""
    hashes = [
        xxhash64(*(get("words", col("position") + offset) for offset in range(width)))
        for width in widths
    ]
    return (
        texts.withColumn("words", _words(_lowercase_ascii(col("text"))))
        .drop("text")
        # With a non-outer explode, Spark would infer an empty-array filter that splits every text again.
        .select("*", posexplode_outer("words").alias("position", "word"))
        .select("*", posexplode(array(*hashes)).alias("width_number", "hash"))
    )


def _words(text: Column) -> Column:
    return array_remove(split(text, _SEPARATOR_PATTERN), "")


def _lowercase_ascii(text: Column) -> Column:
    """Lowercase A to Z only. ``lower`` is far cheaper than ``translate``, but also changes non-ASCII letters."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _ngram_words(width: Column) -> Column:
    """Return the text of the n-gram at ``position``, used to rule out hash collisions."""
    offsets = range(NGRAM_SIZE)
    return concat_ws(
        " ",
        *(
            when(width > offset, get("words", col("position") + offset))
            for offset in offsets
        ),
    )
