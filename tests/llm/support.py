"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from weekmart.session import create_local_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = "row document text_key size copies origin range class covered words spans hash kept".split()


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, n_words: int, words_per_line: int = 12) -> str:
    """Generate lines of random words. Different seeds produce different lines."""
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzäé", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line]) + "."
        for start in range(0, n_words, words_per_line)
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a single-source documents DataFrame with sequential ids starting at 0."""
    return create_local_dataframe(
        spark,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


# Covers nulls in every column; empty, blank and very long texts; a duplicate id; and a duplicate row.
EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", "web"),
    (3, " \n\t\r\n", None),
    (None, generate_text("no id", 40), "web"),
    (None, None, None),
    (4, generate_text("first of two", 50), "books"),
    (4, generate_text("second of two", 50), "books"),
    (5, generate_text("repeated", 60), None),
    (5, generate_text("repeated", 60), None),
    (-6, "😀 İK non-breaking wide \x00nul <|endoftext|>  two  spaces ﻿ it's ", "web"),
    (2**63 - 1, generate_text("very long", 60_000), "books"),
]


def make_edge_case_documents_df(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        create_local_dataframe(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})
