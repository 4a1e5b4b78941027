from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from weekmart.llm.tokens import Vocabulary


@pytest.fixture(scope="session")
def corpus_dir(datasets) -> str:
    return str(datasets / "sf0.01")


@pytest.fixture(scope="session")
def corpus_texts(spark, corpus_dir) -> dict[int, str]:
    return dict(
        spark.read.parquet(f"{corpus_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def encode_plainly(vocabulary):
    """Return a reference encoder that converts a text to token ids in a single tokenizer call."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
