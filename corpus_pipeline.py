"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
dataset directory for any other tables it needs. All stages except the last preserve their input columns, including
extra columns with any name. No stage truncates long texts, and empty input always produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from weekmart.llm.line_windows import remove_repeated_lines
from weekmart.llm.mixing import apply_mix
from weekmart.llm.near_duplicates import drop_near_duplicates
from weekmart.llm.quality import fit_quality_model, filter_by_quality
from weekmart.llm.queries import (
    read_corpus_table,
    plan_standard_mix,
    pack_standard_sequences,
)
from weekmart.scratch import Workspace, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the fixed quality rules or by a model fitted on the dataset's ``labels``.

    Null and empty texts are dropped; nulls in other columns have no effect. Duplicate rows are kept or dropped together.
    """
    return filter_by_quality(
        docs, fit_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen line windows, drop documents left empty as a result, and recompute ``n_chars``.

    Null and empty texts pass through unchanged. Null ids sort last, and duplicate rows all get the same text.
    """
    return remove_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id (nulls last) in each cluster of exact and near duplicates.

    Null, empty and blank texts form one cluster. Among duplicate rows, one is kept deterministically.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampled copies keep their ``doc_id``.

    Texts with no words are dropped. Null is treated as a separate source, and duplicate rows are sampled equally often.
    """
    return apply_mix(docs, plan_standard_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences. Return one row per chunk, with its token ids and position.

    A null or empty text encodes to just the EOS token. Each row is a separate example, even if its id is null.
    """
    return pack_standard_sequences(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the dataset's ``documents``.

    Each stage's output is written to the shared checkpoint directory and read back, so losing an executor never
    recomputes an earlier stage. See each stage for null, empty and duplicate handling. If no rows remain, the
    result is empty.
    """
    docs = read_corpus_table(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in upstream_stages:
            docs = workspace.store(stage(spark, docs, sf_dir), "documents")
        return materialize(final_stage(spark, docs, sf_dir), "sequences")
