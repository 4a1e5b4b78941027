"""Near-duplicate detection by weighted MinHash over TF-IDF word shingles.

``frequencies`` computes shingle document frequencies, ``weights`` vectorizes each distinct text, ``sampling``
computes its LSH band keys, and ``links`` compares texts that share a band key. No step enumerates all pairs
in a duplicate cluster or collects a whole cluster in one task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    min_by,
    octet_length,
    to_json,
    zeroifnull,
)

from weekmart.llm.columns import document_key, text_key, row_struct, text_or_empty
from weekmart.llm.near_duplicates.links import cluster_similar_texts
from weekmart.llm.near_duplicates.sampling import WeightedMinHashSampler
from weekmart.llm.near_duplicates.weights import vectorize_texts
from weekmart.llm.steps import stored_steps
from weekmart.scratch import materialize


class NearDuplicateConfig(NamedTuple):
    """Similarity and LSH parameters for near-duplicate detection.

    Texts with similarity s share no band with probability ``(1 - s ** band_samples) ** bands``. With the
    defaults, this false negative rate is 6 in 100,000 at the threshold.

    ``block_texts`` (texts per comparison block) and ``shard_bytes`` (bytes of text per shard) control task
    size and do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_samples: int = 6
    block_texts: int = 512
    shard_bytes: int = 8 << 20


def cluster_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's minimum id) and ``class_size`` per ``(doc_id, text)`` row.

    Two texts are linked if they share a band and the weighted Jaccard similarity of their shingles meets
    the threshold. Clusters are the connected components of these links. Case and spacing are ignored.

    A text with too few words becomes a single shingle, so null, empty and blank texts form one cluster. Null ids
    sort last: ``class_id`` is null only if every id in the cluster is null. Duplicate rows are preserved, and
    one id may appear in several clusters. Other columns are ignored, and empty input yields an empty result.
    """
    cluster_id = col("keeper.doc_id").alias("class_id")
    return _assign_clusters(docs, config).select(
        "document.doc_id", cluster_id, "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each cluster, with all its columns. Ties are broken deterministically."""
    canonical_keys = (
        _assign_clusters(docs, config)
        .filter(col("document") == col("keeper"))
        .select("document")
    )
    first_row = min_by("row", to_json(col("row").dropFields("text"))).alias("row")
    canonical_docs = docs.select(row_struct(), document_key()).join(
        canonical_keys, "document", "left_semi"
    )
    return canonical_docs.groupBy("document").agg(first_row).select("row.*")


def _assign_clusters(docs: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return each row's ``document`` key, its cluster's canonical document (``keeper``) and the ``class_size``."""
    spark = docs.sparkSession
    sampler = WeightedMinHashSampler(config.bands, config.band_samples)
    with stored_steps(spark) as workspace:
        members = docs.select(
            document_key(), text_key(), octet_length(text_or_empty()).alias("bytes")
        )
        members = workspace.store(members, "members")
        distinct_texts = members.select("text_key", "bytes").distinct()
        num_texts, total_bytes = distinct_texts.agg(
            count("*"), zeroifnull(F.sum("bytes"))
        ).first()
        num_shards = max(
            spark.sparkContext.defaultParallelism, total_bytes // config.shard_bytes
        )

        vectors = vectorize_texts(
            docs, num_texts, num_shards, config.shingle_words, config.threshold, sampler
        )
        components = cluster_similar_texts(
            workspace.store(vectors, "vectors"),
            config.threshold,
            config.block_texts,
            workspace,
        )

        # Materialize both sides of the final join so that Spark's skew handling can split a large cluster.
        members = members.join(
            components.toDF("text_key", "component"), "text_key", "left"
        )
        members = workspace.store(
            members.select(
                "document", coalesce("component", "text_key").alias("class")
            ),
            "members",
        )
        clusters = members.groupBy("class").agg(
            F.min("document").alias("keeper"), count("*").alias("class_size")
        )
        return materialize(
            members.join(workspace.store(clusters, "keepers"), "class").drop("class"),
            "classes",
        )
