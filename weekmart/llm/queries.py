"""Reports that run each corpus operator on a dataset directory with its standard settings.

Where a report can be expressed in SQL, the equivalent DuckDB query is defined next to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    explode,
    lit,
    octet_length,
    sequence,
    sha1,
    sha2,
    size,
    sort_array,
    substring_index,
    transform,
    when,
)

from weekmart.llm import mixing
from weekmart.llm.identifiers import KINDS
from weekmart.llm.licenses import scan_licenses
from weekmart.llm.line_windows import deduplicate_line_windows
from weekmart.llm.near_duplicates import cluster_near_duplicates
from weekmart.llm.neighbours import find_nearest_neighbours
from weekmart.llm.packing import pack_examples
from weekmart.llm.quality import assess_quality, fit_quality_model
from weekmart.llm.sanitising import sanitise
from weekmart.llm.steps import stored_steps
from weekmart.llm.token_files import read_token_files, write_token_files
from weekmart.llm.tokens import ID_TYPE, Vocabulary
from weekmart.llm.warc import archives
from weekmart.llm.warc.records import header_field, build_page_records
from weekmart.scratch import scratch_path
from weekmart.sources.dataset import resolve_table_path

# Standard mix settings: the weights assigned to sources round-robin, the mix size as a multiple of the
# corpus size, and the maximum number of times a document may appear.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2

# End-of-document token ids for token files and packed sequences.
FILE_END_ID = 2
SEQUENCE_END_ID = 1

# Embeddings whose id is a multiple of this are used as queries in the nearest neighbour report.
QUERY_ID_STEP = 100


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a dataset directory without enforcing a schema."""
    return spark.read.parquet(resolve_table_path(spark, data_dir, name))


def plan_standard_mix(docs: DataFrame) -> DataFrame:
    """Build the mix plan for ``docs`` using the standard settings."""
    return mixing.plan_mix(
        docs,
        mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        MIX_SHARE,
        MAX_EPOCHS,
    )


def pack_standard_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk with a checksum of its token ids."""
    chunks = pack_examples(docs, Vocabulary.load(), SEQUENCE_END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )
    placement_cols = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return chunks.select(*placement_cols, "loss_tokens", "example_id", "ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, with its source's size and target."""
    plan = plan_standard_mix(read_corpus_table(spark, data_dir))
    sampled_words = (col("copies") * col("size")).alias("taken")
    exploded_plan = plan.withColumn("repeat", explode(sequence(lit(1), "repeats")))
    return exploded_plan.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the heuristic rules and a model trained on ``labels``."""
    docs = read_corpus_table(spark, data_dir)
    assessments = assess_quality(
        docs, fit_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assessments.select("doc_id", *count_cols, "base_failed", "kept", "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``pages`` to WARC archives, normalise them, and list the records read back by offset."""
    archive_dir = scratch_path(spark, "archives")
    with stored_steps(spark) as workspace:
        staging_dir = workspace.new_path("streams")
        archives.write_archives(
            build_page_records(read_corpus_table(spark, data_dir, "pages")), staging_dir
        )
        archives.normalise_archives(spark, staging_dir, archive_dir)

    record_type = header_field("warc_head", "WARC-Type")
    is_response = record_type == "response"
    declared_bytes = header_field("http_head", "Content-Length").cast("long")
    declared_digest = substring_index(
        header_field("warc_head", "WARC-Payload-Digest"), ":", -1
    )
    return archives.read_records(
        archives.read_index(spark, archive_dir), archive_dir
    ).select(
        header_field("warc_head", "Page-ID").cast("long").alias("page_id"),
        when(is_response, octet_length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response, sha1("payload"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        record_type.alias("record_type"),
        header_field("warc_head", "Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (SELECT page_id, strlen(coalesce(html, '')) AS bytes, sha1(coalesce(html, '')) AS digest FROM pages),
originals AS (FROM payloads SELECT *, CASE WHEN bytes >= 1000 THEN max(page_id) OVER (PARTITION BY digest) END AS id)
SELECT page_id, bytes AS payload_bytes, digest AS payload_digest,
    CASE WHEN nullif(id, page_id) IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(id, page_id) AS refers_to
FROM originals
"""


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to bit-packed token files, read them back, and return each document's offset and checksum."""
    token_dir = scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir), token_dir, Vocabulary.load(), FILE_END_ID
    )
    n_tokens = (octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens")
    return read_token_files(spark, token_dir).select(
        "doc_id", "start", n_tokens, crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed sequences."""
    return pack_standard_sequences(read_corpus_table(spark, data_dir)).drop("ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours in ``embeddings`` for each vector whose id is a multiple of ``QUERY_ID_STEP``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), vectors
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII identifier counts by kind, a digest of their spans, and all sanitised spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of its exact and near duplicates."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing three-line windows that occur earlier in the corpus."""
    return deduplicate_line_windows(read_corpus_table(spark, data_dir))


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents),
lines AS (SELECT DISTINCT * FROM (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS n FROM split)),
windows AS (
    SELECT doc_id, n, lead(n, 2) OVER onward AS last_n, [line, lead(line) OVER onward, lead(line, 2) OVER onward] AS run
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    WINDOW onward AS (PARTITION BY doc_id ORDER BY n)
),
later AS (FROM windows WHERE last_n IS NOT NULL QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, n) > 1),
covered AS (SELECT DISTINCT *, true AS gone FROM (SELECT doc_id, unnest(range(n, last_n + 1)) AS n FROM later)),
rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (gone IS NULL), '') AS text, count(gone) AS gone
    FROM lines LEFT JOIN covered USING (doc_id, n) GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(gone, 0) AS n_removed_lines FROM documents LEFT JOIN rebuilt USING (doc_id)
"""


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact licence match positions, the labels of all notices, and the highest similarity."""

    def format_labels(notices: Column) -> Column:
        return array_join(sort_array(array_distinct(notices["label"])), ",")

    exact_matches = F.filter("notices", lambda notice: notice["is_exact"])
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(exact_matches).cast("long").alias("n_base"),
        array_min(exact_matches["start"]).cast("long").alias("first_word"),
        array_max(exact_matches["start"]).cast("long").alias("last_word"),
        format_labels(exact_matches).alias("base_labels"),
        format_labels(col("notices")).alias("labels"),
        coalesce(array_max("notices.similarity"), lit(0.0)).alias("score"),
    )
