from __future__ import annotations

import subprocess
import sys
from collections import Counter

import pytest
from pyspark import TaskContext, cloudpickle

import corpus_pipeline
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.support import rows
from weekmart.llm import mixing, neighbours, packing, quality, token_files
from weekmart.llm.near_duplicates import frequencies, links, weights
from weekmart.llm.queries import read_corpus_table
from weekmart.llm.warc import archives
from weekmart.scratch import materialize
from weekmart.session import create_local_dataframe


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir):
    results = [read_corpus_table(spark, corpus_dir)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir), "stage"))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, filtered, line_deduped, doc_deduped, mixed, chunks = (
        result.collect() for result in results
    )

    assert set(filtered) < set(raw) and len(filtered) > 0.75 * len(raw)
    assert {row.doc_id for row in line_deduped} <= {
        row.doc_id for row in filtered
    } and set(line_deduped) - set(filtered)
    assert all(row.n_chars == len(row.text) > 0 for row in line_deduped)
    assert set(doc_deduped) < set(line_deduped) and len(
        {row.text for row in doc_deduped}
    ) == len(doc_deduped)
    assert set(mixed) <= set(doc_deduped) and set(Counter(mixed).values()) == {1, 2}
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == Counter(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize(
    ("row_count", "packed_ids"), [(0, set()), (100, {None, 4, 5, 2**63 - 1})]
)
def test_pipeline_handles_edge_case_rows_and_empty_input(
    spark, tmp_path, row_count, packed_ids
):
    make_edge_case_documents_df(spark).limit(row_count).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    create_local_dataframe(spark, [], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert {
        chunk.doc_id
        for chunk in corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect()
    } == packed_ids


def test_failed_write_attempt_commits_no_output(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost for the test")

    texts = [generate_text(seed, 30) for seed in range(50)]
    records_df = make_documents_df(spark, texts).selectExpr(
        r"binary(concat('WARC/1.1\r\nContent-Length: ', octet_length(text), '\r\n\r\n', text, '\r\n\r\n')) AS record"
    )
    streams_dir = str(tmp_path / "streams")
    seekable_dir = str(tmp_path / "seekable")
    assert (
        archives.write_archives(
            records_df.mapInArrow(fail_once, records_df.schema), streams_dir
        )
        == 50
    )
    assert not list((tmp_path / "streams").glob(".draft-*"))
    archives.normalise_archives(spark, streams_dir, seekable_dir)
    stored_df = archives.read_records(
        archives.read_index(spark, seekable_dir), seekable_dir
    )
    assert rows(stored_df.selectExpr("string(payload)")) == rows(
        [text] for text in texts
    )


def test_executor_code_unpickles_without_package_installed():
    executor_objects = [
        mixing._round_node_copies,
        quality.measure_texts,
        quality.BoostedTrees,
        archives._normalise_files,
        token_files._write_file,
        token_files._read_files,
        packing._pack_partition,
        neighbours._search_shard,
        neighbours.HyperplanePartitioner,
        frequencies._sum_counts,
        weights._vectorize_shard,
        weights.WeightedMinHashSampler(1, 1),
        links._find_spanning_edges,
    ]
    unpickle_script = "import pickle, sys; sys.modules['weekmart'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(executor_objects),
        check=True,
    )
