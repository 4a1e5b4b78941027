from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
    tokenize_words,
)
from tests.support import rows
from weekmart.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    links,
    cluster_near_duplicates,
)
from weekmart.llm.near_duplicates.frequencies import (
    COUNTS_SCHEMA,
    DocumentFrequencies,
    read_counts,
    aggregate_shared_counts,
    partition_by_hash_range,
)
from weekmart.llm.near_duplicates.sampling import WeightedMinHashSampler
from weekmart.llm.near_duplicates.weights import vectorize_texts
from weekmart.llm.queries import near_duplicates
from weekmart.scratch import Workspace
from weekmart.session import create_local_dataframe


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    """Map each document id to its cluster id using exact pairwise weighted Jaccard similarity."""
    shingle_counts = {}
    inverted_index = defaultdict(list)
    for text in set(texts.values()):
        words = tokenize_words(text.lower())
        shingle_counts[text] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
        for shingle in shingle_counts[text]:
            inverted_index[shingle].append(text)

    total_weights = Counter()
    intersections = Counter()
    for shingle, postings in inverted_index.items():
        weight = 1 + math.log(1 + math.log(len(shingle_counts) / len(postings)))
        total_weights.update(
            {text: weight * shingle_counts[text][shingle] for text in postings}
        )
        for a, b in combinations(postings, 2):
            intersections[a, b] += weight * min(
                shingle_counts[a][shingle], shingle_counts[b][shingle]
            )

    cluster_ids = {text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)}
    for (a, b), intersection in intersections.items():
        if (
            intersection / (total_weights[a] + total_weights[b] - intersection) >= 0.8
            and cluster_ids[a] != cluster_ids[b]
        ):
            min_id, max_id = sorted([cluster_ids[a], cluster_ids[b]])
            cluster_ids = {
                text: min_id if label == max_id else label
                for text, label in cluster_ids.items()
            }
    return {doc_id: cluster_ids[text] for doc_id, text in texts.items()}


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("size", [5, 300, 5_000, 30_000])
def test_minhash_collision_rate_approximates_weighted_jaccard(size):
    sampler = WeightedMinHashSampler(32, 6)
    rng = np.random.default_rng(size)
    errors = []
    for _ in range(40):
        shingles = rng.integers(0, 2**64, size, np.uint64)
        weights_a, weights_b = rng.lognormal(sigma=0.4, size=(2, size)).astype(
            np.float32
        )
        collision_rate = np.mean(
            sampler.samples(shingles, weights_a)
            == sampler.samples(shingles[::-1], weights_b[::-1])
        )
        errors.append(
            collision_rate
            - np.minimum(weights_a, weights_b).sum()
            / np.maximum(weights_a, weights_b).sum()
        )
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.05


def test_corpus_clusters_match_brute_force(spark, corpus_dir, corpus_texts):
    expected = brute_force_clusters(corpus_texts)
    cluster_sizes = Counter(expected.values())
    assert len(cluster_sizes) < len(set(corpus_texts.values()))
    assert rows(near_duplicates(spark, corpus_dir)) == rows(
        (doc_id, label, cluster_sizes[label]) for doc_id, label in expected.items()
    )


def test_splitting_skewed_buckets_into_small_blocks_preserves_clusters(spark):
    rng = random.Random(1)
    variants = [generate_text("family", 200)]
    for _ in range(150):
        variants.append(
            apply_random_edits(rng.choice(variants), rng.randrange(1, 6), rng)
        )
    texts = [
        *variants,
        *[variants[40]] * 100,
        *(generate_text(n, 50) for n in range(50)),
    ]
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert 5 < len({expected[n] for n in range(len(variants))}) < 100
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, texts), NearDuplicateConfig(block_texts=3)
    )
    assert dict(clusters_df.select("doc_id", "class_id").collect()) == expected


def test_clusters_texts_linked_only_across_blocks(spark):
    # One bucket holds pairs and triples with no similarity between groups. Small blocks split most of the groups.
    expected_clusters = [
        [bytes([cluster_id, member]) for member in range(2 + cluster_id % 2)]
        for cluster_id in range(20)
    ]
    vectors = [
        (key, np.uint64(cluster_id).tobytes(), np.float32(1).tobytes(), 1, 0.0, [7])
        for cluster_id, keys in enumerate(expected_clusters)
        for key in keys
    ]
    schema = "text_key binary, shingles binary, weights binary, n_shingles long, own_share double"
    with Workspace(spark) as workspace:
        components_df = links.cluster_similar_texts(
            create_local_dataframe(spark, vectors, f"{schema}, band_keys array<long>"),
            0.8,
            8,
            workspace,
        )
        nodes_by_component = defaultdict(list)
        for node, component in sorted(components_df.collect()):
            nodes_by_component[bytes(component)].append(bytes(node))
    assert sum(map(len, nodes_by_component.values())) == len(vectors)
    assert sorted(nodes_by_component.values()) == expected_clusters


def test_single_shuffle_computes_exact_shared_shingle_counts_per_shard(spark):
    rng = random.Random(1)
    hashes = [rng.getrandbits(64) for _ in range(300)]
    shards = [
        Counter([0, 2**64 - 1, *rng.choices(hashes, k=size)])
        for size in (0, 3, 100, 200)
    ]
    totals, count_tables = sum(shards, Counter()), []
    for shard_id, shard_counts in enumerate(shards):
        counts = DocumentFrequencies(
            *np.unique(
                np.fromiter(shard_counts.elements(), np.uint64), return_counts=True
            )
        )
        count_tables.append(partition_by_hash_range(shard_id, counts, 7))

    shared_counts_df = aggregate_shared_counts(
        spark.createDataFrame(pa.concat_tables(count_tables), COUNTS_SCHEMA), 7
    )
    assert (
        shared_counts_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 1
    )
    result_table = shared_counts_df.toArrow()
    for shard_id, shard_counts in enumerate(shards):
        counts = read_counts(result_table.filter(pc.field("shard") == shard_id))
        assert list(zip(*counts)) == [
            (shingle, totals[shingle])
            for shingle in sorted(shard_counts)
            if totals[shingle] > 1
        ]


def test_weights_are_independent_of_shard_count(spark):
    rng = random.Random(1)
    docs = make_documents_df(
        spark,
        [
            apply_random_edits(generate_text(n % 20, 300), 1 + n % 3, rng)
            for n in range(100)
        ],
    )
    unsharded, sharded = (
        rows(vectorize_texts(docs, 100, n_shards, 5, 0.8, WeightedMinHashSampler(2, 2)))
        for n_shards in (1, 4)
    )
    assert len(unsharded) == 100 and unsharded == sharded


def test_pages_sharing_only_boilerplate_produce_no_candidates(spark):
    pages = [
        f"{generate_text('template', 170)} {generate_text(n, 20)}" for n in range(200)
    ]
    texts = [*pages, *(generate_text(n, 5) for n in range(-200, 0))]
    assert (
        len(set(brute_force_clusters(dict(enumerate(texts[190:210]))).values())) == 20
    )
    with Workspace(spark) as workspace:
        vectors_df = workspace.store(
            vectorize_texts(
                make_documents_df(spark, texts),
                400,
                2,
                5,
                0.8,
                WeightedMinHashSampler(32, 6),
            ),
            "all",
        )
        assert (
            vectors_df.count(),
            links._build_candidate_groups(vectors_df, 0.8, workspace).count(),
        ) == (200, 0)


def test_ignores_case_and_whitespace_but_distinguishes_repetition_and_short_texts(
    spark,
):
    text = generate_text(1, 40)
    texts = [
        text,
        text.upper().replace(" ", " \t"),
        f"{text} {text}",
        "two words",
        "Two  words",
        "two other words",
    ]
    clusters_df = cluster_near_duplicates(make_documents_df(spark, texts))
    assert [cluster_id for _, cluster_id, _ in rows(clusters_df)] == [0, 0, 2, 3, 3, 5]


def test_edge_case_rows_deduplicate_to_one_per_cluster(spark):
    docs = make_edge_case_documents_df(spark)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = {
        EDGE_CASE_ROWS[0],
        *(row for row in EDGE_CASE_ROWS if tokenize_words(row[1])),
    }
    assert rows(row[:3] for row in deduped_df.collect()) == rows(expected)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
