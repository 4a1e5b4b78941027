from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.support import assert_same_rows
from weekmart.llm.neighbours import (
    PrefixForest,
    HyperplanePartitioner,
    find_nearest_neighbours,
)
from weekmart.llm.queries import nearest_embeddings
from weekmart.session import create_local_dataframe

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(vectors, query_id):
    distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
    return [
        vec_id for vec_id in np.argsort(distances, kind="stable") if vec_id != query_id
    ][:10]


@pytest.mark.parametrize(
    ("shape", "most_looked_at"),
    [
        ("clusters", 0.1),
        ("sphere", 0.8),
        ("far from the origin", 0.3),
        ("all sizes", 1.0),
    ],
)
def test_search_meets_recall_target_and_scan_limit_across_distributions(
    shape, most_looked_at
):
    rng = np.random.default_rng(1)
    noise = rng.standard_normal((6_000, 32))
    vectors = {
        "clusters": rng.standard_normal((100, 32)).repeat(60, axis=0) + 0.2 * noise,
        "sphere": noise / np.linalg.norm(noise, axis=1, keepdims=True),
        "far from the origin": 1_000 + noise[:, :6],
        "all sizes": noise * rng.lognormal(size=(6_000, 1)),
    }[shape]
    forest = PrefixForest(np.arange(6_000), vectors)
    query_ids = range(0, 6_000, 100)
    results = [
        forest.search(q, vectors[q], forest.hash_strings(vectors[[q]])[0], 10, 0.95)
        for q in query_ids
    ]
    assert (
        np.mean(
            [
                np.isin(brute_force_neighbours(vectors, q), ids)
                for q, (ids, _, _) in zip(query_ids, results)
            ]
        )
        >= 0.95
    )
    assert np.mean([n_scanned for *_, n_scanned in results]) <= most_looked_at * 6_000


@pytest.mark.parametrize(("noise", "most_visited"), [(0.2, 0.05), (100.0, 0.9)])
def test_probing_meets_recall_target_and_prunes_buckets_for_clustered_data(
    noise, most_visited
):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((100, 32)).repeat(
        60, axis=0
    ) + noise * rng.standard_normal((6_000, 32))
    embeddings = pa.array(vectors.tolist())
    query_ids = list(range(0, 6_000, 30))
    partitioner = HyperplanePartitioner.fit(embeddings, buckets=1_024)
    prefixes, radii = (
        field.to_numpy() for field in partitioner.place(embeddings).flatten()
    )
    true_neighbours = [brute_force_neighbours(vectors, q) for q in query_ids]
    search_radii = pa.array(
        [
            math.dist(vectors[q], vectors[ids[-1]])
            for q, ids in zip(query_ids, true_neighbours)
        ]
    )
    other_prefixes = partitioner.other_prefixes(
        embeddings.take(query_ids), search_radii, (radii.min(), radii.max()), 0.95
    ).to_pylist()
    probed_buckets = [
        [prefixes[q], *extra_prefixes]
        for q, extra_prefixes in zip(query_ids, other_prefixes)
    ]
    assert (
        np.mean(
            [
                np.isin(prefixes[ids], buckets)
                for ids, buckets in zip(true_neighbours, probed_buckets)
            ]
        )
        >= 0.95
    )
    assert np.mean(list(map(len, probed_buckets))) <= most_visited * 1_024


def test_recall_and_scores_on_stored_embeddings(spark, datasets):
    embedding_rows = (
        spark.read.parquet(str(datasets / "sf0.1" / "embeddings.parquet"))
        .orderBy("vec_id")
        .collect()
    )
    vectors, results = np.array(
        [row.embedding for row in embedding_rows]
    ), nearest_embeddings(spark, str(datasets / "sf0.1"))
    results = results.collect()
    assert sorted(row[:2] for row in results) == [
        (q, rank) for q in range(0, len(embedding_rows), 100) for rank in range(1, 11)
    ]
    for row in results:
        assert row.score == pytest.approx(
            math.dist(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )
    assert (
        np.mean(
            [
                row.vec_id in brute_force_neighbours(vectors, row.query_id)
                for row in results
            ]
        )
        >= 0.95
    )


def test_merging_shards_and_blocks_breaks_ties_by_lowest_id(spark):
    vectors = np.array(
        [[1.0, 1.0] if n % 3 == 0 else [1.0 + n, 2.0] for n in range(90)]
    )
    df = create_local_dataframe(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    assert_same_rows(
        find_nearest_neighbours(df, df, recall=1 - 1e-9, part_rows=40),
        [
            (query_id, rank, vec_id, math.dist(vectors[query_id], vectors[vec_id]))
            for query_id in range(90)
            for rank, vec_id in enumerate(brute_force_neighbours(vectors, query_id), 1)
        ],
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [3.0, 0.0]),
        (1, [0.0, 4.0]),
        (1, [0.0, 4.0]),
        (2, [1.0, 2.0, 3.0]),
    ]
    df = create_local_dataframe(
        spark,
        [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)],
        VECTORS_SCHEMA,
    )
    df = df.withColumns(
        {"shard": lit("extra"), "width": lit("extra"), "score": lit("extra")}
    )
    assert_same_rows(
        find_nearest_neighbours(df, df),
        [(0, 1, 1, 5.0), (0, 2, 1, 5.0), (1, 1, 0, 5.0)],
    )
    assert find_nearest_neighbours(df, df.limit(0)).collect() == []
    assert find_nearest_neighbours(df.limit(0), df).collect() == []
