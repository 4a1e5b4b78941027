"""Distributed approximate nearest neighbour search by Euclidean distance, using an LSH forest.

All trees share their first few hash bits, which assign each row to one bucket (see ``trunk``). Large buckets
are split into shards, each with its own ``forest``. A query first searches its primary bucket. The k-th nearest
distance found there determines which other buckets may contain a closer row, and only those are probed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    dense_rank,
    exists,
    explode,
    forall,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from weekmart.llm.neighbours.forest import PrefixForest
from weekmart.llm.neighbours.trunk import HyperplanePartitioner, group_by_dimension
from weekmart.llm.steps import stored_steps
from weekmart.scratch import Workspace, materialize
from weekmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Average size of an index shard or query block. High-dimensional vectors hit the component limit with fewer rows.
PART_ROWS = 32_768
PART_COMPONENTS = 1 << 22

# Maximum number of rows sampled to centre the partitioner. This only affects how balanced the buckets are.
SAMPLE_ROWS = 1_024

_BUCKET_COLUMNS = ["width", "prefix"]
_MATCHES_ARROW_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "query_hash": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    part_rows: int = PART_ROWS,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have columns ``(vec_id, embedding)``. The score is the exact distance in double precision, and
    ties are broken by the smaller id. Each true neighbour is found with a probability of at least ``recall``.

    Rows are dropped if the id is null, or if the vector is null, all zero or has a null or non-finite component.
    A query's candidates are the rows with the same dimension and a different id; if there are fewer than ``k``,
    all are returned. Duplicate rows count as separate candidates but are deduplicated as queries, and different
    vectors that share an id are ranked separately. Other columns are ignored, and empty input gives an empty result.

    Each task holds at most one shard and one query block, however many rows share a bucket or a vector.
    """
    vectors = _filter_valid_vectors(vectors)
    recall_per_step = (1 + recall) / 2
    sample = (
        vectors.orderBy("row_hash")
        .limit(SAMPLE_ROWS)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    partitioner = HyperplanePartitioner.fit(
        sample, buckets=vectors.agg(_required_partition_count(part_rows)).first()[0]
    )

    @arrow_udf("prefix long, radius double")
    def assign_bucket(embeddings: pa.Array) -> pa.Array:
        return partitioner.place(embeddings)

    def add_bucket_columns(df: DataFrame) -> DataFrame:
        return df.withColumn("place", assign_bucket("embedding")).select(
            *df.columns, "place.*"
        )

    with stored_steps(vectors.sparkSession) as workspace:
        index = workspace.store(
            add_bucket_columns(_limit_duplicate_vectors(vectors, k)), "index"
        )
        radius_range = tuple(
            index.agg(zeroifnull(F.min("radius")), zeroifnull(F.max("radius"))).first()
        )

        @arrow_udf("array<long>")
        def get_probe_prefixes(
            embeddings: pa.Array, max_distances: pa.Array
        ) -> pa.Array:
            return partitioner.other_prefixes(
                embeddings, max_distances, radius_range, recall_per_step
            )

        def search(probes: DataFrame) -> DataFrame:
            return _search_buckets(
                probes, index, k, recall_per_step, part_rows, workspace
            )

        queries = workspace.store(
            add_bucket_columns(_filter_valid_vectors(queries).distinct()), "queries"
        )
        primary_matches = workspace.store(
            _rank_top_k(search(queries.withColumn("reach", lit(math.inf))), k),
            "at-home",
        )
        kth_distances = primary_matches.where(col("rank") == k).select(
            "query_id", "query_hash", "score"
        )
        probes = (
            queries.join(
                kth_distances.toDF("vec_id", "row_hash", "reach"),
                ["vec_id", "row_hash"],
                "left",
            )
            .fillna(math.inf, "reach")
            .withColumn("prefixes", get_probe_prefixes("embedding", "reach"))
        )
        probe_matches = search(
            workspace.store(probes, "visits")
            .withColumn("prefix", explode("prefixes"))
            .drop("prefixes")
        )
        nearest = _rank_top_k(primary_matches.drop("rank").union(probe_matches), k)
        return materialize(
            nearest.select("query_id", "rank", "vec_id", "score"), "neighbours"
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return df.where(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    ).select(
        col("vec_id").cast("long").alias("vec_id"),
        "embedding",
        size("embedding").alias("width"),
        xxhash64("vec_id", "embedding").alias("row_hash"),
    )


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector. Ties go to the smaller id, so results are unchanged."""
    duplicate_rank = dense_rank().over(
        Window.partitionBy(xxhash64("embedding"), "embedding").orderBy("vec_id")
    )
    return (
        vectors.withColumn("copy", duplicate_rank)
        .where(col("copy") <= k + 1)
        .drop("copy")
    )


def _required_partition_count(part_rows: int) -> Column:
    """Return an aggregate expression for the number of shards or blocks a group of rows needs."""
    return ceil(greatest(count("*") / part_rows, F.sum("width") / PART_COMPONENTS))


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id", "query_hash").orderBy("score", "vec_id")
    )
    return matches.withColumn("rank", rank).where(col("rank") <= k)


def _search_buckets(
    probes: DataFrame,
    index: DataFrame,
    k: int,
    recall: float,
    part_rows: int,
    workspace: Workspace,
) -> DataFrame:
    """Search each probed bucket by pairing every query block with every index shard in that bucket."""
    shard_counts = index.groupBy(*_BUCKET_COLUMNS).agg(
        _required_partition_count(part_rows).alias("shards")
    )
    block_counts = probes.groupBy(*_BUCKET_COLUMNS).agg(
        _required_partition_count(part_rows).alias("blocks")
    )
    buckets = workspace.store(
        shard_counts.join(block_counts, _BUCKET_COLUMNS), "buckets"
    )
    (num_groups,) = buckets.agg(
        zeroifnull(F.sum(col("shards") * col("blocks")))
    ).first()

    def salt_and_group(df: DataFrame, salt_col: str, replicate_col: str) -> GroupedData:
        group_keys = [*_BUCKET_COLUMNS, "shard", "block"]
        return (
            df.join(buckets, _BUCKET_COLUMNS)
            .withColumn(salt_col, pmod("row_hash", f"{salt_col}s"))
            .withColumn(
                replicate_col, explode(sequence(lit(0), col(f"{replicate_col}s") - 1))
            )
            .drop("shards", "blocks")
            .repartition(2 * num_groups + 1, *group_keys)
            .groupBy(*group_keys)
        )

    return (
        salt_and_group(probes, "block", "shard")
        .cogroup(salt_and_group(index, "shard", "block"))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, recall),
            from_arrow_schema(_MATCHES_ARROW_SCHEMA),
        )
    )


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, recall: float
) -> pa.Table:
    if not len(queries) or not len(shard):
        return _MATCHES_ARROW_SCHEMA.empty_table()
    shard = shard.sort_by("row_hash")
    forest = PrefixForest(shard["vec_id"].to_numpy(), _to_matrix(shard))
    query_vectors = _to_matrix(queries)
    search_args = zip(
        queries["vec_id"].to_numpy(),
        query_vectors,
        forest.hash_strings(query_vectors),
        queries["reach"].to_numpy(),
    )
    ids, distances, _ = zip(
        *(
            forest.search(*query, k, recall, max_distance)
            for *query, max_distance in search_args
        )
    )
    query_keys = queries.select(["vec_id", "row_hash"]).take(
        np.repeat(np.arange(len(ids)), list(map(len, ids)))
    )
    return pa.table(
        [*query_keys.columns, np.concatenate(ids), np.concatenate(distances)],
        schema=_MATCHES_ARROW_SCHEMA,
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    ((_, matrix),) = group_by_dimension(table["embedding"].combine_chunks())
    return matrix
