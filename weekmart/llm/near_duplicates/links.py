"""Verify LSH candidates and cluster similar texts into connected components.

Each bucket's hub is the member with the lowest share of weight in unique shingles. Buckets with the same hub
form a candidate group, so a text is shuffled once per hub rather than once per band. Each group is split into
blocks, whose members are compared with each other and with the hub. This connects a duplicate cluster of any
size in linear time. Only members still outside their group's largest component are then compared with the
other blocks, so no link is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from weekmart.llm.arrays import from_binary, lengths_to_offsets, expand_ranges
from weekmart.operators.graphs import connected_components, relabel_components
from weekmart.scratch import Workspace
from weekmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate shingle limit per block. Blocks of long texts are split further to meet it.
BLOCK_SHINGLES = 500_000

_ALL_BANDS = -1
# Weights are stored as float32, and rounding error must not reject a similarity equal to the threshold.
_ROUNDING_TOLERANCE = 1e-7


def cluster_similar_texts(
    vectors: DataFrame, threshold: float, block_size: int, workspace: Workspace
) -> DataFrame:
    """Return the key (``node``) and connected ``component`` of each text that has a near duplicate."""
    members = workspace.store(
        _build_candidate_groups(vectors, threshold, workspace), "circle-members"
    )
    groups = workspace.store(
        members.groupBy("hub").agg(
            _required_block_count(lit(True), block_size).alias("blocks")
        ),
        "circles",
    )
    components = connected_components(
        _verify(_build_intra_block_cells(members, groups), vectors, threshold)
    )

    multi_block_groups = groups.filter(col("blocks") > 1)
    if multi_block_groups.isEmpty():
        return components
    members = (
        members.join(multi_block_groups, "hub", "left_semi")
        .join(components.toDF("text_key", "label"), "text_key", "left")
        .withColumn("label", coalesce("label", "text_key"))
    )
    cells = _build_cross_block_cells(
        workspace.store(members, "labelled-members"), block_size
    )
    cross_block_edges = workspace.store(
        _verify(cells, vectors, threshold), "further-links"
    )
    if cross_block_edges.isEmpty():
        return components
    # A text with only cross-block edges is its own label and has no existing component to relabel.
    merged = connected_components(cross_block_edges)
    return relabel_components(components, merged).unionByName(
        merged.join(components, "node", "left_anti")
    )


def _build_candidate_groups(
    vectors: DataFrame, threshold: float, workspace: Workspace
) -> DataFrame:
    """Return each ``hub`` with its other members and a ``bands`` bitmask of the hub's buckets each one is in.

    A text's ``handicap`` is its ratio of unique to shared weight. The similarity of two texts is at most
    1 / (1 + the sum of their ratios), and the hub has the lowest ratio. A text whose upper bound with the hub is
    below the threshold therefore matches nothing in the bucket and is pruned. This avoids comparing the many
    pages that only share a template.
    """
    unique_ratio = (col("own_share") / (1 - col("own_share"))).alias("handicap")
    buckets = vectors.select(
        "text_key",
        unique_ratio,
        "n_shingles",
        posexplode("band_keys").alias("band", "bucket"),
    )
    hubs = (
        buckets.groupBy("bucket")
        .agg(
            F.min(struct("handicap", "text_key"))["text_key"].alias("hub"),
            F.min("handicap").alias("hub_handicap"),
            count("*").alias("texts"),
        )
        .filter(col("texts") > 1)
    )
    band_bit = call_function("shiftleft", lit(1).cast("long"), col("band"))
    return (
        buckets.join(workspace.store(hubs, "hubs"), "bucket")
        .filter(col("text_key") != col("hub"))
        .filter(
            1 / (1 + col("handicap") + col("hub_handicap"))
            >= threshold - _ROUNDING_TOLERANCE
        )
        .groupBy("hub", "text_key", "n_shingles")
        .agg(bit_or(band_bit).alias("bands"))
    )


def _required_block_count(condition: Column, block_size: int) -> Column:
    """Return an aggregate expression for the number of blocks needed by members matching ``condition``."""
    total_shingles = F.sum(when(condition, col("n_shingles")))
    return ceil(
        greatest(count_if(condition) / block_size, total_shingles / BLOCK_SHINGLES)
    )


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("text_key"), block_count_col)


def _build_intra_block_cells(members: DataFrame, groups: DataFrame) -> DataFrame:
    members = members.join(groups, "hub").select(
        "hub", "text_key", "bands", _assign_block("blocks").alias("cell")
    )
    hubs = groups.select(
        "hub", "hub", lit(_ALL_BANDS), explode(sequence(lit(0), col("blocks") - 1))
    )
    return members.union(hubs).withColumns(
        {"label": col("text_key"), "asks": lit(True)}
    )


def _build_cross_block_cells(members: DataFrame, block_size: int) -> DataFrame:
    """Assign members to cells, one per pair of blocks to compare.

    Members outside a group's largest component fill its first blocks. Each of those blocks is paired with
    itself and every later block.
    """
    component_sizes = members.groupBy("hub", "label").count()
    largest = component_sizes.groupBy("hub").agg(
        F.max(struct("count", "label"))["label"].alias("largest")
    )
    members = members.join(largest, "hub")
    is_outside = col("label") != col("largest")
    groups = members.groupBy("hub").agg(
        _required_block_count(is_outside, block_size).alias("outer"),
        _required_block_count(~is_outside, block_size).alias("inner"),
    )

    block_id = when(is_outside, _assign_block("outer")).otherwise(
        col("outer") + _assign_block("inner")
    )
    num_paired_blocks = col("outer") + when(is_outside, col("inner")).otherwise(0)
    cell = struct(
        least(block_id, "other").alias("asking"),
        greatest(block_id, "other").alias("asked"),
    )
    return (
        members.join(groups.filter(col("outer") > 0), "hub")
        .withColumn("other", explode(sequence(lit(0), num_paired_blocks - 1)))
        .select(
            "hub",
            "text_key",
            "bands",
            cell.alias("cell"),
            "label",
            (block_id <= col("other")).alias("asks"),
        )
    )


def _verify(cells: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    return (
        cells.join(vectors.select("text_key", "shingles", "weights"), "text_key")
        .groupBy("hub", "cell")
        .applyInArrow(
            lambda cell: _find_spanning_edges(cell, threshold),
            "source binary, target binary",
        )
    )


def _find_spanning_edges(cell: pa.Table, threshold: float) -> pa.Table:
    """Return a spanning forest over the labels of a cell's similar texts, skipping pairs already connected."""
    cell = cell.sort_by(
        [("asks", "descending"), ("bands", "ascending"), ("text_key", "ascending")]
    )
    shingles, offsets = from_binary(cell["shingles"], np.uint64)
    weights = from_binary(cell["weights"], np.float32)[0].astype(np.float64)
    vocabulary, shingles = np.unique(shingles, return_inverse=True)
    lengths = np.diff(offsets)
    totals = np.add.reduceat(weights, offsets[:-1])
    bands = cell["bands"].to_numpy()
    labels = cell["label"].combine_chunks().dictionary_encode()
    components = labels.indices.to_numpy().copy()
    num_queries = int(cell["asks"].to_numpy().sum())

    sources = []
    targets = []
    dense_weights = np.zeros(len(vocabulary))
    for query in range(num_queries):
        is_candidate = (components != components[query]) & (bands & bands[query] != 0)
        is_candidate[: query + 1 if num_queries == len(cell) else num_queries] = False
        if not len(candidates := np.flatnonzero(is_candidate)):
            continue
        query_slice = slice(offsets[query], offsets[query + 1])
        candidate_positions = expand_ranges(offsets[candidates], lengths[candidates])
        dense_weights[shingles[query_slice]] = weights[query_slice]
        min_weights = np.minimum(
            dense_weights[shingles[candidate_positions]], weights[candidate_positions]
        )
        dense_weights[shingles[query_slice]] = 0
        intersection = np.add.reduceat(
            min_weights, lengths_to_offsets(lengths[candidates])[:-1]
        )
        similarity = intersection / (totals[query] + totals[candidates] - intersection)

        matched_components = np.unique(
            components[candidates[similarity >= threshold - _ROUNDING_TOLERANCE]]
        )
        sources.extend(matched_components)
        targets.extend([components[query]] * len(matched_components))
        components[np.isin(components, matched_components)] = components[query]
    edges = {"source": sources, "target": targets}
    return pa.table(
        {
            name: labels.dictionary.take(np.array(indices, int))
            for name, indices in edges.items()
        }
    )
