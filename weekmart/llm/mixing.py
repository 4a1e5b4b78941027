"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

Sampling a source for 1.4 epochs gives every document one copy and a 40% probability of a second. Independent
Bernoulli sampling would miss the target by many documents. Instead, two documents with fractional copy counts
randomly redistribute their expected words until one count is an integer, and the other document is paired with
the next. Each step preserves the marginal probabilities and the total, so a source misses its target by less
than one document.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from weekmart.llm.columns import WORD_PATTERN, document_key, row_struct, text_or_empty
from weekmart.llm.steps import hint_sort_merge_join
from weekmart.operators.sequences import sum_preceding
from weekmart.scratch import Workspace, materialize
from weekmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Average number of documents per node of the reduction tree.
FAN_IN = 4096


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last.

    Each task numbers its own range partition of sources, so this scales to one source per website.
    """
    sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    sources = materialize(sources.withColumn("range", spark_partition_id()), "sources")
    offsets = (
        sources.groupBy("range")
        .count()
        .select("range", sum_preceding("count", [], ["range"]).alias("before"))
    )
    index = (
        col("before")
        + row_number().over(
            Window.partitionBy("range").orderBy(asc_nulls_last("source"))
        )
        - 1
    )
    weight = get(
        lit([float(weight) for weight in weights]), (index % len(weights)).cast("int")
    )
    return sources.join(offsets, "range").select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many ``copies`` of each ``(doc_id, text, source)`` document to include in the mix.

    A budget of ``total_share`` times the corpus word count is allocated by ``(source, weight)``. Each source is
    capped at ``max_epochs`` times its own word count, and the excess is redistributed. The result has one row per
    ``document`` and ``source``, with its ``size`` in words and its source's ``source_size`` and ``target``.

    Null is treated as a regular source, and sources without a positive weight get no copies. Null, empty or
    blank texts have no words and get no copies. Rows with the same id, text and source count as one document:
    ``repeats`` is the row count, and ``copies`` applies to each row. Other columns are ignored. The result
    depends on ``seed`` but not on partitioning, and empty input yields an empty plan. Texts are never truncated.
    """
    if fan_in < 2:
        raise ValueError("at least two documents must meet in a node")
    with Workspace(docs.sparkSession) as workspace:
        word_count = (
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
        )
        doc_sizes = docs.select(document_key(), _source_join_key(), word_count)
        doc_sizes = workspace.store(
            doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("repeats")),
            "sizes",
        )
        sources = workspace.store(
            _aggregate_source_totals(doc_sizes, weights), "sources"
        )
        sources = sources.withColumn(
            "target", _allocate_word_targets(sources, total_share, max_epochs)
        )

        epochs = when(col("size") > 0, col("target") / col("source_size")).otherwise(
            0.0
        )
        pending = doc_sizes.join(sources, "origin").withColumns(
            {"copies": epochs, "nodes": col("documents")}
        )
        rounded, (max_source_docs,) = (
            [],
            sources.agg(zeroifnull(F.max("documents"))).first(),
        )
        while not rounded or fan_in ** len(rounded) < max_source_docs:
            level = workspace.store(
                _reduce_tree_level(pending, fan_in, seed, len(rounded)),
                f"level-{len(rounded)}",
            )
            rounded.append(level.filter(col("copies") == floor("copies")))
            pending = level.filter(col("copies") != floor("copies"))

        plan = rounded.pop()
        for level in rounded:
            plan = plan.union(level)
        columns = [
            "document",
            "origin.source",
            "repeats",
            "size",
            "source_size",
            "target",
        ]
        return materialize(plan.select(*columns, col("copies").cast("int")), "mix")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` by its copy count from ``plan_mix``, keeping all columns."""
    copies = plan.filter(col("copies") > 0).select(
        "document", _source_join_key(), "copies"
    )
    sampled = docs.select(row_struct(), document_key(), _source_join_key()).join(
        hint_sort_merge_join(copies), ["document", "origin"]
    )
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("origin")


def _aggregate_source_totals(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    totals = doc_sizes.groupBy("origin").agg(
        F.sum(col("size") * col("repeats")).alias("source_size"),
        count("*").alias("documents"),
    )
    return totals.join(weights, "origin", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )


def _allocate_word_targets(
    sources: DataFrame, total_share: float, max_epochs: int
) -> Column:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources absorb the excess."""
    word_cap = col("source_size") * float(max_epochs)
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = word_cap < col("weight") * words_per_weight
        remaining_words, remaining_weight, num_capped = sources.agg(
            F.sum("source_size") * total_share
            - F.sum(when(is_capped, word_cap).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(is_capped),
        ).first()
        if num_capped == prev_num_capped or not remaining_weight:
            return least(word_cap, col("weight") * words_per_weight)
        words_per_weight = max(words_per_weight, remaining_words / remaining_weight)
        prev_num_capped = num_capped


def _reduce_tree_level(
    pending: DataFrame, fan_in: int, seed: int, height: int
) -> DataFrame:
    """Reduce one tree level. Each node leaves at most one fractional copy count, and a source's root leaves none."""

    def seeded_hash(salt: str) -> Column:
        return xxhash64(lit(salt), lit(seed), lit(height), "document", "origin")

    nodes = pending.withColumn("nodes", ceil(col("nodes") / fan_in)).withColumns(
        {
            "node": pmod(seeded_hash("node"), "nodes"),
            "turn": seeded_hash("turn"),
            "draw": shiftrightunsigned(seeded_hash("draw"), 11) / float(1 << 53),
        }
    )
    return nodes.groupBy("origin", "node").applyInArrow(
        _round_node_copies, nodes.schema
    )


def _round_node_copies(node: pa.Table) -> pa.Table:
    # Process long documents first, so the one left with a fractional count tends to be short.
    node = node.sort_by([("size", "descending"), ("turn", "ascending")])
    base_copies, probs = divmod(node["copies"].to_numpy(), 1)
    word_counts = node["size"].to_numpy() * node["repeats"].to_numpy()
    is_root = node["nodes"][0].as_py() == 1
    probs = pivotal_round(
        probs.tolist(), word_counts.tolist(), node["draw"].to_pylist(), is_root
    )
    return node.set_column(
        node.column_names.index("copies"), "copies", pa.array(base_copies + probs)
    )


def pivotal_round(
    probs: list[float], sizes: list[int], draws: list[float], round_last: bool
) -> list[float]:
    """Round all but one probability to 0 or 1, preserving each expectation and the size-weighted sum.

    ``draws`` are uniform in [0, 1). With ``round_last``, the remaining probability is rounded by a Bernoulli trial.
    """
    probs = list(probs)
    fractional_indices = [index for index, prob in enumerate(probs) if 0 < prob < 1]
    if not fractional_indices:
        return probs
    pivot, *candidates = fractional_indices
    for candidate in candidates:
        pivot_mass = probs[pivot] * sizes[pivot]
        candidate_mass = probs[candidate] * sizes[candidate]
        gain = min(sizes[pivot] - pivot_mass, candidate_mass)
        loss = min(pivot_mass, sizes[candidate] - candidate_mass)
        receiver, donor = (
            (pivot, candidate)
            if draws[candidate] * (gain + loss) < loss
            else (candidate, pivot)
        )
        if pivot_mass + candidate_mass >= sizes[receiver]:
            probs[receiver], pivot, residual = (
                1.0,
                donor,
                pivot_mass + candidate_mass - sizes[receiver],
            )
        else:
            probs[donor], pivot, residual = 0.0, receiver, pivot_mass + candidate_mass
        probs[pivot] = min(residual / sizes[pivot], 1.0)
    if round_last:
        probs[pivot] = float(draws[fractional_indices[0]] < probs[pivot])
    return probs
