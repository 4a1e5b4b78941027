"""Split learners' sequences of submit outcomes into chunks that can be scored in any order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from weekmart.analytics.pace import filter_timed_attempts
from weekmart.analytics.tasks import ATTEMPT_ORDER
from weekmart.functions.flags import is_submit
from weekmart.functions.passback import course, with_required_passback_fields
from weekmart.operators.sequences import slice_sequences, sum_preceding
from weekmart.operators.sizing import ensure_parallelism
from weekmart.scratch import materialize

# Maximum number of submits per chunk.
MAX_CHUNK_SUBMITS = 256

_SEQUENCE_KEYS = ("course", "lti_user_id")
_SLICE_KEYS = (*_SEQUENCE_KEYS, "slice")


def build_sequence_chunks(raw_df: DataFrame) -> DataFrame:
    """Materialize each learner's graded submits per ``course`` as chunks of bounded length.

    Each chunk has its ``outcomes``, the number of preceding submits (``before``), how many of those were
    correct (``rights``), and an ``is_last`` flag. Single-chunk sequences have a null ``learner`` and are
    deduplicated, with the number of occurrences in ``copies``.
    """
    chunks_df = _add_sequence_offsets(materialize(_chunk_slices(raw_df), "pieces"))
    learner = when(col("before") + col("after") > 0, col("lti_user_id")).alias(
        "learner"
    )
    is_last = (col("after") == 0).alias("is_last")
    grouped_chunks = chunks_df.groupBy(
        "course", learner, "before", "rights", is_last, "outcomes"
    )
    deduplicated_df = materialize(
        grouped_chunks.agg(count("*").alias("copies")), "pieces"
    )
    partitioned_df = ensure_parallelism(
        deduplicated_df, "learner", "before", "outcomes"
    )
    return materialize(
        partitioned_df.sortWithinPartitions("course", "learner"), "pieces"
    )


def _chunk_slices(raw_df: DataFrame) -> DataFrame:
    """Split sequence slices into chunks, with ``submits`` and ``rights`` counts and ``in_slice`` offsets."""
    graded_df = filter_timed_attempts(raw_df).filter(
        is_submit() & col("is_correct").isNotNull()
    )
    submits_df = with_required_passback_fields(graded_df, course=course()).select(
        *_SEQUENCE_KEYS, *ATTEMPT_ORDER, "is_correct"
    )
    return (
        slice_sequences(submits_df, _SEQUENCE_KEYS, ATTEMPT_ORDER)
        .withColumn(
            "number",
            row_number().over(Window.partitionBy(*_SLICE_KEYS).orderBy(*ATTEMPT_ORDER)),
        )
        .groupBy(
            *_SLICE_KEYS,
            "is_split",
            ceil(col("number") / MAX_CHUNK_SUBMITS).alias("piece"),
        )
        .agg(
            sort_array(collect_list(struct("number", "is_correct")))[
                "is_correct"
            ].alias("outcomes"),
            count("*").alias("submits"),
            count_if("is_correct").alias("rights"),
        )
        .withColumn("in_slice", _compute_offsets(_SLICE_KEYS, "piece"))
    )


def _add_sequence_offsets(chunks_df: DataFrame) -> DataFrame:
    """Compute each chunk's offsets in its sequence by adding its slice's offsets to its ``in_slice`` offsets."""
    slice_offsets_df = (
        chunks_df.filter("is_split")
        .groupBy(*_SLICE_KEYS)
        .agg(F.sum("submits").alias("submits"), F.sum("rights").alias("rights"))
        .select(
            *_SLICE_KEYS, _compute_offsets(_SEQUENCE_KEYS, "slice").alias("of_slice")
        )
    )
    chunk_offsets = col("in_slice")
    slice_offsets = col("of_slice")
    offsets = {
        name: chunk_offsets[name] + zeroifnull(slice_offsets[name])
        for name in ("before", "rights", "after")
    }
    return chunks_df.join(
        materialize(slice_offsets_df, "slices"), list(_SLICE_KEYS), "left"
    ).withColumns(offsets)


def _compute_offsets(partition_cols: Sequence[str], order_col: str) -> Column:
    """Count the submits ``before`` and ``after`` each row in its group, and the correct ones before it (``rights``)."""
    submits_before = sum_preceding("submits", partition_cols, [order_col])
    submits_after = (
        F.sum("submits").over(Window.partitionBy(*partition_cols))
        - submits_before
        - col("submits")
    )
    correct_before = sum_preceding("rights", partition_cols, [order_col])
    return struct(
        submits_before.alias("before"),
        correct_before.alias("rights"),
        submits_after.alias("after"),
    )
