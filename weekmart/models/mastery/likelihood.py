"""The likelihood of many candidate parameters, from one pass over the stored pieces.

The likelihood of a sequence is a sum over the submit after which mastery came. Relative to a master giving
the same answers, the term for mastery after submit n, with r of those n right, is

    (1 - start) * (1 - learn)^(n - 1) * learn * (guess / (1 - slip))^r * ((1 - guess) / slip)^(n - r)

It depends only on those two counts, so terms can be added in any order. Even the sequence of a shared
login is therefore spread over many tasks, and is never cut short.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, log, posexplode, when

from weekmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A task works on this many pieces at a time, which keeps its matrices to a few megabytes.
_CHUNK_BATCH_SIZE = 64


def compute_log_likelihoods(
    pieces: DataFrame, candidates: Mapping[str, np.ndarray], totals: Mapping[str, Row]
) -> dict[str, np.ndarray]:
    """For each course, the log-likelihood of each candidate: a row of start, learn, guess and slip.

    ``totals`` has each course's ``rights`` and ``wrongs``.
    """
    values = {}
    for course, log_ratios in _compute_log_ratios(pieces, candidates).items():
        *_, slip = candidates[course].T
        as_masters = totals[course].rights * np.log(1 - slip) + totals[
            course
        ].wrongs * np.log(slip)
        values[course] = as_masters + log_ratios
    return values


def _compute_log_ratios(
    pieces: DataFrame, candidates: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """For each course, each candidate's log-likelihood less that of everyone being a master throughout."""
    parts = pieces.mapInArrow(
        lambda batches: _compute_partition_terms(batches, candidates),
        "course string, learner string, terms array<double>",
    )
    # A split sequence has a term from each partition that holds some of it. They add up as probabilities.
    is_whole = col("learner").isNull()
    term = col("term")
    top = col("top")
    totals = (
        parts.select(
            "course", "learner", posexplode("terms").alias("candidate", "term")
        )
        .withColumn(
            "top",
            F.max(term).over(Window.partitionBy("course", "candidate", "learner")),
        )
        .groupBy("course", "candidate", "learner", "top")
        .agg(
            when(is_whole, F.sum(term))
            .otherwise(top + log(F.sum(exp(term - top))))
            .alias("term")
        )
        .groupBy("course", "candidate")
        .sum("term")
    )
    values = {name: np.zeros(len(points)) for name, points in candidates.items()}
    for name, candidate, total in totals.collect():
        values[name][candidate] = total
    return values


def _compute_partition_terms(
    batches: Iterator[pa.RecordBatch], candidates: Mapping[str, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Per course, the summed log-ratio of whole sequences; per split sequence, its share of one."""
    for batch in batches:
        for name in candidates.keys() & pc.unique(batch["course"]).to_pylist():
            pieces = batch.filter(pc.equal(batch["course"], name))
            blocks = (
                pieces.slice(at, _CHUNK_BATCH_SIZE)
                for at in range(0, len(pieces), _CHUNK_BATCH_SIZE)
            )
            mass = np.hstack(
                [_compute_log_mass(block, candidates[name]) for block in blocks]
            )
            runs = pc.run_end_encode(pieces["learner"])
            starts = np.r_[0, runs.run_ends.to_numpy()[:-1]]
            terms = np.where(
                runs.values.is_null().to_numpy(zero_copy_only=False),
                np.add.reduceat(mass * pieces["copies"].to_numpy(), starts, axis=1),
                _log_sum_exp(mass, starts),
            )
            yield pa.record_batch(
                {
                    "course": [name] * len(starts),
                    "learner": runs.values,
                    "terms": list(terms.T),
                }
            )


def _compute_log_mass(pieces: pa.RecordBatch, candidates: np.ndarray) -> np.ndarray:
    """Per candidate and piece: the log of the summed terms in which mastery comes within the piece.

    Terms are relative to the likelihood of a master giving the same answers. The first piece also has the
    term for starting as a master.
    """
    sizes = pieces["outcomes"].value_lengths().to_numpy()
    right = pieces["outcomes"].flatten().to_numpy(zero_copy_only=False)
    before, is_last = (
        pieces[name].to_numpy(zero_copy_only=False) for name in ("before", "is_last")
    )
    starts = sizes.cumsum() - sizes
    submits = np.arange(1, len(right) + 1) + np.repeat(before - starts, sizes)
    rights = right.cumsum()
    rights += np.repeat(pieces["rights"].to_numpy() - (rights - right)[starts], sizes)
    # Whether mastery comes after the very last submit is never seen.
    learns = np.ones(len(right))
    learns[(starts + sizes - 1)[is_last]] = 0

    start, learn, guess, slip = candidates.T
    factors = np.log(
        [1 - start, 1 - learn, learn, guess / (1 - slip), (1 - guess) / slip]
    )
    powers = np.array(
        [np.ones(len(right)), submits - 1, learns, rights, submits - rights]
    )
    mass = _log_sum_exp(factors.T @ powers, starts)
    return np.where(before == 0, np.logaddexp(mass, np.log(start)[:, None]), mass)


def _log_sum_exp(terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """log(sum(exp(terms))) over each run of columns."""
    top = np.maximum.reduceat(terms, starts, axis=1)
    scaled = np.exp(
        terms - np.repeat(top, np.diff(starts, append=terms.shape[1]), axis=1)
    )
    return top + np.log(np.add.reduceat(scaled, starts, axis=1))
