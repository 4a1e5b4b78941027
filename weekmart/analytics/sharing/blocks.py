"""Comparing a block of learners who seek partners at one place with a block of those who are there.

A cell has a row per learner and role. Its ``solves`` are ordered from the quietest, and ``own`` numbers, from
1, those that make the place. Pairs stay inside the task; only counts and links between labels leave it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weekmart.session import register_pickle_by_value

register_pickle_by_value(__name__)


def count_partners(cell: pa.Table, reach: int, min_tasks: int) -> pa.Table:
    """Per linked ``node``, its ``partners`` in this cell, twins included, and the least of them as a ``label``."""
    seekers, others, is_link = _compute_adjacency(cell, reach, min_tasks)
    found = []
    for learners, partners, links in (
        (seekers, others, is_link),
        (others, seekers, is_link.T),
    ):
        linked = np.flatnonzero(links.any(axis=1))
        least = links[linked].argmax(axis=1) if len(linked) else linked
        counts = links[linked] @ partners["twins"].to_numpy()
        found.append(
            {
                "node": learners["node"].take(linked),
                "partners": counts,
                "label": partners["node"].take(least),
            }
        )
    return pa.concat_tables(map(pa.table, found))


def find_label_edges(cell: pa.Table, reach: int, min_tasks: int) -> pa.Table:
    """Each ``source`` and ``target`` pair of different labels between whose learners this cell has a link."""
    if len(cell["label"].unique()) == 1:
        cell = cell.slice(0, 0)
    seekers, others, is_link = _compute_adjacency(cell, reach, min_tasks)
    labels = cell["label"].unique()
    asking, asked = (
        pc.index_in(side["label"], labels).to_numpy().astype(np.int64)
        for side in (seekers, others)
    )
    rows, columns = np.nonzero(is_link & (asking[:, None] != asked))
    sources, targets = np.divmod(
        np.unique(asking[rows] * len(labels) + asked[columns]), len(labels)
    )
    return pa.table({"source": labels.take(sources), "target": labels.take(targets)})


def _compute_adjacency(
    cell: pa.Table, reach: int, min_tasks: int
) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """The seekers and the others, each by node, and which of their pairs are links that count in this cell.

    Two learners may meet at many places and in either role. Their link counts where the one who comes first
    is the seeker, at the place of that seeker's quietest solves among those close to the other's.
    """
    cell = cell.sort_by("node").combine_chunks()
    is_seeker = cell["is_seeker"].to_numpy()
    seekers = cell.filter(is_seeker)
    others = cell.filter(~is_seeker)
    turn = (
        pc.rank(cell["node"], tiebreaker="dense").to_numpy()
        + len(cell) * ~cell["is_direct"].to_numpy()
    )
    is_link = turn[is_seeker][:, None] < turn[~is_seeker]
    if not is_link.any():
        return seekers, others, is_link

    times, quietness = _build_task_matrices(cell["solves"].combine_chunks())
    own = seekers["own"].combine_chunks().flatten().to_numpy().reshape(len(seekers), -1)
    seeker_times = times[:, is_seeker]
    other_times = times[:, ~is_seeker]
    seeker_quietness = quietness[:, is_seeker]
    seeker_has = seeker_quietness > 0
    other_has = quietness[:, ~is_seeker] > 0
    together = np.zeros(is_link.shape, np.int32)
    for task in np.flatnonzero(seeker_has.any(axis=1) & other_has.any(axis=1)):
        rows = np.flatnonzero(seeker_has[task])
        at = seeker_times[task, rows, None]
        rank = seeker_quietness[task, rows, None]
        is_close = (
            other_has[task]
            & (other_times[task] >= at - reach)
            & (other_times[task] <= at + reach)
        )
        together[rows] += is_close
        is_own = (rank == own[rows]).any(axis=1)[:, None]
        is_later = (rank > own[rows]).all(axis=1)[:, None]
        is_link[rows] &= is_later | (is_close == is_own)
    return seekers, others, is_link & (together >= min_tasks)


def _build_task_matrices(solves: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Two ``(tasks, learners)`` matrices: the time of each solve, and its quietness, which is 0 without one."""
    learners = solves.value_parent_indices().to_numpy()
    flat = solves.flatten()
    tasks = flat.field("task").dictionary_encode()
    times, quietness = np.zeros((2, len(tasks.dictionary), len(solves)), np.int64)
    times[tasks.indices.to_numpy(), learners] = flat.field("micros").to_numpy()
    quietness[tasks.indices.to_numpy(), learners] = flat.field("quietness").to_numpy()
    return times, quietness
