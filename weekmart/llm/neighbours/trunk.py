"""Partition vectors into index buckets by the hash prefix that all trees share."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from weekmart.llm.neighbours.forest import max_search_angle
from weekmart.session import register_pickle_by_value

register_pickle_by_value(__name__)


class HyperplanePartitioner(NamedTuple):
    """Assigns vectors to buckets using ``bits`` random hyperplanes through a centre.

    There is one centre per embedding dimension, defaulting to the origin.
    """

    bits: int
    centres: dict[int, np.ndarray]

    @classmethod
    def fit(cls, sample: pa.Array, buckets: int) -> HyperplanePartitioner:
        """Build a partitioner with at least ``buckets`` buckets, centred on the sample mean."""
        centres = {
            vectors.shape[1]: vectors.mean(axis=0)
            for _, vectors in group_by_dimension(sample)
        }
        return cls(max(buckets - 1, 0).bit_length(), centres)

    def place(self, vectors: pa.Array) -> pa.Array:
        """Return a struct of each vector's bucket ``prefix`` and ``radius`` (its distance from the centre)."""
        margins, radii = self._margins(vectors)
        return pa.StructArray.from_arrays(
            [self._prefixes(margins), radii], ["prefix", "radius"]
        )

    def other_prefixes(
        self,
        queries: pa.Array,
        max_distances: pa.Array,
        radius_range: tuple[float, float],
        recall: float,
    ) -> pa.Array:
        """Return the prefixes of the additional buckets to probe for each query.

        A row within the query's maximum distance is in one of these or the primary bucket with probability ``recall``.
        """
        margins, query_radii = self._margins(queries)
        probe_prefixes = [
            prefix
            ^ _multi_probe_bit_flips(
                margin / (radius or 1),
                max_search_angle(radius, max_distance, radius_range),
                1 - recall,
            )
            for prefix, margin, radius, max_distance in zip(
                self._prefixes(margins), margins, query_radii, max_distances.to_numpy()
            )
        ]
        return pa.array(probe_prefixes, pa.list_(pa.int64()))

    def _margins(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        margins = np.empty((len(vectors), self.bits))
        radii = np.empty(len(vectors))
        for row_indices, matrix in group_by_dimension(vectors):
            centred = matrix - self.centres.get(matrix.shape[1], 0)
            margins[row_indices] = centred @ np.random.RandomState(1).standard_normal(
                (matrix.shape[1], self.bits)
            )
            radii[row_indices] = np.linalg.norm(centred, axis=1)
        return margins, radii

    def _prefixes(self, margins: np.ndarray) -> np.ndarray:
        return (margins > 0) @ (1 << np.arange(self.bits))


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension, yielding each group's row indices and its float64 matrix."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        row_indices = np.flatnonzero(dimensions == dimension)
        yield row_indices, vectors.take(row_indices).flatten().to_numpy().astype(
            np.float64
        ).reshape(-1, dimension)


def _multi_probe_bit_flips(
    margins: np.ndarray, angle: float, max_miss_prob: float
) -> np.ndarray:
    """Return the multi-probe LSH bit-flip masks for a row at ``angle`` from the query (Lv et al., 2007).

    The further the query is from a hyperplane, the less likely a nearby row is to differ in that bit. The least
    likely masks are pruned, up to a total probability of ``max_miss_prob``.
    """
    masks, probs = np.zeros(1, np.int64), np.ones(1)
    for bit, margin in enumerate(margins):
        masks = np.append(masks, masks | 1 << bit)
        if angle < math.pi / 2:
            flip_prob = (
                math.erfc(abs(margin) / math.tan(max(angle, 1e-6)) / math.sqrt(2)) / 2
            )
            probs = np.append(probs * (1 - flip_prob), probs * flip_prob)
            order = np.argsort(-probs, kind="stable")
            num_masks = (
                np.searchsorted(
                    np.cumsum(probs[order]),
                    1 - max_miss_prob * (bit + 1) / len(margins),
                )
                + 1
            )
            masks = masks[order[:num_masks]]
            probs = probs[order[:num_masks]]
    return masks[masks > 0]
