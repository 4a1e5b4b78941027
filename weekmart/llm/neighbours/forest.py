"""An LSH forest over one shard of vectors (Bawa et al., 2005).

Each tree is a sorted array of hashes with one bit per random hyperplane. A search starts at the longest prefix
matched in any tree, then shortens it one bit at a time across all trees to collect more candidates. It stops
once any closer row would have been found with the target probability (Aumüller et al., 2019). There is thus no
candidate limit and nothing to tune: clustered data is searched quickly, and unclustered data more exhaustively.
"""

from __future__ import annotations

import math

import numpy as np

from weekmart.llm.arrays import expand_ranges
from weekmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

NUM_TREES = 64
HASH_BITS = 32


def max_search_angle(
    query_radius: float, max_distance: float, radius_range: tuple[float, float]
) -> float:
    """Return the largest possible angle between a query and a row within ``max_distance`` of it.

    Angles and radii are measured from the same centre, and the row's radius lies in ``radius_range``.
    """
    row_radius = min(
        max(math.sqrt(max(query_radius**2 - max_distance**2, 0)), radius_range[0]),
        radius_range[1],
    )
    cosine = (
        (query_radius**2 + row_radius**2 - max_distance**2)
        / (2 * query_radius * row_radius)
        if query_radius * row_radius
        else -1.0
    )
    return math.acos(min(max(cosine, -1.0), 1.0))


class PrefixForest:
    """An LSH forest stored as one sorted array, with the tree index in the high bits of each hash."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, num_trees: int = NUM_TREES
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._centre = vectors.mean(axis=0)
        self._planes = np.random.RandomState(0).standard_normal(
            (num_trees, vectors.shape[1], HASH_BITS)
        )
        radii = np.linalg.norm(vectors - self._centre, axis=1)
        self._radii = radii.min(), radii.max()
        hashes = self.hash_strings(vectors).T
        self._rows = hashes.argsort(axis=1).astype(np.int32).ravel()
        self._strings = np.sort(hashes, axis=1).ravel()

    def hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        """Return a ``(vectors, trees)`` hash matrix. Each hash bit records which side of a hyperplane a vector is on."""
        centred = vectors - self._centre
        hashes = [
            np.packbits(centred @ planes > 0, axis=1).view(">u4")
            for planes in self._planes
        ]
        return np.hstack(hashes) | np.arange(len(hashes), dtype=np.int64) << HASH_BITS

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        hashes: np.ndarray,
        k: int,
        recall: float,
        max_distance: float = math.inf,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and distances of the nearest rows found within ``max_distance``, and the number of rows scanned."""
        is_seen = self._ids == query_id
        query_radius = np.linalg.norm(query - self._centre)
        best_ids = np.empty(0, np.int64)
        distances = np.empty(0)
        low = high = np.searchsorted(self._strings, hashes)
        for depth in range(self._longest_prefix(hashes, low), -1, -1):
            suffix_bits = HASH_BITS - depth
            next_low = np.searchsorted(
                self._strings, hashes >> suffix_bits << suffix_bits
            )
            next_high = np.searchsorted(
                self._strings, (hashes >> suffix_bits) + 1 << suffix_bits
            )
            new_positions = expand_ranges(
                np.append(next_low, high), np.append(low - next_low, next_high - high)
            )
            low = next_low
            high = next_high
            was_seen = is_seen.copy()
            is_seen[self._rows[new_positions]] = True
            new_rows = np.flatnonzero(is_seen > was_seen)

            best_ids = np.append(best_ids, self._ids[new_rows])
            distances = np.append(distances, self._distances(new_rows, query))
            in_range = np.flatnonzero(distances <= max_distance)
            top_k = in_range[np.lexsort((best_ids[in_range], distances[in_range]))[:k]]
            best_ids = best_ids[top_k]
            distances = distances[top_k]
            max_distance = distances[-1] if len(best_ids) == k else max_distance

            bit_collision_prob = (
                1 - max_search_angle(query_radius, max_distance, self._radii) / math.pi
            )
            if (1 - bit_collision_prob**depth) ** len(
                self._planes
            ) <= 1 - recall or is_seen.all():
                break
        return best_ids, distances, int(is_seen.sum())

    def _distances(self, row_indices: np.ndarray, query: np.ndarray) -> np.ndarray:
        differences = self._vectors.take(row_indices, axis=0)
        differences -= query
        differences *= differences
        return np.sqrt(differences.sum(axis=1))

    def _longest_prefix(self, hashes: np.ndarray, insertion_points: np.ndarray) -> int:
        """Return the length of the longest prefix match in any tree. That match is always next to an insertion point."""
        adjacent_hashes = self._strings.take(
            [insertion_points - 1, insertion_points], mode="clip"
        )
        return HASH_BITS - int((adjacent_hashes ^ hashes).min()).bit_length()
