"""Improved consistent weighted sampling (Ioffe, 2010) and LSH band keys derived from the samples."""

from __future__ import annotations

import numpy as np

from weekmart.llm.arrays import mix_hash64
from weekmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The bands shared by two texts are stored as a bitmask in a single long.
MAX_BANDS = 64

_SHINGLE_BATCH_SIZE = 128

# Scales a 32-bit unsigned integer to a value strictly below 1, even in float32.
_UNIT_INTERVAL_SCALE = np.float32((1 - 2**-23) / 2**32)


class WeightedMinHashSampler:
    """Draws samples that match between two weighted sets with probability equal to their weighted Jaccard similarity."""

    def __init__(self, bands: int, band_samples: int) -> None:
        if not 1 <= bands <= MAX_BANDS:
            raise ValueError(f"there must be 1 to {MAX_BANDS} bands")
        self._bands = bands
        self._samples = bands * band_samples
        self._multipliers = _derive_odd_hashes(np.arange(self._samples))[:, :, None]

    def samples(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: per sample, a hash of the selected shingle and its quantized log weight."""
        sample_ids = np.arange(self._samples)
        seeds = _derive_odd_hashes(shingles)[:, None, :]
        min_log_a = np.full(self._samples, np.inf)
        best_indices, best_t = np.zeros((2, self._samples), np.int64)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = slice(start, start + _SHINGLE_BATCH_SIZE)
            # Derive the paper's r, c and beta from five uniform values per sample and shingle, identical across texts.
            uniform = (seeds[:, :, batch] * self._multipliers).astype(np.float32)
            uniform *= _UNIT_INTERVAL_SCALE
            r = -np.log(uniform[0] * uniform[1])
            c = -np.log(uniform[2] * uniform[3])
            beta = uniform[4]
            t = np.floor(np.log(weights[batch]) / r + beta)
            log_a = np.log(c) - r * (t - beta + 1)

            batch_argmin = log_a.argmin(axis=1)
            is_lower = log_a[sample_ids, batch_argmin] < min_log_a
            min_log_a[is_lower] = log_a[sample_ids, batch_argmin][is_lower]
            best_indices[is_lower], best_t[is_lower] = (
                start + batch_argmin[is_lower],
                t[sample_ids, batch_argmin][is_lower],
            )
        return shingles[best_indices] ^ mix_hash64(best_t)

    def band_keys(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Sets that match on every sample in a band get the same key."""
        sample_hashes = mix_hash64(
            self.samples(shingles, weights) + np.arange(self._samples, dtype=np.uint64)
        )
        return sample_hashes.reshape(self._bands, -1).sum(axis=1).view(np.int64)


def _derive_odd_hashes(values: np.ndarray) -> np.ndarray:
    """Return five independent 32-bit hashes per value. They are odd so that products stay uniformly distributed."""
    return (
        mix_hash64(mix_hash64(values) + np.arange(5, dtype=np.uint64)[:, None]).astype(
            np.uint32
        )
        | 1
    )
