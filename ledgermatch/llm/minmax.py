"""Min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013) and LSH banding.

Under a random permutation, two sets have the same minimum with probability equal to their Jaccard
similarity, and the same holds for the maximum. Keeping both yields two unbiased samples per pass over
the set. They are negatively correlated, so their mean has lower variance than that of two minima.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np

from ledgermatch.llm.hashing import combine, mix64
from ledgermatch.llm.ragged import RaggedArray


@dataclass(frozen=True)
class LshBanding:
    """LSH banding parameters. Two sets collide if their signatures match in all `rows` of at least one band."""

    bands: int
    rows: int

    @staticmethod
    def tuned(similarity: float, recall: float, max_hashes: int) -> LshBanding:
        """Return the most selective banding that achieves `recall` at `similarity` with at most `max_hashes` values."""
        for rows in range(max_hashes // 2, 0, -1):
            band_match_prob = similarity**rows
            bands = (
                2
                if band_match_prob == 1
                else 2
                * math.ceil(
                    math.log1p(-recall) / math.log1p(-max(band_match_prob, 1e-9)) / 2
                )
            )
            if bands * rows <= max_hashes:
                return LshBanding(bands, rows)
        raise ValueError(
            f"{max_hashes} values cannot reach a recall of {recall} at a similarity of {similarity}"
        )

    def recall(self, similarity: float) -> float:
        """Return the collision probability for two sets with the given Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, sets: RaggedArray) -> np.ndarray:
        """Return the LSH bucket keys of non-empty sets, with one row per set and one column per band.

        Half the bands use minima and half use maxima, so the rows within a band are independent.
        """
        signatures = compute_signatures(sets, self.bands * self.rows // 2).reshape(
            self.bands, self.rows, len(sets)
        )
        band_seeds = np.repeat(mix64(np.arange(self.bands))[:, None], len(sets), axis=1)
        return reduce(combine, signatures.swapaxes(0, 1), band_seeds).T.astype(np.int64)


def compute_signatures(sets: RaggedArray, num_permutations: int) -> np.ndarray:
    """Compute one signature column per non-empty set of hashes: the per-permutation minima, then the maxima."""
    elements = sets.values.astype(np.uint32)
    permuted = np.empty_like(elements)
    signatures = np.empty((2 * num_permutations, len(sets)), np.uint32)
    for index, odd_factor in enumerate(
        mix64(np.arange(num_permutations)).astype(np.uint32) | 1
    ):
        np.multiply(elements, odd_factor, out=permuted)
        np.minimum.reduceat(permuted, sets.offsets[:-1], out=signatures[index])
        np.maximum.reduceat(
            permuted, sets.offsets[:-1], out=signatures[num_permutations + index]
        )
    return signatures
