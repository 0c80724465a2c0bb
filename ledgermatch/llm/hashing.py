"""Vectorized 64-bit hashing of sliding windows over a sequence."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to each value."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    combined = left * FIRST_MULTIPLIER
    combined ^= combined >> 29
    combined += right
    combined *= SECOND_MULTIPLIER
    combined ^= combined >> 32
    return combined


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read a uint64 at each byte offset of `data`, zero-padding past the end."""
    return np.ndarray(
        len(data), f"{byte_order}u8", data.tobytes() + bytes(8), strides=(1,)
    )


def reduce_windows(
    values: np.ndarray, width: int, reducer: Callable, spanned: int = 1
) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling, in O(log width) steps.

    Each input value already covers `spanned` positions. The two halves passed to `reducer` may overlap.
    """
    while spanned < width:
        step = min(spanned, width - spanned)
        values = reducer(values[:-step], values[step:])
        spanned += step
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` bytes or `width` word hashes."""
    if values.dtype != np.uint8:
        return reduce_windows(values, width, combine)
    if width < 8:
        return reduce_windows(mix64(values), width, combine)
    return reduce_windows(mix64(sliding_uint64(values)[:-7]), width, combine, spanned=8)
