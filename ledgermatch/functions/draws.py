"""Deterministic pseudorandom column expressions.

`rand(seed)` depends on partitioning, so its output can change when the input is repartitioned or a
task is retried. These expressions hash a seed, a field name and the row key instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermatch.schemas import MONEY

SEED = 42
FRACTION_BITS = 52


class SeededRandom:
    """Generates an independent random value per field name for the row identified by `key`."""

    def __init__(self, seed: int, *key: Column | str) -> None:
        self._seed = seed
        self._key = key

    def uniform(self, field: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample a double uniformly between `low` and `high`; defaults to the open interval (0, 1)."""
        hashed = F.xxhash64(F.lit(f"{self._seed}:{field}"), *self._key)
        fraction = (
            F.shiftrightunsigned(hashed, 64 - FRACTION_BITS) + 0.5
        ) / 2**FRACTION_BITS
        return fraction * (high - low) + low

    def integer(self, field: str, low: int, high: int) -> Column:
        """Sample an integer between `low` and `high`, inclusive."""
        return (F.floor(self.uniform(field, 0, high - low + 1)) + low).cast("int")

    def amount(self, field: str, low: int, high: int) -> Column:
        """Sample a monetary amount with cent precision between `low` and `high`, inclusive."""
        return (self.integer(field, low * 100, high * 100).cast(MONEY) / 100).cast(
            MONEY
        )

    def choice(self, field: str, values: Sequence[str]) -> Column:
        """Sample uniformly from `values`."""
        return F.element_at(F.lit(list(values)), self.integer(field, 1, len(values)))

    def weighted_choice(self, field: str, weights: Mapping[str, int]) -> Column:
        """Sample a key of `weights` in proportion to its weight. Weights must be small integers."""
        return self.choice(
            field, [value for value, weight in weights.items() for _ in range(weight)]
        )
