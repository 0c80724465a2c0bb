"""Bucketing and scaling of numeric columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermatch.functions import as_column


def bucketize(
    value: Column | str, upper_bounds: Mapping[str, int], above: str, missing: str
) -> Column:
    """Return the label of the first bucket whose inclusive upper bound is at least `value`."""
    value = as_column(value)
    bucket = F.when(value.isNull(), missing)
    for label, bound in upper_bounds.items():
        bucket = bucket.when(value <= bound, label)
    return bucket.otherwise(above)


def signed_log(value: Column | str) -> Column:
    """Apply a sign-preserving log1p transform, for long-tailed amounts. Zero maps to zero."""
    number = as_column(value).cast("double")
    return F.signum(number) * F.log1p(F.abs(number))
