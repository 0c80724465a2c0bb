"""Reconciliation status classification and summary aggregates.

Variance always means the invoiced total minus the benefit, never the statistical variance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermatch.functions import as_column
from ledgermatch.functions.money import total, sum_where
from ledgermatch.schemas import BALANCED, OVERPAID, RECONCILIATION_STATUSES, UNDERPAID


def variance_status(variance: Column | str) -> Column:
    """Classify a variance as BALANCED (zero), OVERPAID (positive) or UNDERPAID (negative or null)."""
    variance = as_column(variance)
    return (
        F.when(variance == 0, BALANCED)
        .when(variance > 0, OVERPAID)
        .otherwise(UNDERPAID)
    )


def status_counts() -> list[Column]:
    """Return the `balanced`, `overpaid` and `underpaid` count aggregates for reconciled rows."""
    status = F.col("reconciliation_status")
    return [
        F.count_if(status == name).alias(name.lower())
        for name in RECONCILIATION_STATUSES
    ]


def variance_totals() -> list[Column]:
    """Return the `claim_count`, `variance_count` (non-null variances) and net `total_variance` aggregates."""
    return [
        F.count("*").alias("claim_count"),
        F.count("variance").alias("variance_count"),
        total("variance").alias("total_variance"),
    ]


def merged_variance_totals() -> list[Column]:
    """Return aggregates that roll up `variance_totals` from finer-grained groups."""
    return [
        F.sum("claim_count").alias("claim_count"),
        F.sum("variance_count").alias("variance_count"),
        total("total_variance").alias("total_variance"),
    ]


def discrepancy_amounts() -> list[Column]:
    """Return the `overpaid_amount` and `underpaid_amount` aggregates for reconciled rows, as absolute values."""
    variance = F.col("variance")
    return [
        sum_where(variance > 0, variance).alias("overpaid_amount"),
        F.abs(sum_where(variance < 0, variance)).alias("underpaid_amount"),
    ]


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio as an unrounded percentage, or 0 if `denominator` is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator) * 100, F.lit(0.0))
