"""Exact arithmetic on monetary amounts. For empty input, sums are 0 and means are null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermatch.functions import as_column
from ledgermatch.schemas import MONEY, MONEY_TOTAL

MAX_FLOAT_AMOUNT = 1e15


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0, preserving the numeric type."""
    return F.coalesce(value, F.lit(0))


def total(amount: Column | str) -> Column:
    """Aggregate: the exact sum of the non-null amounts."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TOTAL)


def sum_where(condition: Column, amount: Column | str) -> Column:
    """Aggregate: the exact sum of `amount` over rows matching `condition`."""
    return total(F.when(condition, as_column(amount)))


def mean(amount_total: Column | str, count: Column | str) -> Column:
    """Compute the unrounded mean from an exact total, so the result is independent of row order."""
    return F.try_divide(as_column(amount_total).cast("double"), count)


def mean_rounded_to_cents(amount_total: Column | str, count: Column | str) -> Column:
    """Compute the exact mean, rounded half-even to cents.

    Decimal division first rounds to six places, which can turn a near tie into a tie. To avoid this
    double rounding, the quotient and remainder are computed in integer cents.
    """
    divisor = F.nullif(as_column(count), F.lit(0))
    cents = (as_column(amount_total) * 100).cast("decimal(38,0)")
    remainder = F.pmod(cents, divisor)
    quotient = ((cents - remainder) / divisor).cast("decimal(34,0)")
    round_up = remainder * 2 + F.pmod(quotient, F.lit(2)) > divisor
    return ((quotient + round_up.cast("int")) / 100).cast(MONEY_TOTAL)


def float_to_money(value: Column | str) -> Column:
    """Round a double to cents using its decimal representation; return null if non-finite or out of range."""
    value = as_column(value)
    return F.when(F.abs(value) < MAX_FLOAT_AMOUNT, value.try_cast(MONEY))
