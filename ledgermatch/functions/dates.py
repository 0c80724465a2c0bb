"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_index(date: Column | str) -> Column:
    """Return the number of months since year 0, for computing differences in calendar months."""
    return F.year(date) * 12 + F.month(date) - 1


def month_label(date: Column | str) -> Column:
    """Format a date as year and month, e.g. `2024-07`."""
    return F.date_format(date, "yyyy-MM")
