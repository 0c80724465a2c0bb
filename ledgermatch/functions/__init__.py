"""Shared column expressions, implemented with built-in Spark functions only (no UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def exact_column(name: str) -> Column:
    """Return a backtick-quoted column reference, so `name` may contain dots or other special characters."""
    return F.col("`" + name.replace("`", "``") + "`")
