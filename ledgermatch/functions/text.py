"""Name and identifier normalisation, and display formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermatch.functions import as_column

# Characters to escape in HTML text. The ampersand must be replaced first to avoid double escaping.
HTML_ENTITIES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\n": "&#10;",
    "\r": "&#13;",
}


def fold_name(name: Column | str) -> Column:
    """Lowercase a name and collapse and trim its whitespace; return null if the result is empty."""
    return F.nullif(
        F.trim(F.regexp_replace(F.lower(name), r"[ \t\n\r]+", " ")), F.lit("")
    )


def format_id(prefix: str, number: Column | str, width: int) -> Column:
    """Concatenate `prefix` and `number`, zero-padded to at least `width` digits and never truncated."""
    digits = as_column(number).cast("string")
    return F.concat(
        F.lit(prefix), F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")
    )


def identifier_number(identifier_text: Column | str) -> Column:
    """Extract the digits of an id as a string without leading zeros; return null if none remain."""
    digits = F.regexp_replace(identifier_text, "[^0-9]+", "")
    return F.nullif(F.ltrim(digits, F.lit("0")), F.lit(""))


def id_sort_keys(name: str) -> list[Column]:
    """Return sort keys that order ids numerically even when they exceed their padded width, with nulls last."""
    return [F.length(name).asc_nulls_last(), F.asc_nulls_last(name)]


def coalesce_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def money_text(amount: Column | str) -> Column:
    """Format an amount, e.g. `$1,234.50` or `$-1,234.50`; null becomes an empty string."""
    return coalesce_empty(F.concat(F.lit("$"), F.format_number(amount, 2)))


def count_text(count: Column | str) -> Column:
    """Format a count, e.g. `12,345`; null becomes an empty string."""
    return coalesce_empty(F.format_number(count, 0))


def percent_text(percentage: Column | str) -> Column:
    """Format a percentage with half-even rounding, e.g. `28.7%`; null becomes an empty string."""
    return coalesce_empty(F.concat(F.format_number(percentage, 1), F.lit("%")))


def escape_html(text: Column | str) -> Column:
    """Escape `text` as single-line HTML element content; null becomes an empty string."""
    escaped = coalesce_empty(text)
    for character, entity in HTML_ENTITIES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    return escaped
