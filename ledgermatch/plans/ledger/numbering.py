"""Assign sequential, gap-free invoice IDs for a consolidated ledger."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.text import format_id, id_sort_keys
from ledgermatch.operators.joins import union_by_name
from ledgermatch.operators.ordered import (
    last_non_null,
    running_sum,
    with_window_measures,
)
from ledgermatch.sources.tables import read_table

ENTRY_COLUMNS = ("invoice_date", "invoice_id", "transaction_value")


def entry_sort_keys() -> list[Column]:
    """Return the sort keys that order invoices within a claim's ledger."""
    return [F.asc_nulls_last(name) for name in ENTRY_COLUMNS]


def renumber_invoices(invoices: DataFrame) -> DataFrame:
    """Assign each invoice row a `place_in_claim` and a `new_invoice_id` from 1 to the row count.

    Only the per-claim row counts are sorted globally. They produce one offset row per claim, which
    is unioned with the invoices and sorted ahead of them, so the invoices are shuffled only once.
    """
    entries = invoices.select("claim_id", *ENTRY_COLUMNS)
    id_ranges = with_window_measures(
        entries.groupBy("claim_id").count(),
        [],
        id_sort_keys("claim_id"),
        last=running_sum("count"),
    )
    offsets = id_ranges.select(
        "claim_id", (F.col("last") - F.col("count")).alias("offset")
    )
    is_entry = F.isnull("offset")
    numbered = with_window_measures(
        union_by_name(entries, offsets),
        ["claim_id"],
        [F.asc_nulls_last("offset"), *entry_sort_keys()],
        sized_like=invoices,
        place_in_claim=running_sum(is_entry.cast("int")),
        claim_offset=last_non_null("offset"),
    )
    new_id = format_id("I", F.col("claim_offset") + F.col("place_in_claim"), 7)
    return numbered.filter(is_entry).select(
        new_id.alias("new_invoice_id"), "place_in_claim", *entries.columns
    )


def dense_invoice_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every invoice row a new gap-free ID in claim order."""
    return renumber_invoices(read_table(spark, data_dir, "invoices"))
