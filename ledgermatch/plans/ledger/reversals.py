"""Distinguish invoice reversals from true refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators.ordered import row_number, with_window_measures
from ledgermatch.plans.ledger.numbering import ENTRY_COLUMNS, entry_sort_keys
from ledgermatch.sources.tables import read_table


def pair_reversals(invoices: DataFrame) -> DataFrame:
    """Match each negative invoice to a positive one with the same claim and absolute amount, if any.

    The n-th negative invoice matches the n-th positive one. The row number is part of the join key,
    so the join stays one-to-one even when amounts repeat.
    """
    value = F.col("transaction_value")
    entries = invoices.select("claim_id", *ENTRY_COLUMNS).filter(
        F.col("claim_id").isNotNull() & (value != 0)
    )
    numbered = with_window_measures(
        entries,
        ["claim_id", "transaction_value"],
        entry_sort_keys(),
        pair_no=row_number(),
    )
    join_keys = ["claim_id", F.abs(value).alias("amount"), "pair_no"]
    reversals = numbered.filter(value < 0).select(
        *join_keys,
        F.col("invoice_id").alias("reversal_invoice_id"),
        F.col("invoice_date").alias("reversal_date"),
    )
    originals = numbered.filter(value > 0).select(
        *join_keys,
        F.lit(True).alias("paired"),
        F.col("invoice_id").alias("original_invoice_id"),
        F.col("invoice_date").alias("original_date"),
    )
    return reversals.join(originals, ["claim_id", "amount", "pair_no"], "left").fillna(
        False, ["paired"]
    )


def reversal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each negative invoice with the positive one it reverses, leaving true refunds unpaired."""
    return pair_reversals(read_table(spark, data_dir, "invoices"))
