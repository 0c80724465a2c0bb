"""Core reconciliation job: compare each claim's invoiced total with its benefit amount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.money import total
from ledgermatch.operators.reconcile import reconcile
from ledgermatch.sources.tables import read_table, read_tables


def aggregate_invoices_by_claim(invoices: DataFrame) -> DataFrame:
    """`invoice_count` and `total_transaction_value` for each claim id, the null id included."""
    return invoices.groupBy("claim_id").agg(
        F.count("*").alias("invoice_count"),
        total("transaction_value").alias("total_transaction_value"),
    )


def reconcile_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each claim as balanced, overpaid or underpaid by comparing its invoiced total with its benefit."""
    return reconcile(*read_tables(spark, data_dir, "claims", "invoices"))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum invoice transactions per claim id, including ids with no matching claim."""
    return aggregate_invoices_by_claim(read_table(spark, data_dir, "invoices"))
