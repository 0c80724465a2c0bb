"""Running balances and settlement times per claim."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.functions.variance import variance_status
from ledgermatch.operators.joins import union_by_name
from ledgermatch.operators.ordered import (
    last_non_null,
    running_sum,
    with_window_measures,
)
from ledgermatch.operators.reconcile import deduplicate_claims
from ledgermatch.plans.ledger.numbering import ENTRY_COLUMNS, entry_sort_keys
from ledgermatch.schemas import MONEY_TOTAL
from ledgermatch.sources.tables import read_tables


def build_claim_ledgers(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return each invoice of a known claim with the claim's running total, variance and status.

    Claim rows sort before their invoices, with the highest benefit last, so a single shuffle both
    orders the entries and forward-fills the benefit onto them.
    """
    rows = union_by_name(
        claims.select(
            "claim_id",
            F.lit(0).alias("is_entry"),
            F.struct("benefit_amount").alias("claim"),
        ),
        invoices.select("claim_id", F.lit(1).alias("is_entry"), *ENTRY_COLUMNS),
    )
    ledgers = with_window_measures(
        rows.dropna(subset=["claim_id"]),
        ["claim_id"],
        ["is_entry", "claim", *entry_sort_keys()],
        entry_no=running_sum("is_entry"),
        running_total=running_sum("transaction_value"),
        known_claim=last_non_null("claim"),
    )
    variance = F.col("running_total") - F.col("known_claim.benefit_amount")
    return ledgers.filter(
        (F.col("is_entry") == 1) & F.col("known_claim").isNotNull()
    ).select(
        "claim_id",
        "entry_no",
        "invoice_id",
        "invoice_date",
        "transaction_value",
        F.col("running_total").cast(MONEY_TOTAL),
        variance.cast(MONEY_TOTAL).alias("running_variance"),
        variance_status(variance).alias("running_status"),
    )


def compute_settlement_times(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compute when each claim with a positive benefit was first fully invoiced and when it finally settled.

    Invoices are pre-aggregated by day, so each window partition has at most one row per date.
    """
    payable = deduplicate_claims(
        claims, F.min("date_of_service").alias("served_on")
    ).filter(F.col("benefit_amount") > 0)
    daily_totals = (
        invoices.dropna(subset=["claim_id", "invoice_date", "transaction_value"])
        .groupBy("claim_id", "invoice_date")
        .agg(F.sum("transaction_value").alias("day_total"))
    )
    invoice_date = F.col("invoice_date")
    benefit = F.col("benefit_amount")
    is_covered = F.col("running_total") >= benefit
    was_covered = F.col("running_total") - F.col("day_total") >= benefit
    settled_on = F.when(
        F.max_by(is_covered, invoice_date),
        F.max(F.when(is_covered & ~was_covered, invoice_date)),
    )
    return (
        payable.join(daily_totals, "claim_id", "left")
        .withColumn(
            "running_total",
            F.sum("day_total").over(
                Window.partitionBy("claim_id").orderBy(invoice_date)
            ),
        )
        .groupBy("claim_id")
        .agg(
            F.min(F.when(is_covered, invoice_date)).alias("first_covered"),
            F.count_if(was_covered & ~is_covered).alias("times_reopened"),
            settled_on.alias("settled_on"),
            F.datediff(settled_on, F.min("served_on")).alias("days_to_settle"),
        )
    )


def running_claim_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each claim's running total and its variance from the benefit after every invoice."""
    return build_claim_ledgers(*read_tables(spark, data_dir, "claims", "invoices"))


def settlement_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each claim took to be invoiced in full, and how often refunds reopened it."""
    return compute_settlement_times(*read_tables(spark, data_dir, "claims", "invoices"))
