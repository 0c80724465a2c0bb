"""Unmatched records that the reconciliation does not flag, and control totals that account for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.money import coalesce_zero, total, sum_where
from ledgermatch.functions.text import identifier_number
from ledgermatch.operators.joins import lookup_join
from ledgermatch.plans.reconciliation.claims import aggregate_invoices_by_claim
from ledgermatch.sources.tables import read_tables


def find_unmatched_claim_ids(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the claim ids found in only one table, with their row count and amount in that table."""
    is_claim_only = F.col("invoice_count").isNull()
    return (
        _outer_join_claim_totals(claims, invoices)
        .filter(is_claim_only | F.col("claim_count").isNull())
        .select(
            F.when(is_claim_only, "claim_only").otherwise("invoice_only").alias("side"),
            "claim_id",
            F.coalesce("claim_count", "invoice_count").alias("row_count"),
            F.coalesce("benefit_total", "total_transaction_value").alias("amount"),
        )
    )


def suggest_claim_matches(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """List orphan claim ids on invoices, suggesting a match when exactly one claim id has the same numeric part."""
    id_number = identifier_number("claim_id")
    known_ids = claims.select("claim_id").dropna().distinct()
    candidates = (
        known_ids.groupBy(id_number.alias("number"))
        .agg(
            F.count("*").alias("candidate_count"), F.min("claim_id").alias("candidate")
        )
        .dropna(subset=["number"])
    )
    orphans = aggregate_invoices_by_claim(invoices.dropna(subset=["claim_id"])).join(
        known_ids, "claim_id", "left_anti"
    )
    return lookup_join(
        orphans.withColumn("number", id_number), candidates, ["number"]
    ).select(
        F.col("claim_id").alias("orphan_claim_id"),
        "invoice_count",
        F.col("total_transaction_value").alias("orphan_total"),
        coalesce_zero("candidate_count").alias("candidate_count"),
        F.when(F.col("candidate_count") == 1, F.col("candidate")).alias(
            "suggested_claim_id"
        ),
    )


def compute_control_totals(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return one row of control totals that tie the invoice ledger to the net variance.

    ledger = unkeyed + orphan + matched, and
    reconciled = matched + recounted = benefit + net variance + unpriced.
    """
    invoiced = F.col("total_transaction_value")
    n_claims = F.col("claim_count")
    n_priced = F.col("priced_count")
    has_claim_id = F.col("claim_id").isNotNull()
    return _outer_join_claim_totals(claims, invoices).agg(
        total(invoiced).alias("ledger_total"),
        sum_where(~has_claim_id, invoiced).alias("unkeyed_total"),
        sum_where(has_claim_id & n_claims.isNull(), invoiced).alias("orphan_total"),
        sum_where(n_claims.isNotNull(), invoiced).alias("matched_total"),
        total(invoiced * (n_claims - 1)).alias("recounted_total"),
        total(invoiced * n_claims).alias("reconciled_total"),
        total(invoiced * (n_claims - n_priced)).alias("unpriced_total"),
        total("benefit_total").alias("benefit_total"),
        total(coalesce_zero(invoiced) * n_priced - F.col("benefit_total")).alias(
            "net_variance"
        ),
    )


def _outer_join_claim_totals(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Full outer join both tables' totals on claim id. Null keys never match, so they yield one row per side."""
    claim_totals = claims.groupBy("claim_id").agg(
        F.count("*").alias("claim_count"),
        F.count("benefit_amount").alias("priced_count"),
        total("benefit_amount").alias("benefit_total"),
    )
    return claim_totals.join(aggregate_invoices_by_claim(invoices), "claim_id", "full")


def unmatched_claim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List claims with no invoices and invoices with no matching claim."""
    return find_unmatched_claim_ids(*read_tables(spark, data_dir, "claims", "invoices"))


def orphan_invoice_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the intended claim for ids with incorrect case, spacing, prefix or padding."""
    return suggest_claim_matches(*read_tables(spark, data_dir, "claims", "invoices"))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tie the reconciliation to the ledger, accounting for all dropped or double-counted amounts."""
    return compute_control_totals(*read_tables(spark, data_dir, "claims", "invoices"))
