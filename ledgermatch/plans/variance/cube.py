"""Variance cube over insurer, provider and claim status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.money import coalesce_zero, total
from ledgermatch.functions.variance import discrepancy_amounts
from ledgermatch.operators.joins import union_by_name
from ledgermatch.plans.reconciliation.claims import reconcile_claims
from ledgermatch.sources.tables import create_literal_df

DIMENSIONS = ("insurance_company", "provider_name", "claim_status")


def build_cube(
    reconciled: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Aggregate over every grouping set of `dimensions`, with exact distinct patient counts.

    `rollup_level` is a bitmask of the rolled-up dimensions, with the first as the most significant
    bit. Claim counts and amounts are rolled up from the finest grain. Distinct patient counts are
    non-additive, so they are computed from the claims at every level, which needs no invoices.
    """
    rollup_level = F.grouping_id().cast("int").alias("rollup_level")
    claim_count = coalesce_zero(F.sum("claim_count")).alias("claim_count")
    amounts = [
        total(name).alias(name) for name in ("overpaid_amount", "underpaid_amount")
    ]
    base_totals = reconciled.groupBy(*dimensions).agg(
        F.count("*").alias("claim_count"), *discrepancy_amounts()
    )
    cube_totals = base_totals.cube(*dimensions).agg(rollup_level, claim_count, *amounts)
    patient_counts = reconciled.cube(*dimensions).agg(
        rollup_level, F.count_distinct("patient_id").alias("patient_count")
    )
    # A cube over empty input has no rows, but the grand total row must always be present.
    grand_total = create_literal_df(
        reconciled.sparkSession, [(2 ** len(dimensions) - 1,)], "rollup_level int"
    )
    return (
        union_by_name(cube_totals, patient_counts, grand_total)
        .groupBy("rollup_level", *dimensions)
        .agg(
            claim_count,
            coalesce_zero(F.sum("patient_count")).alias("patient_count"),
            *amounts,
        )
        .withColumn(
            "total_variance", F.col("overpaid_amount") - F.col("underpaid_amount")
        )
    )


def variance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute variance for every combination of insurer, provider and claim status, for drill-down."""
    return build_cube(reconcile_claims(spark, data_dir))
