"""Audit sampling of reconciled claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.functions.draws import SEED, SeededRandom
from ledgermatch.operators.choose import top_n_per_group
from ledgermatch.operators.joins import lookup_join
from ledgermatch.operators.ordered import running_sum, with_window_measures
from ledgermatch.plans.reconciliation.claims import reconcile_claims
from ledgermatch.sources.scratch import materialize


def stratified_sample(
    reconciled: DataFrame, per_stratum: int = 25, seed: int = SEED
) -> DataFrame:
    """Uniformly sample up to `per_stratum` rows per insurer and status, with sampling weights.

    Each row gets a random exponential waiting time, and the rows with the smallest are selected.
    Duplicate rows would hash to the same value, so their times are generated as exponential
    order statistics: the gap before the k-th of n duplicates has rate n - k + 1.
    """
    stratum_cols = ["insurance_company", "reconciliation_status"]
    row_cols = [*stratum_cols, "claim_id", "variance"]
    claims = materialize(reconciled.select(*row_cols))
    duplicate_count = F.col("count")
    duplicate_number = F.col("copy")
    gap = -F.log(SeededRandom(seed, *row_cols, "copy").uniform("audit")) / (
        duplicate_count - duplicate_number + 1
    )
    with_waiting_times = (
        claims.groupBy(*row_cols)
        .count()
        .withColumn(
            "copy",
            F.explode(
                F.sequence(F.lit(1), F.least(duplicate_count, F.lit(per_stratum)))
            ),
        )
        .withColumn(
            "waiting_time",
            F.sum(gap).over(Window.partitionBy(*row_cols).orderBy(duplicate_number)),
        )
    )
    sampled = top_n_per_group(
        with_waiting_times,
        stratum_cols,
        ["waiting_time", "claim_id", "variance"],
        per_stratum,
        "draw_no",
    )
    stratum_sizes = claims.groupBy(*stratum_cols).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(per_stratum))
    return lookup_join(sampled, stratum_sizes, stratum_cols).select(
        *stratum_cols,
        "draw_no",
        "claim_id",
        "variance",
        "stratum_size",
        weight.alias("weight"),
    )


def monetary_unit_sample(
    reconciled: DataFrame, interval: int = 10_000, start_offset: int = 5_000
) -> DataFrame:
    """Select the claims at every `interval` of cumulative absolute variance, beginning at `start_offset`."""
    if not 0 < start_offset <= interval:
        raise ValueError("the first mark must lie within the first interval")

    def count_sampling_points(amount: Column) -> Column:
        return F.call_function(
            "div", amount + (interval - start_offset), F.lit(interval)
        )

    discrepancies = reconciled.filter(F.col("variance") != 0).select(
        "claim_id", "variance"
    )
    abs_variance = F.abs("variance")
    cumulative_amount = F.col("cumulative_amount")
    running_totals = with_window_measures(
        discrepancies,
        [],
        [F.asc_nulls_last("claim_id"), "variance"],
        cumulative_amount=running_sum(abs_variance),
    )
    hits = count_sampling_points(cumulative_amount) - count_sampling_points(
        cumulative_amount - abs_variance
    )
    return running_totals.select(
        cumulative_amount, "claim_id", "variance", hits.alias("hits")
    ).filter(F.col("hits") > 0)


def audit_sample_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of claims, stratified by insurer and reconciliation status."""
    return stratified_sample(reconcile_claims(spark, data_dir))


def audit_sample_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample claims in proportion to their absolute variance, with a sampling interval of 10,000."""
    return monetary_unit_sample(reconcile_claims(spark, data_dir))
