"""Claims to review first: largest variances, recovery priorities and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators.choose import top_n_per_group
from ledgermatch.operators.joins import lookup_join, union_by_name
from ledgermatch.operators.ordered import (
    last_non_null,
    row_number,
    running_sum,
    with_window_measures,
)
from ledgermatch.operators.skew import hot_key_condition
from ledgermatch.plans.reconciliation.claims import reconcile_claims
from ledgermatch.sources.scratch import materialize


def top_variances_per_provider(reconciled: DataFrame, n: int = 3) -> DataFrame:
    """Return each provider's `n` most overpaid and `n` most underpaid claims."""
    discrepancies = reconciled.filter(F.col("variance") != 0).withColumnRenamed(
        "reconciliation_status", "direction"
    )
    order_by = [F.abs("variance").desc(), F.asc_nulls_last("claim_id")]
    ranked = top_n_per_group(
        discrepancies, ["provider_name", "direction"], order_by, n, "variance_rank"
    )
    return ranked.select(
        "provider_name", "direction", "variance_rank", "claim_id", "variance"
    )


def prioritise_recovery(reconciled: DataFrame, target_percent: int = 80) -> DataFrame:
    """Select the largest overpayments until their running sum reaches `target_percent` of the total."""
    overpaid = reconciled.filter(F.col("variance") > 0).select("claim_id", "variance")
    order_by = [F.desc("variance"), F.asc_nulls_last("claim_id")]
    ranked = with_window_measures(
        overpaid,
        [],
        order_by,
        priority=row_number(),
        cumulative_amount=running_sum("variance"),
    )
    cumulative_amount = F.col("cumulative_amount")
    total_overpaid = ranked.agg(F.sum("variance")).scalar()
    return ranked.filter(
        (cumulative_amount - F.col("variance")) * 100 < total_overpaid * target_percent
    ).select(
        "priority",
        "claim_id",
        "variance",
        cumulative_amount,
        (cumulative_amount.cast("double") / total_overpaid).alias("cumulative_share"),
    )


def find_outliers(
    reconciled: DataFrame, iqr_multiplier: int = 3, min_claims: int = 20
) -> DataFrame:
    """Return discrepancies more than `iqr_multiplier` interquartile ranges outside their provider's quartiles.

    The quartiles are exact. They are computed from row ranks, since an exact percentile aggregate
    would hold all the values of the largest provider in one task.
    """
    variance = F.col("variance")
    provider_keys = ["provider_name"]
    discrepancies = materialize(
        reconciled.filter(variance != 0).select("claim_id", "provider_name", "variance")
    )
    # Sort each provider's count row ahead of its discrepancies and forward-fill it to avoid a join.
    provider_counts = (
        discrepancies.groupBy(*provider_keys)
        .count()
        .filter(F.col("count") >= min_claims)
    )
    ranked = with_window_measures(
        union_by_name(discrepancies.drop("claim_id"), provider_counts),
        provider_keys,
        [variance.asc_nulls_first()],
        sized_like=discrepancies,
        place=running_sum(variance.isNotNull().cast("int")),
        size=last_non_null("count"),
    )
    quartiles = ranked.groupBy(*provider_keys).agg(
        F.min(F.when(F.col("place") * 4 >= F.col("size"), variance)).alias(
            "lower_quartile"
        ),
        F.min(F.when(F.col("place") * 4 >= F.col("size") * 3, variance)).alias(
            "upper_quartile"
        ),
    )
    q1 = F.col("lower_quartile")
    q3 = F.col("upper_quartile")
    margin = (q3 - q1) * iqr_multiplier
    with_quartiles = lookup_join(
        discrepancies,
        materialize(quartiles),
        provider_keys,
        "inner",
        hot_key_condition(discrepancies, provider_keys),
    )
    return with_quartiles.filter(~variance.between(q1 - margin, q3 + margin))


def largest_variances_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each provider's three most overpaid and three most underpaid claims."""
    return top_variances_per_provider(reconcile_claims(spark, data_dir))


def recovery_priority_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fewest overpaid claims that account for 80% of the total overpaid amount."""
    return prioritise_recovery(reconcile_claims(spark, data_dir))


def variance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers among each provider's discrepancies."""
    return find_outliers(reconcile_claims(spark, data_dir))
