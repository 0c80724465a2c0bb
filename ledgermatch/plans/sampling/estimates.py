"""Approximate aggregations using sketches and samples, whose state stays small at any group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.draws import SEED
from ledgermatch.functions.variance import percent
from ledgermatch.operators.joins import (
    adaptive_lookup_join,
    bloom_semi_join,
    union_by_name,
)
from ledgermatch.operators.reconcile import reconcile
from ledgermatch.plans.reconciliation.claims import reconcile_claims
from ledgermatch.schemas import RECONCILIATION_STATUSES
from ledgermatch.sources.scratch import materialize
from ledgermatch.sources.tables import read_tables

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# 2^13 HyperLogLog registers give a standard error near 1%; small counts are close to exact.
SKETCH_BITS = 13

# The relative rank error of a quantile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2_000


def estimate_affected_patients(reconciled: DataFrame) -> DataFrame:
    """Estimate distinct patients with unbalanced claims per provider, by quarter and overall (`all`)."""
    service_date = F.col("date_of_service")
    quarter = F.concat(
        F.lpad(F.year(service_date).cast("string"), 4, "0"),
        F.lit("-Q"),
        F.quarter(service_date).cast("string"),
    )
    quarterly_sketches = (
        reconciled.filter(
            (F.col("variance") != 0) & F.col("patient_id").isNotNull()
        ).groupBy(
            "provider_name", F.coalesce(quarter, F.lit("unknown")).alias("quarter")
        )
        # Hash the id first, because the sketch ignores empty strings.
        .agg(
            F.count("*").alias("claims"),
            F.hll_sketch_agg(F.xxhash64("patient_id"), SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        quarterly_sketches.withColumn(
            "service_period", F.explode(F.array("quarter", F.lit("all")))
        )
        .groupBy("provider_name", "service_period")
        .agg(
            F.sum("claims").alias("claim_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patient_estimate"),
        )
    )


def estimate_quantiles(
    reconciled: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate variance percentiles for each insurer.

    The sketch stores doubles, which lose precision on very large amounts, so a second pass
    replaces each estimate with the nearest actual variance.
    """
    variance = F.col("variance")
    variances = materialize(
        reconciled.select("insurance_company", variance).dropna(subset=["variance"])
    )
    approx_quantiles = F.percentile_approx(
        variance, [percentile / 100 for percentile in percentiles], RANK_ACCURACY
    )
    insurer_quantiles = materialize(
        variances.groupBy("insurance_company").agg(approx_quantiles.alias("rough"))
    )
    distances = (F.abs(variance - F.col("rough")[i]) for i in range(len(percentiles)))
    estimates = F.array(
        *(F.min_by(variance, F.struct(distance, variance)) for distance in distances)
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        adaptive_lookup_join(variances, insurer_quantiles, ["insurance_company"])
        .groupBy("insurance_company")
        .agg(F.count("*").alias("claim_count"), estimates.alias("estimates"))
        .select(
            "*", F.explode(by_percentile).alias("percent_level", "variance_estimate")
        )
        .select(
            "insurance_company", "percent_level", "claim_count", "variance_estimate"
        )
    )


def find_heavy_hitters(
    rows: DataFrame, column: str, min_support: float = 0.01
) -> DataFrame:
    """Return the values of `column` found in at least `min_support` of its non-null rows, with counts.

    A frequent-items sketch yields at most 2 / `min_support` candidates, and a second pass counts
    only those. Neither pass shuffles the column's distinct values.
    """
    key = F.col("key_value")
    non_null_values = rows.select(F.col(column).alias("key_value")).dropna()
    candidates = non_null_values.freqItems(["key_value"], min_support / 2).first()[0]
    candidate_key = F.when(key.isin(candidates), key).alias("key_value")
    counts = non_null_values.groupBy(candidate_key).agg(
        F.count("*").alias("row_estimate")
    )
    return (
        counts.agg(
            F.sum("row_estimate").alias("filled_rows"),
            F.collect_list(F.struct("*")).alias("counts"),
        )
        .select("filled_rows", F.inline("counts"))
        .filter(
            key.isNotNull()
            & (F.col("row_estimate") / F.col("filled_rows") >= min_support)
        )
        .select("key_value", "filled_rows", "row_estimate")
    )


def estimate_status_shares(
    claims: DataFrame, invoices: DataFrame, fraction: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Estimate the share of each reconciliation status from a random `fraction` of the claims.

    Invoices of unsampled claims are filtered out during the scan to avoid aggregating or shuffling them.
    """
    sampled_claims = materialize(
        claims.select("claim_id", "benefit_amount").sample(fraction=fraction, seed=seed)
    )
    reconciled = reconcile(
        sampled_claims, bloom_semi_join(invoices, sampled_claims, "claim_id")
    )
    counts = F.array(
        *(
            F.count_if(F.col("reconciliation_status") == status)
            for status in RECONCILIATION_STATUSES
        )
    )
    by_status = F.map_from_arrays(F.lit(list(RECONCILIATION_STATUSES)), counts)
    return (
        reconciled.agg(F.count("*").alias("sample_size"), by_status.alias("by_status"))
        .select(
            "sample_size",
            F.explode("by_status").alias("reconciliation_status", "sample_count"),
        )
        .select(
            "reconciliation_status",
            claims.agg(F.count("*")).scalar().alias("total_claims"),
            "sample_size",
            "sample_count",
            percent("sample_count", "sample_size").alias("estimated_pct"),
        )
    )


def approx_affected_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many patients have unbalanced claims with each provider, by quarter and overall."""
    return estimate_affected_patients(reconcile_claims(spark, data_dir))


def approx_variance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each insurer's variance quantiles, since outliers distort the mean."""
    return estimate_quantiles(reconcile_claims(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hot keys, such as catch-all claims, placeholder patients and high-volume providers."""
    claims, invoices = read_tables(spark, data_dir, "claims", "invoices")
    heavy_hitters = {
        "invoices.claim_id": find_heavy_hitters(invoices, "claim_id"),
        "claims.patient_id": find_heavy_hitters(claims, "patient_id"),
        "claims.provider_name": find_heavy_hitters(claims, "provider_name"),
    }
    return union_by_name(
        *(
            df.select(F.lit(name).alias("column_name"), "*")
            for name, df in heavy_hitters.items()
        )
    )


def sampled_status_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reconciliation status shares from a 10% random sample of the claims."""
    return estimate_status_shares(*read_tables(spark, data_dir, "claims", "invoices"))
