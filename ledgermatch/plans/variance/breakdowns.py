"""Variance breakdowns by claim status, size, aging bucket and month."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.functions.bands import bucketize
from ledgermatch.functions.dates import month_index
from ledgermatch.functions.money import mean, total
from ledgermatch.functions.variance import (
    discrepancy_amounts,
    status_counts,
    variance_totals,
)
from ledgermatch.plans.reconciliation.claims import reconcile_claims
from ledgermatch.schemas import EXPORT_DATE

# Bucket labels mapped to their upper bounds: absolute variance, and days since service.
VARIANCE_BUCKETS = {
    "none": 0,
    "up_to_1": 1,
    "up_to_10": 10,
    "up_to_100": 100,
    "up_to_1000": 1000,
}
AGING_BUCKETS = {"future": -1, "0-30": 30, "31-60": 60, "61-90": 90}


def crosstab_statuses(reconciled: DataFrame) -> DataFrame:
    """Return reconciliation status counts and overpaid and underpaid amounts per claim status."""
    return reconciled.groupBy("claim_status").agg(
        F.count("*").alias("claim_count"), *status_counts(), *discrepancy_amounts()
    )


def bucket_by_variance_size(reconciled: DataFrame) -> DataFrame:
    """Return the claim count and net variance per insurer, reconciliation status and variance bucket."""
    size_bucket = bucketize(
        F.abs("variance"), VARIANCE_BUCKETS, above="over_1000", missing="unknown"
    )
    return (
        reconciled.groupBy(
            "insurance_company", "reconciliation_status", size_bucket.alias("size_band")
        )
        .agg(*variance_totals())
        .drop("variance_count")
    )


def compute_underpayment_aging(
    reconciled: DataFrame, as_of: date = EXPORT_DATE
) -> DataFrame:
    """Bucket each insurer's underpaid amount by days from service to `as_of`, with each bucket's share."""
    aging_bucket = bucketize(
        F.datediff(F.lit(as_of), "date_of_service"),
        AGING_BUCKETS,
        above="91+",
        missing="undated",
    )
    insurer_total = F.sum("underpaid_amount").over(
        Window.partitionBy("insurance_company")
    )
    return (
        reconciled.filter(F.col("variance") < 0)
        .groupBy("insurance_company", aging_bucket.alias("age_band"))
        .agg(
            F.count("*").alias("claim_count"),
            F.abs(total("variance")).alias("underpaid_amount"),
        )
        .withColumn(
            "share_of_insurer", F.col("underpaid_amount").cast("double") / insurer_total
        )
    )


def compute_monthly_trend(reconciled: DataFrame, trailing_months: int = 3) -> DataFrame:
    """Return net variance per provider and service month, with month-over-month change and trailing mean."""
    provider_window = Window.partitionBy("provider_name").orderBy(
        month_index("service_month")
    )
    previous_month = provider_window.rangeBetween(-1, -1)
    trailing_window = provider_window.rangeBetween(1 - trailing_months, 0)
    net_variance = F.sum("total_variance")
    claim_count = F.sum("claim_count")
    return (
        reconciled.dropna(subset=["date_of_service", "variance"])
        .groupBy(
            "provider_name", F.trunc("date_of_service", "month").alias("service_month")
        )
        .agg(*variance_totals())
        .drop("variance_count")
        .withColumns(
            {
                "change_from_previous": F.col("total_variance")
                - net_variance.over(previous_month),
                "trailing_avg_variance": mean(
                    net_variance.over(trailing_window),
                    claim_count.over(trailing_window),
                ),
            }
        )
    )


def claim_status_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate claim status and reconciliation status, to show what was paid on denied claims."""
    return crosstab_statuses(reconcile_claims(spark, data_dir))


def variance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each insurer's variances by size, to help choose a write-off threshold."""
    return bucket_by_variance_size(reconcile_claims(spark, data_dir))


def underpayment_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an aging report of each insurer's underpayments by days since service."""
    return compute_underpayment_aging(reconcile_claims(spark, data_dir))


def monthly_variance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each provider's monthly net variance, with its change and a three-month trailing mean."""
    return compute_monthly_trend(reconcile_claims(spark, data_dir))
