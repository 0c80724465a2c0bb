"""Tests for sampling and estimation against exact results."""

import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgermatch import reconcile
from ledgermatch.plans.reconciliation.claims import reconcile_claims
from ledgermatch.plans.sampling import estimates
from ledgermatch.plans.sampling.audit import stratified_sample
from ledgermatch.plans.sampling.estimates import (
    estimate_quantiles,
    estimate_status_shares,
)
from ledgermatch.sources.tables import create_literal_df
from tests.support.rows import collect_tuples


def parametrize_real_and_dirty_data(job_name):
    return pytest.mark.parametrize(
        "result", [f"{job_name}@sf0.1", f"{job_name}@odd"], indirect=True
    )


def test_sample_depends_on_seed_not_partitioning(spark, data_dirs):
    reconciled = reconcile_claims(spark, data_dirs["odd"])
    sample = collect_tuples(stratified_sample(reconciled))
    assert collect_tuples(stratified_sample(reconciled.repartition(5))) == sample
    assert collect_tuples(stratified_sample(reconciled, seed=7)) != sample


def test_duplicate_and_distinct_rows_have_equal_inclusion_probability(spark):
    num_strata = 200
    stratum_size = 100
    num_duplicates = 30
    row_index = F.col("id") % stratum_size
    claims = spark.range(num_strata * stratum_size).select(
        F.floor(F.col("id") / stratum_size).alias("insurance_company"),
        F.lit("OVERPAID").alias("reconciliation_status"),
        F.when(row_index < num_duplicates, -1).otherwise(row_index).alias("claim_id"),
        F.lit(1).alias("variance"),
    )
    duplicate_counts = (
        stratified_sample(claims)
        .groupBy("insurance_company")
        .agg(F.count_if(F.col("claim_id") < 0).alias("n"))
    )
    # Hypergeometric mean and standard deviation for 25 draws from 100 rows, 30 of them duplicates.
    assert tuple(
        duplicate_counts.agg(F.avg("n"), F.stddev("n")).first()
    ) == pytest.approx((7.5, 2.0), abs=0.5)


@pytest.mark.parametrize("result", ["sampled_status_estimate@empty"], indirect=True)
def test_empty_sample_lists_every_status(result):
    assert [row[1:] for row in collect_tuples(result.rows)] == [(0, 0, 0, 0.0)] * 3


def test_quantile_estimates_preserve_17_digit_precision(spark):
    large_variance = Decimal("999999999999999.99")
    reconciled = create_literal_df(
        spark,
        [(None, large_variance)],
        "insurance_company string, variance decimal(38,2)",
    )
    assert (
        collect_tuples(estimate_quantiles(reconciled), "variance_estimate")
        == [(large_variance,)] * 7
    )


def test_status_estimate_aggregates_about_ten_percent_of_invoices(spark, monkeypatch):
    invoice_counts = []
    monkeypatch.setattr(
        estimates,
        "reconcile",
        lambda *dfs: invoice_counts.append(dfs[1].count()) or reconcile(*dfs),
    )
    df = spark.range(10_000).selectExpr(
        "string(id) AS claim_id", "1.0 AS benefit_amount", "1.0 AS transaction_value"
    )
    shares = collect_tuples(
        estimate_status_shares(df, df), "reconciliation_status estimated_pct"
    )
    assert shares[0] == ("BALANCED", 100) and invoice_counts == [
        pytest.approx(1000, rel=0.15)
    ]
