"""Identify the causes of overpayments and offset overpayments against underpayments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators.joins import salted_join
from ledgermatch.operators.ordered import (
    last_non_null,
    row_number,
    running_sum,
    with_window_measures,
)
from ledgermatch.operators.reconcile import claim_balances
from ledgermatch.plans.reconciliation.claims import reconcile_claims
from ledgermatch.schemas import MONEY, MONEY_TOTAL
from ledgermatch.sources.scratch import materialize
from ledgermatch.sources.tables import read_tables


def explain_overpayments(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return each overpaid claim with the one or two invoice values that sum to its variance, if any.

    Two values that sum to the variance share the key `min(value, variance - value)`. Grouping by
    that key finds every such pair without a self-join.
    """
    value = F.col("transaction_value")
    variance = F.col("variance")
    overpaid = materialize(
        claim_balances(claims, invoices)
        .filter(variance > 0)
        .select("claim_id", "variance")
    )
    smaller_part = F.col("smaller_part")
    sums_to_variance = (smaller_part == 0) | (
        (F.col("rows") >= 2) & (F.col("both_ends") == variance)
    )
    best_matches = (
        salted_join(invoices.filter(value > 0), overpaid, ["claim_id"], "inner")
        .filter(value <= variance)
        .groupBy(
            "claim_id",
            "variance",
            F.least(value, variance - value).alias("smaller_part"),
        )
        .agg(
            F.count("*").alias("rows"), (F.min(value) + F.max(value)).alias("both_ends")
        )
        .filter(sums_to_variance)
        .groupBy("claim_id")
        .agg(F.min(smaller_part).alias("smaller_part"))
    )
    return overpaid.join(best_matches, "claim_id", "left").select(
        "claim_id",
        "variance",
        F.when(smaller_part == 0, "one_invoice")
        .when(smaller_part > 0, "two_invoices")
        .otherwise("unexplained")
        .alias("cause"),
        F.when(smaller_part == 0, variance)
        .otherwise(smaller_part)
        .cast(MONEY)
        .alias("first_value"),
        F.when(smaller_part > 0, variance - smaller_part)
        .cast(MONEY)
        .alias("second_value"),
    )


def offset_overpayments(reconciled: DataFrame) -> DataFrame:
    """Net overpaid against underpaid claims in FIFO order for each insurer and provider.

    On each side, a running total maps the claims, oldest first, to consecutive amount intervals. An
    offset is the overlap of an overpaid and an underpaid interval. This takes two window passes
    instead of a sequential queue, so a large account can be distributed across many tasks.
    """
    account_keys = ["insurance_company", "provider_name"]
    abs_variance = F.col("size")
    is_overpaid = F.col("is_overpaid")
    open_claims = materialize(
        reconciled.dropna(subset=["claim_id", *account_keys])
        .filter(F.col("variance") != 0)
        .withColumns({"size": F.abs("variance"), "is_overpaid": F.col("variance") > 0})
        .select(*account_keys, "is_overpaid", "date_of_service", "claim_id", "size")
    )
    fifo_order = [F.asc_nulls_last("date_of_service"), "claim_id", "size"]
    intervals = with_window_measures(
        open_claims,
        [*account_keys, "is_overpaid"],
        fifo_order,
        ends_at=running_sum(abs_variance),
    )
    claim = F.struct("claim_id", "ends_at")
    interval_starts = intervals.groupBy(
        *account_keys, (F.col("ends_at") - abs_variance).alias("starts_at")
    ).agg(
        F.max(F.when(is_overpaid, claim)).alias("new_overpaid"),
        F.max(F.when(~is_overpaid, claim)).alias("new_underpaid"),
    )
    offsets = with_window_measures(
        interval_starts,
        account_keys,
        ["starts_at"],
        sized_like=open_claims,
        offset_no=row_number(),
        overpaid=last_non_null("new_overpaid"),
        underpaid=last_non_null("new_underpaid"),
    )
    overpaid_balance, underpaid_balance = (
        F.col(f"{side}.ends_at") - F.col("starts_at")
        for side in ("overpaid", "underpaid")
    )
    return offsets.filter((overpaid_balance > 0) & (underpaid_balance > 0)).select(
        *account_keys,
        "offset_no",
        F.col("overpaid.claim_id").alias("overpaid_claim_id"),
        F.col("underpaid.claim_id").alias("underpaid_claim_id"),
        F.least(overpaid_balance, underpaid_balance)
        .cast(MONEY_TOTAL)
        .alias("offset_amount"),
    )


def overpayment_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain overpayments by one or two invoices whose removal would balance the claim exactly."""
    return explain_overpayments(*read_tables(spark, data_dir, "claims", "invoices"))


def overpayment_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset overpaid against underpaid claims of the same insurer and provider, oldest first."""
    return offset_overpayments(reconcile_claims(spark, data_dir))
