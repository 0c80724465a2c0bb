"""Reconciliation variants: cash basis, deduplicated, floating point and arbitrary tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.money import float_to_money, total, sum_where
from ledgermatch.functions.variance import variance_status
from ledgermatch.operators.choose import latest_per_group
from ledgermatch.operators.joins import salted_join, union_by_name
from ledgermatch.operators.reconcile import (
    attach_sums,
    claim_balances,
    compare,
    reconcile,
)
from ledgermatch.plans.quality.repeats import find_duplicate_ids
from ledgermatch.schemas import PAYMENT_STATUSES, require_columns
from ledgermatch.sources.scratch import materialize
from ledgermatch.sources.tables import read_tables


def reconcile_on_cash_basis(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Split each claim's invoiced total by payment status and reconcile only the paid amount."""
    status = F.col("payment_status")
    status_filters = {
        f"{name.lower()}_total": status == name for name in PAYMENT_STATUSES
    }
    status_filters["other_total"] = status.isNull() | ~status.isin(*PAYMENT_STATUSES)
    sums = {
        name: sum_where(condition, "transaction_value")
        for name, condition in status_filters.items()
    }
    status_totals = attach_sums(
        claims.select("claim_id", "benefit_amount"), invoices, **sums
    )
    return compare(status_totals, total="paid_total").withColumnsRenamed(
        {"variance": "paid_variance", "reconciliation_status": "paid_status"}
    )


def reconcile_with_invoice_dedup(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return one balance per claim after deduplicating invoices by id; `removed_value` is the excluded amount.

    The latest version is kept, with ties broken by the largest amount. Invoices with a null id
    cannot be identified as duplicates, so all of them are kept.
    """
    sort_keys = ["invoice_date", "transaction_value", "claim_id"]
    versions = invoices.select("invoice_id", *sort_keys)
    duplicates = materialize(
        salted_join(
            versions,
            find_duplicate_ids(versions, "invoice_id"),
            ["invoice_id"],
            "left_semi",
        )
    )
    latest = latest_per_group(duplicates, ["invoice_id"], sort_keys)

    def build_reversals(df: DataFrame, amount: Column) -> DataFrame:
        return df.select(
            "claim_id", (-amount).alias("transaction_value"), amount.alias("removed")
        )

    # Compare only the few rows with duplicate ids: subtract them all, then add back the latest versions.
    value = F.col("transaction_value")
    entries = union_by_name(
        invoices.select("claim_id", value),
        build_reversals(duplicates, value),
        build_reversals(latest, -value),
    )
    balances = claim_balances(claims, entries, removed_value=total("removed"))
    return balances.select(*balances.drop("removed_value").columns, "removed_value")


def compare_exact_and_float_totals(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compute each claim's total and status using both exact decimal and floating-point sums."""
    totals = attach_sums(
        claims.select("claim_id", "benefit_amount"),
        invoices,
        exact_total=total("transaction_value"),
        float_total=F.sum(F.col("transaction_value").cast("double")),
    )
    benefit = F.col("benefit_amount")
    return totals.select(
        "claim_id",
        "benefit_amount",
        "exact_total",
        variance_status(F.col("exact_total") - benefit).alias("exact_status"),
        "float_total",
        variance_status(F.col("float_total") - benefit.cast("double")).alias(
            "float_status"
        ),
    )


def reconcile_float_ledgers(
    documents: DataFrame,
    lines: DataFrame,
    *,
    key: str,
    expected: str,
    line_key: str,
    amount: str,
) -> DataFrame:
    """Reconcile arbitrary documents with their line items after rounding floating-point amounts to cents."""
    require_columns(documents, [key, expected], "documents")
    require_columns(lines, [line_key, amount], "lines")
    return reconcile(
        documents.select(key, float_to_money(expected).alias("expected_amount")),
        lines.select(line_key, float_to_money(amount).alias(amount)),
        key=key,
        invoice_key=line_key,
        expected="expected_amount",
        amount=amount,
        total="actual_amount",
    )


def reconcile_paid_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile paid invoices only, and report the pending and overdue amounts per claim."""
    return reconcile_on_cash_basis(*read_tables(spark, data_dir, "claims", "invoices"))


def reconcile_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile after deduplicating by claim id and invoice id, and report the amount removed."""
    return reconcile_with_invoice_dedup(
        *read_tables(spark, data_dir, "claims", "invoices")
    )


def reconcile_float_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which statuses change when amounts are summed as floats instead of exact decimals."""
    return compare_exact_and_float_totals(
        *read_tables(spark, data_dir, "claims", "invoices")
    )


def reconcile_orders_with_lines(
    spark: SparkSession,
    data_dir: str,
    key: str = "o_orderkey",
    expected: str = "o_totalprice",
    line_key: str = "l_orderkey",
    amount: str = "l_extendedprice",
) -> DataFrame:
    """Reconcile order totals with the sums of their line items."""
    orders, lines = read_tables(spark, data_dir, "orders", "lineitem")
    return reconcile_float_ledgers(
        orders, lines, key=key, expected=expected, line_key=line_key, amount=amount
    )
