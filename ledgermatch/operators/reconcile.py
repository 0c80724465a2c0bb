"""Reconcile expected amounts against booked transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, DoubleType, FloatType

from ledgermatch.functions.money import coalesce_zero
from ledgermatch.functions.variance import variance_status
from ledgermatch.operators.joins import salted_join
from ledgermatch.schemas import MONEY_TOTAL, require_columns


def reconcile(
    claims: DataFrame,
    invoices: DataFrame,
    *,
    key: str = "claim_id",
    invoice_key: str | None = None,
    expected: str = "benefit_amount",
    amount: str = "transaction_value",
    total: str = "total_transaction_value",
) -> DataFrame:
    """Every row of `claims` with its invoiced `total`, `variance` and `reconciliation_status`.

    Every invoice counts, whatever its status or sign, and nothing is deduplicated. Keys match
    exactly and null matches nothing. Invoices without a claim are passed over. Decimal amounts
    are compared exactly; double amounts are compared as doubles, without tolerance.

    The column names are parameters, so any pair of expected and actual amounts can be compared.
    """
    invoice_key = invoice_key or key
    require_columns(claims, [key, expected], "claims")
    require_columns(invoices, [invoice_key, amount], "invoices")
    invoice_amounts = invoices.select(
        F.col(invoice_key).alias(key), F.col(amount).alias(total)
    )
    return compare(
        attach_sums(claims, invoice_amounts, key, **{total: F.sum(total)}),
        total,
        expected,
    )


def claim_balances(
    claims: DataFrame, invoices: DataFrame, **extra_sums: Column
) -> DataFrame:
    """Return one reconciled row per distinct claim, with any additional named invoice aggregates.

    Both sides are already aggregated by claim, so the join needs no extra shuffle.
    """
    sums = {"total_transaction_value": F.sum("transaction_value"), **extra_sums}
    joined = deduplicate_claims(claims).join(
        _sums_per_key(invoices, "claim_id", sums), "claim_id", "left"
    )
    return compare(joined.withColumns({name: coalesce_zero(name) for name in sums}))


def attach_sums(
    claims: DataFrame, invoices: DataFrame, key: str = "claim_id", /, **sums: Column
) -> DataFrame:
    """Join the named invoice aggregates to `claims`, filling missing values with 0.

    Invoices are aggregated before the join, with map-side partial aggregation, so even a claim with
    a third of all invoices shuffles only one row per input partition. Claim IDs that are hot keys
    in `claims` are salted.
    """
    joined = salted_join(claims.drop(*sums), _sums_per_key(invoices, key, sums), [key])
    return joined.withColumns({name: coalesce_zero(name) for name in sums})


def compare(
    df: DataFrame,
    total: str = "total_transaction_value",
    expected: str = "benefit_amount",
) -> DataFrame:
    """Set `variance` and `reconciliation_status` on rows that carry both amounts."""
    result_type = _result_type(df.schema[total].dataType, df.schema[expected].dataType)
    variance = F.col(total) - F.col(expected)
    return df.withColumns(
        {
            total: F.col(total).cast(result_type),
            "variance": variance.cast(result_type),
            "reconciliation_status": variance_status(variance),
        }
    )


def deduplicate_claims(claims: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per non-null claim ID, with its maximum benefit amount and any `aggregates`."""
    return (
        claims.filter(F.col("claim_id").isNotNull())
        .groupBy("claim_id")
        .agg(F.max("benefit_amount").alias("benefit_amount"), *aggregates)
    )


def _sums_per_key(invoices: DataFrame, key: str, sums: dict[str, Column]) -> DataFrame:
    aggregates = [aggregate.alias(name) for name, aggregate in sums.items()]
    return invoices.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggregates)


def _result_type(*dtypes: DataType) -> DataType:
    if any(isinstance(dtype, (DoubleType, FloatType)) for dtype in dtypes):
        return DoubleType()
    scales = [dtype.scale for dtype in dtypes if isinstance(dtype, DecimalType)]
    return DecimalType(MONEY_TOTAL.precision, max([MONEY_TOTAL.scale, *scales]))
