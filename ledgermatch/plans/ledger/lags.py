"""Invoice lag triangles and chain-ladder estimates of unbilled amounts."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.functions.dates import month_index
from ledgermatch.functions.money import total, sum_where
from ledgermatch.operators.joins import lookup_join
from ledgermatch.schemas import EXPORT_DATE
from ledgermatch.sources.scratch import materialize
from ledgermatch.sources.tables import read_tables


def invoiced_by_lag(
    claims: DataFrame, invoices: DataFrame, *dimensions: str
) -> DataFrame:
    """Aggregate `invoice_count` and `amount` by service month, lag in months and claim `dimensions`.

    The result is equivalent to aggregating a many-to-many join on `claim_id`. Both sides are
    pre-aggregated by claim and month and their counts multiplied, which avoids the join fan-out.
    """
    monthly_claims = (
        claims.dropna(subset=["claim_id", "date_of_service"])
        .groupBy(
            "claim_id",
            *dimensions,
            F.trunc("date_of_service", "month").alias("service_month"),
        )
        .agg(F.count("*").alias("claim_rows"))
    )
    monthly_invoices = (
        invoices.dropna(subset=["claim_id", "invoice_date", "transaction_value"])
        .groupBy("claim_id", month_index("invoice_date").alias("invoice_month"))
        .agg(
            F.count("*").alias("invoice_rows"),
            F.sum("transaction_value").alias("value"),
        )
    )
    lag = F.greatest(F.col("invoice_month") - month_index("service_month"), F.lit(0))
    return (
        lookup_join(monthly_claims, monthly_invoices, ["claim_id"], "inner")
        .groupBy(*dimensions, "service_month", lag.alias("lag_months"))
        .agg(
            F.sum(F.col("claim_rows") * F.col("invoice_rows")).alias("invoice_count"),
            total(F.col("claim_rows") * F.col("value")).alias("amount"),
        )
    )


def lag_triangle(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return invoice totals and `cumulative_amount` by insurer, service month and lag."""
    lag_window = Window.partitionBy("insurance_company", "service_month").orderBy(
        "lag_months"
    )
    triangle = invoiced_by_lag(claims, invoices, "insurance_company")
    return triangle.withColumn("cumulative_amount", F.sum("amount").over(lag_window))


def chain_ladder(
    claims: DataFrame,
    invoices: DataFrame,
    as_of: date = EXPORT_DATE,
    development_months: int = 12,
) -> DataFrame:
    """Return the amount invoiced by `as_of` and the estimated final amount for each service month.

    Recent months are projected with volume-weighted development factors from older months.
    """
    triangle = invoiced_by_lag(
        claims.filter(F.col("date_of_service") <= as_of),
        invoices.filter(F.col("invoice_date") <= as_of),
    )
    triangle = materialize(
        triangle.withColumn(
            "age", month_index(F.lit(as_of)) - month_index("service_month")
        )
    )
    lag, step = F.col("lag_months"), F.col("step")
    development_totals = (
        triangle.withColumn(
            "step", F.explode(F.lit(list(range(development_months))).cast("array<int>"))
        )
        .filter(F.col("age") > step)
        .groupBy("step")
        .agg(sum_where(lag <= step, "amount"), sum_where(lag <= step + 1, "amount"))
    )
    factors = {
        from_lag: float(after / before)
        for from_lag, before, after in development_totals.collect()
        if before
    }
    cumulative_factors = [
        math.prod(
            (factor for from_lag, factor in sorted(factors.items()) if from_lag >= age),
            start=1.0,
        )
        for age in range(development_months + 1)
    ]
    multiplier = F.get(
        F.lit(cumulative_factors), F.least("age", F.lit(development_months))
    )
    return (
        triangle.groupBy("service_month", "age")
        .agg(total("amount").alias("invoiced_amount"))
        .select(
            "service_month",
            "invoiced_amount",
            (F.col("invoiced_amount") * multiplier).alias("estimated_final"),
        )
    )


def payment_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each insurer's lag triangle of invoiced amounts by service month."""
    return lag_triangle(*read_tables(spark, data_dir, "claims", "invoices"))


def unbilled_amount_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unbilled amounts so that recent claims are not mistaken for underpayments."""
    return chain_ladder(*read_tables(spark, data_dir, "claims", "invoices"))
