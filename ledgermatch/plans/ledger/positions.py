"""Point-in-time reconciliation snapshots for past month ends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.functions.money import total
from ledgermatch.functions.variance import variance_status
from ledgermatch.operators.joins import salted_join
from ledgermatch.schemas import (
    MONEY_TOTAL,
    OVERPAID,
    RECONCILIATION_STATUSES,
    UNDERPAID,
)
from ledgermatch.sources.tables import read_tables


def restate_month_ends(claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return status counts and amounts per insurer as of the end of each service month.

    Positions are running sums of deltas, which avoids repeating every claim for each month end.
    A claim is added once and produces further deltas only in the months in which it is invoiced.
    """
    dated_claims = claims.dropna(subset=["date_of_service"]).withColumn(
        "month", F.last_day("date_of_service")
    )
    monthly_deltas = (
        _variance_movements(dated_claims, invoices)
        .groupBy(
            "insurance_company", "month", variance_status("variance").alias("status")
        )
        .agg(
            F.sum("sign").alias("claims"),
            total(F.col("sign") * F.abs("variance")).alias("amount"),
        )
    )

    def sum_for_status(status: str, column: str) -> Column:
        return F.sum(F.when(F.col("status") == status, F.col(column)).otherwise(0))

    agg_exprs = {
        status.lower(): sum_for_status(status, "claims")
        for status in RECONCILIATION_STATUSES
    }
    agg_exprs.update(
        {
            f"{status.lower()}_amount": sum_for_status(status, "amount")
            for status in (OVERPAID, UNDERPAID)
        }
    )
    month_window = Window.partitionBy("insurance_company").orderBy("month")
    positions = (
        monthly_deltas.groupBy("insurance_company", "month")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns({name: F.sum(name).over(month_window) for name in agg_exprs})
        .withColumn("next_movement", F.lead("month").over(month_window))
        .withColumn("month_ends", dated_claims.agg(F.collect_set("month")).scalar())
    )
    effective_month_ends = F.filter(
        "month_ends",
        lambda end: (end >= F.col("month"))
        & F.coalesce(end < F.col("next_movement"), F.lit(True)),
    )
    return positions.select(
        F.explode(effective_month_ends).alias("month_end"),
        "insurance_company",
        *agg_exprs,
    )


def _variance_movements(dated_claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return a changelog of claim `variance` by `month`: `sign` 1 adds a value and -1 retracts it."""
    monthly_invoices = (
        invoices.dropna(subset=["claim_id", "invoice_date", "transaction_value"])
        .groupBy("claim_id", F.last_day("invoice_date").alias("invoice_month"))
        .agg(F.sum("transaction_value").alias("added"))
        .withColumn(
            "so_far",
            F.sum("added").over(
                Window.partitionBy("claim_id").orderBy("invoice_month")
            ),
        )
    )

    def build_delta(sign: int, invoiced_total: Column) -> list[Column]:
        variance = (invoiced_total - F.col("benefit_amount")).cast(MONEY_TOTAL)
        return [F.lit(sign).alias("sign"), variance.alias("variance")]

    before = build_delta(-1, F.col("so_far") - F.col("added"))
    after = build_delta(1, F.col("so_far"))
    invoice_deltas = salted_join(
        dated_claims, monthly_invoices, ["claim_id"], "inner"
    ).select(
        "insurance_company",
        F.greatest("month", "invoice_month").alias("month"),
        F.inline(F.array(F.struct(*before), F.struct(*after))),
    )
    return dated_claims.select(
        "insurance_company", "month", *build_delta(1, F.lit(0))
    ).unionByName(invoice_deltas)


def month_end_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate each insurer's reconciliation as of every month end."""
    return restate_month_ends(*read_tables(spark, data_dir, "claims", "invoices"))
