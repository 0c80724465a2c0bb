"""Monthly roll-forward of each insurer's net variance, from opening to closing balance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.functions.dates import utc_date
from ledgermatch.functions.money import coalesce_zero, total
from ledgermatch.operators.choose import latest_per_group
from ledgermatch.operators.feeds import (
    CLAIM_CHANGES_FEED,
    INVOICE_POSTINGS_FEED,
    FeedSpec,
)
from ledgermatch.operators.joins import salted_join, union_by_name
from ledgermatch.schemas import MONEY_TOTAL
from ledgermatch.sources.scratch import materialize
from ledgermatch.sources.tables import read_tables

# Sentinel month for the initial snapshot. It sorts before every receipt month.
INITIAL_MONTH = date(1600, 1, 1)

ACCOUNT_KEY = ("insurance_company", "claim_id")
MOVEMENT_COLUMNS = (
    "entered_variance",
    "exited_variance",
    "invoiced_change",
    "benefit_change",
)


def roll_forward(
    claims: DataFrame, invoices: DataFrame, changes: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return opening and closing net variance and `MOVEMENT_COLUMNS` per insurer and UTC receipt month.

    An account groups the claim rows with a non-null benefit by insurer and claim id. Accounts opened
    or closed during the month count as entered or exited variance; changes to the other accounts are
    split into invoice and benefit changes. To avoid a full reconciliation per month, both feeds are
    converted to signed movements, and each account is processed only for months with activity.
    """
    receipt_times = union_by_name(
        changes.select("received_at"), postings.select("received_at")
    )
    months = [
        month
        for (month,) in receipt_times.select(_month_of_receipt()).distinct().collect()
    ]

    sign = F.col("sign")
    benefit = F.col("benefit_amount")
    claim_movements = (
        monthly_movements(
            claims.select(*ACCOUNT_KEY, benefit), changes, CLAIM_CHANGES_FEED
        )
        .filter(benefit.isNotNull())
        .groupBy(*ACCOUNT_KEY, "month")
        .agg(F.sum(sign).alias("rows"), total(sign * benefit).alias("benefit"))
    )
    claim_movements = materialize(claim_movements)
    invoice_movements = (
        monthly_movements(
            invoices.select("invoice_id", "claim_id", "transaction_value"),
            postings,
            INVOICE_POSTINGS_FEED,
        )
        .groupBy("claim_id", "month")
        .agg(total(sign * F.col("transaction_value")).alias("invoiced"))
    )
    matched = salted_join(
        claim_movements.select(*ACCOUNT_KEY).distinct(),
        invoice_movements,
        ["claim_id"],
        "inner",
        claim_movements,
    )
    return _closes(
        _aggregate_insurer_movements(union_by_name(claim_movements, matched)), months
    )


def monthly_movements(
    snapshot: DataFrame, messages: DataFrame, feed: FeedSpec
) -> DataFrame:
    """Return rows added (`sign` 1) and removed (-1) per `month`, adding `snapshot` rows at `INITIAL_MONTH`."""
    monthly_latest = latest_per_group(
        messages.withColumn("month", _month_of_receipt()),
        [feed.key, "month"],
        feed.version,
    )
    key_window = Window.partitionBy(feed.key).orderBy("month")
    version = F.struct(*feed.version)
    applied_changes = materialize(
        monthly_latest.withColumn("wins", version == F.max(version).over(key_window))
        .filter("wins")
        .select(
            *snapshot.columns,
            "month",
            F.lead("month").over(key_window).alias("until"),
            feed.deletes().alias("deletes"),
        )
    )
    first_changes = applied_changes.groupBy(feed.key).agg(F.min("month").alias("until"))
    initial_rows = salted_join(snapshot, first_changes, [feed.key]).withColumn(
        "month", F.lit(INITIAL_MONTH)
    )
    signs = {"month": 1, "until": -1}
    movements = (
        F.struct(F.col(name).alias("month"), F.lit(sign).alias("sign"))
        for name, sign in signs.items()
    )
    rows = union_by_name(initial_rows, applied_changes.filter(~F.col("deletes")))
    return rows.select(*snapshot.columns, F.inline(F.array(*movements))).dropna(
        subset=["month"]
    )


def _aggregate_insurer_movements(movements: DataFrame) -> DataFrame:
    """Aggregate `MOVEMENT_COLUMNS` and the net change in open accounts per insurer and month."""
    measures = ("rows", "benefit", "invoiced")
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("month")
    balances = (
        movements.groupBy(*ACCOUNT_KEY, "month")
        .agg(*(coalesce_zero(F.sum(name)).alias(name) for name in measures))
        .withColumns(
            {f"{name}_after": F.sum(name).over(account_window) for name in measures}
        )
        .withColumns(
            {
                f"{name}_before": F.col(f"{name}_after") - F.col(name)
                for name in measures
            }
        )
    )
    was_open = F.col("rows_before") > 0
    is_open = F.col("rows_after") > 0
    before, after = (
        F.col(f"rows_{suffix}") * F.col(f"invoiced_{suffix}")
        for suffix in ("before", "after")
    )
    movement_exprs = (
        F.when(is_open & ~was_open, after - F.col("benefit_after")),
        F.when(was_open & ~is_open, before - F.col("benefit_before")),
        F.when(was_open & is_open, after - before),
        F.when(was_open & is_open, F.col("benefit")),
    )
    return balances.groupBy("insurance_company", "month").agg(
        F.sum(is_open.cast("int") - was_open.cast("int")).alias("accounts"),
        *(
            total(expr).alias(name)
            for name, expr in zip(MOVEMENT_COLUMNS, movement_exprs)
        ),
    )


def _closes(movements: DataFrame, months: list[date]) -> DataFrame:
    """Compute each insurer's monthly opening and closing variance, including months with no activity."""
    calendar = F.when(
        F.col("month") == INITIAL_MONTH, F.array(F.lit(INITIAL_MONTH))
    ).otherwise(F.array().cast("array<date>"))
    calendar = F.concat(calendar, F.lit(months).cast("array<date>"))
    in_close_month = F.col("month") == F.col("close_month")
    monthly = (
        movements.withColumn("close_month", F.explode(calendar))
        .groupBy("insurance_company", "close_month")
        .agg(
            *(
                coalesce_zero(F.sum(F.when(in_close_month, F.col(name)))).alias(name)
                for name in ("accounts", *MOVEMENT_COLUMNS)
            )
        )
    )
    entered, exited, invoiced, benefit = map(F.col, MOVEMENT_COLUMNS)
    net_change = entered - exited + invoiced - benefit
    window = Window.partitionBy("insurance_company").orderBy("close_month")
    running_totals = {
        "closing": F.sum(net_change).over(window),
        "open_accounts": F.sum("accounts").over(window),
    }
    balances = monthly.withColumns(running_totals)
    has_accounts = (
        F.greatest("open_accounts", F.col("open_accounts") - F.col("accounts")) > 0
    )
    return balances.filter(
        (F.col("close_month") != INITIAL_MONTH) & has_accounts
    ).select(
        "close_month",
        "insurance_company",
        (F.col("closing") - net_change).cast(MONEY_TOTAL).alias("opening_variance"),
        *MOVEMENT_COLUMNS,
        F.col("closing").cast(MONEY_TOTAL).alias("closing_variance"),
    )


def _month_of_receipt() -> Column:
    return F.trunc(utc_date("received_at"), "month")


def variance_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the monthly change in each insurer's net variance, from opening to closing."""
    return roll_forward(
        *read_tables(
            spark, data_dir, "claims", "invoices", "claim_changes", "invoice_feed"
        )
    )
