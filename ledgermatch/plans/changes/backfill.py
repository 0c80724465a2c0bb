"""Backfill the stored reconciliation, partitioned by service month."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.dates import month_label
from ledgermatch.functions.money import total
from ledgermatch.functions.variance import status_counts
from ledgermatch.operators.joins import bloom_semi_join
from ledgermatch.operators.reconcile import reconcile
from ledgermatch.sources.commit_log import PARTITION_COLUMN, CommitLog
from ledgermatch.sources.scratch import resolve_output_folder
from ledgermatch.sources.tables import read_tables

TABLE_NAME = "reconciled"
UNDATED_PARTITION = "unknown"


def backfill(
    claims: DataFrame, invoices: DataFrame, state_dir: str, redo: Collection[str] = ()
) -> DataFrame:
    """Backfill service months missing from `state_dir` or listed in `redo`, and return the full table.

    Months are formatted like `2024-07`; undated claims go to the `unknown` partition. Pending months
    are reconciled in one pass, which reads only their date range and sums only their claims'
    invoices. Each month is then marked complete in a separate commit.
    """
    log = CommitLog(claims.sparkSession, state_dir)
    service_date = F.col("date_of_service")
    service_month = F.coalesce(month_label(service_date), F.lit(UNDATED_PARTITION))
    date_bounds = F.array(
        F.unix_date(F.min(service_date)), F.unix_date(F.max(service_date))
    )
    bounds_by_month = dict(
        claims.select(service_date)
        .distinct()
        .groupBy(service_month)
        .agg(date_bounds)
        .collect()
    )
    pending = sorted(
        (bounds_by_month.keys() - log.partitions(TABLE_NAME).keys()) | set(redo)
    )
    if log.count and not pending:
        return log.read(TABLE_NAME)

    if bounds_by_month.keys() - pending:
        epoch_days = [
            day
            for month in (bounds_by_month.keys() & pending) - {UNDATED_PARTITION}
            for day in bounds_by_month[month]
        ]
        start_date, end_date = (
            F.date_from_unix_date(F.lit(agg_fn(epoch_days, default=None)))
            for agg_fn in (min, max)
        )
        in_range = (
            service_date.between(start_date, end_date)
            | F.lit(UNDATED_PARTITION in pending) & service_date.isNull()
        )
        claims = claims.filter(in_range & service_month.isin(pending))
        invoices = bloom_semi_join(invoices, claims, "claim_id")
    reconciled = reconcile(claims.withColumn("service_month", service_month), invoices)
    # Rebalance to write few files per month while still splitting months too large for one task.
    staged = log.stage(
        TABLE_NAME,
        reconciled.withColumn(PARTITION_COLUMN, F.col("service_month")).hint(
            "rebalance", PARTITION_COLUMN
        ),
    )
    for month in pending or [UNDATED_PARTITION]:
        with log.commit(month):
            log.retire(TABLE_NAME, [month])
            log.adopt(staged, [month])
    return log.read(TABLE_NAME)


def monthly_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    redo: Collection[str] = (),
) -> DataFrame:
    """Run a resumable backfill of the reconciliation and return totals per service month."""
    claims, invoices = read_tables(spark, data_dir, "claims", "invoices")
    reconciled = backfill(
        claims, invoices, resolve_output_folder(spark, output_dir, "backfill"), redo
    )
    return reconciled.groupBy("service_month").agg(
        F.count("*").alias("claim_count"),
        *status_counts(),
        total("variance").alias("total_variance"),
    )
