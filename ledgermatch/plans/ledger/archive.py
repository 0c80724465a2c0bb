"""Archive settled claims and their invoices so later reconciliations can skip them."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.money import coalesce_zero, total
from ledgermatch.operators.joins import salted_join, union_by_name
from ledgermatch.schemas import APPROVED, DENIED, PAID
from ledgermatch.session import run_concurrently
from ledgermatch.sources.commit_log import PARTITION_COLUMN, CommitLog
from ledgermatch.sources.scratch import materialize, resolve_output_folder
from ledgermatch.sources.tables import read_tables

ARCHIVE, OPEN = "archive", "open"
SETTLEMENT_CUTOFF = date(2024, 7, 1)
AMOUNT_COLUMNS = {"claims": "benefit_amount", "invoices": "transaction_value"}


class UnbalancedSplitError(RuntimeError):
    """Raised when the combined row count or total amount of the two partitions differs from the input."""


class SplitLedger:
    """The `claims` and `invoices` tables in `output_dir`, each partitioned into `archive` and `open`."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._log = CommitLog(spark, output_dir)

    def split(
        self, claims: DataFrame, invoices: DataFrame, cutoff: date = SETTLEMENT_CUTOFF
    ) -> SplitLedger:
        """Write rows matching `settled_claim_ids` to `archive` and the rest to `open`, without modifying them.

        Both tables are validated against the input and then committed together, replacing any earlier
        split. A claim id never spans both partitions, so each can be reconciled independently.
        """
        settled = materialize(
            settled_claim_ids(claims, invoices, cutoff).withColumn(
                PARTITION_COLUMN, F.lit(ARCHIVE)
            )
        )

        def split_table(table: str, df: DataFrame) -> None:
            written = self._log.replace(
                table,
                salted_join(df, settled, ["claim_id"]).fillna({PARTITION_COLUMN: OPEN}),
            )
            expected, actual = (
                tuple(side.agg(F.count("*"), total(AMOUNT_COLUMNS[table])).first())
                for side in (df, written)
            )
            if actual != expected:
                raise UnbalancedSplitError(
                    f"{table} has rows and an amount of {expected}, but its stores have {actual}"
                )

        with self._log.commit(f"settled-before-{cutoff}"):
            run_concurrently(
                self._log.spark,
                partial(split_table, "claims", claims),
                partial(split_table, "invoices", invoices),
            )
        return self

    def read(self, table: str, partition: str) -> DataFrame:
        """Read one partition of `claims` or `invoices`, as of the last committed split."""
        return self._log.read(table, [partition])

    def inventory(self) -> DataFrame:
        """Return the partition (`store`), row counts and total amounts for each claim id in either table."""
        partition_dfs = (
            self.read(table, partition).select(
                "claim_id",
                amount_column,
                F.lit(partition).alias("store"),
                F.lit(table).alias("table"),
            )
            for table, amount_column in AMOUNT_COLUMNS.items()
            for partition in (ARCHIVE, OPEN)
        )
        return (
            union_by_name(*partition_dfs)
            .groupBy("claim_id", "store")
            .agg(
                F.count_if(F.col("table") == "claims").alias("claim_rows"),
                F.count_if(F.col("table") == "invoices").alias("invoice_rows"),
                total("benefit_amount").alias("benefit_total"),
                total("transaction_value").alias("invoice_total"),
            )
        )


def settled_claim_ids(
    claims: DataFrame, invoices: DataFrame, cutoff: date
) -> DataFrame:
    """Return the ids of claims settled before `cutoff`.

    Every claim row must be approved or denied, have a service date before `cutoff` and have a benefit
    equal to the invoiced total. Every invoice must be paid and dated before `cutoff`.
    """

    def all_true(condition: Column) -> Column:
        return F.every(F.coalesce(condition, F.lit(False)))

    benefit = F.col("benefit_amount")
    is_decided = (
        F.col("claim_status").isin(APPROVED, DENIED)
        & (F.col("date_of_service") < cutoff)
        & benefit.isNotNull()
    )
    is_paid = (F.col("payment_status") == PAID) & (F.col("invoice_date") < cutoff)
    claim_summary = claims.groupBy("claim_id").agg(
        F.max(benefit).alias("benefit"),
        (all_true(is_decided) & (F.min(benefit) == F.max(benefit))).alias("decided"),
    )
    invoice_summary = invoices.groupBy("claim_id").agg(
        total("transaction_value").alias("invoiced"), all_true(is_paid).alias("paid")
    )
    return (
        claim_summary.filter(F.col("decided") & F.col("claim_id").isNotNull())
        .join(invoice_summary, "claim_id", "left")
        .filter(
            F.coalesce("paid", F.lit(True))
            & (coalesce_zero("invoiced") == F.col("benefit"))
        )
        .select("claim_id")
    )


def archive_settled_claims(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = SETTLEMENT_CUTOFF,
) -> DataFrame:
    """Archive settled claims and their invoices, and report which partition holds each claim id."""
    ledger = SplitLedger(spark, resolve_output_folder(spark, output_dir, "archive"))
    return ledger.split(
        *read_tables(spark, data_dir, "claims", "invoices"), cutoff
    ).inventory()
