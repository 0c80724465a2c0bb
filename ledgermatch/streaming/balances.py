"""Claim balances updated incrementally from the invoice feed or from invoice CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.money import total
from ledgermatch.operators.choose import earliest_per_group
from ledgermatch.operators.feeds import INVOICE_POSTINGS_FEED
from ledgermatch.operators.joins import lookup_join, anti_join
from ledgermatch.operators.reconcile import claim_balances, compare
from ledgermatch.schemas import CLAIMS, INVOICES
from ledgermatch.session import run_concurrently
from ledgermatch.sources.csv_delivery import (
    list_files,
    read_delivery,
    validate_csv_lines,
)
from ledgermatch.sources.keyed_table import KeyedTable
from ledgermatch.sources.line_archive import restore_to_scratch
from ledgermatch.sources.merged_table import MergedTable
from ledgermatch.sources.scratch import materialize, resolve_output_folder
from ledgermatch.sources.tables import create_literal_df, read_table, read_tables
from ledgermatch.streaming.job import StreamJob
from ledgermatch.streaming.replay import replay_feeds, replay_files

CLAIM_COLUMNS = ("claim_id", "benefit_amount")
BALANCE_COLUMNS = ("total_transaction_value", "variance", "reconciliation_status")


def apply_balance_deltas(balances: KeyedTable, deltas: DataFrame) -> None:
    """Add `deltas` (one row per claim id) to the stored columns with the same names.

    Only the affected claims are read and upserted. Deltas for unknown claims are ignored.
    """
    delta_columns = {name: f"added_{name}" for name in deltas.drop("claim_id").columns}
    deltas = materialize(
        deltas.dropna(subset=["claim_id"]).withColumnsRenamed(delta_columns)
    )
    previous_balances = balances.read(only=deltas)
    updated_balances = lookup_join(
        previous_balances, deltas, ["claim_id"], is_hot=balances.is_hot
    ).withColumns(
        {
            name: F.col(name) + F.col(delta_name)
            for name, delta_name in delta_columns.items()
        }
    )
    balances.upsert(compare(updated_balances.select(*previous_balances.columns)))


class ClaimBalances(StreamJob):
    """Maintains one balance per known claim. A correction retracts the previous version of the invoice.

    Initialize the job with the claims and invoices, then start it on the invoice feed.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        self._ledger = MergedTable(self.log, "ledger", INVOICE_POSTINGS_FEED)
        self._balances = KeyedTable(self.log, "balances", ["claim_id"])

    def _store_start(self, claims: DataFrame, invoices: DataFrame) -> None:
        ledger = self._ledger.start(
            invoices.select("invoice_id", "claim_id", "transaction_value")
        )
        self._balances.start(claim_balances(claims, ledger, invoice_count=F.count("*")))

    def _absorb(self, batch: DataFrame) -> None:
        changes_by_claim = self._ledger.merge_with_movements(batch).groupBy("claim_id")
        net_amount = total(F.col("sign") * F.col("transaction_value")).alias(
            "total_transaction_value"
        )
        apply_balance_deltas(
            self._balances,
            changes_by_claim.agg(F.sum("sign").alias("invoice_count"), net_amount),
        )

    def _result(self) -> DataFrame:
        return self._balances.read().select(
            *CLAIM_COLUMNS, "invoice_count", *BALANCE_COLUMNS
        )


class InvoiceFileWatcher(StreamJob):
    """Reconciles claims incrementally as invoice CSV files arrive. Each file name is processed once.

    Initialize the job with the path of the claim files, then start it on a `read_text_lines` stream.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        self._reconciled = KeyedTable(self.log, "reconciled", ["claim_id"])

    def _store_start(self, claims_path: str) -> None:
        claims = read_delivery(self.spark, claims_path, CLAIMS)
        zero_total = F.lit(0).alias("total_transaction_value")
        run_concurrently(
            self.spark,
            lambda: self._reconciled.start(
                compare(claims.accepted.select(*CLAIM_COLUMNS, zero_total))
            ),
            lambda: self.log.append("rejected_claims", claims.rejected),
            lambda: self.log.append(
                "files",
                create_literal_df(self.spark, [], "file_name string, part bigint"),
            ),
        )

    def _receive(self, batch: DataFrame) -> DataFrame:
        # Skip materialization: header detection depends on line positions in the source files.
        return batch

    def _absorb(self, lines: DataFrame) -> None:
        file_keys = ["file_name", "part"]
        files = earliest_per_group(list_files(lines), file_keys, ["file_path"])
        new_files = materialize(
            anti_join(files, self.log.read("files"), file_keys), read_with=self.spark
        )
        delivery = validate_csv_lines(lines, new_files, INVOICES)
        invoice_total = total("transaction_value").alias("total_transaction_value")
        run_concurrently(
            self.spark,
            lambda: self.log.append("files", new_files.select(*file_keys)),
            lambda: self.log.append("rejected_invoices", delivery.rejected),
            lambda: apply_balance_deltas(
                self._reconciled,
                delivery.accepted.groupBy("claim_id").agg(invoice_total),
            ),
        )

    def _result(self) -> DataFrame:
        return self._reconciled.read()


def stream_claim_balances(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the balances of known claims as new and corrected invoices are posted."""
    job = ClaimBalances(spark, resolve_output_folder(spark, output_dir, "balances"))
    job.initialize(*read_tables(spark, data_dir, "claims", "invoices"))
    return replay_feeds(job, data_dir, "invoice_feed")


def stream_invoice_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Watch a folder for invoice CSV files and reconcile them incrementally against the delivered claims."""
    job = InvoiceFileWatcher(
        spark, resolve_output_folder(spark, output_dir, "invoice-files")
    )
    job.initialize(restore_to_scratch(spark, data_dir, "claim_csv_lines"))
    return replay_files(job, read_table(spark, data_dir, "invoice_csv_lines"))
