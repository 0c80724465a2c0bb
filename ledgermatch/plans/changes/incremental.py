"""Incrementally update a stored reconciliation from both feeds, and diff reconciliation runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.money import coalesce_zero, total
from ledgermatch.operators.feeds import CLAIM_CHANGES_FEED, INVOICE_POSTINGS_FEED
from ledgermatch.operators.joins import lookup_join, union_by_name
from ledgermatch.operators.reconcile import claim_balances, compare, reconcile
from ledgermatch.plans.changes.batches import pending_months
from ledgermatch.plans.reconciliation.claims import aggregate_invoices_by_claim
from ledgermatch.session import run_concurrently
from ledgermatch.sources.bucketed_table import BucketedTable
from ledgermatch.sources.commit_log import FIRST_BATCH, CommitLog
from ledgermatch.sources.keyed_table import KeyedTable
from ledgermatch.sources.merged_table import MergedTable
from ledgermatch.sources.scratch import resolve_output_folder
from ledgermatch.sources.tables import read_tables


class StoredReconciliation:
    """Reconciled claims stored in `state_dir`. Each batch updates only the affected claims.

    The state also includes the latest message per claim and invoice, and a journal of amounts
    booked per claim ID. The journal includes unknown IDs, so an invoice that arrives before its
    claim is counted as soon as the claim arrives.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.log = CommitLog(spark, state_dir)
        self._changes = MergedTable(self.log, "claim_changes", CLAIM_CHANGES_FEED)
        self._ledger = MergedTable(self.log, "ledger", INVOICE_POSTINGS_FEED)
        self._reconciled = KeyedTable(self.log, "reconciled", ["claim_id"])
        self._journal = BucketedTable(self.log, "journal", ["claim_id"])

    def start(self, claims: DataFrame, invoices: DataFrame) -> None:
        """Initialize the state with a full reconciliation. Does nothing if already initialized."""
        if self.log.count:
            return
        with self.log.commit(FIRST_BATCH):
            self._changes.start(claims.limit(0))
            ledger = self._ledger.start(
                invoices.select("invoice_id", "claim_id", "transaction_value")
            )
            self._reconciled.start(
                reconcile(claims, self._book(ledger.withColumn("sign", F.lit(1))))
            )

    def catch_up(self, changes: DataFrame, postings: DataFrame) -> None:
        """Apply all pending batches, one per `received_at` month."""
        for batch_name, batch in pending_months(
            self.log, {CLAIM_CHANGES_FEED: changes, INVOICE_POSTINGS_FEED: postings}
        ):
            self.apply(batch_name, *batch)

    def apply(self, batch_name: str, changes: DataFrame, postings: DataFrame) -> None:
        """Apply one batch from both feeds atomically."""
        with self.log.commit(batch_name):
            changed_claims, adjustments = run_concurrently(
                self.log.spark,
                lambda: self._changes.merge(changes),
                lambda: self._book(self._ledger.merge_with_movements(postings)),
            )
            self._reconciled.upsert(
                self._reconcile_anew(changed_claims, adjustments), deleted=F.col("gone")
            )

    def read(self) -> DataFrame:
        """Return the reconciled claims as of the last committed batch."""
        return self._reconciled.read().drop("gone")

    def _reconcile_anew(
        self, changed_claims: DataFrame, adjustments: DataFrame
    ) -> DataFrame:
        """Recompute changed or adjusted claims. A deleted claim yields a tombstone row with `gone` set."""
        join_keys = ["claim_id"]
        claims = changed_claims.withColumn("gone", CLAIM_CHANGES_FEED.deletes()).drop(
            *CLAIM_CHANGES_FEED.envelope
        )
        adjusted_only = self._reconciled.read(
            only=adjustments.join(changed_claims, join_keys, "left_anti")
        )
        affected = union_by_name(
            claims,
            adjusted_only.withColumn("gone", F.lit(False)).select(*claims.columns),
        )
        journal_entries = self._journal.matching(
            self._journal.locate(union_by_name(changed_claims, adjustments))
        )
        totals = lookup_join(
            affected,
            aggregate_invoices_by_claim(journal_entries).drop("invoice_count"),
            join_keys,
            is_hot=self._reconciled.is_hot,
        )
        return compare(
            totals.withColumn(
                "total_transaction_value", coalesce_zero("total_transaction_value")
            )
        )

    def _book(self, movements: DataFrame) -> DataFrame:
        """Append the net amount of ledger `movements` per claim to the journal."""
        net_amount = total(F.col("sign") * F.col("transaction_value")).alias(
            "transaction_value"
        )
        net_by_claim = (
            movements.dropna(subset=["claim_id"]).groupBy("claim_id").agg(net_amount)
        )
        return self._journal.append(
            net_by_claim.filter(F.col("transaction_value") != 0)
        )


def compare_runs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the claims that were added, removed or changed between two `claim_balances` results."""
    metrics = {
        "total": "total_transaction_value",
        "variance": "variance",
        "status": "reconciliation_status",
    }
    state = F.struct("benefit_amount", *metrics.values())
    before = old.select("claim_id", state.alias("old"))
    after = new.select("claim_id", state.alias("new"))
    joined = before.join(after, "claim_id", "full")
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        "claim_id",
        change_type.alias("difference"),
        *(
            F.col(run)[column].alias(f"{run}_{name}")
            for run in ("old", "new")
            for name, column in metrics.items()
        ),
    )


def incremental_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update a stored reconciliation from both feeds instead of recomputing every claim."""
    reconciliation = StoredReconciliation(
        spark, resolve_output_folder(spark, output_dir, "incremental")
    )
    reconciliation.start(*read_tables(spark, data_dir, "claims", "invoices"))
    reconciliation.catch_up(
        *read_tables(spark, data_dir, "claim_changes", "invoice_feed")
    )
    return reconciliation.read()


def reconciliation_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim balances that are added, removed or changed by applying both feeds."""
    claims, invoices, changes, postings = read_tables(
        spark, data_dir, "claims", "invoices", "claim_changes", "invoice_feed"
    )
    new_claims = CLAIM_CHANGES_FEED.apply(
        claims.select("claim_id", "benefit_amount"), changes
    )
    new_invoices = INVOICE_POSTINGS_FEED.apply(
        invoices.select("invoice_id", "claim_id", "transaction_value"), postings
    )
    return compare_runs(
        claim_balances(claims, invoices), claim_balances(new_claims, new_invoices)
    )
