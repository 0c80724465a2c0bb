"""Streaming alerts for claims that become overpaid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.money import coalesce_zero, total
from ledgermatch.operators.choose import earliest_per_group
from ledgermatch.operators.joins import salted_join, anti_join
from ledgermatch.operators.ordered import running_sum, with_window_measures
from ledgermatch.operators.reconcile import claim_balances
from ledgermatch.session import run_concurrently
from ledgermatch.sources.keyed_table import KeyedTable
from ledgermatch.sources.scratch import materialize, resolve_output_folder
from ledgermatch.sources.tables import create_literal_df, read_tables
from ledgermatch.streaming.balances import apply_balance_deltas
from ledgermatch.streaming.job import StreamJob
from ledgermatch.streaming.replay import replay_feeds

ARRIVAL_ORDER = ("received_at", "posting_id")
ALERTS_SCHEMA = """
    posting_id bigint, claim_id string, invoice_id string, received_at timestamp,
    running_total decimal(38,2), excess decimal(38,2)
"""


class OverpaymentAlerts(StreamJob):
    """Appends an alert whenever a new invoice makes a claim's total cross above its benefit amount.

    Only the first posting of an unseen invoice id counts as new. Micro-batches must be in arrival
    order, which holds when each delivery contains the postings received since the previous one.
    Initialize the job with the claims and invoices, then start it on the invoice feed.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        self._balances = KeyedTable(self.log, "balances", ["claim_id"])
        self._seen = KeyedTable(self.log, "seen_invoices", ["invoice_id"])

    def _store_start(self, claims: DataFrame, invoices: DataFrame) -> None:
        self._balances.start(claim_balances(claims, invoices))
        self._seen.start(invoices.select("invoice_id").dropna())
        self.log.append("alerts", create_literal_df(self.spark, [], ALERTS_SCHEMA))

    def _prepare(self, postings: DataFrame) -> DataFrame:
        return postings.select(
            "invoice_id", "claim_id", "transaction_value", *ARRIVAL_ORDER
        )

    def _receive(self, batch: DataFrame) -> DataFrame:
        return super()._receive(
            earliest_per_group(batch, ["invoice_id"], ARRIVAL_ORDER)
        )

    def _absorb(self, batch: DataFrame) -> None:
        new_postings = materialize(
            anti_join(batch, self._seen.read(only=batch), ["invoice_id"])
        )
        previous_balances = self._balances.read(only=new_postings)
        invoice_total = total("transaction_value").alias("total_transaction_value")
        run_concurrently(
            self.spark,
            lambda: self._seen.upsert(new_postings.select("invoice_id")),
            lambda: self.log.append(
                "alerts", find_threshold_crossings(new_postings, previous_balances)
            ),
            lambda: apply_balance_deltas(
                self._balances, new_postings.groupBy("claim_id").agg(invoice_total)
            ),
        )

    def _result(self) -> DataFrame:
        return self.log.read("alerts")


def find_threshold_crossings(postings: DataFrame, balances: DataFrame) -> DataFrame:
    """Return the postings that push a claim above its benefit when added to `balances` in arrival order."""
    running_totals = with_window_measures(
        postings, ["claim_id"], ARRIVAL_ORDER, added=running_sum("transaction_value")
    )
    excess = F.col("variance") + F.col("added")
    return (
        salted_join(
            running_totals, balances, ["claim_id"], "inner", sized_like=postings
        )
        .filter((excess > 0) & (excess <= coalesce_zero("transaction_value")))
        .select(
            "posting_id",
            "claim_id",
            "invoice_id",
            "received_at",
            (F.col("total_transaction_value") + F.col("added")).alias("running_total"),
            excess.alias("excess"),
        )
    )


def stream_overpayment_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert as soon as a newly posted invoice pushes a claim over its benefit amount."""
    job = OverpaymentAlerts(spark, resolve_output_folder(spark, output_dir, "alerts"))
    job.initialize(*read_tables(spark, data_dir, "claims", "invoices"))
    return replay_feeds(job, data_dir, "invoice_feed")
