"""Merge change feeds into the stored claim and invoice tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators.feeds import (
    CLAIM_CHANGES_FEED,
    INVOICE_POSTINGS_FEED,
    FeedSpec,
)
from ledgermatch.operators.joins import union_by_name
from ledgermatch.plans.changes.batches import pending_months
from ledgermatch.sources.commit_log import FIRST_BATCH, CommitLog
from ledgermatch.sources.merged_table import MergedTable
from ledgermatch.sources.scratch import resolve_output_folder
from ledgermatch.sources.tables import read_tables


def merge_feed(
    initial_df: DataFrame, messages: DataFrame, feed: FeedSpec, state_dir: str
) -> DataFrame:
    """Merge `messages` into the table stored in `state_dir`, one `received_at` month at a time.

    The first call loads `initial_df`; later calls apply only pending batches. Returns the current
    rows with the envelope columns of the last message applied to each, or nulls if there was none.
    """
    log = CommitLog(initial_df.sparkSession, state_dir)
    table = MergedTable(log, "records", feed)
    if not log.count:
        with log.commit(FIRST_BATCH):
            table.start(initial_df)
    for batch_name, (batch,) in pending_months(log, {feed: messages}):
        with log.commit(batch_name):
            table.merge(batch)
    return union_by_name(table.read(), messages.select(*feed.envelope).limit(0))


def merge_claim_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into stored claims, handling late, duplicate and out-of-order messages."""
    claims, changes = read_tables(spark, data_dir, "claims", "claim_changes")
    return merge_feed(
        claims,
        changes,
        CLAIM_CHANGES_FEED,
        resolve_output_folder(spark, output_dir, "claims"),
    ).select(*claims.columns)


def upsert_invoice_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected invoices from the feed into the stored ledger."""
    invoices, postings = read_tables(spark, data_dir, "invoices", "invoice_feed")
    ledger = merge_feed(
        invoices,
        postings,
        INVOICE_POSTINGS_FEED,
        resolve_output_folder(spark, output_dir, "ledger"),
    )
    return ledger.select(
        *invoices.columns, F.col("posting_id").alias("last_posting_id")
    )
