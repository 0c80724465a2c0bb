"""Derive claim version history, point-in-time benefits and adjustments from the change feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.money import total
from ledgermatch.operators.choose import earliest_per_group, latest_per_group
from ledgermatch.operators.feeds import CLAIM_CHANGES_FEED, INVOICE_POSTINGS_FEED
from ledgermatch.operators.joins import salted_join, union_by_name
from ledgermatch.operators.ordered import (
    last_non_null,
    next_row,
    previous_row,
    running_sum,
    with_window_measures,
)
from ledgermatch.sources.scratch import resolve_output_folder
from ledgermatch.sources.tables import read_table, read_tables, write_table


def claim_versions(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period of unchanged claim status and benefit."""
    is_upsert = ~CLAIM_CHANGES_FEED.deletes()
    state = F.when(is_upsert, F.struct("claim_status", "benefit_amount"))
    states = changes.select("claim_id", "changed_at", "change_id", state.alias("state"))
    deduplicated = latest_per_group(states, ["claim_id", "changed_at"], ["change_id"])
    with_previous = with_window_measures(
        deduplicated,
        ["claim_id"],
        ["changed_at"],
        sized_like=changes,
        previous=previous_row("state"),
    )
    transitions = with_previous.filter(
        ~F.col("state").eqNullSafe(F.col("previous.state"))
    ).drop("previous")
    periods = with_window_measures(
        transitions,
        ["claim_id"],
        ["changed_at"],
        sized_like=changes,
        version_no=running_sum(F.isnotnull("state").cast("long")),
        following=next_row("changed_at"),
    )
    return periods.filter(F.isnotnull("state")).select(
        "claim_id",
        "version_no",
        "state.*",
        F.col("changed_at").alias("valid_from"),
        F.col("following.changed_at").alias("valid_to"),
    )


def benefits_as_of(
    postings: DataFrame, changes: DataFrame, claims: DataFrame
) -> DataFrame:
    """Return each distinct posting with its claim's benefit at posting time and that value's source (`basis`).

    This as-of join unions the three tables into one timeline per claim: snapshot rows first, highest
    benefit last, then changes and postings by timestamp. The last state is forward-filled onto each posting.
    """

    def build_state(basis: Column, change_id: Column, benefit: Column) -> Column:
        fields = [
            basis.alias("basis"),
            change_id.alias("change_id"),
            benefit.alias("benefit_amount"),
        ]
        return F.struct(*fields).alias("state")

    benefit = F.col("benefit_amount")
    is_delete = CLAIM_CHANGES_FEED.deletes()
    snapshot_state = build_state(F.lit("snapshot"), F.lit(None).cast("long"), benefit)
    change_state = build_state(
        F.when(is_delete, "deleted").otherwise("change"),
        F.col("change_id"),
        F.when(~is_delete, benefit),
    )
    timeline = union_by_name(
        claims.dropna(subset=["claim_id"]).select("claim_id", snapshot_state),
        changes.dropna(subset=["claim_id"]).select(
            "claim_id", F.col("changed_at").alias("moment"), change_state
        ),
        postings.select("claim_id", F.col("posted_at").alias("moment"), "posting_id"),
    )
    order_by = [
        F.asc_nulls_first("moment"),
        F.asc_nulls_first("posting_id"),
        "state.change_id",
        "state.benefit_amount",
    ]
    filled = with_window_measures(
        timeline,
        ["claim_id"],
        order_by,
        known=last_non_null("state"),
        previous=previous_row("posting_id"),
    )
    is_first_occurrence = F.isnotnull("posting_id") & ~F.col("posting_id").eqNullSafe(
        F.col("previous.posting_id")
    )
    return filled.filter(is_first_occurrence).select(
        "posting_id",
        "claim_id",
        F.col("moment").alias("posted_at"),
        F.coalesce("known.basis", F.lit("unknown")).alias("basis"),
        "known.change_id",
        "known.benefit_amount",
    )


def compute_adjustments(invoices: DataFrame, postings: DataFrame) -> DataFrame:
    """Compute the signed adjustment that each posting makes to each claim.

    A duplicate posting reverses its earlier copy, so it nets to zero.
    """
    posting_cols = ["posting_id", "invoice_id", "posted_at"]
    versions = postings.select(*posting_cols, "claim_id", "transaction_value")
    value = F.col("transaction_value")
    entry_cols = ["claim_id", value.alias("amount")]
    reversal_cols = ["claim_id", (-value).alias("amount")]
    with_previous = with_window_measures(
        versions,
        ["invoice_id"],
        INVOICE_POSTINGS_FEED.version,
        superseded=previous_row(*reversal_cols),
    )
    feed_entries = with_previous.select(
        *posting_cols, F.inline(F.array(F.struct(*entry_cols), "superseded"))
    )
    first_postings = earliest_per_group(
        versions.select(*posting_cols), ["invoice_id"], INVOICE_POSTINGS_FEED.version
    )
    ledger_reversals = salted_join(
        invoices, first_postings, ["invoice_id"], "inner"
    ).select(*posting_cols, *reversal_cols)
    return (
        union_by_name(feed_entries, ledger_reversals)
        .filter(F.col("amount") != 0)
        .groupBy("posting_id", "claim_id", "invoice_id", "posted_at")
        .agg(total("amount").alias("adjustment"))
        .filter(F.col("adjustment") != 0)
    )


def claim_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an audit history of each claim's status and benefit, with validity periods."""
    versions = claim_versions(read_table(spark, data_dir, "claim_changes"))
    return write_table(
        versions, resolve_output_folder(spark, output_dir, "history"), "claim_versions"
    )


def benefit_at_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the claim benefit in effect at the time of each invoice posting."""
    return benefits_as_of(
        *read_tables(spark, data_dir, "invoice_feed", "claim_changes", "claims")
    )


def invoice_adjustment_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert full invoice versions from the feed into signed journal adjustments per claim."""
    return compute_adjustments(
        *read_tables(spark, data_dir, "invoices", "invoice_feed")
    )
