"""Streaming jobs on the claim change feed: counts by status and invoicing of new claims."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.functions.dates import MICROS_PER_HOUR
from ledgermatch.functions.money import total
from ledgermatch.operators.feeds import CLAIM_CHANGES_FEED
from ledgermatch.operators.joins import salted_join, union_by_name
from ledgermatch.operators.ordered import (
    last_non_null,
    running_sum,
    with_window_measures,
)
from ledgermatch.sources.bucketed_table import BucketedTable
from ledgermatch.sources.keyed_table import KeyedTable
from ledgermatch.sources.merged_table import MergedTable
from ledgermatch.sources.scratch import materialize, resolve_output_folder
from ledgermatch.sources.tables import create_literal_df, read_table
from ledgermatch.streaming.job import StreamJob
from ledgermatch.streaming.replay import replay_feeds

STATUS_GROUP_KEYS = ("insurance_company", "claim_status")
BILLING_WINDOW_HOURS = 720
OPENINGS_SCHEMA = "change_id bigint, claim_id string, opened_at timestamp, invoice_count bigint, first_posted_at timestamp"


class ClaimStatusCounts(StreamJob):
    """Maintains the claim count and total benefit per insurer and claim status.

    A changed claim is retracted from its previous group.
    Initialize the job with the claims, then start it on the claim change feed.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        self._claims = MergedTable(self.log, "claims", CLAIM_CHANGES_FEED)

    def _store_start(self, claims: DataFrame) -> None:
        initial_claims = self._claims.start(
            claims.select("claim_id", *STATUS_GROUP_KEYS, "benefit_amount")
        )
        self._store_counts(initial_claims.withColumn("sign", F.lit(1)))

    def _absorb(self, batch: DataFrame) -> None:
        self._store_counts(self._claims.merge_with_movements(batch), self._result())

    def _store_counts(
        self, signed_changes: DataFrame, *previous_counts: DataFrame
    ) -> None:
        sign = F.col("sign")
        deltas = signed_changes.select(
            *STATUS_GROUP_KEYS,
            sign.alias("claim_count"),
            (sign * F.col("benefit_amount")).alias("total_benefit"),
        )
        counts = (
            union_by_name(deltas, *previous_counts)
            .groupBy(*STATUS_GROUP_KEYS)
            .agg(
                F.sum("claim_count").alias("claim_count"),
                total("total_benefit").alias("total_benefit"),
            )
        )
        self.log.replace("counts", counts.filter(F.col("claim_count") > 0))

    def _result(self) -> DataFrame:
        return self.log.read("counts")


class NewClaimInvoicing(StreamJob):
    """Matches claim inserts to subsequent postings by event time, regardless of arrival order.

    Start the job on the claim change feed and the invoice feed, in that order.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        self._openings = KeyedTable(self.log, "openings", ["change_id"])
        self._events = BucketedTable(self.log, "events", ["claim_id"])

    def _store_start(self) -> None:
        self._openings.start(create_literal_df(self.spark, [], OPENINGS_SCHEMA))

    def _prepare(self, changes: DataFrame, postings: DataFrame) -> DataFrame:
        inserts = changes.filter(F.col("change_type") == "insert")
        return union_by_name(
            inserts.select(
                "claim_id", F.unix_micros("changed_at").alias("moment"), "change_id"
            ),
            postings.select(
                "claim_id", F.unix_micros("posted_at").alias("moment"), "invoice_id"
            ),
        ).dropna(subset=["claim_id"])

    def _receive(self, batch: DataFrame) -> DataFrame:
        return super()._receive(batch.distinct())

    def _absorb(self, batch: DataFrame) -> None:
        self._events.append(batch)
        events = materialize(self._events.matching(self._events.locate(batch)))
        new_claim_ids = (
            events.dropna(subset=["change_id"]).select("claim_id").distinct()
        )
        self._openings.upsert(
            match_invoices_to_new_claims(
                materialize(
                    salted_join(events, new_claim_ids, ["claim_id"], "left_semi")
                )
            )
        )

    def _result(self) -> DataFrame:
        return self._openings.read()


def match_invoices_to_new_claims(
    events: DataFrame, window_hours: int = BILLING_WINDOW_HOURS
) -> DataFrame:
    """Count the distinct invoices posted within `window_hours` after each claim insert (`change_id`).

    Uses a sweep line to avoid a range join between inserts and postings. Each claim's events are
    scanned in descending time order: an invoice adds 1 at its posting time and subtracts 1 one
    window earlier, so the running sum at each insert is its distinct invoice count.
    """
    window_micros = window_hours * MICROS_PER_HOUR
    event_time = F.col("moment")
    postings = events.dropna(subset=["invoice_id"])

    # An invoice's postings within one window-sized block form a single contiguous interval. Clip
    # any overlap with the previous block's interval so the invoice is not counted twice.
    block_window = Window.partitionBy("claim_id", "invoice_id").orderBy("block")
    intervals = (
        postings.groupBy(
            "claim_id",
            "invoice_id",
            (event_time - F.pmod(event_time, F.lit(window_micros))).alias("block"),
        )
        .agg(
            (F.min(event_time) - window_micros - 1).alias("out_of_view"),
            F.max(event_time).alias("in_view"),
        )
        .withColumn(
            "out_of_view",
            F.greatest("out_of_view", F.lag("in_view").over(block_window)),
        )
    )

    def make_boundary(time_column: str, delta: int) -> Column:
        return F.struct(F.col(time_column).alias("moment"), F.lit(delta).alias("step"))

    timeline = union_by_name(
        intervals.select(
            "claim_id",
            F.inline(
                F.array(make_boundary("in_view", 1), make_boundary("out_of_view", -1))
            ),
        ),
        postings.select("claim_id", event_time, event_time.alias("posted")),
        events.select("claim_id", event_time, "change_id").dropna().distinct(),
    )
    running_counts = with_window_measures(
        timeline,
        ["claim_id"],
        [event_time.desc(), F.asc_nulls_first("change_id")],
        sized_like=events,
        invoice_count=running_sum("step"),
        next_posted=last_non_null("posted"),
    )
    return running_counts.dropna(subset=["change_id"]).select(
        "change_id",
        "claim_id",
        F.timestamp_micros(event_time).alias("opened_at"),
        "invoice_count",
        F.when(F.col("invoice_count") > 0, F.timestamp_micros("next_posted")).alias(
            "first_posted_at"
        ),
    )


def stream_claim_status_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain claim counts per insurer and status as claims are inserted, updated and deleted."""
    job = ClaimStatusCounts(
        spark, resolve_output_folder(spark, output_dir, "status-counts")
    )
    job.initialize(read_table(spark, data_dir, "claims"))
    return replay_feeds(job, data_dir, "claim_changes")


def stream_new_claim_invoicing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match new claims to the invoices posted in their first 30 days to identify unbilled claims."""
    job = NewClaimInvoicing(
        spark, resolve_output_folder(spark, output_dir, "new-claims")
    ).initialize()
    return replay_feeds(job, data_dir, "claim_changes", "invoice_feed")
