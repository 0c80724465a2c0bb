"""Invoice feed ingestion and daily volume monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.dates import MICROS_PER_HOUR, utc_date
from ledgermatch.functions.money import sum_where
from ledgermatch.operators.joins import union_by_name
from ledgermatch.schemas import INVOICE_FEED
from ledgermatch.sources.keyed_table import KeyedTable
from ledgermatch.sources.scratch import materialize, resolve_output_folder
from ledgermatch.sources.tables import create_literal_df
from ledgermatch.streaming.job import StreamJob
from ledgermatch.streaming.replay import replay_feeds

LATE_AFTER_HOURS = 24
DAILY_GROUP_KEYS = ("posting_day", "payment_method")


class DistinctPostingsJob(StreamJob):
    """Base job that deduplicates the invoice feed by posting id, no matter how late a duplicate arrives.

    Seen ids are stored in a table rather than in streaming state, and each batch reads only its own id range.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        self._seen = KeyedTable(self.log, "posting_ids", ["posting_id"])

    def _no_postings(self) -> DataFrame:
        return create_literal_df(self.spark, [], INVOICE_FEED)

    def _store_start(self) -> None:
        self._seen.start(self._no_postings().select("posting_id"))

    def _receive(self, batch: DataFrame) -> DataFrame:
        deduplicated = super()._receive(batch.dropDuplicates(["posting_id"]))
        new_postings = materialize(
            deduplicated.join(
                self._seen.read(only=deduplicated), "posting_id", "left_anti"
            )
        )
        self._seen.upsert(new_postings.select("posting_id"))
        return new_postings


class InvoiceIngest(DistinctPostingsJob):
    """Writes each posting exactly once: to `accepted`, or to `quarantined` if it cannot be reconciled."""

    def _store_start(self) -> None:
        super()._store_start()
        self._absorb(self._prepare(self._no_postings()))

    def _prepare(self, postings: DataFrame) -> DataFrame:
        outcome = (
            F.when(F.isnull("claim_id"), "no_claim_id")
            .when(F.isnull("transaction_value"), "no_value")
            .otherwise("accepted")
        )
        return postings.drop("received_at").withColumn("outcome", outcome)

    def _absorb(self, batch: DataFrame) -> None:
        is_accepted = F.col("outcome") == "accepted"
        self.log.append("accepted", batch.filter(is_accepted))
        self.log.append("quarantined", batch.filter(~is_accepted))

    def _result(self) -> DataFrame:
        return self.log.read("accepted").unionByName(self.log.read("quarantined"))


class DailyPostings(DistinctPostingsJob):
    """Maintains totals per posting day and payment method. Late arrivals update their original posting day."""

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        self._days = KeyedTable(self.log, "days", DAILY_GROUP_KEYS)

    def _store_start(self) -> None:
        super()._store_start()
        self._days.start(compute_daily_totals(self._no_postings()))

    def _prepare(self, postings: DataFrame) -> DataFrame:
        return postings.select(
            "posting_id",
            "posted_at",
            "received_at",
            "payment_method",
            "transaction_value",
        )

    def _absorb(self, batch: DataFrame) -> None:
        deltas = compute_daily_totals(batch)
        sums = (
            F.sum(name).alias(name) for name in deltas.drop(*DAILY_GROUP_KEYS).columns
        )
        self._days.upsert(
            union_by_name(self._days.read(only=deltas), deltas)
            .groupBy(*DAILY_GROUP_KEYS)
            .agg(*sums)
        )

    def _result(self) -> DataFrame:
        return self._days.read()


def compute_daily_totals(postings: DataFrame) -> DataFrame:
    """Aggregate counts and amounts per UTC day and payment method. Expects deduplicated `postings`."""
    amount = F.col("transaction_value")
    is_late = (
        F.unix_micros("received_at") - F.unix_micros("posted_at")
        > LATE_AFTER_HOURS * MICROS_PER_HOUR
    )
    return postings.groupBy(
        utc_date("posted_at").alias("posting_day"), "payment_method"
    ).agg(
        F.count("*").alias("posting_count"),
        sum_where(amount > 0, amount).alias("positive_amount"),
        sum_where(amount < 0, amount).alias("negative_amount"),
        F.count_if(is_late).alias("late_count"),
        sum_where(is_late, amount).alias("late_amount"),
    )


def stream_invoice_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the invoice feed exactly once, quarantining postings that cannot be reconciled."""
    job = InvoiceIngest(
        spark, resolve_output_folder(spark, output_dir, "ingest")
    ).initialize()
    return replay_feeds(job, data_dir, "invoice_feed")


def stream_daily_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor posting volume per day and payment method, including how much of it arrived late."""
    job = DailyPostings(
        spark, resolve_output_folder(spark, output_dir, "daily-postings")
    ).initialize()
    return replay_feeds(job, data_dir, "invoice_feed")
