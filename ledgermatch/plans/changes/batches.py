"""Split change feeds into monthly batches that are each applied once."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions.dates import utc_date
from ledgermatch.operators.feeds import FeedSpec
from ledgermatch.operators.joins import union_by_name
from ledgermatch.sources.commit_log import CommitLog


def pending_months(
    log: CommitLog, feeds: dict[FeedSpec, DataFrame]
) -> Iterator[tuple[str, list[DataFrame]]]:
    """Yield the batch name and per-feed messages for each UTC `received_at` month not yet in `log`.

    The batch name includes a checksum of the month's message IDs, so a month that has gained
    messages since it was applied is yielded again. This is safe because applying messages is idempotent.
    """
    message_hashes = union_by_name(
        *(
            messages.select(
                "received_at",
                F.xxhash64(F.lit(feed.key), feed.message_id).alias("mark"),
            )
            for feed, messages in feeds.items()
        )
    )
    monthly_checksums = message_hashes.groupBy(
        F.trunc(utc_date("received_at"), "month")
    ).agg(F.sum(F.col("mark").cast("decimal(28,0)")))
    applied_batches = set(log.batches)
    for first_day, checksum in sorted(monthly_checksums.collect()):
        batch_name = f"{first_day:%Y-%m}-{int(checksum) % 2**64:016x}"
        if batch_name not in applied_batches:
            start = datetime.combine(first_day, time(), UTC)
            end = (start + timedelta(days=31)).replace(day=1)
            in_month = (F.col("received_at") >= start) & (F.col("received_at") < end)
            yield batch_name, [messages.filter(in_month) for messages in feeds.values()]
