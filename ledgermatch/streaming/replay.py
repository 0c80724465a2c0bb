"""Replay archived feeds and files through a streaming job to build or rebuild its state."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.schemas import CLAIM_CHANGES, INVOICE_FEED
from ledgermatch.sources.csv_delivery import read_text_lines
from ledgermatch.sources.folders import Folder
from ledgermatch.sources.line_archive import restore_files
from ledgermatch.sources.tables import read_table
from ledgermatch.streaming.job import StreamJob, read_feed_stream

REPLAY_BATCHES = 3
FEED_SCHEMAS = {"claim_changes": CLAIM_CHANGES, "invoice_feed": INVOICE_FEED}


def replay_feeds(
    job: StreamJob, data_dir: str, *feeds: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream the named feed tables into `job` in arrival order and return its result."""
    staging_dirs = {feed: _staging_folder(job) for feed in feeds}
    for feed, folder in staging_dirs.items():
        messages = (
            read_table(job.spark, data_dir, feed)
            .select(*FEED_SCHEMAS[feed].names)
            .to(FEED_SCHEMAS[feed])
        )
        received_micros = F.unix_micros("received_at")
        min_micros, max_micros = (
            messages.agg(F.min(received_micros), F.max(received_micros))
            .fillna(0)
            .first()
        )
        batch_index = F.floor(
            (received_micros - min_micros) * num_batches / (max_micros - min_micros + 1)
        )
        messages.withColumn("delivery", batch_index).write.partitionBy(
            "delivery"
        ).parquet(folder.path)
    return _replay_staged_batches(
        job,
        staging_dirs,
        lambda feed, path: read_feed_stream(job.spark, path, FEED_SCHEMAS[feed]),
    )


def replay_files(
    job: StreamJob, lines: DataFrame, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream the files of a line archive into `job` in batches and return its result."""
    staging_dir = _staging_folder(job)
    restore_files(
        lines,
        staging_dir.path,
        delivery=F.pmod(F.xxhash64("file_name"), F.lit(num_batches)),
    )
    return _replay_staged_batches(
        job,
        {"files": staging_dir},
        lambda _, path: read_text_lines(job.spark.readStream, path),
    )


def _staging_folder(job: StreamJob) -> Folder:
    return Folder(job.spark, f"{job.state_dir}/staged/{uuid.uuid4().hex}")


def _replay_staged_batches(
    job: StreamJob,
    staging_dirs: Mapping[str, Folder],
    read_stream: Callable[[str, str], DataFrame],
) -> DataFrame:
    """Move one batch at a time into each source's input directory, running the job until it catches up.

    Each batch is a directory written by multiple tasks. It is moved as a unit, so its files appear together.
    """
    input_dirs = {
        source: Folder(job.spark, f"{job.state_dir}/inbox/{source}").create()
        for source in staging_dirs
    }
    streams = [
        read_stream(source, input_dir.path) for source, input_dir in input_dirs.items()
    ]
    batch_queues = [
        sorted(folder.names(), key=lambda name: int(name.partition("=")[2]))
        for folder in staging_dirs.values()
    ]
    for batch_dirs in zip_longest(*batch_queues):
        for source, batch_dir in zip(staging_dirs, batch_dirs):
            if batch_dir:
                staging_dirs[source].move(
                    batch_dir, f"{input_dirs[source].path}/{uuid.uuid4().hex}"
                )
        job.start(*streams).awaitTermination()
    return job.read()
