"""Base class for streaming jobs, with checkpointing, a commit log and exactly-once micro-batch processing."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgermatch.sources.commit_log import FIRST_BATCH, CommitLog
from ledgermatch.sources.folders import ALL_FILES, Folder
from ledgermatch.sources.scratch import materialize, scratch_scope


class CheckpointMismatchError(RuntimeError):
    """Raised when a stream's checkpoint does not match its tables, so resuming would lose or duplicate messages."""


def read_feed_stream(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Stream messages from the Parquet files that arrive in `input_dir` or its subdirectories."""
    return spark.readStream.schema(schema).options(**ALL_FILES).parquet(str(input_dir))


class StreamJob(ABC):
    """A streaming job that persists its state and results in `state_dir`.

    Call `initialize` with the initial tables, `start` with the stream, and `read` at any time.
    Repeat the same calls to resume a stopped job.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.spark = spark
        self.state_dir = str(state_dir)
        self.log = CommitLog(spark, f"{state_dir}/tables")
        self._checkpoint = Folder(spark, f"{state_dir}/checkpoint")

    def initialize(self, *tables: Any) -> StreamJob:
        """Write the initial state, unless a previous run has already done so."""
        if not self.log.count:
            if self._stream_id():
                raise CheckpointMismatchError(
                    f"{self.log.root} is gone, but its checkpoint would skip what it had received"
                )
            with self.log.commit(FIRST_BATCH):
                self._store_start(*tables)
        return self

    def start(self, *streams: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query. The default `trigger` is `availableNow`, which stops once it has caught up."""
        if self.log.notes.get("stream_id") not in (None, self._stream_id()):
            raise CheckpointMismatchError(
                f"{self._checkpoint.path} is not the checkpoint with which the tables were written"
            )
        return (
            self._prepare(*streams)
            .writeStream.option("checkpointLocation", self._checkpoint.path)
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self._commit)
            .start()
        )

    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch."""
        return type(self)(self.spark, self.state_dir)._result()

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        expected_id = self.log.notes.get("next_batch_id", 0)
        if batch_id == expected_id:
            with scratch_scope(self.spark), self.log.commit(f"micro-batch-{batch_id}"):
                self._absorb(self._receive(batch))
                self.log.notes.update(
                    stream_id=self._stream_id(), next_batch_id=batch_id + 1
                )
        # Only the last batch can be replayed, which happens if the job stopped between this commit and Spark's.
        elif batch_id != expected_id - 1:
            raise CheckpointMismatchError(
                f"the checkpoint is at micro-batch {batch_id}, but the tables are at {expected_id}"
            )

    def _stream_id(self) -> str | None:
        return (
            json.loads(self._checkpoint.read_text("metadata"))["id"]
            if self._checkpoint.exists("metadata")
            else None
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before the sink."""
        return stream

    def _receive(self, batch: DataFrame) -> DataFrame:
        """Materialize the micro-batch and read it back in a session with adaptive query execution enabled."""
        return materialize(batch, read_with=self.spark)

    @abstractmethod
    def _store_start(self, *tables: Any) -> None:
        """Write the initial state, before any messages are processed."""

    @abstractmethod
    def _absorb(self, batch: DataFrame) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def _result(self) -> DataFrame:
        """Read the result from the stored tables."""
