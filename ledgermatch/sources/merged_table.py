"""A persisted table kept up to date by a change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators.choose import latest_per_group
from ledgermatch.operators.feeds import FeedSpec
from ledgermatch.sources.commit_log import CommitLog
from ledgermatch.sources.keyed_table import KeyedTable


class MergedTable(KeyedTable):
    """Stores the latest message for each key, including tombstones, so stale messages that arrive later are ignored."""

    def __init__(self, log: CommitLog, name: str, feed: FeedSpec) -> None:
        super().__init__(log, name, [feed.key])
        self._feed = feed

    def merge(self, messages: DataFrame) -> DataFrame:
        """Upsert the latest message for each key if it is newer than the stored ones, and return the upserted rows."""
        feed = self._feed
        columns = [
            *self._base.read([]).drop("_batch", "_deleted", *feed.envelope).columns,
            *feed.envelope,
        ]
        candidates = messages.select(*columns, F.lit(False).alias("_stored"))
        stored = self.history(only=messages)
        if stored is not None:
            candidates = candidates.unionByName(
                stored.select(*columns, F.lit(True).alias("_stored"))
            )
        latest = latest_per_group(candidates, [feed.key], [*feed.version, "_stored"])
        return self.upsert(
            latest.filter(~F.col("_stored")).drop("_stored"), deleted=feed.deletes()
        )

    def merge_with_movements(self, messages: DataFrame) -> DataFrame:
        """Merge `messages` and return a changelog of added (`sign` 1) and retracted (`sign` -1) rows.

        These signed deltas can be used to incrementally maintain any count or sum over the table.
        """
        snapshot = self.frozen()
        upserted = self.merge(messages)
        columns = [name for name in upserted.columns if name not in self._feed.envelope]
        added = upserted.filter(~self._feed.deletes()).select(
            *columns, F.lit(1).alias("sign")
        )
        return added.unionByName(
            snapshot.read(only=upserted).select(*columns, F.lit(-1).alias("sign"))
        )
