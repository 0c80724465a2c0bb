"""Tables hash-bucketed by key, so that a batch reads only the buckets that can contain its keys."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators.joins import (
    get_broadcast_threshold,
    lookup_join,
    estimated_size_bytes,
)
from ledgermatch.session import get_num_buckets
from ledgermatch.sources.commit_log import PARTITION_COLUMN, CommitLog


@dataclass(frozen=True)
class KeySet:
    """The distinct keys of a batch, with their bucket ids and a range predicate for pruning."""

    keys: DataFrame
    buckets: list[str]
    in_range: Column
    is_small: bool

    def select(self, df: DataFrame, is_hot: Column | None = None) -> DataFrame:
        """Semi-join `df` to the keys. It is shuffled only if the key set is too large to broadcast."""
        keys, is_hot = (
            (F.broadcast(self.keys), None) if self.is_small else (self.keys, is_hot)
        )
        return lookup_join(
            df.filter(self.in_range), keys, keys.columns, "left_semi", is_hot
        )


class BucketedTable:
    """A commit log table that is hash-bucketed and sorted by `keys`.

    The log's bucket count is fixed by `get_num_buckets` on first use.
    """

    def __init__(self, log: CommitLog, name: str, keys: Sequence[str]) -> None:
        self.log = log
        self.name = name
        self.keys = list(keys)

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df` and return the rows as written."""
        # Rebalancing keeps the file count per bucket low and still splits buckets too large for one task.
        rebalanced = df.withColumn(PARTITION_COLUMN, self._bucket()).hint(
            "rebalance", PARTITION_COLUMN
        )
        return self.log.append(
            self.name, rebalanced.sortWithinPartitions(PARTITION_COLUMN, *self.keys)
        )

    def read(self, buckets: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given buckets."""
        return self.log.read(self.name, buckets)

    def matching(self, key_set: KeySet, is_hot: Column | None = None) -> DataFrame:
        """Read the rows matching `key_set`, pruning other buckets and skipping other key ranges."""
        return key_set.select(self.read(key_set.buckets), is_hot)

    def locate(self, df: DataFrame) -> KeySet:
        """Build the `KeySet` for `df` in one pass, collecting only bucket ids and summary statistics."""
        keys = df.select(*self.keys)
        first_key = F.col(self.keys[0])
        agg_exprs = (
            F.collect_set(self._bucket()),
            F.min(first_key),
            F.max(first_key),
            F.count_if(first_key.isNull()),
        )
        buckets, min_key, max_key, null_count, size_bytes = keys.agg(
            *agg_exprs, estimated_size_bytes()
        ).first()
        in_range = (
            first_key.between(min_key, max_key)
            | F.lit(null_count > 0) & first_key.isNull()
        )
        return KeySet(
            keys.distinct(),
            list(map(str, buckets)),
            in_range,
            size_bytes <= get_broadcast_threshold(self.log.spark),
        )

    def _bucket(self) -> Column:
        num_buckets = self.log.notes.setdefault(
            "buckets", get_num_buckets(self.log.spark)
        )
        return F.pmod(
            F.xxhash64(*(F.col(key).cast("string") for key in self.keys)),
            F.lit(num_buckets),
        )
