"""Merge-on-read upserts by key on top of a commit log.

A batch writes only the rows that it changes, and reads merge those with the base rows. Both are
bucketed by key, so a batch reads only the affected buckets. A bucket that accumulates many updates
is compacted into its base rows without rewriting other buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators.joins import lookup_join, union_by_name, anti_join
from ledgermatch.operators.skew import key_hash_in, measure_hot_key_shares
from ledgermatch.sources.bucketed_table import BucketedTable, KeySet
from ledgermatch.sources.commit_log import CommitLog

# A bucket with updates from this many batches is compacted before the next upsert.
MOST_UPDATE_PARTS = 32


class KeyedTable:
    """A persisted table in which an upsert replaces all earlier rows with the same key."""

    def __init__(self, log: CommitLog, name: str, keys: Sequence[str]) -> None:
        self._log = log
        self._base = BucketedTable(log, name, keys)
        self._updates = BucketedTable(log, f"{name}_updates", keys)
        self._keys = list(keys)
        self._hot_note = f"hot_keys_of_{name}"

    @property
    def is_hot(self) -> Column | None:
        """A predicate matching the hot keys detected during the initial load."""
        return key_hash_in(self._keys, self._log.notes.get(self._hot_note, []))

    def start(self, rows: DataFrame) -> DataFrame:
        """Write the initial rows and return them read back from storage."""
        stored = self._base.append(rows)
        self._log.notes[self._hot_note] = list(
            measure_hot_key_shares(stored, self._keys)
        )
        return stored

    def upsert(self, rows: DataFrame, deleted: Column | None = None) -> DataFrame:
        """Upsert `rows` by key and return them read back from storage. Call at most once per commit.

        A row matching `deleted` is a tombstone for its key.
        """
        self._fold()
        metadata_cols = {
            "_batch": F.lit(self._log.count),
            "_deleted": F.lit(False) if deleted is None else deleted,
        }
        return self._updates.append(rows.withColumns(metadata_cols)).drop(
            *metadata_cols
        )

    def history(self, only: DataFrame) -> DataFrame | None:
        """Return retained upserts for the keys in `only`, including the latest, or None if the table has no upserts."""
        tables = [
            table for table in self._stored() if "_batch" in table.read([]).columns
        ]
        if not tables:
            return None
        key_set = self._base.locate(only)
        return union_by_name(*(self._rows(table, key_set) for table in tables)).dropna(
            subset=["_batch"]
        )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in `only`."""
        key_set = None if only is None else self._base.locate(only)
        rows = self._overlaid(*(self._rows(table, key_set) for table in self._stored()))
        if "_deleted" in rows.columns:
            rows = rows.filter(~F.col("_deleted").eqNullSafe(True))
        return rows.drop("_batch", "_deleted")

    def frozen(self) -> KeyedTable:
        """Return a point-in-time snapshot of the table for reading."""
        return KeyedTable(
            self._log.frozen(self._base.name, self._updates.name),
            self._base.name,
            self._keys,
        )

    def _stored(self) -> list[BucketedTable]:
        return (
            [self._base, self._updates]
            if self._log.parts(self._updates.name)
            else [self._base]
        )

    def _rows(self, table: BucketedTable, key_set: KeySet | None) -> DataFrame:
        return table.read() if key_set is None else table.matching(key_set, self.is_hot)

    def _overlaid(self, base: DataFrame, updates: DataFrame | None = None) -> DataFrame:
        """Return the latest rows for each key, including tombstones."""
        if updates is None:
            return base
        unchanged = anti_join(base, updates, self._keys, self.is_hot)
        if len(self._log.parts(self._updates.name)) > 1:
            latest_batches = updates.groupBy(*self._keys).agg(
                F.max("_batch").alias("_batch")
            )
            updates = lookup_join(
                updates,
                latest_batches,
                [*self._keys, "_batch"],
                "left_semi",
                self.is_hot,
            )
        return union_by_name(unchanged, updates)

    def _fold(self) -> None:
        part_counts = self._log.partitions(self._updates.name)
        buckets_to_compact = [
            bucket for bucket in part_counts if part_counts[bucket] >= MOST_UPDATE_PARTS
        ]
        if buckets_to_compact:
            compacted = self._overlaid(
                self._base.read(buckets_to_compact),
                self._updates.read(buckets_to_compact),
            )
            self._log.retire(self._base.name, buckets_to_compact)
            self._log.retire(self._updates.name, buckets_to_compact)
            self._base.append(compacted)
