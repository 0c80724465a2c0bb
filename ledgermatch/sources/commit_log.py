"""Atomic batch commits across a set of Parquet tables, for jobs that must recover from interruption.

A batch writes new folders and never modifies existing ones. It then publishes one small, numbered
manifest that lists the active folders of every table. Readers use the latest manifest, so a partially
written batch is never visible.
"""

from __future__ import annotations

import copy
import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgermatch.sources.folders import Folder

FIRST_BATCH = "start"

# DataFrames with this column are partitioned by it on write. Its values must be safe to use in folder names.
PARTITION_COLUMN = "stored_in"

# Once a table has this many appended parts, they are compacted into one. No row is compacted twice.
MOST_APPENDED_PARTS = 64


@dataclass(frozen=True)
class Part:
    """The output of a single write to a table, including its partitions, if any."""

    table: str
    folder: str
    partitions: list[str] | None
    schema: StructType


class CommitLog:
    """Transaction log for the tables under `root`. Supports a single writer and concurrent readers.

    `count` is the number of committed batches, and `notes` holds small metadata values committed with them.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._manifests = Folder(spark, f"{self.root}/commits")
        self.count = self._count_manifests()
        latest_manifest = (
            self._manifest(self.count - 1)
            if self.count
            else {"tables": {}, "notes": {}}
        )
        self._tables: dict[str, dict] = latest_manifest["tables"]
        self.notes: dict[str, Any] = latest_manifest["notes"]

    @property
    def batches(self) -> list[str]:
        """The names of all committed batches. This is the only operation that reads every manifest."""
        return [self._manifest(version)["batch"] for version in range(self.count)]

    @contextmanager
    def commit(self, batch: str) -> Iterator[None]:
        """Atomically commit all writes inside the block as `batch`, or roll back if the block fails.

        Reads inside the block see its uncommitted writes. Different tables may be written concurrently.
        """
        previous_state = copy.deepcopy((self._tables, self.notes))
        try:
            yield
            if self._manifests.exists(_manifest_name(self.count)):
                raise RuntimeError(f"another writer has committed to {self.root}")
            manifest = {"batch": batch, "tables": self._tables, "notes": self.notes}
            self._manifests.publish_text(
                _manifest_name(self.count), json.dumps(manifest)
            )
        except BaseException:
            self._tables, self.notes = previous_state
            raise
        self.count += 1

    def frozen(self, *tables: str) -> CommitLog:
        """Return a point-in-time snapshot of `tables` for reading."""
        snapshot = copy.copy(self)
        snapshot._tables = {
            table: copy.deepcopy(self._tables[table])
            for table in tables
            if table in self._tables
        }
        return snapshot

    def parts(self, table: str) -> Mapping[str, list[str] | None]:
        """Map the active folders of `table` to their active partitions. Empty if the table was never written."""
        return self._tables.get(table, {}).get("parts", {})

    def partitions(self, table: str) -> Counter[str]:
        """Count the parts that contain data for each partition of `table`."""
        return Counter(
            partition for active in self.parts(table).values() for partition in active
        )

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read `table`, optionally pruned to `partitions`. Later batches do not affect the returned DataFrame."""
        if table not in self._tables:
            raise LookupError(f"no table {table} has been stored under {self.root}")
        parts = self.parts(table)
        if partitions is not None:
            parts = {
                folder: sorted(set(active).intersection(partitions))
                for folder, active in parts.items()
            }
        return self._read(
            table, parts, StructType.fromJson(self._tables[table]["schema"])
        )

    def append(self, table: str, rows: DataFrame) -> DataFrame:
        """Append `rows` to `table` and return them read back from storage."""
        appended = [
            folder
            for folder, active in self.parts(table).items()
            if active is None and "appended" in folder
        ]
        if len(appended) >= MOST_APPENDED_PARTS:
            self.adopt(
                self.stage(
                    table,
                    self._read(table, dict.fromkeys(appended), rows.schema),
                    "combined",
                )
            )
            for folder in appended:
                del self._tables[table]["parts"][folder]
        part = self.stage(table, rows, "appended" if self.parts(table) else "first")
        self.adopt(part)
        return self._read(table, {part.folder: part.partitions}, part.schema)

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite `table` with `rows` and return them read back from storage."""
        self._tables.pop(table, None)
        return self.append(table, rows)

    def stage(self, table: str, rows: DataFrame, kind: str = "staged") -> Part:
        """Write `rows` as a staged part of `table`. The part is not visible until a batch calls `adopt`."""
        folder = f"{kind}-{uuid.uuid4().hex}"
        path = f"{self.root}/{table}/{folder}"
        if PARTITION_COLUMN not in rows.columns:
            rows.write.parquet(path)
            return Part(table, folder, None, rows.schema)
        rows.write.partitionBy(PARTITION_COLUMN).parquet(path)
        partitions = [
            name.removeprefix(f"{PARTITION_COLUMN}=")
            for name in Folder(self.spark, path).names()
        ]
        return Part(table, folder, partitions, rows.drop(PARTITION_COLUMN).schema)

    def adopt(self, part: Part, partitions: Collection[str] | None = None) -> None:
        """Add a staged part, or some of its `partitions`, to its table. New columns are null in older parts."""
        metadata = self._tables.setdefault(
            part.table, {"schema": StructType().jsonValue(), "parts": {}}
        )
        existing_cols = {field["name"] for field in metadata["schema"]["fields"]}
        metadata["schema"]["fields"] += [
            field.jsonValue()
            for field in part.schema
            if field.name not in existing_cols
        ]
        if part.partitions is None:
            metadata["parts"][part.folder] = None
        elif selected := [
            partition
            for partition in part.partitions
            if partitions is None or partition in partitions
        ]:
            metadata["parts"].setdefault(part.folder, []).extend(selected)

    def retire(self, table: str, partitions: Collection[str]) -> None:
        """Drop `partitions` from `table` without deleting their files."""
        if table in self._tables:
            remaining = {
                folder: sorted(set(active).difference(partitions))
                for folder, active in self.parts(table).items()
            }
            self._tables[table]["parts"] = {
                folder: active for folder, active in remaining.items() if active
            }

    def _read(
        self, table: str, parts: Mapping[str, list[str] | None], schema: StructType
    ) -> DataFrame:
        paths = [
            f"{self.root}/{table}/{folder}/{subfolder}"
            for folder, active in parts.items()
            for subfolder in (
                [""]
                if active is None
                else (f"{PARTITION_COLUMN}={partition}" for partition in active)
            )
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def _manifest(self, version: int) -> dict:
        return json.loads(self._manifests.read_text(_manifest_name(version)))

    def _count_manifests(self) -> int:
        """Count manifests by exponential search. Versions are contiguous, so even a long log needs few lookups."""

        def is_unused(version: int) -> bool:
            return not self._manifests.exists(_manifest_name(version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_unused)


def _manifest_name(version: int) -> str:
    return f"{version:09d}.json"
