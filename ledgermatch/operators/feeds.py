"""Definitions and merge logic for the claim and invoice change feeds.

Each message contains a full record and the latest message per key wins, so the result is
independent of message order, batching and duplicate delivery.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators.choose import latest_per_group
from ledgermatch.operators.joins import salted_join


@dataclass(frozen=True)
class FeedSpec:
    """The key, ordering and change type columns of a change feed."""

    key: str
    effective_at: str
    message_id: str
    change_type: str | None = None

    @property
    def version(self) -> list[str]:
        """The columns that order messages with the same key."""
        return [self.effective_at, self.message_id]

    @property
    def envelope(self) -> list[str]:
        """The metadata columns needed to apply a message."""
        return [*self.version, self.change_type] if self.change_type else self.version

    def deletes(self) -> Column:
        """Return a condition that is true for delete messages."""
        return (
            F.col(self.change_type).eqNullSafe("delete")
            if self.change_type
            else F.lit(False)
        )

    def apply(self, target: DataFrame, messages: DataFrame) -> DataFrame:
        """Merge `messages` into `target`. The latest message per key replaces or deletes all rows with that key."""
        latest = latest_per_group(
            messages.select(*target.columns, *self.envelope), [self.key], self.version
        )
        unchanged = salted_join(
            target, messages.select(self.key).distinct(), [self.key], "left_anti"
        )
        return unchanged.unionByName(
            latest.filter(~self.deletes()).select(*target.columns)
        )


CLAIM_CHANGES_FEED = FeedSpec(
    key="claim_id",
    effective_at="changed_at",
    message_id="change_id",
    change_type="change_type",
)
INVOICE_POSTINGS_FEED = FeedSpec(
    key="invoice_id", effective_at="posted_at", message_id="posting_id"
)
