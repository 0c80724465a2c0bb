"""Reconciliation summary statistics, as a DataFrame and as a nested record."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import zip_longest
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.money import mean_rounded_to_cents, coalesce_zero, sum_where
from ledgermatch.functions.variance import (
    merged_variance_totals,
    percent,
    variance_totals,
)
from ledgermatch.operators.joins import union_by_name
from ledgermatch.plans.reconciliation.claims import reconcile_claims
from ledgermatch.plans.reporting.rankings import TOP_PROVIDERS, rank_by_variance
from ledgermatch.schemas import OVERPAID, RECONCILIATION_STATUSES, UNDERPAID
from ledgermatch.sources.scratch import materialize

COLUMNS = (
    "section",
    "label",
    "variance_rank",
    "claim_count",
    "pct",
    "amount",
    "avg_variance",
)


def summarise(reconciled: DataFrame, top_providers: int = TOP_PROVIDERS) -> DataFrame:
    """Aggregate the reconciled claims in a single pass, returning one row per `section` and `label`.

    The sections are `all`, `reconciliation` (the three statuses), `claim_status`, `provider` (top N
    only) and `insurer`. A column that does not apply to a section is null.
    """
    category_cols = ["reconciliation_status", "claim_status", "insurance_company"]
    groups = materialize(
        reconciled.groupingSets(
            [category_cols, ["provider_name"]], *category_cols, "provider_name"
        ).agg(
            (F.grouping("provider_name") == 0).alias("is_provider"), *variance_totals()
        )
    )
    by_provider = groups.filter("is_provider")
    by_category = groups.filter(~F.col("is_provider"))

    def build_section(name: str, df: DataFrame, label_col: str) -> DataFrame:
        totals = df.groupBy(F.col(label_col).alias("label")).agg(
            *merged_variance_totals()
        )
        return totals.withColumn("section", F.lit(name))

    statuses = build_section("claim_status", by_category, "claim_status").select(
        "section", "label", "claim_count"
    )
    providers = rank_by_variance(
        build_section("provider", by_provider, "provider_name"), "label", top_providers
    )
    insurers = rank_by_variance(
        build_section("insurer", by_category, "insurance_company"), "label"
    )
    ranked = union_by_name(providers.drop("variance_count", "avg_variance"), insurers)
    return union_by_name(
        _overall_sections(by_category),
        statuses,
        ranked.withColumnRenamed("total_variance", "amount"),
    ).select(
        *COLUMNS,
        mean_rounded_to_cents("amount", "variance_count").alias("rounded_avg_variance"),
    )


def extract_headline_metrics(statistics: DataFrame) -> DataFrame:
    """Pivot the output of `summarise` into one row of nine metrics: counts, percentages and amounts."""
    metrics = {"total_claims": ("all", "claim_count")}
    for status in RECONCILIATION_STATUSES:
        metrics[status.lower()] = (status, "claim_count")
        metrics[f"{status.lower()}_pct"] = (status, "pct")
    metrics |= {
        f"total_{status.lower()}_amount": (status, "amount")
        for status in (OVERPAID, UNDERPAID)
    }
    return statistics.filter(F.col("section").isin("all", "reconciliation")).agg(
        *(
            F.max(F.when(F.col("label") == label, F.col(column))).alias(name)
            for name, (label, column) in metrics.items()
        )
    )


def statistics_record(statistics: DataFrame) -> dict[str, Any]:
    """Convert the output of `summarise` to nine scalars, a mapping of claim status counts and two ranked lists.

    The scalars and top providers are collected to the driver. The number of statuses and insurers is
    unbounded, so those two are lazy views that read `statistics` one partition at a time.
    """
    return extract_headline_metrics(statistics).first().asDict() | {
        "claim_status_counts": StatusCounts(statistics),
        "top_providers": list(Ranking(statistics, "provider", "provider_name")),
        "insurance_stats": Ranking(
            statistics, "insurer", "insurance_company", "avg_variance"
        ),
    }


class StatusCounts(Mapping):
    """A lazy mapping from claim status to claim count."""

    def __init__(self, statistics: DataFrame) -> None:
        self._rows = statistics.filter(F.col("section") == "claim_status").select(
            "label", "claim_count"
        )

    def __len__(self) -> int:
        return self._rows.count()

    def __iter__(self) -> Iterator[str | None]:
        return (status for status, _ in self.items())

    def __getitem__(self, status: str | None) -> int:
        row = self._rows.filter(F.col("label").eqNullSafe(status)).first()
        if row is None:
            raise KeyError(status)
        return row.claim_count

    def items(self) -> Iterator[tuple[str | None, int]]:
        """Iterate over all (status, count) pairs in a single pass."""
        return map(tuple, self._rows.toLocalIterator())


class Ranking(Sequence):
    """A lazy sequence of a ranked section's records, ordered by rank."""

    def __init__(
        self, statistics: DataFrame, section: str, name: str, *extras: str
    ) -> None:
        self._rows = statistics.filter(F.col("section") == section)
        self._fields = {
            name: "label",
            "count": "claim_count",
            "total_variance": "amount",
            **dict(zip(extras, extras)),
        }

    def __len__(self) -> int:
        return self._rows.count()

    def __iter__(self) -> Iterator[dict[str, Any]]:
        return map(self._record, self._rows.orderBy("variance_rank").toLocalIterator())

    def __getitem__(self, place: int | slice) -> dict[str, Any] | list[dict[str, Any]]:
        index_or_range = range(len(self))[place]
        if isinstance(index_or_range, range):
            return [self[i] for i in index_or_range]
        return self._record(
            self._rows.filter(F.col("variance_rank") == index_or_range + 1).first()
        )

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Sequence) and all(
            left == right for left, right in zip_longest(self, other)
        )

    def _record(self, row: Row) -> dict[str, Any]:
        return {key: row[column] for key, column in self._fields.items()}


def _overall_sections(groups: DataFrame) -> DataFrame:
    """Return the `all` row and the three status rows, even when there are no claims."""
    total_claims = coalesce_zero(F.sum("claim_count"))
    rows = [(F.lit("all"), F.lit("all"), total_claims, F.lit(None), F.lit(None))]
    for status in RECONCILIATION_STATUSES:
        has_status = F.col("reconciliation_status") == status
        count = coalesce_zero(F.sum(F.when(has_status, F.col("claim_count"))))
        amount = F.abs(sum_where(has_status, "total_variance"))
        rows.append(
            (
                F.lit("reconciliation"),
                F.lit(status),
                count,
                percent(count, total_claims),
                amount,
            )
        )
    column_names = ("section", "label", "claim_count", "pct", "amount")
    structs = [
        F.struct(*(value.alias(name) for name, value in zip(column_names, row)))
        for row in rows
    ]
    return groups.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def reconciliation_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals, status percentages, claim status counts, top providers and all insurers.

    Use `statistics_record` to convert the result to a nested record.
    """
    return summarise(reconcile_claims(spark, data_dir)).select(*COLUMNS)
