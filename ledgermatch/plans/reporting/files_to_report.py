"""Main entry point: reconcile input CSV files and produce the report and its statistics."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from ledgermatch.operators.reconcile import reconcile
from ledgermatch.plans.reporting.html_report import write_report
from ledgermatch.plans.reporting.statistics import (
    extract_headline_metrics,
    statistics_record,
    summarise,
)
from ledgermatch.schemas import CLAIMS, INVOICES, MONEY, with_money_type
from ledgermatch.session import run_concurrently
from ledgermatch.sources.csv_delivery import read_delivery
from ledgermatch.sources.line_archive import restore_to_scratch
from ledgermatch.sources.scratch import resolve_output_folder
from ledgermatch.sources.tables import write_table


@dataclass(frozen=True)
class ReconciliationRun:
    """The results and report path of a reconciliation run."""

    reconciled: DataFrame
    statistics: DataFrame
    rejected_claim_lines: int
    rejected_invoice_lines: int
    report_path: str

    def record(self) -> dict[str, Any]:
        """Return the full statistics record: headline metrics, claim statuses, providers and insurers."""
        return statistics_record(self.statistics)


def reconcile_files(
    spark: SparkSession,
    claims_path: str,
    invoices_path: str,
    output_dir: str,
    *,
    strict: bool = False,
    money: DataType = MONEY,
    multi_line: bool = False,
) -> ReconciliationRun:
    """Reconcile the claim and invoice CSV files and write the results to `output_dir`.

    The run writes the folders `report`, `reconciled`, `statistics`, `rejected_claims` and
    `rejected_invoices`. A rerun overwrites only those folders. With `strict`, an invalid
    header or line raises `RejectedInputError` before anything is overwritten. `money` is the data
    type used to read and compare amounts; `multi_line` is passed to `read_delivery`.
    """
    claims, invoices = run_concurrently(
        spark,
        lambda: read_delivery(
            spark, claims_path, with_money_type(CLAIMS, money), multi_line
        ),
        lambda: read_delivery(
            spark, invoices_path, with_money_type(INVOICES, money), multi_line
        ),
    )
    if strict:
        claims.require_clean()
        invoices.require_clean()
    reconciled, rejected_claim_count, rejected_invoice_count = run_concurrently(
        spark,
        lambda: write_table(
            reconcile(claims.accepted, invoices.accepted), output_dir, "reconciled"
        ),
        lambda: write_table(claims.rejected, output_dir, "rejected_claims").count(),
        lambda: write_table(invoices.rejected, output_dir, "rejected_invoices").count(),
    )
    statistics = write_table(summarise(reconciled), output_dir, "statistics")
    report_path = write_report(reconciled, statistics, output_dir)
    return ReconciliationRun(
        reconciled,
        statistics,
        rejected_claim_count,
        rejected_invoice_count,
        report_path,
    )


def reconcile_files_to_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the archived CSV files, write the HTML report and return the headline metrics."""
    claims_path, invoices_path = run_concurrently(
        spark,
        lambda: restore_to_scratch(spark, data_dir, "claim_csv_lines"),
        lambda: restore_to_scratch(spark, data_dir, "invoice_csv_lines"),
    )
    run = reconcile_files(
        spark,
        claims_path,
        invoices_path,
        resolve_output_folder(spark, output_dir, "reconciliation"),
    )
    rejected = {
        "rejected_claim_lines": run.rejected_claim_lines,
        "rejected_invoice_lines": run.rejected_invoice_lines,
    }
    return extract_headline_metrics(run.statistics).withColumns(
        {name: F.lit(count).cast("long") for name, count in rejected.items()}
    )
