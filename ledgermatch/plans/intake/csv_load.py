"""Load delivered CSV files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgermatch.schemas import CLAIMS, INVOICES
from ledgermatch.session import run_concurrently
from ledgermatch.sources.csv_delivery import read_delivery
from ledgermatch.sources.line_archive import restore_to_scratch
from ledgermatch.sources.scratch import resolve_output_folder
from ledgermatch.sources.tables import write_table


def load_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    output_dir: str,
    strict: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Load the files at `path` and return the accepted rows.

    Writes three tables into `output_dir`: `accepted`, `rejected` (file name, raw text and reason)
    and `headers` (each file's header validation result). With `strict`, any validation failure raises
    `RejectedInputError` instead and nothing is written. See `read_delivery` for `multi_line`.
    """
    delivery = read_delivery(spark, path, schema, multi_line)
    if strict:
        delivery.require_clean()
    accepted, *_ = run_concurrently(
        spark,
        lambda: write_table(delivery.accepted, output_dir, "accepted"),
        lambda: write_table(delivery.rejected, output_dir, "rejected"),
        lambda: write_table(delivery.headers, output_dir, "headers"),
    )
    return accepted


def load_claims_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the archived claim files into a typed table, quarantining invalid lines with a reason."""
    path = restore_to_scratch(spark, data_dir, "claim_csv_lines")
    return load_csv(
        spark, path, CLAIMS, resolve_output_folder(spark, output_dir, "claims"), strict
    )


def load_invoices_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load the archived invoice files into a typed table, quarantining invalid lines with a reason."""
    path = restore_to_scratch(spark, data_dir, "invoice_csv_lines")
    return load_csv(
        spark,
        path,
        INVOICES,
        resolve_output_folder(spark, output_dir, "invoices"),
        strict,
    )
