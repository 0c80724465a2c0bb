"""Export tables as CSV."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.session import run_concurrently
from ledgermatch.sources.csv_tables import write_csv
from ledgermatch.sources.scratch import resolve_output_folder
from ledgermatch.sources.tables import read_table


class IncompleteExportError(RuntimeError):
    """Raised when the row count read back from an export differs from that of its source table."""


def export_csv(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write one CSV folder per table, validate the row counts, and return the exports as read back."""

    def export_table(name: str, df: DataFrame) -> DataFrame:
        exported = write_csv(df, output_dir, name)
        expected, actual = df.count(), exported.count()
        if actual != expected:
            raise IncompleteExportError(
                f"{name} has {expected} rows, but its export has {actual}"
            )
        return exported

    return dict(
        zip(
            tables,
            run_concurrently(
                spark, *(partial(export_table, *table) for table in tables.items())
            ),
        )
    )


def export_tables_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export patients, claims and invoices as lossless CSV, and return the claims as read back."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("patients", "claims", "invoices")
    }
    return export_csv(
        spark, tables, resolve_output_folder(spark, output_dir, "export")
    )["claims"]
