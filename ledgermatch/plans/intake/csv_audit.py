"""Audit delivered CSV files from their archived lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgermatch.operators.joins import lookup_join, adaptive_lookup_join, union_by_name
from ledgermatch.schemas import CLAIMS, INVOICES
from ledgermatch.session import run_concurrently
from ledgermatch.sources.csv_rules import validate_headers, parse_lines
from ledgermatch.sources.scratch import materialize
from ledgermatch.sources.tables import read_tables


def audit_files(lines: DataFrame, schema: StructType, file_kind: str) -> DataFrame:
    """Report each archived file's header state, line counts and the file it duplicates, if any.

    Files are fingerprinted by their line count and two sums of line hashes. The sums can be computed
    across any number of tasks, so no file is ever collected or compared line by line.
    """
    hashes = [
        F.xxhash64(F.lit(seed), "line_no", "line_text").cast("decimal(28,0)")
        for seed in (1, 2)
    ]
    fingerprints = lines.groupBy("file_name").agg(
        F.struct(F.count("*"), *map(F.sum, hashes)).alias("content")
    )
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", F.col("line_text").alias("header")
    )
    files = materialize(
        validate_headers(fingerprints.join(headers, "file_name", "left"), schema)
    )

    data_lines = lines.filter(F.col("line_no") != 1)
    lines_with_headers = adaptive_lookup_join(
        data_lines, files.drop("content"), ["file_name"]
    )
    counts = (
        parse_lines(lines_with_headers, schema)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("data_lines"), F.count("reason").alias("rejected_lines")
        )
    )
    originals = files.groupBy("content").agg(F.min("file_name").alias("original"))
    return (
        lookup_join(files, originals, ["content"])
        .join(counts, "file_name", "left")
        .fillna(0, ["data_lines", "rejected_lines"])
        .select(
            F.lit(file_kind).alias("file_kind"),
            "file_name",
            "header_state",
            "data_lines",
            "rejected_lines",
            F.nullif("original", "file_name").alias("copy_of"),
        )
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit delivered files for header drift, rejected lines and duplicate files."""
    claim_lines, invoice_lines = read_tables(
        spark, data_dir, "claim_csv_lines", "invoice_csv_lines"
    )
    audits = run_concurrently(
        spark,
        lambda: audit_files(claim_lines, CLAIMS, "claims"),
        lambda: audit_files(invoice_lines, INVOICES, "invoices"),
    )
    return union_by_name(*audits)
