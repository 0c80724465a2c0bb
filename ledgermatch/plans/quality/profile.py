"""Profile a dataset's row counts and the ratios between its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.operators.joins import union_by_name
from ledgermatch.sources.tables import read_tables


def profile(patients: DataFrame, claims: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return a single row with each table's row count, claims per patient and invoices per claim."""
    tables = {"patient_rows": patients, "claim_rows": claims, "invoice_rows": invoices}
    return (
        union_by_name(
            *(df.agg(F.count("*").alias(name)) for name, df in tables.items())
        )
        .agg(*(F.sum(name).alias(name) for name in tables))
        .withColumn("claims_per_patient", F.try_divide("claim_rows", "patient_rows"))
        .withColumn("invoices_per_claim", F.try_divide("invoice_rows", "claim_rows"))
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row counts, the claims per patient and the invoices per claim."""
    return profile(*read_tables(spark, data_dir, "patients", "claims", "invoices"))
