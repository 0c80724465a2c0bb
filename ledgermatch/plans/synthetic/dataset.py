"""Entry point for generating a complete synthetic dataset as CSV."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.draws import SEED
from ledgermatch.plans.quality.profile import profile
from ledgermatch.plans.synthetic.records import make_ledger, make_patients
from ledgermatch.schemas import EXPORT_DATE
from ledgermatch.session import run_concurrently
from ledgermatch.sources.csv_tables import write_csv
from ledgermatch.sources.scratch import resolve_output_folder
from ledgermatch.sources.tables import read_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyntheticDataset:
    """The three generated tables read back from CSV, with their row counts and ratios."""

    patients: DataFrame
    claims: DataFrame
    invoices: DataFrame
    profile: dict[str, Any]


def write_dataset(
    spark: SparkSession,
    patient_count: int,
    output_dir: str,
    seed: int = SEED,
    as_of: date = EXPORT_DATE,
) -> SyntheticDataset:
    """Write the CSV folders `patients`, `claims` and `invoices` into `output_dir`."""
    patients = make_patients(spark, patient_count, seed)
    claims, invoices = make_ledger(spark, patient_count, seed, as_of)
    tables = run_concurrently(
        spark,
        lambda: write_csv(patients, output_dir, "patients"),
        lambda: write_csv(claims, output_dir, "claims"),
        lambda: write_csv(invoices, output_dir, "invoices"),
    )
    stats = profile(*tables).first().asDict()
    logger.info("Wrote a synthetic data set to %s: %s", output_dir, stats)
    return SyntheticDataset(*tables, profile=stats)


def count_patient_activity(
    patients: DataFrame, claims: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Add `claim_count` and `invoice_count` to each patient. Generated ids are unique, so there is no join skew."""
    counts = (
        claims.join(
            invoices.groupBy("claim_id").agg(F.count("*").alias("invoice_count")),
            "claim_id",
            "left",
        )
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("claim_count"),
            F.sum("invoice_count").alias("invoice_count"),
        )
    )
    return patients.join(counts, "patient_id", "left").fillna(
        0, ["claim_count", "invoice_count"]
    )


def generate_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a synthetic dataset with as many patients as the source table, and list its patients."""
    patient_count = read_table(spark, data_dir, "patients").count()
    dataset = write_dataset(
        spark, patient_count, resolve_output_folder(spark, output_dir, "synthetic")
    )
    return count_patient_activity(dataset.patients, dataset.claims, dataset.invoices)
