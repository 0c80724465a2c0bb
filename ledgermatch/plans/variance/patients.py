"""Variance by patient and by patient segment.

Claims are aggregated per patient before joining the patients table, so a hot key, such as a
placeholder patient with a large share of the claims, contributes only one row to the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.bands import bucketize
from ledgermatch.functions.money import mean, coalesce_zero, total
from ledgermatch.functions.variance import (
    discrepancy_amounts,
    merged_variance_totals,
    variance_totals,
)
from ledgermatch.operators.joins import salted_join
from ledgermatch.plans.reconciliation.claims import reconcile_claims
from ledgermatch.schemas import OLDEST_AGE, YOUNGEST_AGE
from ledgermatch.sources.tables import read_table

# Age band labels mapped to their inclusive upper bounds.
AGE_BANDS = {
    "unknown": YOUNGEST_AGE - 1,
    "18-34": 34,
    "35-49": 49,
    "50-64": 64,
    "65-90": OLDEST_AGE,
}


def with_insurance_plan(
    claims: DataFrame, patients: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Add the patient's `insurance_plan` to each claim, or null if the patient is unknown."""
    return salted_join(
        claims,
        patients.select("patient_id", "insurance_plan"),
        ["patient_id"],
        sized_like=sized_like,
    )


def compute_patient_totals(patients: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Return totals for every patient id in either table; `registered` flags ids found in `patients`."""
    patient_totals = reconciled.groupBy("patient_id").agg(
        F.count("*").alias("claim_count"),
        total("charges_amount").alias("total_charges"),
        total("benefit_amount").alias("total_benefit"),
        total("total_transaction_value").alias("total_invoiced"),
        *discrepancy_amounts(),
    )
    registered_patients = patients.select(
        "patient_id", F.lit(True).alias("registered"), "insurance_plan"
    )
    return (
        registered_patients.join(patient_totals, "patient_id", "full")
        .fillna(False, ["registered"])
        .withColumns(
            {
                name: coalesce_zero(name)
                for name in patient_totals.drop("patient_id").columns
            }
        )
    )


def compare_segments(patients: DataFrame, reconciled: DataFrame) -> DataFrame:
    """Aggregate patient counts, claim counts and variance by state, insurance plan and age band."""
    age_band = bucketize("age", AGE_BANDS, above="unknown", missing="unknown")
    return (
        reconciled.groupBy("patient_id")
        .agg(*variance_totals())
        .join(patients, "patient_id", "left")
        .groupBy("state", "insurance_plan", age_band.alias("age_band"))
        .agg(F.count("patient_id").alias("patient_count"), *merged_variance_totals())
        .withColumn("avg_variance", mean("total_variance", "variance_count"))
        .drop("variance_count")
    )


def patient_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each patient's total charged, covered, invoiced, overpaid and underpaid amounts."""
    return compute_patient_totals(
        read_table(spark, data_dir, "patients"), reconcile_claims(spark, data_dir)
    )


def variance_by_patient_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare variance across the patients' states, plans and age groups."""
    return compare_segments(
        read_table(spark, data_dir, "patients"), reconcile_claims(spark, data_dir)
    )
