"""Predictions for recent claims and invoices, from models trained on data before a cutoff date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions.bands import signed_log
from ledgermatch.operators.choose import latest_per_group
from ledgermatch.operators.joins import salted_join
from ledgermatch.operators.reconcile import reconcile
from ledgermatch.plans.models.fitting import (
    Examples,
    predict_class_probabilities,
    predict_fractions,
)
from ledgermatch.plans.variance.patients import with_insurance_plan
from ledgermatch.schemas import (
    APPROVED,
    DENIED,
    MONEY,
    OVERDUE,
    PAID,
    RECONCILIATION_STATUSES,
)
from ledgermatch.sources.tables import read_tables

TRAINING_CUTOFF = date(2024, 7, 1)


def score_outcomes(
    claims: DataFrame,
    invoices: DataFrame,
    patients: DataFrame,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on claims with a service date before `cutoff` and predict status probabilities for the rest.

    Invoices only provide the reconciliation status label; no features are derived from them.
    """
    examples = Examples(
        rows=with_insurance_plan(
            reconcile(claims, invoices), patients, sized_like=claims
        ),
        label=F.when(
            F.col("date_of_service") < cutoff,
            _encode_label("reconciliation_status", *RECONCILIATION_STATUSES),
        ),
        features={
            "insurer": F.col("insurance_company"),
            "plan": F.col("insurance_plan"),
            "claim_status": F.col("claim_status"),
            "benefit": _log_bucket("benefit_amount", 1),
        },
        keep=["claim_id", "reconciliation_status"],
    )
    probabilities = [
        F.get("score", i).alias(f"p_{status.lower()}")
        for i, status in enumerate(RECONCILIATION_STATUSES)
    ]
    return predict_class_probabilities(examples, len(probabilities)).select(
        *examples.keep, *probabilities
    )


def score_denials(
    claims: DataFrame, patients: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the denial probability of each claim outside the training set.

    Trains on approved or denied claims with a service date before `cutoff`. The benefit amount is
    excluded to avoid target leakage, because it is set by the decision being predicted.
    """
    examples = Examples(
        rows=with_insurance_plan(claims, patients),
        label=F.when(
            F.col("date_of_service") < cutoff,
            _encode_label("claim_status", APPROVED, DENIED),
        ),
        features=_charge_features(),
        keep=["claim_id", "date_of_service", "claim_status"],
    )
    return _predict_positive_probability(examples, "denial_probability")


def estimate_benefits(
    claims: DataFrame, patients: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the benefit of each claim with positive charges outside the training set.

    Trains on claims with positive charges, a positive benefit and a service date before `cutoff`.
    """
    charges = F.col("charges_amount")
    benefit = F.col("benefit_amount")
    coverage_ratio = F.least(benefit.cast("double") / charges, F.lit(1.0))
    examples = Examples(
        rows=with_insurance_plan(claims.filter(charges > 0), patients),
        label=F.when(
            (F.col("date_of_service") < cutoff) & (benefit > 0), coverage_ratio
        ),
        features=_charge_features(),
        keep=["claim_id", "charges_amount", "benefit_amount"],
    )
    expected_benefit = (charges * F.col("score").cast("decimal(7,6)")).cast(MONEY)
    return predict_fractions(examples).select(
        *examples.keep, expected_benefit.alias("expected_benefit")
    )


def score_overdue(
    invoices: DataFrame, claims: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability of becoming overdue for each invoice outside the training set.

    Trains on paid or overdue invoices dated before `cutoff`.
    """
    claim_cols = ["date_of_service", "insurance_company", "provider_name"]
    deduplicated_claims = latest_per_group(
        claims.select("claim_id", *claim_cols).dropna(subset=["claim_id"]),
        ["claim_id"],
        claim_cols,
    )
    examples = Examples(
        rows=salted_join(invoices, deduplicated_claims, ["claim_id"]),
        label=F.when(
            F.col("invoice_date") < cutoff,
            _encode_label("payment_status", PAID, OVERDUE),
        ),
        features={
            "method": F.col("payment_method"),
            "insurer": F.col("insurance_company"),
            "weeks_since_service": _log_bucket(
                F.datediff("invoice_date", "date_of_service") / 7, 3
            ),
        },
        keep=["invoice_id", "invoice_date", "payment_status"],
    )
    return _predict_positive_probability(examples, "overdue_probability")


def _charge_features() -> dict[str, Column]:
    return {
        "insurer": F.col("insurance_company"),
        "plan": F.col("insurance_plan"),
        "charges": _log_bucket("charges_amount", 2),
    }


def _log_bucket(value: Column | str, buckets_per_log_unit: int) -> Column:
    """Bucket a value on a log scale. Nulls get their own bucket, since missingness can be predictive."""
    return F.coalesce(
        F.floor(signed_log(value) * buckets_per_log_unit).cast("string"),
        F.lit("missing"),
    )


def _encode_label(column: str, *classes: str) -> Column:
    """Return the zero-based index of the column's value in `classes`, or null if it is not listed."""
    return F.coalesce(
        *(F.when(F.col(column) == value, i) for i, value in enumerate(classes))
    )


def _predict_positive_probability(examples: Examples, output_col: str) -> DataFrame:
    return predict_class_probabilities(examples, 2).select(
        *examples.keep, F.get("score", 1).alias(output_col)
    )


def predict_reconciliation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, before any invoice arrives, whether a claim will be balanced, overpaid or underpaid."""
    return score_outcomes(
        *read_tables(spark, data_dir, "claims", "invoices", "patients")
    )


def predict_claim_denial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recent and pending claims by their risk of being denied."""
    return score_denials(*read_tables(spark, data_dir, "claims", "patients"))


def estimate_benefit_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each claim's expected benefit, to impute missing benefits and validate new ones."""
    return estimate_benefits(*read_tables(spark, data_dir, "claims", "patients"))


def predict_overdue_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score recent and pending invoices by their risk of becoming overdue."""
    return score_overdue(*read_tables(spark, data_dir, "invoices", "claims"))
