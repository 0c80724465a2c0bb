"""Tests for models against held-out outcomes, exact solutions and synthetic cases."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from ledgermatch import CLAIMS, INVOICES
from ledgermatch.plans.models.anomalies import score_anomalies
from ledgermatch.plans.models.fitting import ConvergenceWarning, _fit_and_score
from ledgermatch.plans.models.forecast import FORECAST_START_DATE, forecast_invoicing
from ledgermatch.plans.models.predictions import TRAINING_CUTOFF, score_denials
from ledgermatch.plans.models.segments import segment_providers
from ledgermatch.sources.tables import create_literal_df, read_tables
from tests.support.rows import assert_same_rows, table, collect_tuples

# Source table, training filter and passthrough columns for each prediction job.
BEFORE_CUTOFF = "date_of_service < DATE '2024-07-01'"
SPLITS = {
    "predict_reconciliation_status": (
        "reconciled",
        BEFORE_CUTOFF,
        "claim_id reconciliation_status",
    ),
    "predict_claim_denial": (
        "claims",
        f"{BEFORE_CUTOFF} AND claim_status IN ('Approved', 'Denied')",
        "claim_id date_of_service claim_status",
    ),
    "estimate_benefit_amount": (
        "(FROM claims WHERE charges_amount > 0)",
        f"{BEFORE_CUTOFF} AND benefit_amount > 0",
        "claim_id charges_amount benefit_amount",
    ),
    "predict_overdue_invoices": (
        "invoices",
        "invoice_date < DATE '2024-07-01' AND payment_status IN ('Paid', 'Overdue')",
        "invoice_id invoice_date payment_status",
    ),
}


def parametrize_job(job_name, *datasets):
    return pytest.mark.parametrize(
        "result", [f"{job_name}@{dataset}" for dataset in datasets], indirect=True
    )


@pytest.mark.parametrize(
    ("result", "outcomes", "least_area", "drift"),
    [
        ("predict_claim_denial@sf0.01", ["Approved", "Denied"], 0.68, 0.05),
        ("predict_overdue_invoices@sf0.01", ["Paid", "Overdue"], 0.70, 0.04),
    ],
    indirect=["result"],
)
def test_risk_scores_meet_holdout_auc_and_are_calibrated(
    result, outcomes, least_area, drift
):
    *_, status, score = (column.to_pandas() for column in result.rows.columns)
    is_labeled = status.isin(outcomes)
    score = score[is_labeled]
    is_positive = status[is_labeled] == outcomes[1]
    auc = (score.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()
    assert auc >= least_area
    assert score.mean() == pytest.approx(is_positive.mean(), abs=drift)


def test_denial_scores_ignore_post_cutoff_labels_and_all_benefit_amounts(
    spark, data_dirs
):
    claims, patients = read_tables(spark, data_dirs["sf0.001"], "claims", "patients")
    altered_status = F.when(
        F.col("date_of_service") < TRAINING_CUTOFF, F.col("claim_status")
    ).otherwise("Denied")
    altered_claims = claims.withColumn("claim_status", altered_status).drop(
        "benefit_amount"
    )
    scores = [
        collect_tuples(score_denials(df, patients), "claim_id denial_probability")
        for df in (claims, altered_claims)
    ]
    assert_same_rows(*scores)


def test_scored_rows_do_not_leak_into_training(spark, data_dirs):
    claims, patients = read_tables(spark, data_dirs["sf0.001"], "claims", "patients")
    extra_claims = claims.withColumns(
        {"claim_id": F.lit("extra"), "claim_status": F.lit("Pending")}
    )
    scores = score_denials(claims.union(extra_claims), patients).where(
        ~F.col("claim_id").eqNullSafe("extra")
    )
    assert_same_rows(
        collect_tuples(scores), collect_tuples(score_denials(claims, patients))
    )


def test_denial_probability_defaults_to_half_without_training_data(spark, data_dirs):
    scores = score_denials(
        *read_tables(spark, data_dirs["odd"], "claims", "patients"),
        cutoff=date(1900, 1, 1),
    )
    assert collect_tuples(scores.select("denial_probability").distinct()) == [(0.5,)]


@pytest.mark.parametrize("kinds", [2, 4])
def test_rare_provider_profiles_get_their_own_segments(spark, kinds):
    rare_rows = [
        ("a", "OVERPAID", "Denied"),
        ("b", "UNDERPAID", "Denied"),
        ("c", "BALANCED", "Denied"),
    ][: kinds - 1]
    rows = rare_rows + [(f"usual {n}", "BALANCED", "Approved") for n in range(300)]
    reconciled = create_literal_df(
        spark,
        rows,
        "provider_name string, reconciliation_status string, claim_status string",
    )
    assert set(
        collect_tuples(segment_providers(reconciled, min_claims=1), "segment")
    ) == {(n + 1,) for n in range(kinds)}


def test_forecast_repeats_weekly_seasonality_and_ignores_future_data(spark):
    weekly_history = [
        ("Giro", FORECAST_START_DATE - timedelta(lag), 700 if lag % 7 == 0 else 50)
        for lag in range(1, 71)
    ]
    out_of_window = [
        ("Giro", FORECAST_START_DATE, 99_999),
        ("Later", FORECAST_START_DATE, 5),
        (None, date(2001, 1, 1), 5),
    ]
    invoices = table(
        spark,
        INVOICES,
        "payment_method invoice_date transaction_value",
        *weekly_history,
        *out_of_window,
    )
    forecasts = [row[3] for row in collect_tuples(forecast_invoicing(invoices))]
    assert forecasts == pytest.approx([700, 50, 50, 50, 50, 50, 50] * 4 + [0] * 28)


def test_injected_anomalies_rank_in_top_percentile_with_expected_signal(
    spark, data_dirs
):
    patients, claims, invoices = read_tables(
        spark, data_dirs["sf0.01"], "patients", "claims", "invoices"
    )
    # Synthetic anomalous claims, each named after the signal expected to flag it.
    anomalies = {
        "charges": (900_000, 675_000, [675_000]),
        "invoice_count": (1000, 750, [7.5] * 100),
        "variance": (1000, 750, [20_000]),
        "refunds": (1000, 750, [750, 30_000, -30_000]),
        "coverage": (1000, 4000, [4000]),
    }
    claim_rows = [
        (claim_id, charges, benefit)
        for claim_id, (charges, benefit, _) in anomalies.items()
    ]
    invoice_rows = [
        (claim_id, value)
        for claim_id, (_, _, payments) in anomalies.items()
        for value in payments
    ]
    anomalous_claims = table(
        spark, CLAIMS, "claim_id charges_amount benefit_amount", *claim_rows
    )
    anomalous_invoices = table(
        spark, INVOICES, "claim_id transaction_value", *invoice_rows
    )
    scores = score_anomalies(
        patients, claims.union(anomalous_claims), invoices.union(anomalous_invoices)
    )
    ranked = collect_tuples(scores, "anomaly_rank claim_id main_signal")
    assert [row[0] for row in ranked] == list(
        range(1, claims.count() + len(anomalies) + 1)
    )
    top_percentile = ranked[: len(ranked) // 100]
    assert {
        claim_id: signal
        for _, claim_id, signal in top_percentile
        if claim_id in anomalies
    } == {name: name for name in anomalies}


def test_fit_warns_when_max_iterations_reached(spark):
    training_df = spark.range(40).selectExpr(
        "string(id % 7) AS kind", "double(id % 3 = 0) AS label", "id + 1 AS weight"
    )
    with pytest.warns(ConvergenceWarning, match="did not converge in 1 iterations"):
        _fit_and_score(
            LogisticRegression(), training_df, ["kind"], (0, 1), most_iterations=1
        )
